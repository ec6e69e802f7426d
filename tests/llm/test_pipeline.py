"""All stages on a small corpus that the test writes."""

from __future__ import annotations

import random

import corpus_pipeline

from .texts import prose


def test_clean_documents_come_out_as_ids(spark, tmp_path):
    rng = random.Random(1)
    good = [prose(rng, 120) for _ in range(150)]
    item = f"{prose(rng, 20)}? {prose(rng, 5)}."
    junk = [" | ".join(prose(rng, 100).upper().split()) for _ in range(100)]
    texts = [*good, *junk, good[0], good[1] + " end", f"{prose(rng, 90)} {item}", None, "short"]
    rows = [(i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
    tables = {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(i < 150), 0) for i in range(250)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in found) == list(range(150))
    assert all(r.n_tokens == len(r.token_ids) > 100 for r in found)
    assert len({name for name, _ in corpus_pipeline.STAGES}) == 5

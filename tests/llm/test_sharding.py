from __future__ import annotations

from collections import Counter

import pytest

from ledgerlens.llm.sharding import fill_table, place, shard_names

from .texts import ODD, documents


def test_table_is_even_and_stable():
    names = shard_names(10)
    table = fill_table(names, 10_007)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    smaller = fill_table(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(table, smaller, strict=True) if a != 9)
    assert moved < 0.05 * len(table)
    for wrong in ((names, 10_000), ([], 7), (["a", "a"], 7), (names, 7)):
        with pytest.raises(ValueError):
            fill_table(*wrong)


def test_every_row_is_placed_by_its_id(spark):
    docs = documents(spark, [*ODD] * 200)
    rows = place(docs.union(docs), shard_names(7), 1009).collect()
    table = fill_table(shard_names(7), 1009)
    assert len(rows) == 2 * docs.count() and len({(r.doc_id, r.slot) for r in rows}) == docs.count()
    assert all(r.shard == table[r.slot] and r.shard_name == f"shard-{r.shard:05d}" for r in rows)
    assert min(Counter(r.shard for r in rows).values()) > 0.7 * len(rows) / 7
    assert place(docs.selectExpr("cast(null as long) doc_id"), ["only"], 7).where("shard = 0").count() == docs.count()
    assert place(docs.limit(0), ["only"], 7).count() == 0


def test_plan_has_no_python(spark):
    plan = place(documents(spark, ["a"]), ["only"], 7)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "BroadcastHashJoin" in plan

"""The journal merge and the journal stream keep the newest version of every
posting, on postings the test builds.

Postings are resent with a later modification time (voided, or moved to
another month), repeated exactly, and share ids across two institutions.
Outputs go to fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
from decimal import Decimal

from ledgerlens.plans.jobs import output_folder
from ledgerlens.sources import ingest
from ledgerlens.sources.ingest import (
    ingest_transaction_history,
    merge_into_journal,
    read_journal,
    take_in_postings,
)
from ledgerlens.sources.schemas import SCHEMAS

COLUMNS = ["credit_union", "transaction_history_id", "void_flag", "total_amount", "date_effective", "modified_timestamp"]


def postings(seed: int = 1):
    """Made-up postings: ids 1-40 in two institutions, some resent later,
    some resent into another month, a few delivered twice."""
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2026, 3, 1, 8, 0)
    for cu in ("CU1", "CU2"):
        for pid in range(1, 41):
            day = dt.date(2026, rng.randint(1, 6), rng.randint(1, 28))
            ts = base + dt.timedelta(minutes=pid)
            rows.append((cu, pid, 0, Decimal(rng.randint(-5000, 5000)) / 100, day, ts))
            if rng.random() < 0.4:  # resent: voided, maybe moved to another month
                moved = day if rng.random() < 0.5 else dt.date(2026, rng.randint(1, 6), 15)
                rows.append((cu, pid, 1, Decimal("0.00"), moved, ts + dt.timedelta(days=rng.randint(1, 40))))
            if rng.random() < 0.1:
                rows.append(rows[-1])  # delivered twice
    return rows


def newest(rows):
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or r[5] > best[k][5]:
            best[k] = r
    return sorted(best.values())


def to_frame(spark, rows):
    schema = SCHEMAS["transaction_history"]
    names = [f.name for f in schema.fields]
    full = []
    for r in rows:
        d = dict(zip(COLUMNS, r))
        d.update(account_id=r[1] % 7, tran_code=" dep ", date_actual=d["date_effective"], created_timestamp=d["modified_timestamp"])
        full.append(tuple(d.get(n) for n in names))
    return spark.createDataFrame(full, schema)


def journal_rows(spark, path):
    return sorted(tuple(r) for r in read_journal(spark, path).select(*COLUMNS).collect())


def test_merge_keeps_newest_version_and_is_idempotent(spark):
    rows = postings()
    cut = dt.datetime(2026, 3, 2)
    first = [r for r in rows if r[5] < cut]
    later = [r for r in rows if r[5] >= cut]
    out = output_folder(spark, "merge-test")
    raw_path = os.path.join(out, "raw")
    to_frame(spark, first).write.parquet(raw_path)
    journal = os.path.join(out, "journal")
    ingest_transaction_history(spark, raw_path, journal)
    assert journal_rows(spark, journal) == newest(first)

    untouched = os.path.join(journal, "credit_union=CU3")
    extra = [("CU3", 1, 0, Decimal("1.00"), dt.date(2026, 1, 5), dt.datetime(2026, 1, 5))]
    merge_into_journal(spark, to_frame(spark, extra), journal, os.path.join(out, "staging"))
    files_before = sorted(glob.glob(os.path.join(untouched, "*", "*.parquet")))

    batch = to_frame(spark, later)
    merge_into_journal(spark, batch, journal, os.path.join(out, "staging"))
    assert journal_rows(spark, journal) == newest(first + later + extra)
    # Replaying the same batch changes nothing.
    merge_into_journal(spark, batch, journal, os.path.join(out, "staging"))
    assert journal_rows(spark, journal) == newest(first + later + extra)
    # Partitions the batches never touched keep their files.
    assert sorted(glob.glob(os.path.join(untouched, "*", "*.parquet"))) == files_before


def test_merge_rewrites_only_what_a_newer_posting_touches(spark):
    out = output_folder(spark, "merge-replay-test")
    journal, staging = os.path.join(out, "journal"), os.path.join(out, "staging")
    files = lambda: set(glob.glob(os.path.join(journal, "*", "*", "*.parquet")))
    rows = postings(seed=7)
    merge_into_journal(spark, to_frame(spark, rows), journal, staging)
    before = files()
    merge_into_journal(spark, to_frame(spark, rows), journal, staging)
    assert files() == before  # a replay has nothing new
    new = ("CU1", 99, 0, Decimal("5.00"), dt.date(2026, 2, 5), dt.datetime(2026, 5, 1))
    merge_into_journal(spark, to_frame(spark, [*rows, new]), journal, staging)
    assert journal_rows(spark, journal) == newest([*rows, new])
    assert {os.path.dirname(f) for f in before - files()} == {os.path.join(journal, "credit_union=CU1", "month=2026-02-01")}


def test_merge_moves_a_posting_out_of_a_partition_it_leaves_empty(spark):
    out = output_folder(spark, "merge-move-test")
    raw_path = os.path.join(out, "raw")
    # A posting dated far in the future, alone in its month, is resent with the right date.
    wrong = ("CU1", 7, 0, Decimal("12.00"), dt.date(2030, 1, 5), dt.datetime(2026, 2, 1))
    other = ("CU1", 8, 0, Decimal("3.00"), dt.date(2026, 2, 5), dt.datetime(2026, 2, 1))
    fixed = ("CU1", 7, 0, Decimal("12.00"), dt.date(2026, 2, 5), dt.datetime(2026, 2, 3))
    to_frame(spark, [wrong, other]).write.parquet(raw_path)
    journal = os.path.join(out, "journal")
    ingest_transaction_history(spark, raw_path, journal)
    for run in (1, 2):  # the second run replays the batch
        merge_into_journal(spark, to_frame(spark, [fixed]), journal, os.path.join(out, "staging"))
        assert journal_rows(spark, journal) == sorted([fixed, other])


def merges(staging):
    """The folders in which merges rewrote months of the journal."""
    return glob.glob(os.path.join(staging, "*", "rows"))


def test_postings_wait_until_there_are_as_many_as_were_merged(spark, monkeypatch):
    monkeypatch.setattr(ingest, "FEWEST_TO_MERGE", 20)
    rows = postings(seed=6)[:100]
    out = output_folder(spark, "waiting-test")
    journal, staging = os.path.join(out, "journal"), os.path.join(out, "staging")
    merged = []
    for start in range(0, 100, 20):
        take_in_postings(spark, to_frame(spark, rows[start : start + 20]), journal, staging)
        assert journal_rows(spark, journal) == newest(rows[: start + 20])
        merged.append(len(merges(staging)))
    assert merged == [1, 2, 2, 3, 3]


def test_a_full_load_replaces_waiting_postings(spark):
    out = output_folder(spark, "waiting-load-test")
    raw, journal, staging = (os.path.join(out, name) for name in ("raw", "journal", "staging"))
    rows = postings(seed=8)
    take_in_postings(spark, to_frame(spark, rows), journal, staging)
    to_frame(spark, rows[:10]).write.parquet(raw)
    ingest_transaction_history(spark, raw, journal)
    assert journal_rows(spark, journal) == newest(rows[:10])
    take_in_postings(spark, to_frame(spark, rows[5:30]), journal, staging)
    assert journal_rows(spark, journal) == newest(rows[:30])

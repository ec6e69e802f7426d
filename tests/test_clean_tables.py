"""Clean tables stay whole: numeric-looking tenants, postings that change their
month, and merges that stop half-way.  All postings are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerlens.sources import ingest
from ledgerlens.sources.reports import publish, published
from ledgerlens.sources.tables import Tables

from .test_journal_merge_and_stream import journal_rows, to_frame

JAN, FEB = dt.date(2026, 1, 5), dt.date(2026, 2, 5)


def posting(tenant: str, number: int, day: dt.date, sent: int) -> tuple:
    return tenant, number, 0, Decimal("5.00"), day, dt.datetime(2026, 3, sent)


def test_a_full_ingest_replaces_the_table(spark, tmp_path):
    raw, journal = str(tmp_path / "raw"), str(tmp_path / "journal")
    first = [posting("001", 1, JAN, 1), posting("001", 2, FEB, 1), posting("002", 1, JAN, 1)]
    to_frame(spark, first).write.parquet(raw)
    ingest.ingest_transaction_history(spark, raw, journal)
    assert journal_rows(spark, journal) == first
    moved = posting("001", 1, FEB, 2)  # it was alone in January
    to_frame(spark, [moved]).write.mode("append").parquet(raw)
    ingest.ingest_transaction_history(spark, raw, journal)
    assert journal_rows(spark, journal) == sorted([moved, *first[1:]])


def test_a_merge_keeps_one_row_per_posting_of_a_numeric_tenant(spark, tmp_path):
    raw, journal, staging = (str(tmp_path / x) for x in ("raw", "journal", "staging"))
    to_frame(spark, [posting("001", 1, JAN, 1), posting("001", 2, JAN, 1)]).write.parquet(raw)
    ingest.ingest_transaction_history(spark, raw, journal)
    newer = posting("001", 1, JAN, 2)
    for _ in range(2):
        ingest.merge_into_journal(spark, to_frame(spark, [newer]), journal, staging)
        assert journal_rows(spark, journal) == [newer, posting("001", 2, JAN, 1)]


def test_a_merge_that_stopped_while_copying_is_finished(spark, tmp_path, monkeypatch):
    raw, journal, staging = (str(tmp_path / x) for x in ("raw", "journal", "staging"))
    old = [posting("001", n, JAN, 1) for n in (1, 2, 3)]
    to_frame(spark, old).write.parquet(raw)
    ingest.ingest_transaction_history(spark, raw, journal)
    write = ingest.write_partitioned

    def stop(df, path, partitions):
        if path != journal:
            return write(df, path, partitions)
        write(df.where("transaction_history_id = 1"), path, partitions)  # the partition loses its other rows
        raise RuntimeError("stopped")

    newer = posting("001", 1, JAN, 2)
    monkeypatch.setattr(ingest, "write_partitioned", stop)
    with pytest.raises(RuntimeError):
        ingest.merge_into_journal(spark, to_frame(spark, [newer]), journal, staging)
    assert len(journal_rows(spark, journal)) == 1
    monkeypatch.setattr(ingest, "write_partitioned", write)
    other = posting("002", 9, FEB, 3)
    ingest.merge_into_journal(spark, to_frame(spark, [other]), journal, staging)
    assert journal_rows(spark, journal) == [newer, *old[1:], other]


def test_tables_are_found_by_address(spark, sf001):
    plain, address = Tables(spark, root=sf001), Tables(spark, root=f"file://{sf001}")
    for name in ("cu_member", "phone_number"):
        assert address.has(name) and address.optional(name).count() == plain.get(name).count() > 0
    assert not address.has("charge_off") and address.optional("charge_off").count() == 0
    with pytest.raises(KeyError):
        address.get("charge_off")


def test_a_full_ingest_overtakes_a_merge_that_stopped(spark, tmp_path, monkeypatch):
    raw, journal, staging = (str(tmp_path / x) for x in ("raw", "journal", "staging"))
    to_frame(spark, [posting("001", n, JAN, 1) for n in (1, 2, 3)]).write.parquet(raw)
    ingest.ingest_transaction_history(spark, raw, journal)
    write = ingest.write_partitioned

    def stop(df, path, partitions):
        if path == journal:
            raise RuntimeError("stopped")
        write(df, path, partitions)

    monkeypatch.setattr(ingest, "write_partitioned", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.merge_into_journal(spark, to_frame(spark, [posting("001", 1, JAN, 2)]), journal, staging)
    monkeypatch.setattr(ingest, "write_partitioned", write)
    # Postings 1 to 3 arrive in newer versions, and 4 and 5 are new.
    newest = [posting("001", n, JAN, 3) for n in (1, 2, 3, 4, 5)]
    to_frame(spark, newest).write.mode("append").parquet(raw)
    ingest.ingest_transaction_history(spark, raw, journal)
    late = posting("001", 6, JAN, 4)
    ingest.merge_into_journal(spark, to_frame(spark, [late]), journal, staging)
    assert journal_rows(spark, journal) == [*newest, late]


def test_no_merge_into_a_journal_whose_load_stopped(spark, tmp_path, monkeypatch):
    raw, journal, staging = (str(tmp_path / x) for x in ("raw", "journal", "staging"))
    to_frame(spark, [posting("001", 1, JAN, 1)]).write.parquet(raw)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(ingest, "write_whole", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            ingest.ingest_transaction_history(spark, raw, journal)
    batch = to_frame(spark, [posting("001", 2, JAN, 1)])
    with pytest.raises(RuntimeError, match="run it again"):
        ingest.merge_into_journal(spark, batch, journal, staging)
    ingest.ingest_transaction_history(spark, raw, journal)
    ingest.merge_into_journal(spark, batch, journal, staging)
    assert journal_rows(spark, journal) == [posting("001", n, JAN, 1) for n in (1, 2)]


def test_a_merge_looks_up_months_only_for_its_own_ids(spark, tmp_path):
    journal, staging = str(tmp_path / "journal"), str(tmp_path / "staging")
    far = 5 * ingest.IDS_TOGETHER
    first = [posting("001", 1, JAN, 1), posting("001", far, JAN, 1), posting("002", far, FEB, 1)]
    ingest.merge_into_journal(spark, to_frame(spark, first), journal, staging)  # starts the journal
    moved = posting("001", far, FEB, 2)
    index = spark.read.schema(ingest.MONTH_INDEX).parquet(f"{journal}.months")
    assert sorted({(r.credit_union, r.id_range) for r in index.collect()}) == [("001", 0), ("001", 5), ("002", 5)]
    ingest.merge_into_journal(spark, to_frame(spark, [moved]), journal, staging)
    assert journal_rows(spark, journal) == sorted([first[0], moved, first[2]])


def test_readers_see_the_last_finished_report(spark, tmp_path):
    folder = str(tmp_path / "report")
    report = lambda rows: spark.createDataFrame(rows, "credit_union string, account_id long, month date")
    old, new = [("001", 1, JAN), ("002", 2, JAN)], [("001", 3, FEB)]
    assert sorted(map(tuple, publish(report(old), folder, ["account_id"]).collect())) == old
    report([("003", 4, JAN)]).write.partitionBy("credit_union").parquet(f"{folder}/unfinished")
    assert sorted(map(tuple, published(spark, folder).collect())) == old
    assert list(map(tuple, publish(report(new), folder, ["account_id"]).collect())) == new

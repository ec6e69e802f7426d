"""The audit of links between tables, and card spend alerts from a stream, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ledgerlens.plans.jobs import output_folder
from ledgerlens.sources.links import LINKS, source_audit
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import Tables
from ledgerlens.streaming.card_alerts import card_alerts, start_card_alerts, update_alerts

from .test_rules_on_built_rows import frame


def test_orphans_are_counted_and_put_aside_whole(spark):
    rows = {name: [] for link in LINKS for name in (link[0], link[2])}
    rows["cu_member"] = [dict(credit_union="A", member_number=1), dict(credit_union="B", member_number=2)]
    rows["account"] = [dict(credit_union="A", account_id=n, member_number=m) for n, m in ((5, 1), (6, 2), (7, None), (8, 0))]
    rows["loan_application"] = [dict(credit_union="A", loan_application_id=1, member_number=9, account_id=9)] * 2
    rows["gl_chart_of_accounts"] = [dict(credit_union="A", record_number=1, account_number="0380.10")]
    rows["gl_history"] = [dict(credit_union="A", record_number=n, gl_account_number=x) for n, x in ((1, " 380.10"), (2, "38.1"))]
    folder = output_folder(spark, "audit-test")
    found = source_audit(Tables(spark, frames={name: frame(spark, name, r) for name, r in rows.items()}), folder)
    assert {tuple(r) for r in found.collect()} == {
        ("A", "account", "member_number", 4, 1, 2),  # member 2 is another institution's
        ("A", "cu_member", "member_entity_id", 1, 1, 0),
        ("B", "cu_member", "member_entity_id", 1, 1, 0),
        ("A", "loan_application", "member_number", 2, 0, 2),
        ("A", "loan_application", "account_id", 2, 0, 2),
        ("A", "gl_history", "gl_account_number", 2, 0, 1),
    }
    aside = spark.read.parquet(f"{folder}/orphans/loan_application")
    assert set(SCHEMAS["loan_application"].names) | {"failed_column"} == set(aside.columns)
    assert sorted(r.failed_column for r in aside.collect()) == ["account_id"] * 2 + ["member_number"] * 2
    assert [r.gl_account_number for r in spark.read.parquet(f"{folder}/orphans/gl_history").collect()] == ["38.1"]


def postings(rng):
    """Card and other postings of two accounts within days, many resent: voided, moved in time or to the other account."""
    start, rows = dt.datetime(2026, 2, 27), []
    for number in range(120):
        row = dict(
            credit_union=rng.choice("AB"), transaction_history_id=number % 90, account_id=rng.choice([1, 2]),
            tran_code=rng.choice(["DRWD", " tltc1", "drwdx", "DEP", None]), total_amount=Decimal(rng.randint(-600, 600)),
            created_timestamp=start + dt.timedelta(hours=6 * rng.randint(0, 10)), void_flag=0,
            modified_timestamp=start + dt.timedelta(minutes=number),
        )
        rows.append(row)
        if rng.random() < 0.3:
            later = row["modified_timestamp"] + dt.timedelta(days=1)
            change = rng.choice([dict(void_flag=1), dict(account_id=1), dict(created_timestamp=start), dict(tran_code="DEP")])
            rows.append(row | change | dict(modified_timestamp=later))
    return rows + rng.sample(rows, 10)


def alerts_by_hand(rows, limit):
    newest = {}
    for r in sorted(rows, key=lambda r: r["modified_timestamp"]):
        newest[r["credit_union"], r["transaction_history_id"]] = r
    card = [r for r in newest.values() if r["void_flag"] != 1 and (r["tran_code"] or "").strip().upper()[:4] in ("DRWD", "TLTC")]
    found = []
    for r in card:
        near = lambda o: dt.timedelta(0) <= r["created_timestamp"] - o["created_timestamp"] < dt.timedelta(hours=24)
        same = [o for o in card if (o["credit_union"], o["account_id"]) == (r["credit_union"], r["account_id"]) and near(o)]
        spend = sum(abs(o["total_amount"]) for o in same)
        if spend > limit:
            found.append((r["credit_union"], r["transaction_history_id"], r["account_id"], r["created_timestamp"], spend))
    return sorted(found)


def test_alerts_do_not_depend_on_order_or_restarts(spark):
    rng = random.Random(5)
    rows = postings(rng)
    assert len(alerts_by_hand(rows, 700)) > 5
    rng.shuffle(rows)
    folder = output_folder(spark, "alerts-test")
    for end in (20, 50, len(rows)):  # each start goes on from the checkpoint
        start = {20: 0, 50: 20}.get(end, 50)
        frame(spark, "transaction_history", rows[start:end]).coalesce(1).write.mode("append").parquet(f"{folder}/landing")
        start_card_alerts(spark, f"{folder}/landing", folder, limit=700, max_files_per_trigger=1).awaitTermination()
        assert sorted(map(tuple, card_alerts(spark, folder).collect())) == alerts_by_hand(rows[:end], 700)
    # A batch that stopped before it was entered in the checkpoint comes again.
    update_alerts(frame(spark, "transaction_history", rows[50:]), 2, folder, 700)
    assert sorted(map(tuple, card_alerts(spark, folder).collect())) == alerts_by_hand(rows, 700)


def test_no_postings_give_no_alerts(spark):
    folder = output_folder(spark, "no-alerts-test")
    update_alerts(frame(spark, "transaction_history", []), 0, folder, 700)
    assert card_alerts(spark, folder).count() == 0

"""Operators without a plain-SQL restatement, checked on rows the tests build.

Each test builds a few rows, odd ones included (NULL dates and amounts,
repeated rows, the same id in two institutions, overlapping and open-ended
intervals, padded lower-case codes), and compares the operator with a
brute-force Python version of its rule or with values worked out by hand.
"""

from __future__ import annotations

import calendar
import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.aggregates import distinct_counts
from ledgerlens.operators import cards as cd
from ledgerlens.operators import delinquency as dq
from ledgerlens.operators import deposits, holdings
from ledgerlens.operators import ledger as gl
from ledgerlens.operators import loans
from ledgerlens.sources.clean import clean_ledger
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tenant import with_tenant

CFG = ReportConfig(as_of=dt.date(2026, 9, 15))
ENDS = dq.book_month_ends(CFG)
D = dt.date


def frame(spark, name, rows):
    """A DataFrame of the declared schema of ``name``; absent columns are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def add_months(d: dt.date, n: int) -> dt.date:
    """Spark's add_months: same day number, clamped to the target month's end."""
    m = d.month - 1 + n
    y, m = d.year + m // 12, m % 12 + 1
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def keyed(rows, n):
    return {tuple(r[:n]): tuple(r[n:]) for r in rows}


def book_rows(spark, rng):
    """Snapshots of a few loans in two institutions, with gaps in the months;
    loan 3 exists in both institutions."""
    rows = []
    for cu in ("CU1", "CU2"):
        for acct in (1, 2, 3, 4, 5):
            for end in ENDS:
                if rng.random() < 0.8:
                    rows.append((cu, acct, end))
    return rows, spark.createDataFrame(rows, "credit_union string, account_id long, record_date date")


# ------------------------------------------------------- skips at snapshots


def test_skip_payments_at_snapshot_matches_brute_force(spark):
    rng = random.Random(11)
    book, book_df = book_rows(spark, rng)
    skips = []
    for _ in range(120):
        cu = rng.choice(("CU1", "CU2"))
        acct = rng.choice((1, 2, 3, 4, 6))  # loan 6 has skips but no snapshot
        day = None if rng.random() < 0.1 else CFG.as_of + dt.timedelta(days=rng.randint(-500, 120))
        fee = None if rng.random() < 0.3 else Decimal(rng.choice(("0.00", "25.00", "35.50")))
        done = rng.choice((0, 1, None))
        skips.append({"credit_union": cu, "account_id": acct, "payment_to_skip": day, "fee_amount": fee,
                      "skip_completed": done})
    skips += skips[:10]  # repeated rows count again, as delivered
    # A skip that falls exactly on a month-end counts as on-or-before and as still to come.
    skips.append({"credit_union": "CU1", "account_id": 5, "payment_to_skip": ENDS[3], "fee_amount": None,
                  "skip_completed": 0})
    got = dq.skip_payments_at_snapshot(book_df, frame(spark, "loan_skip_payment", skips), ENDS).collect()

    by_loan = defaultdict(list)
    for s in skips:
        by_loan[(s["credit_union"], s["account_id"])].append(s)
    want = {}
    for cu, acct, rd in book:
        mine = by_loan.get((cu, acct), [])
        upto = [s for s in mine if s["payment_to_skip"] is not None and s["payment_to_skip"] <= rd]
        fees = [s["fee_amount"] for s in upto if s["fee_amount"] is not None]
        recent = [s["payment_to_skip"] for s in upto if s["payment_to_skip"] >= add_months(rd, -3)]
        dated = [s for s in mine if s["payment_to_skip"] is not None]
        if not mine or not dated:
            active = None
        else:
            active = int(any(s["skip_completed"] == 0 and s["payment_to_skip"] >= rd for s in dated))
        want[(cu, acct, rd)] = (
            len(upto),
            sum(fees) if fees else None,
            max((s["payment_to_skip"] for s in upto), default=None),
            1 if recent else 0,
            max(recent, default=None),
            active,
        )
    assert len(got) == len(book)
    assert keyed(got, 3) == want


# --------------------------------------------------- deferments at snapshots


def test_deferment_at_snapshot_matches_brute_force(spark):
    rng = random.Random(5)
    book, book_df = book_rows(spark, rng)
    stamp = dt.datetime(2025, 1, 1, 9, 0)
    defs = []
    for i in range(60):
        start = None if rng.random() < 0.05 else ENDS[-1] + dt.timedelta(days=rng.randint(-200, 380))
        end = None if rng.random() < 0.25 or start is None else start + dt.timedelta(days=rng.randint(0, 150))
        defs.append({"credit_union": rng.choice(("CU1", "CU2")), "account_id": rng.choice((1, 2, 3, 5)),
                     "start_date": start, "end_deferment_date": end,
                     "created_timestamp": stamp + dt.timedelta(hours=i)})
    # Same start on one loan: the open-ended one wins over a dated end.
    defs.append({"credit_union": "CU1", "account_id": 4, "start_date": ENDS[5], "end_deferment_date": ENDS[2],
                 "created_timestamp": stamp})
    defs.append({"credit_union": "CU1", "account_id": 4, "start_date": ENDS[5], "end_deferment_date": None,
                 "created_timestamp": stamp})
    got = dq.deferment_at_snapshot(book_df, frame(spark, "loan_deferment", defs), ENDS).collect()

    want = {}
    for cu, acct, rd in book:
        cover = [d for d in defs if (d["credit_union"], d["account_id"]) == (cu, acct)
                 and d["start_date"] is not None and d["start_date"] <= rd
                 and (d["end_deferment_date"] is None or d["end_deferment_date"] >= rd)]

        def order(d):
            e = d["end_deferment_date"]
            return (d["start_date"], e is None, e or dt.date.min, d["created_timestamp"])

        if cover:
            best = max(cover, key=order)
            s, e = best["start_date"], best["end_deferment_date"]
            want[(cu, acct, rd)] = (True, s, e, ((e or rd) - s).days)
        else:
            want[(cu, acct, rd)] = (False, None, None, None)
    assert len(got) == len(book)
    assert keyed(got, 3) == want


# ------------------------------------------------------------ relief status


def test_payment_relief_status_labels(spark):
    rd = ENDS[0]
    book = spark.createDataFrame(
        [("CU1", a, rd) for a in range(1, 8)], "credit_union string, account_id long, record_date date"
    )
    defs = frame(spark, "loan_deferment", [
        # 1: deferment still running at the snapshot
        {"credit_union": "CU1", "account_id": 1, "start_date": add_months(rd, -2), "end_deferment_date": None,
         "created_timestamp": dt.datetime(2025, 1, 1)},
        # 4 and 5: deferments that ended before the snapshot.  Only a deferment
        # covering the snapshot is attached to it, so these leave no trace there.
        {"credit_union": "CU1", "account_id": 4, "start_date": add_months(rd, -5),
         "end_deferment_date": add_months(rd, -2), "created_timestamp": dt.datetime(2025, 1, 1)},
        {"credit_union": "CU1", "account_id": 5, "start_date": add_months(rd, -15),
         "end_deferment_date": add_months(rd, -12), "created_timestamp": dt.datetime(2025, 1, 1)},
    ])
    skips = frame(spark, "loan_skip_payment", [
        # 2: an uncompleted skip still to come
        {"credit_union": "CU1", "account_id": 2, "payment_to_skip": rd + dt.timedelta(days=20), "skip_completed": 0},
        # 3: a completed skip a month ago
        {"credit_union": "CU1", "account_id": 3, "payment_to_skip": add_months(rd, -1), "skip_completed": 1},
        # 6: an old completed skip
        {"credit_union": "CU1", "account_id": 6, "payment_to_skip": add_months(rd, -9), "skip_completed": 1},
    ])
    got = {r["account_id"]: (r["relief_status"], r["any_active_relief"])
           for r in dq.payment_relief_status(book, defs, skips, [rd]).collect()}
    assert got == {
        1: ("DEFERRED (Active)", True),
        2: ("SKIP PAYMENT (Active)", True),
        3: ("SKIP PAYMENT (Recent - Last 3 months)", True),
        4: ("No Deferment/Skip", False),
        5: ("No Deferment/Skip", False),
        6: ("Has Deferment/Skip History", False),
        7: ("No Deferment/Skip", False),
    }


# ------------------------------------------------------- skip-payment summary


def test_skip_payment_summary_matches_brute_force(spark):
    rng = random.Random(3)
    skips = []
    for _ in range(80):
        skips.append({
            "credit_union": rng.choice(("CU1", "CU2")),
            "account_id": rng.choice((1, 2, 3)),
            "number_of_extensions": rng.choice((0, 1, 2, None)),
            "skip_completed": rng.choice((0, 1, None)),
            "fee_amount": rng.choice((None, Decimal("10.00"), Decimal("25.00"))),
            "payment_to_skip": None if rng.random() < 0.1 else CFG.as_of + dt.timedelta(days=rng.randint(-600, 90)),
        })
    got = dq.skip_payment_summary(frame(spark, "loan_skip_payment", skips), CFG).collect()

    since = add_months(CFG.as_of, -12)
    recent_from = add_months(CFG.as_of, -3)
    groups = defaultdict(list)
    for s in skips:
        if s["payment_to_skip"] is not None and s["payment_to_skip"] >= since:
            groups[(s["credit_union"], s["account_id"])].append(s)
    want = {}
    for k, rows in groups.items():
        ext = [r["number_of_extensions"] for r in rows if r["number_of_extensions"] is not None]
        fees = [r["fee_amount"] for r in rows if r["fee_amount"] is not None]
        days = [r["payment_to_skip"] for r in rows]
        recent = [d for d in days if d >= recent_from]
        want[k] = (
            len(rows),
            sum(ext) if ext else None,
            max(days),
            sum(fees) if fees else None,
            sum(1 for r in rows if r["skip_completed"] == 1),
            int(any(r["skip_completed"] == 0 and r["payment_to_skip"] >= CFG.as_of for r in rows)),
            max(recent, default=None),
            1 if recent else 0,
        )
    assert keyed(got, 2) == want


# ---------------------------------------------------------- deferment status


def test_deferment_status_labels_and_durations(spark):
    as_of = CFG.as_of
    rows = [
        {"credit_union": "CU1", "account_id": 1, "start_date": D(2026, 8, 1), "end_deferment_date": None},
        {"credit_union": "CU1", "account_id": 2, "start_date": D(2026, 8, 1), "end_deferment_date": as_of},
        {"credit_union": "CU1", "account_id": 3, "start_date": D(2026, 1, 1), "end_deferment_date": D(2026, 3, 15)},
        {"credit_union": "CU1", "account_id": 4, "start_date": D(2025, 1, 1), "end_deferment_date": D(2026, 3, 14)},
        {"credit_union": "CU1", "account_id": 5, "start_date": None, "end_deferment_date": D(2026, 1, 1)},
        # a deferment that starts in the future counts as active
        {"credit_union": "CU2", "account_id": 1, "start_date": D(2026, 10, 1), "end_deferment_date": D(2026, 12, 1)},
    ]
    for r in rows:
        r["created_timestamp"] = dt.datetime(2025, 1, 1)
    got = {(r["credit_union"], r["account_id"]): (r["deferment_status"], r["duration_days"])
           for r in dq.deferment_status(frame(spark, "loan_deferment", rows), CFG).collect()}
    assert got == {
        ("CU1", 1): ("Active (No End Date)", (as_of - D(2026, 8, 1)).days),
        ("CU1", 2): ("Active Deferment", (as_of - D(2026, 8, 1)).days),
        ("CU1", 3): ("Recently Completed (<6 months)", (D(2026, 3, 15) - D(2026, 1, 1)).days),
        ("CU1", 4): ("Historical Deferment (>6 months ago)", (D(2026, 3, 14) - D(2025, 1, 1)).days),
        ("CU2", 1): ("Active Deferment", (D(2026, 12, 1) - D(2026, 10, 1)).days),
    }


# ------------------------------------------------------------- loan status


def test_loan_status_rules(spark):
    as_of = CFG.as_of
    acct = [
        # loan late 45 days, open, owing
        {"account_id": 1, "discriminator": "L", "current_balance": Decimal("900.00")},
        # padded lower-case kind, charged off although late
        {"account_id": 2, "discriminator": " l ", "current_balance": Decimal("50.00"),
         "charge_off_date": D(2026, 1, 5)},
        # closed, paid, line expired: paid off
        {"account_id": 3, "discriminator": "U", "current_balance": Decimal("0.00"), "date_closed": D(2026, 2, 1)},
        # closed but the line has a limit: just closed
        {"account_id": 4, "discriminator": "L", "current_balance": Decimal("0.00"), "date_closed": D(2026, 2, 1)},
        # no loan terms at all: active, current
        {"account_id": 5, "discriminator": "L", "current_balance": Decimal("10.00")},
        # 200 days late
        {"account_id": 6, "discriminator": "L", "current_balance": Decimal("10.00")},
        # a share account is not a loan
        {"account_id": 7, "discriminator": "S", "current_balance": Decimal("10.00")},
    ]
    for a in acct:
        a["credit_union"] = "CU1"
    terms = [
        {"account_id": 1, "next_payment_date": as_of - dt.timedelta(days=45), "delq_count_30": 2,
         "delq_count_60": None, "delq_count_90": 1},
        {"account_id": 2, "next_payment_date": as_of - dt.timedelta(days=10)},
        {"account_id": 3, "credit_limit": Decimal("0.00"), "credit_expiration": D(2026, 1, 1)},
        {"account_id": 4, "credit_limit": Decimal("500.00"), "credit_expiration": D(2026, 1, 1)},
        {"account_id": 6, "next_payment_date": as_of - dt.timedelta(days=200)},
    ]
    for t in terms:
        t["credit_union"] = "CU1"
    got = keyed(loans.loan_status(frame(spark, "account", acct), frame(spark, "account_loan", terms), CFG).collect(), 2)
    assert got == {
        ("CU1", 1): ("DELINQUENT", 45, "31-60 days", 3),
        ("CU1", 2): ("CHARGED_OFF", 10, "1-30 days", 0),
        ("CU1", 3): ("PAID_OFF", 0, "CURRENT", 0),
        ("CU1", 4): ("CLOSED", 0, "CURRENT", 0),
        ("CU1", 5): ("ACTIVE", 0, "CURRENT", 0),
        ("CU1", 6): ("DELINQUENT", 200, "Over 120 days", 0),
    }


# ---------------------------------------------------------- charge-offs


def test_charge_off_recovery_rules(spark):
    acct = frame(spark, "account", [
        {"credit_union": "CU1", "account_id": 1, "charge_off_date": D(2026, 9, 5)},
        {"credit_union": "CU1", "account_id": 2, "charge_off_date": D(2025, 9, 15)},
        {"credit_union": "CU1", "account_id": 3, "charge_off_date": D(2024, 1, 1)},
        {"credit_union": "CU1", "account_id": 4, "charge_off_date": None},
        {"credit_union": "CU2", "account_id": 1, "charge_off_date": D(2026, 1, 1)},
    ])
    co = frame(spark, "charge_off", [
        {"credit_union": "CU1", "account_id": 1, "status": " a ", "original_principal": Decimal("1000.00"),
         "recovered_principal": Decimal("333.33"), "recovered_interest": Decimal("1.00"),
         "recovered_fees": Decimal("2.00")},
        # a repeated record counts once
        {"credit_union": "CU1", "account_id": 1, "status": " a ", "original_principal": Decimal("1000.00"),
         "recovered_principal": Decimal("333.33"), "recovered_interest": Decimal("1.00"),
         "recovered_fees": Decimal("2.00")},
        {"credit_union": "CU1", "account_id": 2, "collection_agency_id": 9, "status": "C", "bankruptcy": "7",
         "original_principal": Decimal("0.00"), "recovered_principal": Decimal("5.00"),
         "recovered_interest": None, "recovered_fees": Decimal("0.00")},
        {"credit_union": "CU1", "account_id": 3, "status": "C", "bankruptcy": " ",
         "original_principal": Decimal("3.00"), "recovered_principal": Decimal("2.00"),
         "recovered_interest": Decimal("0.00"), "recovered_fees": Decimal("0.00")},
    ])
    got = {(r["credit_union"], r["account_id"]): r for r in dq.charge_off_recovery(acct, co, CFG).collect()}
    assert set(got) == {("CU1", 1), ("CU1", 2), ("CU1", 3), ("CU2", 1)}
    r = got[("CU1", 1)]
    assert (r["days_since_chargeoff"], r["total_recovered"], r["recovery_rate_pct"], r["recovery_status"]) == (
        10, Decimal("336.33"), Decimal("33.33"), "Active")
    r = got[("CU1", 2)]
    assert (r["total_recovered"], r["recovery_rate_pct"], r["recovery_status"]) == (None, Decimal("0.00"),
                                                                                     "Placed with Agency")
    r = got[("CU1", 3)]
    assert (r["recovery_rate_pct"], r["recovery_status"]) == (Decimal("66.67"), "Closed")
    r = got[("CU2", 1)]
    assert (r["recovery_status"], r["chargeoff_original_principal"]) == ("Other", None)


# ------------------------------------------------------------ distinct counts


def test_distinct_counts_equal_count_distinct(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        rows.append((
            rng.choice(("CU1", "CU2")),
            rng.choice((0, 1, 2, 3, None)),
            rng.choice((None, 10, 11, 12, 13, 14, 15)),
            rng.choice(("S", "D", "L", None)),
            rng.choice((None, D(2026, 1, 1), D(2025, 5, 1))),
        ))
    df = spark.createDataFrame(rows, "cu string, m long, item long, kind string, closed date")
    tests = {"any": F.lit(True), "savings": F.col("kind") == "S", "open": F.col("closed").isNull()}
    got = distinct_counts(df, ["cu", "m"], "item", tests, carry={"last": (F.col("closed"), "max")})
    want = df.groupBy("cu", "m").agg(
        F.count_distinct("item").alias("any"),
        F.count_distinct(F.when(F.col("kind") == "S", F.col("item"))).alias("savings"),
        F.count_distinct(F.when(F.col("closed").isNull(), F.col("item"))).alias("open"),
        F.max("closed").alias("last"),
    )
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


# ------------------------------------------------------------- tenant names


def test_with_tenant_keeps_rows_and_folds_codes(spark):
    report = spark.createDataFrame(
        [("CU1", 1), ("CU1", 2), (" cu2 ", 3), ("CU9", 4), (None, 5)], "credit_union string, n long"
    )
    # Two ids for one code: the smallest is kept, so report rows never multiply.
    tenant_map = frame(spark, "tenant_map", [
        {"tenant_code": "cu1", "idfi": 101}, {"tenant_code": "CU1 ", "idfi": 100}, {"tenant_code": "Cu2", "idfi": 200},
    ])
    info = frame(spark, "credit_union_info", [
        {"credit_union": "CU1", "credit_union_name": "First", "flag_inactive": "N"},
        {"credit_union": "cu2", "credit_union_name": "Second", "flag_inactive": "Y"},
    ])
    out = with_tenant(report, tenant_map, info)
    assert out.columns == ["credit_union", "idfi", "credit_union_name", "n"]
    got = {r["n"]: (r["idfi"], r["credit_union_name"]) for r in out.collect()}
    assert got == {1: (100, "First"), 2: (100, "First"), 3: (200, "Second"), 4: (None, None), 5: (None, None)}
    active = {r["n"]: r["credit_union_name"] for r in with_tenant(report, tenant_map, info, active_only=True).collect()}
    assert active[3] is None and active[1] == "First"


# ---------------------------------------------------------- collections


def test_collection_activity_matches_brute_force(spark):
    rng = random.Random(8)
    as_of = CFG.as_of
    start = dt.datetime.combine(as_of - dt.timedelta(days=90), dt.time())
    actions = [{"credit_union": cu, "collection_custom_action_id": i, "description": f"Action {i}"}
               for cu in ("CU1", "CU2") for i in (1, 2, 3)]
    actions.append(dict(actions[0]))  # the lookup delivered twice
    rows, used = [], set()
    for _ in range(150):
        ts = dt.datetime.combine(as_of, dt.time(12)) - dt.timedelta(minutes=rng.randint(0, 130 * 24 * 60))
        if ts in used:  # keep contact times distinct so "latest" is well defined
            continue
        used.add(ts)
        promise = rng.choice((0, 1, None))
        rows.append({
            "credit_union": rng.choice(("CU1", "CU2")), "account_id": rng.choice((1, 2, 3)),
            "collection_custom_action_id": rng.choice((1, 2, 3, 9, None)), "promise_to_pay": promise,
            "created_by_userid": rng.choice(("U1", "U2", None)),
            "promise_to_pay_amt": Decimal(rng.randint(1, 500)) if promise == 1 else None,
            "actual_amount_paid": rng.choice((None, Decimal("0.00"), Decimal("20.00"))),
            "promise_to_pay_date": as_of + dt.timedelta(days=rng.randint(-20, 45)), "created_timestamp": ts,
        })
    got = dq.collection_activity(
        frame(spark, "collection_history", rows), frame(spark, "collection_custom_action", actions), CFG
    ).collect()

    names = {(a["credit_union"], a["collection_custom_action_id"]): a["description"] for a in actions}
    groups = defaultdict(list)
    for r in rows:
        if r["created_timestamp"] >= start:
            groups[(r["credit_union"], r["account_id"])].append(r)

    def total(vals):
        vals = [v for v in vals if v is not None]
        return sum(vals) if vals else None

    want = {}
    for k, rs in groups.items():
        latest = max(rs, key=lambda r: r["created_timestamp"])
        with_user = [r for r in rs if r["created_by_userid"] is not None]
        promised = total(r["promise_to_pay_amt"] for r in rs)
        collected = total(r["actual_amount_paid"] for r in rs)
        due = total(r["promise_to_pay_amt"] for r in rs if r["promise_to_pay"] == 1
                    and as_of <= r["promise_to_pay_date"] <= as_of + dt.timedelta(days=30))
        last = latest["created_timestamp"]
        want[k] = (
            len(rs),
            len({r["created_timestamp"].date() for r in rs}),
            sum(1 for r in rs if r["promise_to_pay"] == 1),
            promised,
            collected,
            last,
            names.get((k[0], latest["collection_custom_action_id"]), "UNSPECIFIED"),
            max(with_user, key=lambda r: r["created_timestamp"])["created_by_userid"] if with_user else None,
            due if due is not None else Decimal("0.00"),
            (as_of - last.date()).days,
            (collected * 100 / promised).quantize(Decimal("0.01"), "ROUND_HALF_UP")
            if promised and collected is not None else None,
        )
    assert keyed(got, 2) == want


# ------------------------------------------------------------------- cards


def _card_product(spark):
    return frame(spark, "card_product", [
        {"card_type": "D", "description": "Debit", "card_issuer": "Visa", "credit_card": "N", "debit_card": "Y",
         "atm_card": "N", "inactive_flag": 0},
        {"card_type": "A", "description": "ATM", "card_issuer": None, "credit_card": "N", "debit_card": "N",
         "atm_card": "y", "inactive_flag": 0},
        {"card_type": "C", "description": "Gold", "card_issuer": "Visa", "credit_card": "Y", "debit_card": "N",
         "atm_card": "N", "inactive_flag": 0},
        {"card_type": "X", "description": "Retired", "card_issuer": None, "credit_card": "N", "debit_card": "Y",
         "atm_card": "N", "inactive_flag": 1},
    ])


def test_physical_card_status_rules(spark):
    as_of = CFG.as_of
    cards = frame(spark, "eft_card_file", [
        {"credit_union": "CU1", "record_number": 1001, "member_number": 1, "card_type": " d ",
         "reject_code": "34", "block_date": D(2026, 1, 1), "share_acct_bal": Decimal("5.00")},
        {"credit_union": "CU1", "record_number": 1002, "member_number": 2, "card_type": "A", "reject_code": "34 "},
        {"credit_union": "CU1", "record_number": 1003, "member_number": 3, "card_type": "C", "reject_code": "00",
         "expire_date": as_of - dt.timedelta(days=1), "share_acct_bal": Decimal("9.00")},
        {"credit_union": "CU1", "record_number": 1004, "member_number": 4, "card_type": "X"},
        {"credit_union": "CU2", "record_number": 1005, "member_number": 1, "card_type": "zz"},
        {"credit_union": "CU1", "record_number": 1006, "member_number": 5, "card_type": "D", "reject_code": "0",
         "lost_or_stolen": " ", "issue_date": D(2025, 5, 1), "draft_acct_bal": Decimal("7.00")},
        {"credit_union": "CU1", "record_number": 1007, "member_number": 5, "card_type": "D", "reject_code": "41",
         "lost_or_stolen": "L"},
        {"credit_union": "CU1", "record_number": 1008, "member_number": None, "card_type": "D", "reject_code": "07",
         "last_pin_used_date": D(2026, 9, 1), "expire_date": D(2028, 1, 1)},
    ])
    got = {r["record_number"]: (r["status"], r["fraud_incident"], r["balance"], r["card_source"])
           for r in cd.physical_card_status(cards, _card_product(spark), CFG).collect()}
    assert got == {
        1001: ("Blocked", True, Decimal("5.00"), "Physical Debit"),
        1002: ("Fraud Block", True, Decimal("0.00"), "Physical ATM"),
        1003: ("Expired", False, Decimal("0.00"), "Physical Credit"),
        1006: ("Issued Not Used", False, Decimal("7.00"), "Physical Debit"),
        1007: ("Lost/Stolen Block", True, Decimal("0.00"), "Physical Debit"),
        1008: ("Special Handling", False, Decimal("0.00"), "Physical Debit"),
    }


def test_member_card_mix_rules(spark):
    cards = frame(spark, "eft_card_file", [
        {"credit_union": "CU1", "record_number": 1, "member_number": 1, "card_type": "D"},
        {"credit_union": "CU1", "record_number": 2, "member_number": 2, "card_type": "a"},
        {"credit_union": "CU1", "record_number": 3, "member_number": 3, "card_type": "C"},
        {"credit_union": "CU1", "record_number": 4, "member_number": 4, "card_type": "X"},
        {"credit_union": "CU2", "record_number": 5, "member_number": 1, "card_type": "C"},
        {"credit_union": "CU1", "record_number": 6, "member_number": None, "card_type": "D"},
    ])
    account = frame(spark, "account", [
        # a credit line makes member 1 hold both kinds
        {"credit_union": "CU1", "account_id": 10, "member_number": 1, "discriminator": " l "},
        # no limit: not a credit line
        {"credit_union": "CU1", "account_id": 11, "member_number": 5, "discriminator": "L"},
        # the invalid member 0 is left out
        {"credit_union": "CU1", "account_id": 12, "member_number": 0, "discriminator": "L"},
    ])
    terms = frame(spark, "account_loan", [
        {"credit_union": "CU1", "account_id": 10, "credit_limit": Decimal("1000.00")},
        {"credit_union": "CU1", "account_id": 11, "credit_limit": Decimal("0.00")},
        {"credit_union": "CU1", "account_id": 12, "credit_limit": Decimal("500.00")},
    ])
    got = keyed(cd.member_card_mix(cards, _card_product(spark), account, terms).collect(), 2)
    assert got == {
        ("CU1", 1): ("Both",),
        ("CU1", 2): ("Debit Only",),
        ("CU1", 3): ("Credit Only",),
        ("CU2", 1): ("Credit Only",),
    }


# ------------------------------------------------------- first payment


def test_first_payment_default_rules(spark):
    rd = ENDS[0]
    rows = [
        (1, None, rd - dt.timedelta(days=45), 45),
        (2, None, rd, 0),
        (3, None, rd + dt.timedelta(days=5), -5),
        (4, D(2026, 7, 1), rd - dt.timedelta(days=10), 10),
        (5, None, None, None),
        (6, None, rd - dt.timedelta(days=150), 150),
    ]
    book = spark.createDataFrame(
        [("CU1", a, rd, last, nxt, dpd) for a, last, nxt, dpd in rows],
        "credit_union string, account_id long, record_date date, last_payment_date date,"
        " next_payment_date date, dpd int",
    )
    got = keyed(dq.first_payment_default(book).collect(), 3)
    assert got == {
        ("CU1", 1, rd): (True, "Missed First Payment (Overdue)", 45, "Missed 31-60 days"),
        ("CU1", 2, rd): (False, "Due Today (Not Paid Yet)", None, "Due Today"),
        ("CU1", 3, rd): (False, "No Payment Yet (Not Due)", None, "Not Due Yet"),
        ("CU1", 4, rd): (False, "Has Made Payment(s)", None, "Has Made Payments"),
        ("CU1", 5, rd): (False, "Unknown", None, "No Date Data"),
        ("CU1", 6, rd): (True, "Missed First Payment (Overdue)", 150, "Missed Over 120 days (Critical)"),
    }


# ---------------------------------------------------------------- channels


def test_account_opening_channel_rules(spark):
    users = {1: "88", 2: " XXZ ", 3: "1234", 4: "PCN", 5: "ab", 6: None, 7: "95"}
    account = frame(spark, "account", [
        {"credit_union": "CU1", "account_id": a, "member_number": 10 + a, "created_by_userid": u}
        for a, u in users.items()
    ])
    # Member 17 applied online twice; the same member number in CU2 did not.
    applied = frame(spark, "member_application", [
        {"credit_union": "CU1", "member_number": 17}, {"credit_union": "CU1", "member_number": 17},
        {"credit_union": "CU2", "member_number": 11},
    ])
    got = {r["account_id"]: r["estimated_channel"]
           for r in deposits.account_opening_channel(account, applied, CFG).collect()}
    assert got == {1: "Automated Process", 2: "Automated Process", 3: "Staff-Assisted", 4: "Migration",
                   5: "Unknown", 6: "Unknown", 7: "Online Application"}


def test_application_channel_rules(spark):
    users = {1: "102", 2: "109 ", 3: "SYS", 4: "7", 5: "55", 6: "110", 7: "AB", 8: None}
    apps = frame(spark, "loan_application", [
        {"credit_union": "CU1", "loan_application_id": i, "created_by_userid": u} for i, u in users.items()
    ])
    got = {r["loan_application_id"]: r["channel"] for r in loans.application_channel(apps, CFG).collect()}
    assert got == {1: "ONLINE", 2: "ONLINE", 3: "SYSTEM/AUTOMATED", 4: "IN-BRANCH", 5: "IN-BRANCH",
                   6: "STAFF_ASSISTED", 7: "STAFF_ASSISTED", 8: "UNKNOWN"}


# ------------------------------------------------------ vintage and risk


def _loan_book(spark, rows):
    return spark.createDataFrame(
        rows,
        "credit_union string, account_id long, record_date date, date_opened date, number_of_payments int,"
        " opening_balance decimal(15,2), balance decimal(15,2), payment_periodic decimal(15,2)",
    )


def test_loan_vintage_band_edges(spark):
    rd = D(2026, 8, 31)
    book = _loan_book(spark, [
        ("CU1", 1, rd, D(2025, 8, 31), 12, Decimal("5000.00"), Decimal("1.00"), Decimal("1.00")),
        ("CU1", 2, rd, D(2026, 2, 28), 999, Decimal("5000.50"), Decimal("1.00"), Decimal("1.00")),
        ("CU1", 3, rd, None, 0, None, Decimal("1.00"), Decimal("1.00")),
        ("CU1", 4, rd, D(2020, 1, 15), 85, Decimal("100000.00"), Decimal("1.00"), Decimal("1.00")),
        ("CU1", 5, rd, D(2021, 8, 31), 13, Decimal("100000.01"), Decimal("1.00"), Decimal("1.00")),
    ])
    got = {r["account_id"]: (r["loan_age_months"], r["loan_age_band"], r["term_band"], r["amount_band"])
           for r in dq.loan_vintage_bands(book).collect()}
    assert got == {
        1: (12, "7-12 months", "1 year or less", "Micro ($0-$5K)"),
        2: (6, "0-6 months", "Line of Credit", "No Amount Data"),  # 5000.50 falls between two bands
        3: (None, "No Account Data", "No Term Data", "No Amount Data"),
        4: (79, "Over 60 months", "Over 84 months", "Large ($50K-$100K)"),
        5: (60, "37-60 months", "13-24 months", "Jumbo ($100K+)"),
    }


def test_loan_risk_levels(spark):
    rd = D(2026, 8, 31)
    opened = D(2024, 8, 31)  # 24 months before the snapshot
    book = _loan_book(spark, [
        # 95% used, payment 1% of the balance: high risk
        ("CU1", 1, rd, opened, 48, Decimal("1000.00"), Decimal("950.00"), Decimal("9.50")),
        # 80% used, payment 2.5%: elevated
        ("CU1", 2, rd, opened, 48, Decimal("1000.00"), Decimal("800.00"), Decimal("20.00")),
        # 40% used, payment 5%: low risk
        ("CU1", 3, rd, opened, 48, Decimal("1000.00"), Decimal("400.00"), Decimal("20.00")),
        # 60% used, payment 3.5%: moderate
        ("CU1", 4, rd, opened, 48, Decimal("1000.00"), Decimal("600.00"), Decimal("21.00")),
        # no payment amount: insufficient data
        ("CU1", 5, rd, opened, 0, Decimal("1000.00"), Decimal("600.00"), Decimal("0.00")),
    ])
    got = {r["account_id"]: r for r in dq.loan_risk_ratios(book).collect()}
    assert {k: r["risk_level"] for k, r in got.items()} == {
        1: "High Risk", 2: "Elevated Risk", 3: "Low Risk", 4: "Moderate Risk", 5: "Insufficient Data"}
    # A payment of exactly 1% of the balance is in the 1-2% band.
    assert (got[1]["utilisation_band"], got[1]["capacity_band"]) == ("Critical Utilization (>90%)", "Low Capacity (1-2%)")
    assert (got[3]["utilisation_band"], got[3]["paydown_band"], got[3]["capacity_band"]) == (
        "Moderate Utilization (25-50%)", "Good Paydown (50-75%)", "Good Capacity (4-8%)")
    assert (got[3]["term_elapsed_pct"], got[3]["lifecycle_band"]) == (50.0, "Mid-Early Stage (25-50%)")
    assert (got[5]["capacity_band"], got[5]["lifecycle_band"], got[5]["term_elapsed_pct"]) == (
        "No Data", "No Term Data", None)


# ---------------------------------------------------------------- holdings


def test_product_holdings_active_and_live_rules(spark):
    as_of = CFG.as_of
    account = frame(spark, "account", [
        {"credit_union": "CU1", "account_id": 1, "member_number": 5, "discriminator": "S", "access_control": "B",
         "account_number": "100"},
        {"credit_union": "CU1", "account_id": 2, "member_number": 5, "discriminator": "d", "account_number": "100",
         "date_closed": D(2026, 1, 1)},
        {"credit_union": "CU1", "account_id": 3, "member_number": 5, "discriminator": "L", "account_type": "AUTO",
         "account_number": "300"},
        # a card-type loan: no loan row, but its credit line counts
        {"credit_union": "CU1", "account_id": 4, "member_number": 5, "discriminator": "L", "account_type": " cc ",
         "account_number": "400"},
        {"credit_union": "CU1", "account_id": 6, "member_number": 5, "discriminator": "L", "account_type": "AUTO",
         "account_number": "600", "charge_off_date": D(2026, 2, 1)},
        # the invalid member 0 holds nothing in the report
        {"credit_union": "CU1", "account_id": 7, "member_number": 0, "discriminator": "S", "account_number": "700"},
    ])
    terms = frame(spark, "account_loan", [
        {"credit_union": "CU1", "account_id": 3, "credit_limit": Decimal("1000.00")},
        {"credit_union": "CU1", "account_id": 4, "credit_limit": Decimal("500.00")},
        {"credit_union": "CU1", "account_id": 6, "credit_limit": Decimal("0.00")},
    ])
    later = as_of + dt.timedelta(days=400)
    used = as_of - dt.timedelta(days=10)
    cards = frame(spark, "eft_card_file", [
        {"credit_union": "CU1", "record_number": 11, "member_number": 5, "card_type": "D", "reject_code": "00",
         "lost_or_stolen": " ", "expire_date": later, "last_pin_used_date": used},
        {"credit_union": "CU1", "record_number": 12, "member_number": 5, "card_type": "PC", "reject_code": "07",
         "lost_or_stolen": "", "expire_date": later, "last_pin_used_date": used},
        {"credit_union": "CU1", "record_number": 13, "member_number": 5, "card_type": "a", "reject_code": "05",
         "lost_or_stolen": "", "expire_date": later, "last_pin_used_date": as_of - dt.timedelta(days=200)},
        {"credit_union": "CU1", "record_number": 14, "member_number": 5, "card_type": "DI", "reject_code": "00",
         "lost_or_stolen": None, "expire_date": later, "last_pin_used_date": used},
        {"credit_union": "CU1", "record_number": 15, "member_number": 5, "card_type": "C", "reject_code": "00",
         "lost_or_stolen": "", "expire_date": later, "last_pin_used_date": used, "block_date": D(2026, 5, 1)},
    ])
    journal = frame(spark, "transaction_history", [
        {"credit_union": "CU1", "account_id": 1, "void_flag": 0, "date_actual": as_of - dt.timedelta(days=5)},
        {"credit_union": "CU1", "account_id": 2, "void_flag": 1, "date_actual": as_of - dt.timedelta(days=5)},
        {"credit_union": "CU1", "account_id": 3, "void_flag": 0, "date_actual": as_of - dt.timedelta(days=120)},
    ])
    held = holdings.product_holdings(account, terms, cards, journal, CFG)
    got = {r["product_id"]: (r["category_product"], r["is_active"], r["recent_activity"], r["live"])
           for r in held.collect()}
    assert got == {
        "ACCOUNT_1": ("Savings Account", True, True, False),
        "ACCOUNT_2": ("Checking Account", False, False, False),
        "LOAN_3": ("Loan", True, False, True),
        "LOAN_6": ("Loan", False, False, False),
        "CREDIT_ACCOUNT_3": ("Credit Card Account", True, False, True),
        "CREDIT_ACCOUNT_4": ("Credit Card Account", True, False, True),
        "5_CARD_11": ("Debit Card", True, True, True),
        "5_CREDITCARD_12": ("Credit Platinum Card", False, True, False),
        "5_CARD_13": ("ATM Card", False, False, True),
        "5_CARD_14": ("Debit Instant Card", False, True, False),
        "5_CREDITCARD_15": ("Credit Gold Card", False, True, False),
    }
    live = holdings.live_product_count(held).collect()
    assert [(r["credit_union"], r["member_number"], r["live_products"]) for r in live] == [("CU1", 5, 5)]


# ------------------------------------------------------------ ledger lines


def _ledger_lines(spark, rows):
    base = {"credit_union": "CU1", "version": 1, "effective_date": D(2026, 3, 2),
            "created_timestamp": dt.datetime(2026, 3, 2), "modified_timestamp": dt.datetime(2026, 3, 2)}
    return clean_ledger(frame(spark, "gl_history", [{**base, **r} for r in rows]))


def test_gl_posting_kind_rules(spark):
    lines = _ledger_lines(spark, [
        {"record_number": 1, "source": " cu ", "entry_desc": "EOD", "description": "Monthly interest", "amount": Decimal("1")},
        {"record_number": 2, "source": "JE", "entry_desc": "JS-1234", "description": "Dividend adj", "amount": Decimal("1")},
        {"record_number": 3, "source": "XX", "entry_desc": "Depreciation", "description": None, "amount": Decimal("1")},
        {"record_number": 4, "source": "FA", "entry_desc": "ME Loan Accr", "description": "Revenue share", "amount": Decimal("1")},
        {"record_number": 5, "source": "AP", "entry_desc": "INVOICE", "description": "Wire fee", "amount": Decimal("1")},
    ])
    got = {r["record_number"]: (r["source_description"], r["entry_description"], r["transaction_nature"],
                                r["processing_type"]) for r in gl.gl_posting_kind(lines).collect()}
    assert got == {
        1: ("Credit Union System (EOD Processing)", "End of Day Processing", "Interest Transaction", "Automated EOD"),
        2: ("Journal Entry (Manual/System)", "Manual Entry - User JS", "Dividend Transaction", "Manual Entry"),
        3: ("Other: XX", "Asset Depreciation", "Regular Transaction", "Other Processing"),
        # "REV" matches inside REVENUE, as the keyword rule is written
        4: ("Fixed Assets/Depreciation", "Member Loan Accrual", "Reversal Transaction", "System Generated"),
        5: ("Accounts Payable", "Invoice Payment/Processing", "Fee Transaction", "System Generated"),
    }


def test_gl_posting_risk_rules(spark):
    chart = frame(spark, "gl_chart_of_accounts", [
        {"credit_union": "CU1", "record_number": 1, "account_number": "720.10", "account_type": "B"},
        {"credit_union": "CU1", "record_number": 2, "account_number": "0910.00", "account_type": "b"},
        {"credit_union": "CU1", "record_number": 3, "account_number": "400.00", "account_type": "I"},
    ])
    lines = _ledger_lines(spark, [
        {"record_number": 1, "gl_account_number": "720.10", "source": "CU", "amount": Decimal("0.00")},
        {"record_number": 2, "gl_account_number": "720.10", "source": "CU", "amount": Decimal("-150000.00")},
        {"record_number": 3, "gl_account_number": "910.00", "source": "CU", "amount": Decimal("200000.00")},
        {"record_number": 4, "gl_account_number": "400.00", "source": "JE", "entry_desc": "AB-1",
         "amount": Decimal("20000.00")},
        {"record_number": 5, "gl_account_number": "400.00", "source": "CU", "description": "Fee reversal",
         "amount": Decimal("50.00")},
        {"record_number": 6, "gl_account_number": "400.00", "source": "CU", "amount": Decimal("600000.00")},
    ])
    got = {r["record_number"]: (r["size_band"], r["volume_indicator"], r["risk_level"])
           for r in gl.gl_posting_risk(lines, chart).collect()}
    assert got == {
        1: ("Zero Amount", "Standard Volume", "ZERO_RISK"),
        2: ("Exceptional ($100K+)", "Very High Volume", "HIGH_RISK_LARGE_CONTRA"),
        3: ("Exceptional ($100K+)", "Very High Volume", "HIGH_RISK_LARGE_CONTRA"),
        4: ("Very Large ($10K - $100K)", "High Volume", "MEDIUM_RISK_MANUAL_LARGE"),
        5: ("Small (< $100)", "Standard Volume", "MEDIUM_RISK_ADJUSTMENT"),
        6: ("Exceptional ($100K+)", "Exceptional Volume", "LOW_RISK"),
    }

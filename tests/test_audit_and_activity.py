"""Audit, activity and matching reports on rows the tests build, against brute force.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlens.config import ReportConfig
from ledgerlens.operators import activity, audit, delinquency, ledger, matching
from ledgerlens.operators.risk import late_payment_risk, snapshot_history
from ledgerlens.operators.same_person import possible_same_person
from ledgerlens.plans import jobs
from ledgerlens.sources.clean import clean_ledger, clean_transactions

from .test_rules_on_built_rows import frame

CFG = ReportConfig(as_of=dt.date(2026, 9, 15))
D, M = dt.date, Decimal


def test_spelling_of_account_numbers_does_not_matter(spark):
    chart = [dict(credit_union="A", record_number=n, account_number=x, account_type=t) for n, x, t in
             ((1, "0380.10", "b "), (2, "380.10", "I"), (3, "90.1", "X"), (4, "500.00", "I"))]
    lines = [dict(credit_union=c, record_number=n, version=1, gl_account_number=x, amount=M(a), effective_date=D(2026, 5, 3))
             for n, (c, x, a) in enumerate([("A", "380.10", 50), ("A", "0380.10", -20), ("A", "90.1", 7), ("B", "380.10", 9)])]
    activity_rows = ledger.grid_activity(clean_ledger(frame(spark, "gl_history", lines)), CFG)
    grid = ledger.gl_month_grid(frame(spark, "gl_chart_of_accounts", chart), activity_rows, CFG)
    rows = {(r.credit_union, r.account_number, r.month): (r.lines, r.net) for r in grid.collect()}
    assert len(rows) == 2 * 37 and {k[1] for k in rows} == {"0380.10", "500.00"}
    assert {k: v for k, v in rows.items() if v[0]} == {("A", "0380.10", D(2026, 5, 1)): (2, M(30))}


def test_exposure_leaves_closed_and_settled_loans_out(spark):
    snap = dict(credit_union="A", record_date=D(2026, 8, 31), balance=M(100), next_payment_date=D(2026, 8, 1))
    loans = [snap | dict(account_id=1), snap | dict(account_id=1), snap | dict(account_id=2, date_closed=D(2026, 8, 3)),
             snap | dict(account_id=3, balance=M(0)), snap | dict(account_id=4, next_payment_date=None)]
    accounts = [dict(credit_union="A", account_id=n, member_number=7) for n in range(1, 5)]
    found = delinquency.member_loan_exposure(frame(spark, "eom_loan", loans), frame(spark, "account", accounts), CFG).collect()
    assert [tuple(r) for r in found] == [("A", 7, 2, M(200), M(100), 30, 1, False)]


def test_an_account_in_two_categories_counts_in_both(spark):
    types = [dict(credit_union="A", account_type=str(n), category=c, div_int_acct=p, accrual_acct=a)
             for n, (c, p, a) in enumerate([("loan ", "0110.1", "8.1"), ("CERT", "110.1", "110.1"), ("SHARE", "8.1", "8.1")])]
    lines = [dict(credit_union="A", record_number=n, version=1, gl_account_number=x, amount=M(10), status=s, batch_number=1,
                  effective_date=D(2026, 5, 3)) for n, (x, s) in enumerate([("110.1", "P"), ("008.1", "p"), ("8.1", "D"), ("8.1", None)])]
    found = ledger.accrual_monthly_totals(clean_ledger(frame(spark, "gl_history", lines)), frame(spark, "account_types", types), CFG)
    assert sorted((r.category, r.role, r.total, r.lines) for r in found.collect()) == [
        ("CERT", "accrual", 10, 1), ("CERT", "paid", 10, 1), ("LOAN", "accrual", 10, 1), ("LOAN", "paid", 10, 1)
    ]


def test_a_deleted_line_takes_its_amount_back(spark):
    line = dict(credit_union="A", record_number=1, gl_account_number="07.1 ", amount=M(50), effective_date=D(2026, 5, 9), status="P")
    sent = lambda version, month, **k: line | dict(version=version, modified_timestamp=dt.datetime(2026, month, 9)) | k
    rows = [sent(1, 5), sent(1, 5), sent(2, 7, status="d"), sent(1, 5, record_number=2, status=None)]
    rows += [sent(1, 6, record_number=3), sent(2, 6, record_number=3, gl_account_number="8"), sent(0, 8, record_number=3, amount=M(1))]
    found = audit.ledger_restatements(frame(spark, "gl_history", rows)).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        ("7.1", D(2026, 5, 1), D(2026, 5, 1), 1, M(50), M(50)),
        ("7.1", D(2026, 5, 1), D(2026, 7, 1), 0, M(0), M(-50)),
        ("8", D(2026, 5, 1), D(2026, 6, 1), 1, M(50), M(50)),
    ]


def test_restatements_end_at_todays_totals(spark, sf001):
    totals = defaultdict(Decimal)
    for r in jobs.ledger_restatements(spark, sf001).collect():
        totals[r.credit_union, r.account_number, r.month] += r.change
    lines = jobs.ledger(jobs.tables(spark, sf001)).where("status != 'D'")
    today = lines.groupBy("credit_union", ledger.gl_key("gl_account_number"), "month").agg({"amount": "sum"}).collect()
    assert {k: v for k, v in totals.items() if v} == {tuple(r)[:3]: r[3] for r in today if r[3]}


def test_one_extreme_month_does_not_hide_another(spark):
    nets = [10, 11, 12, 10, 11, 12, 10, 11, 12, 10, 11, 900, 10**9]
    rows = [("A", "1", D(2025 + n // 12, n % 12 + 1, 1), 1, M(net)) for n, net in enumerate(nets)]
    rows += [("A", "2", D(2025, n, 1), 1, M(1)) for n in range(1, 12)] + [("A", "1", D(2026, 9, 1), 1, M(10**9))]
    grid = spark.createDataFrame(rows, "credit_union string, account_number string, month date, lines long, net decimal(25,2)")
    found = audit.gl_unusual_months(grid, CFG).collect()
    assert len(found) == 13 and {(r.usual, r.spread) for r in found} == {(M(11), M(1))}
    assert sorted(r.net for r in found if r.unusual) == [900, 10**9]


def posting(number, day, **k):
    row = dict(credit_union="A", account_id=1, transaction_history_id=number, total_amount=M(1), date_actual=day, date_effective=day)
    return row | dict(modified_timestamp=dt.datetime(2026, 1, 1)) | k


def test_spells_end_ninety_days_after_the_last_posting(spark):
    rows = [posting(1, D(2025, 1, 1)), posting(2, D(2025, 3, 31)), posting(3, D(2025, 4, 5), void_flag=1), posting(4, D(2026, 1, 1))]
    rows += [posting(5, D(2025, 1, 1), account_id=2), posting(6, D(2025, 4, 2), account_id=2), posting(7, None)]
    journal = clean_transactions(frame(spark, "transaction_history", rows))
    found = activity.activity_spells(journal, ReportConfig(as_of=D(2025, 7, 31))).collect()
    assert sorted(tuple(r)[1:] for r in found) == [
        (1, "Active", D(2025, 1, 1), D(2025, 6, 29), 180, 2),
        (1, "Idle", D(2025, 6, 30), D(2025, 7, 31), 32, 0),
        (2, "Active", D(2025, 1, 1), D(2025, 7, 1), 182, 2),  # 91 days apart leaves no idle day
        (2, "Idle", D(2025, 7, 2), D(2025, 7, 31), 30, 0),
    ]


def test_average_balance_weighs_days(spark):
    account = dict(credit_union="A", member_number=3, discriminator=" s", current_balance=M(100))
    accounts = [account | dict(account_id=1), account | dict(account_id=2, date_opened=D(2026, 1, 9), current_balance=None)]
    accounts += [account | dict(account_id=3, date_closed=D(2025, 12, 31)), account | dict(account_id=4, discriminator="L")]
    rows = [posting(1, D(2026, 1, 6), total_amount=M(30)), posting(2, D(2026, 3, 1), total_amount=M(0))]
    journal = clean_transactions(frame(spark, "transaction_history", rows))
    found = activity.average_daily_balance(frame(spark, "account", accounts), journal, ReportConfig(as_of=D(2026, 1, 10)))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [(1, D(2026, 1, 1), 10, 85.0, M(70)), (2, D(2026, 1, 1), 2, None, None)]


def test_member_counts_come_from_summaries_added_in_any_order(spark, tmp_path):
    rng, exact, path = random.Random(3), defaultdict(set), str(tmp_path / "summaries")
    for part in range(3):
        rows = [posting(n, D(2025, rng.randint(1, 12), 5), member_id=rng.choice([None, *range(5000)])) for n in range(8000)]
        activity.add_member_summaries(frame(spark, "transaction_history", rows), path)
        for r in rows:
            month = r["date_effective"].month
            for period, first in (("Month", month), ("Quarter", (month - 1) // 3 * 3 + 1), ("Year", 1)):
                exact[period, D(2025, first, 1)].add(r["member_id"])
    found = {(r.period, r.start): r.members for r in activity.distinct_members_by_period(spark, path).collect()}
    assert found.keys() == exact.keys()
    for key, members in exact.items():
        assert found[key] == pytest.approx(len(members - {None}), rel=0.05)


def test_each_posting_takes_the_oldest_free_line(spark):
    rng = random.Random(5)
    chart = [dict(credit_union="A", record_number=n, account_number=f"0{n}.0") for n in (1, 2)]
    day = lambda: D(2026, 5, rng.randint(1, 20))
    posted = [posting(n, day(), total_amount=M(rng.choice([5, 5, 5, -5])), gl_chart_of_account_id=rng.choice([1, 1, 2, 9, None]),
                      void_flag=rng.choice([None, 0, 0, 1])) for n in range(300)]
    booked = [dict(credit_union="A", record_number=n, version=1, gl_account_number=rng.choice(["1.0", "01.0", "2.0"]), status=rng.choice("PPPD"),
                   amount=M(rng.choice([5, 5, 5, -5])), effective_date=day()) for n in range(300)]
    free = sorted((r["effective_date"], r["record_number"], r["gl_account_number"].lstrip("0"), r["amount"]) for r in booked if r["status"] != "D")
    want = Counter()
    for r in sorted(posted, key=lambda r: (r["date_effective"], r["transaction_history_id"])):
        if r["void_flag"] == 1:
            continue
        number = {1: "1.0", 2: "2.0"}.get(r["gl_chart_of_account_id"], "UNKNOWN")
        fits = [x for x in free if x[2:] == (number, r["total_amount"]) and abs((x[0] - r["date_effective"]).days) <= 3]
        if fits:
            free.remove(fits[0])
        want[number, r["transaction_history_id"], fits[0][1] if fits else None] += 1
    want.update((x[2], None, x[1]) for x in free)
    journal, lines = clean_transactions(frame(spark, "transaction_history", posted)), clean_ledger(frame(spark, "gl_history", booked))
    found = matching.posting_line_matches(journal, lines, frame(spark, "gl_chart_of_accounts", chart)).collect()
    assert Counter((r.account_number, r.transaction_history_id, r.record_number) for r in found) == want
    states = {(r.transaction_history_id is None, r.record_number is None): r.state for r in found}
    assert states == {(False, False): "Matched", (False, True): "Only Posted", (True, False): "Only Booked"}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_people_are_found(spark):
    rng, people = random.Random(6), []
    names = ["Jon Smith", "Ana Li", "José Núñez", "A B", "Maria del Carmen", "Ann Lee"]
    for n in range(400):
        name = list(rng.choice(names))
        for _ in range(rng.randint(0, 3)):
            k = rng.randrange(len(name))
            name[k : k + rng.randint(0, 1)] = rng.choice(["x", "", "é", "a"])
        first, _, last = "".join(name).partition(" ")
        people.append(dict(credit_union=rng.choice("AB"), entity_id=n, name_first=rng.choice([first, f" {first.upper()} ", None]) if n % 9 else "[NULL]",
                           name_last=last, dob=rng.choice([None, D(1980, 1, 1), D(1990, 1, 1)]), email1=rng.choice([None, " ", "X@y.z", "x@Y.z "])))
    clean = lambda s: (s or "").strip().lower()
    want = set()
    for a in people:
        for b in people[a["entity_id"] + 1 :]:
            full = [(clean(p["name_first"]), clean(p["name_last"])) for p in (a, b)]
            if a["credit_union"] != b["credit_union"] or any(x in ("", "[null]") for name in full for x in name):
                continue
            dob = a["dob"] is not None and a["dob"] == b["dob"]
            mail = clean(a["email1"]) != "" and clean(a["email1"]) == clean(b["email1"])
            apart = edits(*map(" ".join, full))
            if (dob or mail) and apart <= 2:
                want.add((a["credit_union"], a["entity_id"], b["entity_id"], apart, dob, mail))
    found = [tuple(r) for r in possible_same_person(frame(spark, "entity", people + people[:3])).collect()]
    assert len(want) > 400 and len(found) == len(want) and set(found) == want


def test_name_pieces_are_never_broadcast(spark):
    people = frame(spark, "entity", [dict(credit_union="A", entity_id=1, name_first="Jo", name_last="Li", dob=D(1980, 1, 1))])
    assert "Broadcast" not in possible_same_person(people)._jdf.queryExecution().executedPlan().toString()


def test_late_loans_rank_before_others(spark):
    rng, ends = random.Random(8), delinquency.book_month_ends(CFG)
    rows = []
    for loan in range(600):
        bad = loan % 5 == 0
        rows += [("A", loan, end, None if loan == 1 else rng.randint(1, 60) if rng.random() < (0.7 if bad else 0.03) else -5) for end in ends if rng.random() < 0.95]
    book = spark.createDataFrame(rows, "credit_union string, account_id long, record_date date, dpd int")
    found = late_payment_risk(book, ends).collect()
    m2, m1 = ends[:2]
    assert {r.record_date for r in found} == {m1, m2} and len(found) == sum(r[2] in (m1, m2) for r in rows)
    assert all(0 <= r.risk <= 1 for r in found) and all(r.late_next is None for r in found if r.record_date == m2)
    late, fine = ([r.risk for r in found if r.late_next is x] for x in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in late for b in fine) >= 0.8 * len(late) * len(fine) > 0
    # What happens after a snapshot doesn't change its score.
    other = spark.createDataFrame([(*r[:3], 90) if r[2] == m2 else r for r in rows], book.schema)
    again = {(r.account_id, r.record_date): r.risk for r in late_payment_risk(other, ends).collect()}
    assert all(again[r.account_id, m1] == r.risk for r in found if r.record_date == m1)
    assert late_payment_risk(book.limit(0), ends).count() == 0
    assert {r.risk for r in late_payment_risk(book.where("dpd < 0"), ends).collect()} == {0.0}
    assert snapshot_history(book).count() == len(rows)

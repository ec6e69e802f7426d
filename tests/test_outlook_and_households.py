"""Forecast, vintages, households and large amounts on rows with worked-out results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import round_ratio
from ledgerlens.functions.components import connected_components
from ledgerlens.operators.households import household_groups
from ledgerlens.operators.outlook import delinquency_forecast, loan_vintage_performance

ENDS = [dt.date(2026, 1, 31), dt.date(2026, 2, 28), dt.date(2026, 3, 31)]
BOOK = (
    "credit_union string, account_id long, record_date date, member_number long, balance decimal(15,2),"
    " dpd int, last_payment_date date, date_opened date"
)


def loans(spark, rows):
    """(loan, month-end number, balance, days late, opened) as rows of the loan book."""
    paid = dt.date(2025, 12, 1)
    full = [("A", i, ENDS[m], i, Decimal(b), dpd, paid, opened) for i, m, b, dpd, opened in rows]
    return spark.createDataFrame(full, BOOK)


def test_forecast_carries_balances_by_the_rates(spark):
    old = dt.date(2020, 1, 1)
    # Of four moves from rank 0, two stay, one goes to rank 2 and one leaves; rank 2 has no moves.
    rows = [(1, 0, 100, 0, old), (1, 1, 100, 0, old), (1, 2, 100, 0, old), (2, 1, 60, 0, old), (2, 2, 60, 9, old), (3, 0, 40, 0, old)]
    found = {(r.step, r.state): r.balance for r in delinquency_forecast(loans(spark, rows), ENDS, steps=2).collect()}
    assert len(found) == 3 * 8
    path = [(found[s, 0], found[s, 2], found[s, 7]) for s in range(3)]
    assert path == [pytest.approx(x) for x in ((100, 60, 0), (50, 85, 25), (25, 97.5, 37.5))]


def test_vintages_count_a_loan_from_when_it_first_fell_behind(spark):
    opened = dt.date(2026, 1, 10)
    rows = [(1, 0, 10, 0, opened), (1, 1, 10, 60, opened), (2, 0, 5, 59, opened), (2, 2, 5, None, opened), (3, 0, 1, 90, dt.date(2026, 2, 9))]
    found = loan_vintage_performance(loans(spark, rows)).orderBy("age").collect()
    assert [(r.age, r.loans, r.balance, r.vintage_loans, r.ever_late, r.ever_late_pct) for r in found] == [
        (0, 2, 15, 2, 0, 0.0), (1, 1, 10, 2, 1, 50.0), (2, 1, 5, 2, 1, 50.0),
    ]
    assert {r.vintage for r in found} == {dt.date(2026, 1, 1)}


def test_households_follow_chains_within_a_tenant(spark):
    entity = spark.createDataFrame(
        [("A", 1, None, None, None, None), ("A", 2, " x@y ", None, None, None), ("A", 3, "X@Y", "Lee", "1 Elm", "12345-6789"),
         ("A", 4, "[NULL]", "LEE ", " 1 elm", "12345"), ("A", 5, "[NULL]", "Lee", None, "12345"), ("B", 2, "x@y", None, None, None)],
        "credit_union string, entity_id long, email1 string, name_last string, address1 string, zip string",
    )
    phones = spark.createDataFrame(
        [("A", 1, "(555) 0100"), ("A", 2, "555-0100"), ("A", 5, "none"), ("B", 9, "555-0100")],
        "credit_union string, entity_id long, phone_number string",
    )
    found = {(r.credit_union, r.entity_id): (r.household_id, r.members) for r in household_groups(entity, phones).collect()}
    assert found == {**{("A", i): (1, 4) for i in (1, 2, 3, 4)}, ("A", 5): (5, 1), ("B", 2): (2, 1)}


def test_components_of_long_chains_and_large_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1300)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(1000, 1300))}}


def test_ratios_of_the_largest_amounts_are_exact(spark):
    big = Decimal("9999999999999.99")
    rows = [(big, Decimal("0.03")), (Decimal("-2.50"), Decimal("100.00")), (big, Decimal(0)), (Decimal("0.05"), Decimal("-10.00"))]
    df = spark.createDataFrame(rows, "a decimal(15,2), b decimal(15,2)")
    found = [r[0] for r in df.select(round_ratio(F.col("a"), F.col("b"), 2, 2, 2)).collect()]
    assert found == [Decimal("333333333333333.00"), Decimal("-0.03"), None, Decimal("-0.01")]

"""Properties every run must keep, checked on the samples.

Plans stay inside Spark (no Python evaluation), never form a cartesian
product or a window over a whole table, and let date filters reach the
Parquet scan; shares of the book add up to one; flows add up; the ledger
grid is accounts by months and its balance moves by each month's net; a
second institution with the same ids changes nothing for the first.
"""

from __future__ import annotations

import inspect
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT
from ledgerlens.operators import delinquency as dq
from ledgerlens.operators import holdings as hld
from ledgerlens.operators import ledger as gl
from ledgerlens.operators import members as mem
from ledgerlens.plans import jobs
from ledgerlens.sources.schemas import SCHEMAS
from ledgerlens.sources.tables import Tables

from .conftest import scale_dir

REPORT_JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    and not name.startswith(("ingest_", "normalise"))
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_plan_stays_partitioned_and_in_spark(spark, name):
    plan = getattr(jobs, name)(spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
    partition_specs = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert all(spec.strip() for spec in partition_specs)


def test_book_date_bounds_reach_the_scan(spark, sf001):
    df = jobs.month_end_loan_book(spark, sf001)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line and "record_date" in line]
    assert pushed and "In(record_date" in pushed[0]


def test_shares_of_the_book_add_up_to_one(spark, sf001):
    shares = jobs.portfolio_balance_share(spark, sf001)
    totals = shares.groupBy("credit_union", "record_date").agg(F.sum("share").alias("s")).collect()
    assert totals and all(abs(r["s"] - 1.0) < 1e-9 for r in totals)


def test_monthly_flows_add_up(spark, sf001):
    flows = jobs.monthly_account_flows(spark, sf001).collect()
    assert flows
    for r in flows:
        assert r["net"] == r["credits"] + r["debits"]
        assert r["credits"] >= 0 >= r["debits"]
        assert r["postings"] >= r["deposits"] + r["withdrawals"]


def test_ledger_grid_is_accounts_by_months_and_moves_by_net(spark, sf001):
    grid = jobs.gl_month_grid(spark, sf001)
    accounts = grid.select("credit_union", "account_number").distinct().count()
    months = grid.select("month").distinct().count()
    assert grid.count() == accounts * months
    key = ["credit_union", "account_number", "month"]
    running = jobs.gl_running_balance(spark, sf001).join(grid.select(*key, "net"), key).collect()
    assert len(running) == grid.count()
    by_account = defaultdict(list)
    for r in running:
        by_account[(r["credit_union"], r["account_number"])].append(r)
    for rows in by_account.values():
        rows.sort(key=lambda r: r["month"])
        assert rows[0]["change"] is None
        total = Decimal(0)
        for r in rows:
            total += r["net"]
            assert r["balance"] == total
            if r is not rows[0]:
                assert r["change"] == r["net"]


def _with_copy_tenant(spark, root: str, name: str):
    """Every table of ``root`` plus a copy of one institution's rows under a new code."""
    t = Tables(spark, root=root)
    source = t.cu_member.select("credit_union").distinct().orderBy("credit_union").first()["credit_union"]
    frames = {}
    for table, schema in SCHEMAS.items():
        if not t.has(table) or "credit_union" not in schema.fieldNames():
            continue
        df = t.get(table)
        copy = df.filter(F.col("credit_union") == source).withColumn("credit_union", F.lit(name))
        frames[table] = df.unionByName(copy)
    return t, Tables(spark, root=root, frames=frames)


ISOLATED_REPORTS = {
    "kpis": lambda t: mem.transaction_period_kpis(jobs.journal(t), t.account, DEFAULT),
    "brackets": lambda t: dq.delinquency_brackets(jobs.book(t, DEFAULT)),
    "key_trends": lambda t: mem.member_key_trends(t.cu_member, t.account),
    "relief": lambda t: dq.payment_relief_status(
        jobs.book(t, DEFAULT), t.loan_deferment, t.optional("loan_skip_payment"), dq.book_month_ends(DEFAULT)
    ),
    "gl_activity": lambda t: gl.gl_monthly_activity(jobs.ledger(t), DEFAULT),
    "profile": lambda t: mem.member_profile(
        t.cu_member, t.entity, t.account, t.optional("phone_number"), t.optional("eligibility_group"), DEFAULT
    ),
    "holdings": lambda t: hld.product_holdings(t.account, t.account_loan, t.eft_card_file, jobs.journal(t), DEFAULT),
}


@pytest.mark.parametrize("report", sorted(ISOLATED_REPORTS))
def test_a_second_tenant_with_the_same_ids_changes_nothing(spark, sf001, report):
    # The copied institution code is made up for the test.
    base, doubled = _with_copy_tenant(spark, sf001, "ZZ_COPY")
    run = ISOLATED_REPORTS[report]
    before = Counter(map(tuple, run(base).collect()))
    after_df = run(doubled)
    after = Counter(map(tuple, after_df.filter(F.col("credit_union") != "ZZ_COPY").collect()))
    copied = after_df.filter(F.col("credit_union") == "ZZ_COPY").count()
    assert before == after and copied > 0

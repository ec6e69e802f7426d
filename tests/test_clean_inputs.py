"""Reports read the clean journal and ledger written by the ingest jobs and
give the same rows as when they clean the delivered extracts themselves."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from ledgerlens.config import DEFAULT
from ledgerlens.operators import deposits as dep
from ledgerlens.operators import dividends as div
from ledgerlens.operators import ledger as gl
from ledgerlens.operators import members as mem
from ledgerlens.plans import jobs
from ledgerlens.sources import ingest as ing
from ledgerlens.sources.tables import Tables


@pytest.fixture(scope="module")
def both(spark, sf001):
    out = jobs.output_folder(spark, "clean-inputs-test")
    journal = ing.ingest_transaction_history(
        spark, os.path.join(sf001, "transaction_history.parquet"), os.path.join(out, "journal")
    )
    ledger = ing.ingest_gl_history(spark, os.path.join(sf001, "gl_history.parquet"), os.path.join(out, "ledger"))
    raw = Tables(spark, root=sf001)
    clean = Tables(spark, root=sf001, frames={"journal": journal, "ledger": ledger})
    return raw, clean


REPORTS = {
    "period_kpis": lambda t: mem.transaction_period_kpis(jobs.journal(t), t.account, DEFAULT),
    "monthly_flows": lambda t: dep.monthly_account_flows(jobs.journal(t), t.account, DEFAULT),
    "implied_rate": lambda t: div.dividend_implied_rate(jobs.journal(t), t.account, DEFAULT),
    "gl_activity": lambda t: gl.gl_monthly_activity(jobs.ledger(t), DEFAULT),
    "gl_impact": lambda t: gl.gl_posting_impact(jobs.ledger(t), t.gl_chart_of_accounts),
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_clean_inputs_give_the_same_rows(both, name):
    raw, clean = both
    a, b = REPORTS[name](raw), REPORTS[name](clean)
    assert a.schema == b.schema
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))


def test_date_filter_reaches_the_clean_journal_scan(spark, both):
    _, clean = both
    df = REPORTS["monthly_flows"](clean)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert any("date_effective" in line for line in plan.splitlines() if "PushedFilters" in line)


def test_clean_journal_months_outside_the_bound_are_skipped(spark, both):
    _, clean = both
    df = REPORTS["monthly_flows"](clean)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    partition_filters = [line for line in plan.splitlines() if "PartitionFilters" in line and "month" in line]
    assert partition_filters and ">=" in partition_filters[0]

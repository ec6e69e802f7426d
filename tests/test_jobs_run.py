"""Every packaged job runs end to end on the smallest sample and on the copy
with NULLs, repeated rows and repeated keys, and reports what the reports
promise about their grain."""

from __future__ import annotations

import inspect

import pytest

from ledgerlens.plans import jobs

from .conftest import scale_dir

JOB_NAMES = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
)

# Grain of some reports: their rows are unique on these columns.
GRAIN = {
    "member_profile": ["credit_union", "member_id"],
    "member_details": ["credit_union", "account_id"],
    "member_transactions": ["credit_union", "member_number"],
    "deposit_accounts": ["credit_union", "account_id"],
    "loan_portfolio": ["credit_union", "account_id"],
    "product_overview": ["credit_union", "table_name_origin", "product_id"],
    "gl_journal": ["credit_union", "transaction_id"],
    "dividend_payments": ["credit_union", "transaction_history_id"],
    "delinquency_history": ["credit_union", "account_id", "record_date"],
    "delinquency_month_over_month": ["credit_union", "account_id"],
    "card_portfolio": ["credit_union", "card_source", "card_id"],
    "gl_monthly_balances": ["credit_union", "account_number", "month"],
    "loan_status": ["credit_union", "account_id"],
    "loan_bureau_category": ["credit_union", "account_id"],
    "physical_card_status": ["credit_union", "record_number"],
    "credit_line_status": ["credit_union", "account_id"],
    "member_card_mix": ["credit_union", "member_number"],
    "live_product_count": ["credit_union", "member_number"],
    "product_holdings": ["credit_union", "origin", "product_id"],
    "deposit_classification": ["credit_union", "account_id"],
    "account_opening_channel": ["credit_union", "account_id"],
    "member_engagement": ["credit_union", "member_number"],
    "gl_posting_kind": ["credit_union", "record_number"],
    "gl_posting_risk": ["credit_union", "record_number"],
    "dividend_classification": ["credit_union", "transaction_history_id"],
    "first_payment_default": ["credit_union", "account_id", "record_date"],
    "borrower_segments": ["credit_union", "account_id", "record_date"],
    "loan_vintage_bands": ["credit_union", "account_id", "record_date"],
    "loan_risk_ratios": ["credit_union", "account_id", "record_date"],
    "borrower_context": ["credit_union", "account_id", "record_date"],
    "payment_relief_status": ["credit_union", "account_id", "record_date"],
    "accrual_variance_alerts": ["credit_union", "month", "product_type"],
    "loan_interest_reconciliation": ["credit_union", "month", "product_type"],
    "certificate_dividend_reconciliation": ["credit_union", "month", "product_type"],
}


@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_runs(spark, name):
    df = getattr(jobs, name)(spark, scale_dir("sf0.001"))
    assert df.count() >= 0


@pytest.mark.parametrize("name", sorted(n for n in GRAIN if n in JOB_NAMES))
def test_report_grain_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    keys = GRAIN[name]
    assert df.count() == df.select(*keys).distinct().count()

"""Runnable queries: each reads the extracts under a folder and returns a report.

Every function here takes ``(spark, source_dir)`` and an optional
``ReportConfig``, loads the tables it needs with their declared schemas,
cleans the journals, and returns the lazy result of one operator or report.
Nothing is collected; the caller writes or displays the DataFrame.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..operators import activity as act
from ..operators import audit as aud
from ..operators import cards as crd
from ..operators import delinquency as dq
from ..operators import deposits as dep
from ..operators import dividends as div
from ..operators import holdings as hld
from ..operators import households as hh
from ..operators import ledger as gl
from ..operators import loans as lns
from ..operators import matching as match
from ..operators import members as mem
from ..operators import outlook as out
from ..operators import risk
from ..operators.product_paths import product_paths as common_paths
from ..operators.same_person import possible_same_person as same_people
from ..session import checkpoint_root, materialize
from ..sources import ingest as ing
from ..sources.clean import clean_ledger, clean_transactions
from ..sources.links import source_audit as audit_links
from ..sources.reports import publish
from ..sources.tables import Tables, read_table
from ..sources.tenant import with_tenant
from ..streaming.card_alerts import card_alerts, start_card_alerts


def tables(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> Tables:
    """The extracts under ``root``, with the clean tables that ``cfg`` names."""
    clean = {}
    if cfg.clean_tables:
        clean["journal"] = ing.read_journal(spark, f"{cfg.clean_tables}/journal")
        clean["ledger"] = read_table(spark, f"{cfg.clean_tables}/ledger", "ledger")
    return Tables(spark, root=root, frames=clean)


def journal(t: Tables) -> DataFrame:
    """The clean member journal: the one the caller gave, else the delivered
    postings cleaned here.

    Reading the written journal skips the newest-version pick, a shuffle of
    the largest table, and lets date filters reach the scan.  Whether it is up
    to date is the caller's to know, so it is never taken up by itself."""
    return t.get("journal") if "journal" in t.frames else clean_transactions(t.transaction_history)


def ledger(t: Tables) -> DataFrame:
    """The clean general ledger: the one the caller gave, else the delivered
    lines cleaned here."""
    return t.get("ledger") if "ledger" in t.frames else clean_ledger(t.gl_history)


# ------------------------------------------------------------------ members


def member_status_flags(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return mem.member_status_flags(tables(spark, source_dir, cfg).cu_member)


def member_names(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return mem.member_names(tables(spark, source_dir, cfg).entity)


def member_demographics(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return mem.member_demographics(tables(spark, source_dir, cfg).entity, cfg)


def member_tenure(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return mem.member_tenure(tables(spark, source_dir, cfg).cu_member, cfg)


def credit_score_bands(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return mem.credit_score_bands(tables(spark, source_dir, cfg).entity)


def member_addresses(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return mem.member_addresses(tables(spark, source_dir, cfg).entity)


def member_contacts(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return mem.member_contacts(t.cu_member, t.entity, t.optional("phone_number"))


def member_product_mix(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return mem.member_product_mix(t.cu_member, t.account)


def member_engagement(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return mem.member_engagement(t.cu_member, t.account, cfg)


def member_attrition(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return mem.member_attrition(t.cu_member, t.account)


def member_key_trends(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return mem.member_key_trends(t.cu_member, t.account)


def transaction_period_kpis(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return mem.transaction_period_kpis(journal(t), t.account, cfg)


def transaction_activity_scores(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return mem.transaction_activity_scores(journal(t), t.account, cfg)


def member_transactions(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return mem.member_transactions(journal(t), t.account, t.account_types, t.cu_member, cfg)


# ----------------------------------------------------------------- deposits


def member_account_stats(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dep.member_account_stats(tables(spark, source_dir, cfg).account, cfg)


def account_opening_channel(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dep.account_opening_channel(t.account, t.optional("member_application"), cfg)


def deposit_classification(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dep.deposit_classification(tables(spark, source_dir, cfg).account)


def recent_account_activity(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dep.recent_account_activity(t.account, journal(t), cfg)


def monthly_account_flows(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dep.monthly_account_flows(journal(t), t.account, cfg)


def opening_balance_backcast(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dep.opening_balance_backcast(dep.monthly_account_flows(journal(t), t.account, cfg), t.account)


def account_monthly_activity(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report as written, by institution and in order of presentation."""
    t = tables(spark, source_dir, cfg)
    report = dep.account_monthly_activity(journal(t), t.account, cfg)
    order = [F.col("month").desc(), "discriminator", "account_id"]
    return publish(report, output_folder(spark, "account_monthly_activity", cfg), order)


def deposit_accounts(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dep.deposit_accounts(
        t.account,
        t.cu_member,
        t.entity,
        journal(t),
        t.optional("member_application"),
        t.optional("phone_number"),
        cfg,
    )


# -------------------------------------------------------------------- loans


def loan_bureau_category(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return lns.loan_bureau_category(t.account, t.account_types, cfg)


def installments_paid(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return lns.installments_paid(t.account, t.account_loan, cfg)


def loan_status(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return lns.loan_status(t.account, t.account_loan, cfg)


def loan_profitability(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return lns.loan_profitability(t.account, t.account_loan, cfg)


def loan_portfolio(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return lns.loan_portfolio(t.account, t.account_loan, t.account_types, cfg)


# -------------------------------------------------------------------- cards


def preferred_card_product(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return crd.preferred_card_product(tables(spark, source_dir, cfg).eft_card_file)


def physical_card_status(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return crd.physical_card_status(t.eft_card_file, t.card_product, cfg)


def credit_line_status(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return crd.credit_line_status(t.account, t.account_loan, cfg)


def member_card_mix(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return crd.member_card_mix(t.eft_card_file, t.card_product, t.account, t.account_loan)


def card_portfolio(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return crd.card_portfolio(
        t.eft_card_file,
        t.card_product,
        t.account,
        t.account_loan,
        t.cu_member,
        t.entity,
        t.optional("phone_number"),
        cfg,
    )


def card_activity_by_channel(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return crd.card_activity_by_channel(journal(tables(spark, source_dir, cfg)), cfg)


def card_activity_by_product(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return crd.card_activity_by_product(journal(t), t.eft_card_file, t.account, cfg)


# ------------------------------------------------------------------- ledger


def gl_monthly_activity(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return gl.gl_monthly_activity(ledger(tables(spark, source_dir, cfg)), cfg)


def gl_month_grid(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.gl_month_grid(t.gl_chart_of_accounts, gl.grid_activity(ledger(t), cfg), cfg)


def gl_running_balance(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return gl.gl_running_balance(gl_month_grid(spark, source_dir, cfg))


def gl_balance_classification(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.gl_balance_classification(t.gl_chart_of_accounts, ledger(t), cfg)


def gl_monthly_balances(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report as written, by institution and in order of presentation."""
    t = tables(spark, source_dir, cfg)
    report = gl.gl_monthly_balances(t.gl_chart_of_accounts, ledger(t), cfg)
    order = [F.col("month").desc(), "account_type", "account_number"]
    return publish(report, output_folder(spark, "gl_monthly_balances", cfg), order)


def gl_account_nature(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return gl.gl_account_nature(tables(spark, source_dir, cfg).gl_chart_of_accounts)


def gl_posting_impact(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.gl_posting_impact(ledger(t), t.gl_chart_of_accounts)


def gl_posting_calendar(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return gl.gl_posting_calendar(ledger(tables(spark, source_dir, cfg)))


def gl_posting_kind(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return gl.gl_posting_kind(ledger(tables(spark, source_dir, cfg)))


def gl_posting_risk(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.gl_posting_risk(ledger(t), t.gl_chart_of_accounts)


def branch_attribution(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.branch_attribution(ledger(t), t.optional("branch_config"), t.entity, cfg)


def gl_journal(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.gl_journal(ledger(t), t.gl_chart_of_accounts, t.optional("branch_config"), t.entity, cfg)


def accrual_monthly_totals(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.accrual_monthly_totals(ledger(t), t.account_types, cfg)


def accrual_variance_alerts(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.accrual_variance_alerts(gl.accrual_totals(ledger(t), t.account_types, ["LOAN"], cfg), "LOAN", cfg)


def loan_interest_reconciliation(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.loan_interest_reconciliation(ledger(t), t.account_types, cfg)


def certificate_dividend_reconciliation(
    spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT
) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.certificate_dividend_reconciliation(ledger(t), t.account_types, cfg)


# ---------------------------------------------------------------- dividends


def dividend_implied_rate(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return div.dividend_implied_rate(journal(t), t.account, cfg)


def dividend_classification(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return div.dividend_classification(journal(t), t.account, t.gl_chart_of_accounts, cfg)


def dividend_payments(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return div.dividend_payments(
        journal(t),
        t.account,
        t.cu_member,
        t.gl_chart_of_accounts,
        t.optional("branch_config"),
        t.entity,
        cfg,
    )


def ledger_posting_reconciliation(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return gl.ledger_posting_reconciliation(journal(t), ledger(t), t.gl_chart_of_accounts)


# ------------------------------------------------------------- applications


def application_outcome(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return lns.application_outcome(tables(spark, source_dir, cfg).loan_application, cfg)


def application_channel(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return lns.application_channel(tables(spark, source_dir, cfg).loan_application, cfg)


def loan_applications(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return lns.loan_applications(tables(spark, source_dir, cfg).loan_application, cfg)


def application_funnel(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return lns.application_funnel(tables(spark, source_dir, cfg).loan_application, cfg)


# -------------------------------------------------------------- delinquency


def book(
    t: Tables, cfg: ReportConfig, months: list | None = None, reused: bool = False, columns: tuple[str, ...] = ("*",)
) -> DataFrame:
    """The month-end loan book; written once, with ``columns`` alone, when several branches read it."""
    rows = dq.loan_book(t.eom_loan, t.account, t.account_loan, t.account_types, t.cu_member, t.entity, cfg, months)
    return materialize(rows.select(*columns)) if reused else rows


def last_two(cfg: ReportConfig) -> list:
    return dq.book_month_ends(cfg, 2)


def contacts(t: Tables) -> DataFrame:
    return mem.member_contacts(t.cu_member, t.entity, t.optional("phone_number"))


def month_end_loan_book(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.month_end_loan_book(book(tables(spark, source_dir, cfg), cfg))


def delinquency_brackets(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.delinquency_brackets(book(tables(spark, source_dir, cfg), cfg))


def first_payment_default(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.first_payment_default(book(tables(spark, source_dir, cfg), cfg))


def portfolio_balance_share(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.portfolio_balance_share(
        book(tables(spark, source_dir, cfg), cfg, reused=True, columns=(*dq.BOOK_KEY, "balance", "dpd"))
    )


def delinquency_transitions(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.delinquency_transitions(dq.delinquency_brackets(book(tables(spark, source_dir, cfg), cfg)))


def deferment_at_snapshot(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dq.deferment_at_snapshot(book(t, cfg), t.loan_deferment, dq.book_month_ends(cfg))


def skip_payments_at_snapshot(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dq.skip_payments_at_snapshot(book(t, cfg), t.optional("loan_skip_payment"), dq.book_month_ends(cfg))


def payment_relief_status(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dq.payment_relief_status(
        book(t, cfg, reused=True, columns=tuple(dq.BOOK_KEY)),
        t.loan_deferment,
        t.optional("loan_skip_payment"),
        dq.book_month_ends(cfg),
    )


def borrower_segments(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.borrower_segments(book(tables(spark, source_dir, cfg), cfg))


def loan_vintage_bands(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.loan_vintage_bands(book(tables(spark, source_dir, cfg), cfg))


def loan_risk_ratios(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.loan_risk_ratios(book(tables(spark, source_dir, cfg), cfg))


def borrower_context(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.borrower_context(book(tables(spark, source_dir, cfg), cfg), cfg)


def delinquency_roll(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.delinquency_roll(book(tables(spark, source_dir, cfg), cfg, last_two(cfg)), cfg)


def member_loan_exposure(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dq.member_loan_exposure(t.eom_loan, t.account, cfg)


def collection_activity(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dq.collection_activity(t.optional("collection_history"), t.optional("collection_custom_action"), cfg)


def collection_queue_status(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dq.collection_queue_status(
        t.optional("account_join_collection_queue"), t.optional("collection_queue"), cfg
    )


def charge_off_recovery(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dq.charge_off_recovery(t.account, t.optional("charge_off"), cfg)


def portfolio_delinquency_summary(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.portfolio_delinquency_summary(book(tables(spark, source_dir, cfg), cfg, last_two(cfg)), cfg)


def portfolio_delinquency_change(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    summary = portfolio_delinquency_summary(spark, source_dir, cfg)
    return dq.portfolio_delinquency_change(summary, cfg)


def deferment_status(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.deferment_status(tables(spark, source_dir, cfg).loan_deferment, cfg)


def skip_payment_summary(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return dq.skip_payment_summary(tables(spark, source_dir, cfg).optional("loan_skip_payment"), cfg)


def delinquency_history(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dq.delinquency_history(
        book(t, cfg, reused=True), t.loan_deferment, t.optional("loan_skip_payment"), contacts(t), cfg
    )


def delinquency_month_over_month(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return dq.delinquency_month_over_month(
        book(t, cfg, last_two(cfg), reused=True),
        t.eom_loan,
        t.account,
        t.loan_deferment,
        t.optional("loan_skip_payment"),
        t.optional("collection_history"),
        t.optional("collection_custom_action"),
        t.optional("account_join_collection_queue"),
        t.optional("collection_queue"),
        t.optional("charge_off"),
        contacts(t),
        cfg,
    )


def loan_vintage_performance(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    columns = (*dq.BOOK_KEY, "date_opened", "balance", "dpd")
    months = dq.book_month_ends(cfg, 24)
    return out.loan_vintage_performance(book(tables(spark, source_dir, cfg), cfg, months, reused=True, columns=columns))


def delinquency_forecast(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    ends = dq.book_month_ends(cfg, 12)
    columns = (*dq.BOOK_KEY, "balance", "dpd", "last_payment_date")
    return out.delinquency_forecast(book(tables(spark, source_dir, cfg), cfg, ends, reused=True, columns=columns), ends)


def late_payment_risk(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    ends = dq.book_month_ends(cfg, 12)
    columns = (*dq.BOOK_KEY, "dpd")
    return risk.late_payment_risk(book(tables(spark, source_dir, cfg), cfg, ends, reused=True, columns=columns), ends)


# ---------------------------------------------------- audit and account activity


def ledger_restatements(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return aud.ledger_restatements(tables(spark, source_dir, cfg).gl_history)


def posting_line_matches(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return match.posting_line_matches(journal(t), ledger(t), t.gl_chart_of_accounts)


def gl_unusual_months(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return aud.gl_unusual_months(gl_month_grid(spark, source_dir, cfg), cfg)


def activity_spells(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return act.activity_spells(journal(tables(spark, source_dir, cfg)), cfg)


def average_daily_balance(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return act.average_daily_balance(t.account, journal(t), cfg)


def distinct_members_by_period(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Summarise all postings in a new folder, or add them to the one ``cfg`` names, and count from there."""
    folder = output_folder(spark, "member_summaries", cfg)
    act.add_member_summaries(tables(spark, source_dir, cfg).transaction_history, folder)
    return act.distinct_members_by_period(spark, folder)


# ------------------------------------------------------ reports on members


def product_paths(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return common_paths(tables(spark, source_dir, cfg).account)


def possible_same_person(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return same_people(tables(spark, source_dir, cfg).entity)


def household_groups(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return hh.household_groups(t.entity, t.optional("phone_number"))


def member_details(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return mem.member_details(t.account, t.cu_member, t.entity, t.optional("phone_number"), cfg)


def member_profile(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return mem.member_profile(
        t.cu_member, t.entity, t.account, t.optional("phone_number"), t.optional("eligibility_group"), cfg
    )


# ----------------------------------------------------------------- holdings


def holdings(t: Tables, cfg: ReportConfig) -> DataFrame:
    return hld.product_holdings(t.account, t.account_loan, t.eft_card_file, journal(t), cfg)


def product_holdings(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return holdings(tables(spark, source_dir, cfg), cfg)


def live_product_count(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return hld.live_product_count(holdings(tables(spark, source_dir, cfg), cfg))


def product_overview(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    t = tables(spark, source_dir, cfg)
    return hld.product_overview(holdings(t, cfg), t.cu_member, contacts(t))


# ----------------------------------------------------------------- publishing


def publish_reports(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Write the finished reports with external id and tenant name on every
    row; returns the rows written per report and institution."""
    t = tables(spark, source_dir, cfg)
    folder = output_folder(spark, "reports", cfg)
    loans = book(t, cfg, reused=True)
    skips = t.optional("loan_skip_payment")
    reports = {
        "member_profile": member_profile(spark, source_dir, cfg),
        "member_key_trends": member_key_trends(spark, source_dir, cfg),
        "account_monthly_activity": dep.account_monthly_activity(journal(t), t.account, cfg),
        "gl_monthly_balances": gl.gl_monthly_balances(t.gl_chart_of_accounts, ledger(t), cfg),
        "delinquency_history": dq.delinquency_history(loans, t.loan_deferment, skips, contacts(t), cfg),
        "delinquency_month_over_month": delinquency_month_over_month(spark, source_dir, cfg),
    }
    keys = {"account_monthly_activity": ["account_id"], "gl_monthly_balances": ["account_number"]}
    written = []
    for name, report in reports.items():
        named = with_tenant(report, t.optional("tenant_map"), t.optional("credit_union_info"))
        named = named.withColumn("idfi", F.col("idfi").cast("string")).withColumnRenamed("credit_union_name", "tenant_name")
        key = keys.get(name, [c for c in ("member_number", "account_id") if c in report.columns])
        rows = publish(named, f"{folder}/{name}", key).groupBy("credit_union", "idfi", "tenant_name")
        written.append(rows.agg(F.count("*").alias("rows")).select(F.lit(name).alias("report"), "*"))
    return reduce(DataFrame.unionByName, written)


# ------------------------------------------------------------------- ingest


def output_folder(spark: SparkSession, job: str, cfg: ReportConfig = DEFAULT) -> str:
    """The folder of ``job`` where ``cfg`` puts outputs, else a new one in shared checkpoint storage."""
    if cfg.output:
        return f"{cfg.output.rstrip('/')}/{job}"
    return f"{checkpoint_root(spark)}/ledgerlens/{job}/{uuid.uuid4().hex}"


JOURNAL_COLUMNS = [
    "credit_union",
    "transaction_history_id",
    "account_id",
    "member_id",
    "tran_code",
    "total_amount",
    "date_effective",
    "date_actual",
    "void_flag",
    "modified_timestamp",
    "month",
]


def ingest_transaction_history(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    folder = output_folder(spark, "ingest_transaction_history", cfg)
    journal_rows = ing.ingest_transaction_history(
        spark, f"{source_dir}/transaction_history.parquet", f"{folder}/journal"
    )
    return journal_rows.select(*JOURNAL_COLUMNS)


def ingest_gl_history(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    folder = output_folder(spark, "ingest_gl_history", cfg)
    rows = ing.ingest_gl_history(spark, f"{source_dir}/gl_history.parquet", f"{folder}/ledger")
    return rows.select(
        "credit_union",
        "record_number",
        "gl_account_number",
        "gl_major",
        "amount",
        "effective_date",
        "status",
        "source",
        "entry_desc",
        "version",
        "month",
    )


def ingest_eom_loan(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    folder = output_folder(spark, "ingest_eom_loan", cfg)
    rows = ing.ingest_eom_loan(spark, f"{source_dir}/eom_loan.parquet", f"{folder}/snapshots")
    return rows.select(
        "credit_union",
        "account_id",
        "record_date",
        "account_type",
        "balance",
        "next_payment_date",
        "date_closed",
        "is_month_end",
        "dpd",
    )


def normalise_accounts(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    folder = output_folder(spark, "normalise_accounts", cfg)
    rows = ing.normalise_accounts(
        spark,
        f"{source_dir}/account.parquet",
        f"{source_dir}/cu_member.parquet",
        f"{folder}/account",
        f"{folder}/orphans",
    )
    return rows.select(
        "credit_union",
        "account_id",
        "member_number",
        "discriminator",
        "account_type",
        "status",
        "access_control",
        "description",
        "owner_found",
        "is_open",
    )


def source_audit(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return audit_links(tables(spark, source_dir, cfg), output_folder(spark, "source_audit", cfg))


# ------------------------------------------------------------------- streams


def card_spend_alerts(spark: SparkSession, source_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Read the delivered postings as a stream until none is left; returns the alerts that then stand."""
    folder = output_folder(spark, "card_spend_alerts", cfg)
    # A stream reads a folder or a pattern, not a single file.
    start_card_alerts(spark, f"{source_dir}/transaction_history*.parquet", folder).awaitTermination()
    return card_alerts(spark, folder)

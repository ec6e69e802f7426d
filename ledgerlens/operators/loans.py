"""Loan operators: bureau category, instalments paid, status and arrears,
profitability, the loan portfolio report, and loan applications.

A loan is an L or U account; its current terms sit in ``account_loan``
(one row per account, some loans have none) and its product in
``account_types``.  Lookups are joined on the tenant and the normalised code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ReportConfig
from ..functions.columns import code, dlit, round_ratio, text

TENANT = "credit_union"
DEC18 = T.DecimalType(18, 2)

# Credit-bureau loan codes (leading zeros matter) and their categories.
BUREAU_CATEGORIES = {
    "00": "Auto Loans",
    "01": "Unsecured/Personal Loans",
    "02": "Share/CD Secured Loans",
    "03": "Signature Secured Loans",
    "11": "Recreational Vehicle Loans",
    "15": "Overdraft Protection",
    "18": "Credit Card",
    "26": "Real Estate/Mortgage Loans",
    "89": "Home Equity Loans",
}
MORTGAGE_CODE = "26"
# Arrears brackets of the loan report: (low, high, label) in days past due.
ARREARS_BRACKETS = [
    (1, 30, "1-30 days"),
    (31, 60, "31-60 days"),
    (61, 90, "61-90 days"),
    (91, 120, "91-120 days"),
]


def product_lookup(account_types: DataFrame) -> DataFrame:
    """account_types keyed by tenant and normalised type code (one row per code)."""
    return account_types.select(
        TENANT,
        code("account_type").alias("_type"),
        F.col("description").alias("product_description"),
        code("category").alias("product_category"),
        F.trim("cb_loan_type").alias("cb_loan_type"),
        code("credit_card").alias("product_card_flag"),
    ).dropDuplicates([TENANT, "_type"])


def loans_of(account: DataFrame) -> DataFrame:
    return account.filter(code("discriminator").isin("L", "U"))


def bureau_code(kind: Column, acct_type: Column, cb: Column, cfg: ReportConfig) -> Column:
    return F.when((kind == "U") & acct_type.isin(*cfg.mortgage_special_types), MORTGAGE_CODE).otherwise(cb)


def bureau_category(cb: Column) -> Column:
    expr = None
    for k, name in BUREAU_CATEGORIES.items():
        expr = F.when(cb == k, name) if expr is None else expr.when(cb == k, name)
    return expr.otherwise("Unclassified")


def loan_bureau_category(account: DataFrame, account_types: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Credit-bureau code and category of each loan from its product.

    Three special (U) product types are filed as mortgages; the sub-category
    is the product description, else the type code.
    """
    kind = code("discriminator")
    acct_type = code("account_type")
    loans = loans_of(account).withColumn("_type", acct_type)
    joined = loans.join(F.broadcast(product_lookup(account_types)), [TENANT, "_type"], "left")
    cb = bureau_code(kind, F.col("_type"), F.col("cb_loan_type"), cfg)
    return joined.select(
        TENANT,
        "account_id",
        F.col("_type").alias("account_type"),
        cb.alias("credit_bureau_code"),
        bureau_category(cb).alias("loan_main_category"),
        F.coalesce(F.col("product_description"), F.col("account_type")).alias("loan_sub_category"),
    )


# -------------------------------------------------------------- instalments


def installments_column(cfg: ReportConfig) -> Column:
    term = F.col("number_of_payments")
    ppy = F.col("payments_per_year")
    days = F.datediff(dlit(cfg.as_of), F.col("date_opened"))
    est = F.when(ppy > 0, F.floor(days * ppy / F.lit(365))).otherwise(F.floor(days / F.lit(30)))
    clamped = F.least(F.greatest(est, F.lit(0)), term)
    return (
        F.when(term.isNull() | (term <= 0) | F.col("date_opened").isNull(), F.lit(None))
        .when(F.col("date_closed").isNotNull(), term)
        .otherwise(clamped)
        .cast(T.IntegerType())
    )


def installments_paid(account: DataFrame, account_loan: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Estimated instalments paid: the whole term once closed, else the elapsed
    periods since opening at the loan's payment frequency (monthly-ish 30-day
    periods without one), clamped to 0..term."""
    joined = account.join(account_loan, [TENANT, "account_id"], "inner")
    return joined.select(
        TENANT,
        "account_id",
        F.col("number_of_payments").alias("term"),
        installments_column(cfg).alias("installments_paid"),
    )


# ---------------------------------------------------------------- status


def loan_status_columns(cfg: ReportConfig) -> dict[str, Column]:
    as_of = dlit(cfg.as_of)
    nxt = F.col("next_payment_date")
    closed = F.col("date_closed").isNotNull()
    past_due = nxt.isNotNull() & (nxt < as_of)
    days = F.when(past_due, F.datediff(as_of, nxt)).otherwise(0)
    status = (
        F.when(F.col("charge_off_date").isNotNull(), "CHARGED_OFF")
        .when(~closed & (F.col("current_balance") > 0) & past_due, "DELINQUENT")
        .when(
            (F.col("current_balance") == 0)
            & closed
            & (F.col("credit_limit") == 0)
            & (F.col("credit_expiration") < as_of),
            "PAID_OFF",
        )
        .when(closed, "CLOSED")
        .otherwise("ACTIVE")
    )
    bracket = F.when(~past_due, "CURRENT")
    for lo, hi, label in ARREARS_BRACKETS:
        bracket = bracket.when(days.between(lo, hi), label)
    bracket = bracket.when(days > 120, "Over 120 days").otherwise("CURRENT")
    late_total = (
        F.coalesce(F.col("delq_count_30"), F.lit(0))
        + F.coalesce(F.col("delq_count_60"), F.lit(0))
        + F.coalesce(F.col("delq_count_90"), F.lit(0))
    )
    return {
        "status": status,
        "days_past_due": days.cast(T.IntegerType()),
        "delinquency_bracket": bracket,
        "total_delinquency_occurrences": late_total.cast(T.IntegerType()),
    }


def loan_status(account: DataFrame, account_loan: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Status (charged off, delinquent, paid off, closed, active), days past
    due at ``as_of``, the arrears bracket and the total of the late counters."""
    joined = loans_of(account).join(account_loan, [TENANT, "account_id"], "left")
    cols = loan_status_columns(cfg)
    return joined.select(TENANT, "account_id", *[v.alias(k) for k, v in cols.items()])


# ----------------------------------------------------------- profitability


def profitability_columns(cfg: ReportConfig) -> dict[str, Column]:
    zero = F.lit(0).cast(T.DecimalType(15, 2))
    interest = (F.coalesce(F.col("interest_ytd"), zero) + F.coalesce(F.col("interest_lytd"), zero)).cast(DEC18)
    fees = (F.coalesce(F.col("late_fees_ytd"), zero) + F.coalesce(F.col("late_fees_lytd"), zero)).cast(DEC18)
    ob = F.col("opening_balance")
    rate = F.col("interest_rate")
    start = F.coalesce(F.col("funded_date"), F.col("date_opened"))
    days = F.datediff(dlit(cfg.as_of), start)
    usable = (ob > 0) & (rate > 0) & (days > 0)
    expected = F.when(
        F.coalesce(usable, F.lit(False)),
        round_ratio(ob * rate * days, F.lit(36500), 2, num_scale=6, den_scale=0),
    ).otherwise(F.lit(0).cast(DEC18))
    yield_pct = F.when(
        ob.isNull() | (ob == 0), F.lit(0).cast(T.DecimalType(18, 3))
    ).otherwise(round_ratio(interest * F.lit(100), ob, 3, num_scale=2, den_scale=2))
    return {
        "interest": interest,
        "fees": fees,
        "revenue": (interest + fees).cast(DEC18),
        "yield_pct": yield_pct.cast(T.DecimalType(18, 3)),
        "expected_interest": expected.cast(DEC18),
        "actual_vs_expected_pct": F.when(
            expected != 0, round_ratio(interest * F.lit(100), expected, 2, num_scale=2, den_scale=2)
        ).cast(DEC18),
    }


def loan_profitability(account: DataFrame, account_loan: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Interest and fee revenue (this year and last), yield on the opening
    balance, simple expected interest (actual/365 from funding) and actual
    versus expected."""
    joined = account.join(account_loan, [TENANT, "account_id"], "inner")
    cols = profitability_columns(cfg)
    return joined.select(TENANT, "account_id", *[v.alias(k) for k, v in cols.items()])


# --------------------------------------------------------- portfolio report


def loan_portfolio(
    account: DataFrame,
    account_loan: DataFrame,
    account_types: DataFrame,
    cfg: ReportConfig,
    ordered: bool = False,
) -> DataFrame:
    """Report: one row per L or U account that is not a card product.

    Class (bureau code, category, sub-category), terms, instalments paid,
    dates, status and arrears, balances and earnings.  Loans without terms
    are kept (left join) unless ``booked_loans_only``.
    """
    kind = code("discriminator")
    acct_type = code("account_type")
    loans = loans_of(account).withColumn("_type", acct_type).filter(~F.col("_type").isin(*cfg.card_loan_types))
    if cfg.booked_loans_only:
        loans = loans.filter(kind == "L")
    how = "inner" if cfg.booked_loans_only else "left"
    joined = loans.join(account_loan, [TENANT, "account_id"], how).join(
        F.broadcast(product_lookup(account_types)), [TENANT, "_type"], "left"
    )
    cb = bureau_code(kind, F.col("_type"), F.col("cb_loan_type"), cfg)
    status = loan_status_columns(cfg)
    prof = profitability_columns(cfg)
    out = joined.select(
        TENANT,
        "member_number",
        "account_id",
        cb.alias("credit_bureau_code"),
        bureau_category(cb).alias("loan_main_category"),
        F.coalesce(F.col("product_description"), F.col("account_type")).alias("loan_sub_category"),
        F.col("_type").alias("account_type_code"),
        F.round("interest_rate", 3).alias("interest_rate"),
        F.col("number_of_payments").alias("number_of_installments"),
        installments_column(cfg).alias("number_of_paid_installments"),
        F.col("date_opened").alias("creation_date"),
        "next_payment_date",
        F.col("date_closed").alias("closure_date"),
        "credit_score",
        *[v.alias(k) for k, v in status.items()],
        F.col("opening_balance").alias("initial_balance"),
        "current_balance",
        prof["interest"].alias("total_interest_earned"),
        F.col("interest_ytd").alias("interest_earned_ytd"),
        F.col("interest_lytd").alias("interest_earned_lytd"),
        prof["fees"].alias("total_late_fees_earned"),
        F.col("late_fees_ytd"),
        F.col("late_fees_lytd"),
        prof["revenue"].alias("total_revenue_earned"),
        prof["yield_pct"].alias("interest_yield_percentage"),
        F.round(F.col("interest_rate") / 12, 6).cast(T.DecimalType(18, 6)).alias("monthly_interest_rate"),
        prof["expected_interest"].alias("expected_interest_simple"),
        prof["actual_vs_expected_pct"].alias("interest_performance_ratio"),
    )
    if ordered:
        out = out.orderBy("member_number", "account_id")
    return out


# ------------------------------------------------------------ applications

# Creating users that mark an online application.
ONLINE_APPLICATION_USERS = ("102", "103", "104", "105", "106", "107", "108", "109")


STATUS_FLAGS = {"approved": "Approved", "adverse_action": "Denied", "withdrawn": "Withdrawn", "incomplete": "Incomplete"}


def outcome_column() -> Column:
    """The first status flag that is set, else Pending."""
    outcome = F.lit("Pending")
    for flag, label in reversed(STATUS_FLAGS.items()):
        outcome = F.when(F.col(f"status_{flag}_flag") == 1, label).otherwise(outcome)
    return outcome


def application_outcome(loan_application: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Outcome, reason and days to decision of each application.

    The reason is the denial reasons joined, else the free text, else a fixed
    text for what the status means.  Days to decision run to ``as_of`` while
    undecided.
    """
    reasons = F.concat_ws("; ", text("denial_reason1"), text("denial_reason2"), text("denial_reason3"))
    status = code("status_description")
    meaning = (
        F.when(F.col("status_approved_flag") == 1, "APPROVED")
        .when(status == "PENDING", "UNDER REVIEW")
        .when(status == "WITHDRAW", "MEMBER WITHDREW")
        .otherwise("NO REASON SPECIFIED")
    )
    decided = F.coalesce(F.col("action_date"), dlit(cfg.as_of))
    return loan_application.select(
        TENANT,
        "loan_application_id",
        outcome_column().alias("application_outcome"),
        F.coalesce(F.nullif(reasons, F.lit("")), text("loan_app_denial_other"), meaning).alias("decision_reason"),
        F.datediff(decided, F.col("application_date")).alias("days_to_decision"),
    )


def application_channel_column(cfg: ReportConfig) -> Column:
    user = code("created_by_userid")
    return (
        F.when(user.isin(*ONLINE_APPLICATION_USERS), "ONLINE")
        .when(user == cfg.application_system_user_id, "SYSTEM/AUTOMATED")
        .when(user.rlike("^[0-9]{1,2}$"), "IN-BRANCH")
        .when(user.isNotNull(), "STAFF_ASSISTED")
        .otherwise("UNKNOWN")
    )


def application_channel(loan_application: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Channel of each application from its creating user: online ids, the
    system id, one- or two-digit branch ids, other staff, unknown."""
    return loan_application.select(
        TENANT, "loan_application_id", "created_by_userid", application_channel_column(cfg).alias("channel")
    )


def application_funnel(loan_application: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per month, loan type and channel: applications, their outcomes, funded
    loans, the amount asked for and the mean days to a decision."""
    outcome = outcome_column()
    count = lambda test: F.count_if(test)
    return loan_application.groupBy(
        TENANT,
        F.trunc("application_date", "month").alias("month"),
        F.coalesce("loan_type_description", F.lit("Unknown")).alias("loan_type"),
        application_channel_column(cfg).alias("channel"),
    ).agg(
        F.count("*").alias("applications"),
        *(count(outcome == label).alias(label.lower()) for label in (*STATUS_FLAGS.values(), "Pending")),
        count(F.col("funded_flag") == 1).alias("funded"),
        F.coalesce(F.sum("loan_amount"), F.lit(0)).cast(T.DecimalType(25, 2)).alias("requested"),
        F.avg(F.datediff("action_date", "application_date")).alias("avg_days"),
    )


def loan_applications(loan_application: DataFrame, cfg: ReportConfig, ordered: bool = False) -> DataFrame:
    """Report: one row per application with status, outcome, reason, channel,
    loan type, amount, flags, officers, submission and days to decision."""
    outcome = application_outcome(loan_application, cfg)
    out = loan_application.join(outcome, [TENANT, "loan_application_id"], "left").select(
        TENANT,
        "loan_application_id",
        "member_number",
        "account_id",
        "application_date",
        "action_date",
        F.col("status_description").alias("application_status"),
        "application_outcome",
        "decision_reason",
        application_channel_column(cfg).alias("channel"),
        F.col("loan_type_description").alias("loan_type"),
        "loan_amount",
        F.coalesce(F.col("funded_flag") == 1, F.lit(False)).alias("funded"),
        F.coalesce(F.col("closed_flag") == 1, F.lit(False)).alias("closed"),
        F.coalesce(F.col("auto_approved_flag") == 1, F.lit(False)).alias("auto_approved"),
        "loan_officer_userid",
        "approving_loan_officer_userid",
        "days_to_decision",
        F.col("created_timestamp").alias("submitted_at"),
        F.col("created_by_userid").alias("submitted_by"),
    )
    if ordered:
        out = out.orderBy(F.col("application_date").desc())
    return out

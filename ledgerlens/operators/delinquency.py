"""Delinquency operators: the month-end loan book and everything measured on
it (arrears brackets, shares of the book, transitions, payment relief,
borrower segments, vintage and risk bands), the month-over-month roll,
member exposure, collections, queues, charge-off recovery and book totals,
and the two delinquency reports.

``dpd`` is the snapshot date minus the next payment date, in days.  The
month-ends are literals computed from ``as_of`` before the query runs, so the filter
on ``record_date`` is an IN list that reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ReportConfig, month_ends_before
from ..functions.columns import code, dlit, exact_pct, pct, ratio, round_ratio
from ..sources.clean import clean_eom_loan
from .loans import bureau_category

TENANT = "credit_union"
BOOK_KEY = [TENANT, "account_id", "record_date"]
DEC25 = T.DecimalType(25, 2)

# Arrears brackets by rank; rank 1 is a first payment never made.
BRACKET_LABELS = {
    0: "0 days",
    1: "First Payment Delinquency",
    2: "1-30 days",
    3: "31-60 days",
    4: "61-90 days",
    5: "91-120 days",
    6: "Over 120 days",
}
# Borrower age bands at the snapshot, in completed years.
AGE_SEGMENTS = [
    (None, 24, "Under 25"),
    (25, 34, "25-34 years"),
    (35, 44, "35-44 years"),
    (45, 54, "45-54 years"),
    (55, 64, "55-64 years"),
    (65, 74, "65-74 years"),
    (75, None, "75+ years"),
]
# Membership tenure bands at the snapshot, in completed years.
TENURE_SEGMENTS = [
    (None, 0, "New Member (<1 year)"),
    (1, 2, "Recent Member (1-2 years)"),
    (3, 5, "Established Member (3-5 years)"),
    (6, 10, "Long-term Member (6-10 years)"),
    (11, 20, "Veteran Member (11-20 years)"),
    (21, None, "Legacy Member (20+ years)"),
]
# Interest-rate tiers (percent); the gaps between tiers fall to "No Rate Data".
RATE_TIERS = [
    (None, "5.00", "Prime (≤5%)"),
    ("5.01", "8.00", "Near-Prime (5-8%)"),
    ("8.01", "12.00", "Standard (8-12%)"),
    ("12.01", "18.00", "Subprime (12-18%)"),
    ("18.00", None, "High-Risk (>18%)"),
]
# Loan age in completed months.
LOAN_AGE_BANDS = [
    (None, 6, "0-6 months"),
    (7, 12, "7-12 months"),
    (13, 24, "13-24 months"),
    (25, 36, "25-36 months"),
    (37, 60, "37-60 months"),
    (61, None, "Over 60 months"),
]
# Original term in payments.
TERM_BANDS = [
    (None, 12, "1 year or less"),
    (13, 24, "13-24 months"),
    (25, 36, "25-36 months"),
    (37, 48, "37-48 months"),
    (49, 60, "49-60 months"),
    (61, 72, "61-72 months"),
    (73, 84, "73-84 months"),
    (85, None, "Over 84 months"),
]
# Original amount; the gaps between bands fall to "No Amount Data".
AMOUNT_BANDS = [
    (None, "5000", "Micro ($0-$5K)"),
    ("5001", "15000", "Small ($5K-$15K)"),
    ("15001", "50000", "Medium ($15K-$50K)"),
    ("50001", "100000", "Large ($50K-$100K)"),
    ("100000", None, "Jumbo ($100K+)"),
]
# Ratio bands of the risk view, as (low, high, label); gaps fall through.
UTILISATION_BANDS = [
    (None, "25", "Low Utilization (≤25%)"),
    ("25.01", "50", "Moderate Utilization (25-50%)"),
    ("50.01", "75", "High Utilization (50-75%)"),
    ("75.01", "90", "Very High Utilization (75-90%)"),
    ("90", None, "Critical Utilization (>90%)"),
]
PAYDOWN_BANDS = [
    (None, "10", "Minimal Paydown (≤10%)"),
    ("10.01", "25", "Low Paydown (10-25%)"),
    ("25.01", "50", "Moderate Paydown (25-50%)"),
    ("50.01", "75", "Good Paydown (50-75%)"),
    ("75", None, "Excellent Paydown (>75%)"),
]
# Payment capacity; the first band is strict (below 1), the others inclusive.
CAPACITY_BANDS = [
    (None, "1", "Very Low Capacity (<1%)"),
    ("1", "2", "Low Capacity (1-2%)"),
    ("2.01", "4", "Moderate Capacity (2-4%)"),
    ("4.01", "8", "Good Capacity (4-8%)"),
    ("8", None, "Excellent Capacity (>8%)"),
]
LIFECYCLE_BANDS = [
    (None, "25", "Early Stage (≤25%)"),
    ("25.01", "50", "Mid-Early Stage (25-50%)"),
    ("50.01", "75", "Mid-Late Stage (50-75%)"),
    ("75", None, "Final Stage (>75%)"),
]
# Occupation groups by keyword in the upper-cased occupation, first match wins.
OCCUPATION_GROUPS = [
    (("RETIRED", "RETIREMENT"), "Retired"),
    (("STUDENT", "SCHOOL"), "Student"),
    (("TEACHER", "EDUCATION", "PROFESSOR"), "Education"),
    (("NURSE", "DOCTOR", "MEDICAL", "HEALTHCARE"), "Healthcare"),
    (("ENGINEER", "TECHNICIAN", "IT ", "COMPUTER"), "Engineering/Tech"),
    (("MANAGER", "DIRECTOR", "EXECUTIVE"), "Management"),
    (("SALES", "MARKETING"), "Sales/Marketing"),
    (("GOVERNMENT", "FEDERAL", "STATE "), "Government"),
    (("UNEMPLOYED", "NOT EMPLOYED"), "Unemployed"),
    (("HOMEMAKER", "HOUSEWIFE"), "Homemaker"),
]
# Neutral branch descriptions and size classes by member branch number.
BRANCH_DESCRIPTIONS = {
    0: "Branch 0 - Digital/Online",
    1: "Branch 1 - Main Branch",
    2: "Branch 2 - Secondary",
    3: "Branch 3 - Regional",
    4: "Branch 4 - Metropolitan",
    5: "Branch 5 - Suburban",
    6: "Branch 6 - Special Services",
}
BRANCH_SIZES = [
    ((1,), "Large Branch"),
    ((0, 4, 5), "Medium Branch"),
    ((2, 3), "Small Branch"),
    ((6,), "Specialty Branch"),
]
# Member exposure bands on the total loan balance.
EXPOSURE_BANDS = [
    (None, "10000", "Low Exposure (≤$10K)"),
    ("10001", "50000", "Medium Exposure ($10K-$50K)"),
    ("50001", "100000", "High Exposure ($50K-$100K)"),
    ("100000", None, "Very High Exposure (>$100K)"),
]


def _bands(value: Column, steps, default: str, strict_last: bool = True) -> Column:
    """Ordered (low, high, label) bands with inclusive bounds; the open last
    band is strict (``> low``), as the business rules are written."""
    expr = None
    for i, (lo, hi, label) in enumerate(steps):
        last_open = hi is None and i == len(steps) - 1
        cond = F.lit(True)
        if lo is not None:
            lit_lo = F.lit(lo).cast(T.DecimalType(18, 2)) if isinstance(lo, str) else F.lit(lo)
            cond = cond & ((value > lit_lo) if (last_open and strict_last and isinstance(lo, str)) else (value >= lit_lo))
        if hi is not None:
            lit_hi = F.lit(hi).cast(T.DecimalType(18, 2)) if isinstance(hi, str) else F.lit(hi)
            cond = cond & (value <= lit_hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


# ------------------------------------------------------------------ the book


def book_month_ends(cfg: ReportConfig, n: int | None = None):
    return month_ends_before(cfg.as_of, n or cfg.delinquency_months)


def loan_book(
    eom_loan: DataFrame,
    account: DataFrame,
    account_loan: DataFrame,
    account_types: DataFrame,
    member: DataFrame,
    entity: DataFrame,
    cfg: ReportConfig,
    months: list | None = None,
) -> DataFrame:
    """Loan snapshots on the chosen month-ends with everything the
    delinquency views read, one row per (tenant, loan, month-end).

    A snapshot is in the book when it is open, owes money, its account still
    owes money, its product (by the snapshot's type) is not a card, and the
    account, loan terms, product, member and entity rows exist in the same
    tenant.  Each of those lookups is one row per key, so joins never
    multiply snapshots; they are all equi-joins on the tenant and an id.
    """
    ends = months if months is not None else book_month_ends(cfg)
    snaps = clean_eom_loan(eom_loan.filter(F.col("record_date").isin(*ends))).filter(
        F.col("date_closed").isNull() & (F.col("balance") > 0)
    )
    types = account_types.select(
        TENANT,
        code("account_type").alias("_type"),
        F.trim("cb_loan_type").alias("cb_loan_type"),
        F.col("description").alias("product_description"),
        code("credit_card").alias("_card_flag"),
    ).dropDuplicates([TENANT, "_type"])
    snaps = (
        snaps.withColumn("_type", code("account_type"))
        .join(F.broadcast(types), [TENANT, "_type"], "inner")
        .filter(~F.coalesce(F.col("_card_flag"), F.lit("N")).isin(*cfg.card_flag_codes))
    )
    acct = account.select(
        TENANT,
        "account_id",
        "member_number",
        "account_number",
        "date_opened",
        "current_balance",
        F.col("charge_off_date").alias("account_charge_off_date"),
    ).filter(F.col("current_balance") > 0)
    terms = account_loan.select(
        TENANT,
        "account_id",
        "number_of_payments",
        "payments_per_year",
        "opening_balance",
        "highest_balance_attained",
        "interest_rate",
        "payment_periodic",
        "amount_delq",
        "last_payment_date",
        "interest_accumulated",
        "credit_score",
        "credit_score_code",
        "maturity_date",
        "loan_purpose_code_id",
        "loan_officer_userid",
    )
    people = member.select(
        TENANT,
        "member_number",
        "member_entity_id",
        "join_date",
        "branch_number",
        "number_of_accounts",
        "date_first_delinquent",
        "collection_queue_id",
        "delinquency_status_code_id",
    ).join(
        entity.select(
            TENANT,
            F.col("entity_id").alias("member_entity_id"),
            "dob",
            "gender",
            "city",
            "state",
            "zip",
            "occupation",
            "email1",
        ),
        [TENANT, "member_entity_id"],
        "inner",
    )
    return (
        snaps.join(acct, [TENANT, "account_id"], "inner")
        .join(terms, [TENANT, "account_id"], "inner")
        .join(people, [TENANT, "member_number"], "inner")
    )


def month_end_loan_book(book: DataFrame) -> DataFrame:
    """Snapshots on the last N completed month-ends that are open, owing and not cards."""
    return book.select(*BOOK_KEY, "member_number", "balance", "dpd")


# ------------------------------------------------------------------ brackets


def rank_column() -> Column:
    dpd = F.col("dpd")
    first = F.col("last_payment_date").isNull() & (dpd >= 1)
    return (
        F.when(first, 1)
        .when(dpd.isNull() | (dpd <= 0), 0)
        .when(dpd <= 30, 2)
        .when(dpd <= 60, 3)
        .when(dpd <= 90, 4)
        .when(dpd <= 120, 5)
        .otherwise(6)
        .cast(T.IntegerType())
    )


def bracket_label(rank: Column) -> Column:
    expr = None
    for r, label in BRACKET_LABELS.items():
        expr = F.when(rank == r, label) if expr is None else expr.when(rank == r, label)
    return expr


def days_late_column() -> Column:
    dpd = F.col("dpd")
    return F.when(dpd.isNull(), F.lit(None)).otherwise(F.greatest(dpd, F.lit(0))).cast(T.IntegerType())


def delinquency_brackets(book: DataFrame) -> DataFrame:
    """Days late (dpd floored at 0, NULL kept) and the arrears rank: 1 for a
    first payment never made (tested first), 0 current, 2-6 for 1-30, 31-60,
    61-90, 91-120 and over 120 days."""
    return book.select(*BOOK_KEY, days_late_column().alias("days_late"), rank_column().alias("rank"))


def first_payment_columns() -> dict[str, Column]:
    dpd = F.col("dpd")
    never = F.col("last_payment_date").isNull() & F.col("next_payment_date").isNotNull()
    missed = never & (dpd >= 1)
    band = (
        F.when(dpd.between(1, 30), "Missed 1-30 days")
        .when(dpd.between(31, 60), "Missed 31-60 days")
        .when(dpd.between(61, 90), "Missed 61-90 days")
        .when(dpd.between(91, 120), "Missed 91-120 days")
        .when(dpd > 120, "Missed Over 120 days (Critical)")
        .otherwise("Unknown")
    )
    return {
        "missed_first_payment": F.coalesce(missed, F.lit(False)),
        "first_payment_status": F.when(missed, "Missed First Payment (Overdue)")
        .when(never & (dpd == 0), "Due Today (Not Paid Yet)")
        .when(never & (dpd < 0), "No Payment Yet (Not Due)")
        .when(F.col("last_payment_date").isNotNull(), "Has Made Payment(s)")
        .otherwise("Unknown"),
        "days_overdue_first_payment": F.when(missed, dpd),
        "first_payment_overdue_band": F.when(missed, band)
        .when(never & (dpd == 0), "Due Today")
        .when(never & (dpd < 0), "Not Due Yet")
        .when(F.col("last_payment_date").isNotNull(), "Has Made Payments")
        .otherwise("No Date Data"),
    }


def first_payment_default(book: DataFrame) -> DataFrame:
    """Loans never paid and already late: flag, status (overdue, due today,
    not yet due, has paid, unknown), days overdue and 30-day band."""
    cols = first_payment_columns()
    return book.select(*BOOK_KEY, *[v.alias(k) for k, v in cols.items()])


# -------------------------------------------------------------------- shares


def month_totals(book: DataFrame) -> DataFrame:
    """Per tenant and month-end: book balance and the balance of late loans.

    The result has one row per (tenant, month-end), a number fixed by the
    tenants and the months in range, so joining it back is cheap whatever the
    book's size; the plain window over (tenant, month) would instead put a
    whole month of a large tenant into one task.  Callers broadcast it for
    the same reason: a shuffle join on (tenant, month-end) would do the same."""
    late = F.col("dpd") > 0
    return book.groupBy(TENANT, "record_date").agg(
        F.sum("balance").alias("_total"),
        F.sum(F.when(late, F.col("balance"))).alias("_late_total"),
    )


def share_columns() -> dict[str, Column]:
    late = F.col("dpd") > 0
    return {
        "share": ratio(F.col("balance"), F.col("_total")),
        "late_share": F.when(late, ratio(F.col("balance"), F.col("_late_total"))),
    }


def portfolio_balance_share(book: DataFrame) -> DataFrame:
    """Each loan's fraction of its tenant-month's book balance, and of the
    late balance for late loans (NULL otherwise).  Never mixes tenants."""
    cols = share_columns()
    return book.join(F.broadcast(month_totals(book)), [TENANT, "record_date"], "left").select(
        *BOOK_KEY, *[v.alias(k) for k, v in cols.items()]
    )


# --------------------------------------------------------------- transitions


def movement(rank: Column, previous: Column) -> Column:
    return (
        F.when(previous.isNull(), "New")
        .when(rank > previous, "Deteriorated")
        .when(rank < previous, "Improved")
        .otherwise("Unchanged")
    )


def delinquency_transitions(brackets: DataFrame) -> DataFrame:
    """Each snapshot's rank against the same loan's previous snapshot in the
    book (missing months skipped); a loan's first row in range is New."""
    w = Window.partitionBy(TENANT, "account_id").orderBy("record_date")
    prev = F.lag("rank").over(w)
    return brackets.select(*BOOK_KEY, "rank", prev.alias("previous_rank")).withColumn(
        "movement", movement(F.col("rank"), F.col("previous_rank"))
    )


# ---------------------------------------------------------------- deferments


def _month_end_array(month_ends) -> Column:
    """The book's month-ends as an array literal, oldest first."""
    return F.array(*[dlit(d) for d in sorted(month_ends)])


def _deferments_by_month_end(loan_deferment: DataFrame, month_ends) -> DataFrame:
    """The deferment that covers each loan at each month-end.

    Each deferment is expanded to the month-ends it covers (at most one row
    per month-end, so the work stays linear in the deferments), and the
    covering one is chosen with a map-side partial ``max_by``.  No snapshot is
    paired with every deferment of its loan."""
    start = F.col("start_date")
    end = F.col("end_deferment_date")
    covered = loan_deferment.select(
        TENANT,
        "account_id",
        F.explode(
            F.filter(_month_end_array(month_ends), lambda m: (start <= m) & (end.isNull() | (end >= m)))
        ).alias("record_date"),
        start.alias("_start"),
        end.alias("_end"),
        F.col("created_timestamp").alias("_created"),
    )
    order = F.struct(F.col("_start"), F.col("_end").isNull(), F.col("_end"), F.col("_created"))
    return covered.groupBy(*BOOK_KEY).agg(F.max_by(F.struct("_start", "_end"), order).alias("_deferment"))


def _deferment_columns() -> dict[str, Column]:
    start, end = F.col("_deferment._start"), F.col("_deferment._end")
    return {
        "has_deferment": F.col("_deferment").isNotNull(),
        "deferment_start": start,
        "deferment_end": end,
        "duration_days": F.datediff(F.coalesce(end, F.col("record_date")), start),
    }


def deferment_at_snapshot(book: DataFrame, loan_deferment: DataFrame, month_ends) -> DataFrame:
    """The deferment covering each snapshot (start <= date <= end, NULL end
    open).  With several, the latest start wins, then the latest end (NULL
    latest), then the latest creation time.  ``month_ends`` are the dates the
    book was built on."""
    best = _deferments_by_month_end(loan_deferment, month_ends)
    return book.select(*BOOK_KEY).join(best, BOOK_KEY, "left").select(
        *BOOK_KEY, *[v.alias(k) for k, v in _deferment_columns().items()]
    )


def _skips_by_month_end(loan_skip_payment: DataFrame, month_ends) -> DataFrame:
    """What each loan had skipped by each month-end.

    Every skip is expanded once per month-end with its three tests (on or
    before, recent, still to come) and aggregated map-side first, so the work
    is linear in the skips."""
    rd = F.col("record_date")
    p = F.col("payment_to_skip")
    per_end = loan_skip_payment.select(
        TENANT,
        "account_id",
        F.explode(_month_end_array(month_ends)).alias("record_date"),
        p,
        "fee_amount",
        "skip_completed",
    )
    upto = p <= rd
    recent = (p >= F.add_months(rd, -3)) & upto
    return per_end.groupBy(*BOOK_KEY).agg(
        F.count_if(upto).alias("_skips"),
        F.sum(F.when(upto, F.col("fee_amount"))).cast(DEC25).alias("skip_fees"),
        F.max(F.when(upto, p)).alias("last_skip_date"),
        F.when(F.count_if(recent) > 0, 1).otherwise(0).alias("_recent_skip"),
        F.max(F.when(recent, p)).alias("recent_skip_date"),
        F.when(
            F.max(p.isNotNull()),
            F.max(F.when((F.col("skip_completed") == 0) & (p >= rd), 1).otherwise(0)),
        ).alias("has_active_skip"),
    )


def _skip_columns() -> dict[str, Column]:
    return {
        "skip_count": F.coalesce(F.col("_skips"), F.lit(0).cast(T.LongType())),
        "skip_fees": F.col("skip_fees"),
        "last_skip_date": F.col("last_skip_date"),
        "has_recent_skip": F.coalesce(F.col("_recent_skip"), F.lit(0)),
        "recent_skip_date": F.col("recent_skip_date"),
        "has_active_skip": F.col("has_active_skip"),
    }


def skip_payments_at_snapshot(book: DataFrame, loan_skip_payment: DataFrame, month_ends) -> DataFrame:
    """Skip-payment history up to each snapshot: count, fees and last date
    of skips on or before it, whether one fell in the 3 months before it (and
    its date), and whether an uncompleted skip falls on or after it.  With no
    skips at all, count and recent flag are 0 and fees, dates and the active
    flag are NULL.  ``month_ends`` are the dates the book was built on."""
    skips = _skips_by_month_end(loan_skip_payment, month_ends)
    return book.select(*BOOK_KEY).join(skips, BOOK_KEY, "left").select(
        *BOOK_KEY, *[v.alias(k) for k, v in _skip_columns().items()]
    )


RELIEF_LABELS = [
    "DEFERRED (Active)",
    "SKIP PAYMENT (Active)",
    "SKIP PAYMENT (Recent - Last 3 months)",
    "DEFERRED (Recently Completed)",
    "Has Deferment/Skip History",
    "No Deferment/Skip",
]


def relief_columns() -> dict[str, Column]:
    rd = F.col("record_date")
    has_def = F.coalesce(F.col("has_deferment"), F.lit(False))
    end = F.col("deferment_end")
    def_active = has_def & (end.isNull() | (end >= rd))
    skip_active = F.coalesce(F.col("has_active_skip") == 1, F.lit(False))
    skip_recent = F.coalesce(F.col("has_recent_skip") == 1, F.lit(False))
    def_recent_end = has_def & (end < rd) & (end >= F.add_months(rd, -6))
    history = has_def | (F.coalesce(F.col("skip_count"), F.lit(0)) > 0)
    status = (
        F.when(def_active, RELIEF_LABELS[0])
        .when(skip_active, RELIEF_LABELS[1])
        .when(skip_recent, RELIEF_LABELS[2])
        .when(F.coalesce(def_recent_end, F.lit(False)), RELIEF_LABELS[3])
        .when(history, RELIEF_LABELS[4])
        .otherwise(RELIEF_LABELS[5])
    )
    return {
        "relief_status": status,
        "any_active_relief": (def_active | skip_active | skip_recent),
    }


def with_relief(book: DataFrame, loan_deferment: DataFrame, loan_skip_payment: DataFrame, month_ends) -> DataFrame:
    """The book's rows with their deferment and skip payments."""
    joined = book.join(_deferments_by_month_end(loan_deferment, month_ends), BOOK_KEY, "left").join(
        _skips_by_month_end(loan_skip_payment, month_ends), BOOK_KEY, "left"
    )
    return joined.withColumns(_deferment_columns() | _skip_columns()).drop("_deferment", "_skips", "_recent_skip")


def payment_relief_status(
    book: DataFrame, loan_deferment: DataFrame, loan_skip_payment: DataFrame, month_ends
) -> DataFrame:
    """Relief status of each snapshot: an active deferment, an active skip, a
    skip in the last 3 months, a recently ended deferment, any history, or
    none; and whether any of the first three applies.  ``month_ends`` are the
    dates the book was built on."""
    cols = relief_columns()
    return with_relief(book, loan_deferment, loan_skip_payment, month_ends).select(
        *BOOK_KEY, *[v.alias(k) for k, v in cols.items()]
    )


# ------------------------------------------------------------------ segments


def _year_bands(years: Column, steps, unknown: str) -> Column:
    expr = F.when(years.isNull(), unknown)
    for lo, hi, label in steps:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (years >= lo)
        if hi is not None:
            cond = cond & (years <= hi)
        expr = expr.when(cond, label)
    return expr.otherwise(unknown)


def rate_tier(rate: Column) -> Column:
    return _bands(rate, RATE_TIERS, "No Rate Data")


def segment_columns() -> dict[str, Column]:
    rd = F.col("record_date")
    age = F.timestamp_diff("YEAR", F.col("dob"), rd).cast(T.IntegerType())
    tenure = F.timestamp_diff("YEAR", F.col("join_date"), rd).cast(T.IntegerType())
    g = F.upper(F.trim("gender"))
    return {
        "member_age_years": age,
        "age_segment": _year_bands(age, AGE_SEGMENTS, "Age Unknown"),
        "member_tenure_years": tenure,
        "tenure_segment": _year_bands(tenure, TENURE_SEGMENTS, "Unknown Tenure"),
        "gender_segment": F.when(g == "M", "Male")
        .when(g == "F", "Female")
        .when(g == "O", "Other")
        .when(g.isNull() | (g == ""), "Unknown")
        .otherwise("Other"),
        "rate_tier": rate_tier(F.col("interest_rate")),
    }


def borrower_segments(book: DataFrame) -> DataFrame:
    """Age and membership tenure at the snapshot in completed years, gender
    (N counts as other here) and interest-rate tier of each borrower."""
    cols = segment_columns()
    return book.select(*BOOK_KEY, *[v.alias(k) for k, v in cols.items()])


def vintage_columns() -> dict[str, Column]:
    age = F.timestamp_diff("MONTH", F.col("date_opened"), F.col("record_date")).cast(T.IntegerType())
    term = F.col("number_of_payments")
    term_band = F.when(term.isNull() | (term == 0), "No Term Data").when(term >= 999, "Line of Credit")
    for lo, hi, label in TERM_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (term >= lo)
        if hi is not None:
            cond = cond & (term <= hi)
        term_band = term_band.when(cond, label)
    return {
        "loan_age_months": age,
        "loan_age_band": F.when(F.col("date_opened").isNull(), "No Account Data").otherwise(
            _year_bands(age, LOAN_AGE_BANDS, "Unknown")
        ),
        "original_term": term,
        "term_band": term_band.otherwise("Other Term"),
        "original_amount": F.col("opening_balance"),
        "amount_band": _bands(F.col("opening_balance"), AMOUNT_BANDS, "No Amount Data"),
    }


def loan_vintage_bands(book: DataFrame) -> DataFrame:
    """Loan age in completed months and its band, term band (999 up is a
    credit line) and original-amount band."""
    cols = vintage_columns()
    return book.select(*BOOK_KEY, *[v.alias(k) for k, v in cols.items()])


def risk_columns() -> dict[str, Column]:
    bal = F.col("balance")
    ob = F.col("opening_balance")
    pay = F.col("payment_periodic")
    term = F.col("number_of_payments")
    age = F.timestamp_diff("MONTH", F.col("date_opened"), F.col("record_date"))
    util = F.when(ob > 0, pct(bal, ob))
    paydown = F.when(ob > 0, pct(ob - bal, ob))
    capacity = F.when((bal > 0) & (pay > 0), pct(pay, bal))
    progress = F.when(term > 0, pct(age, term))
    # Bands and the risk level compare exact decimal ratios with their edges.
    util_any = exact_pct(bal, ob)
    cap_any = exact_pct(pay, bal)
    risk = (
        F.when((ob == 0) | (bal == 0) | (pay == 0), "Insufficient Data")
        .when((util_any > 90) & (cap_any < 2), "High Risk")
        .when((util_any > 75) & (cap_any < 3), "Elevated Risk")
        .when((util_any < 50) & (cap_any > 4), "Low Risk")
        .otherwise("Moderate Risk")
    )
    return {
        "utilisation_pct": F.round(util, 6),
        "utilisation_band": F.when(ob == 0, "No Data").otherwise(_bands(util_any, UTILISATION_BANDS, "Unknown")),
        "paydown_pct": F.round(paydown, 6),
        "paydown_band": F.when(ob == 0, "No Data").otherwise(
            _bands(exact_pct(ob - bal, ob), PAYDOWN_BANDS, "Unknown")
        ),
        "payment_to_balance_pct": F.round(capacity, 6),
        "capacity_band": F.when((bal == 0) | (pay == 0), "No Data")
        .when(cap_any < 1, CAPACITY_BANDS[0][2])
        .otherwise(_bands(cap_any, CAPACITY_BANDS[1:], "Unknown")),
        "term_elapsed_pct": F.round(progress, 6),
        "lifecycle_band": F.when(term == 0, "No Term Data").otherwise(
            _bands(exact_pct(age, term), LIFECYCLE_BANDS, "Unknown")
        ),
        "risk_level": risk,
    }


def loan_risk_ratios(book: DataFrame) -> DataFrame:
    """Utilisation, paydown, payment-to-balance and term-elapsed ratios (%)
    with their bands, and a combined risk level.  Band edges have gaps, as
    the business rules do (25.004 falls to Unknown)."""
    cols = risk_columns()
    return book.select(*BOOK_KEY, *[v.alias(k) for k, v in cols.items()])


def context_columns(cfg: ReportConfig) -> dict[str, Column]:
    bn = F.col("branch_number")
    desc = None
    for k, v in BRANCH_DESCRIPTIONS.items():
        desc = F.when(bn == k, v) if desc is None else desc.when(bn == k, v)
    desc = desc.when(bn >= 7, "Branch 7+ - Other Locations").otherwise("Unknown Branch")
    size = None
    for nums, label in BRANCH_SIZES:
        size = F.when(bn.isin(*nums), label) if size is None else size.when(bn.isin(*nums), label)
    state = F.upper(F.trim("state"))
    occ = F.upper(F.coalesce(F.col("occupation"), F.lit("")))
    group = None
    for words, label in OCCUPATION_GROUPS:
        cond = None
        for w in words:
            c = occ.contains(w)
            cond = c if cond is None else (cond | c)
        group = F.when(cond, label) if group is None else group.when(cond, label)
    group = group.when(F.coalesce(F.col("occupation"), F.lit("")) == "", "Unknown Occupation").otherwise(
        "Other Occupation"
    )
    n = F.col("number_of_accounts")
    return {
        "branch_description": desc,
        "branch_size": size.otherwise("Other Size"),
        "member_zip5": F.substring(F.trim("zip"), 1, 5),
        "state_class": F.when(state == cfg.home_state, "Home State Resident")
        .when(state.isin(*cfg.major_states), "Major Out-of-State")
        .when(state.isNotNull() & (state != ""), "Other Out-of-State")
        .otherwise("Unknown State"),
        "occupation_group": group,
        "delinquency_history": F.when(
            F.col("date_first_delinquent").isNotNull(), "Has Delinquency History"
        ).otherwise("No Known Delinquency History"),
        "account_count_band": F.when(n <= 1, "Single Product (1 account)")
        .when(n.between(2, 3), "Multi-Product (2-3 accounts)")
        .when(n.between(4, 6), "High Engagement (4-6 accounts)")
        .when(n > 6, "Very High Engagement (7+ accounts)")
        .otherwise("Unknown Engagement"),
    }


def borrower_context(book: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Branch label and size, five-digit zip, home / major / other state,
    occupation group by keyword, earlier delinquency and account-count band."""
    cols = context_columns(cfg)
    return book.select(*BOOK_KEY, *[v.alias(k) for k, v in cols.items()])


# ---------------------------------------------------------------------- roll


def delinquency_roll(book: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Each loan in the book at m1 (the month-end before last) against m2
    (the last month-end): ranks in both, Paid Off when absent from the m2
    book, else Deteriorated, Improved or Unchanged, and a deterioration flag."""
    m2, m1 = book_month_ends(cfg, 2)
    # The book holds one row per (tenant, loan, month-end), so both months'
    # ranks come from one aggregate per loan instead of joining the book to
    # itself: one read of the book and one shuffle, combined map-side.
    rd = F.col("record_date")
    rank = rank_column()
    j = (
        book.filter(rd.isin(dlit(m1), dlit(m2)))
        .groupBy(TENANT, "account_id")
        .agg(
            F.max(rd == dlit(m1)).alias("_in_m1"),
            F.max(F.when(rd == dlit(m1), rank)).alias("rank_m1"),
            F.max(F.when(rd == dlit(m2), rank)).alias("rank_m2"),
        )
        .filter(F.col("_in_m1"))
    )
    roll = (
        F.when(F.col("rank_m2").isNull(), "Paid Off")
        .when(F.col("rank_m2") > F.col("rank_m1"), "Deteriorated")
        .when(F.col("rank_m2") < F.col("rank_m1"), "Improved")
        .otherwise("Unchanged")
    )
    return j.select(
        TENANT,
        "account_id",
        "rank_m1",
        "rank_m2",
        roll.alias("roll"),
        F.when(roll == "Deteriorated", 1).otherwise(0).cast(T.IntegerType()).alias("deteriorated"),
    )


# ------------------------------------------------------------------ exposure


def member_loan_exposure(eom_loan: DataFrame, account: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per member at the last month-end, cards included: loans still open and
    owing, balance, late balance, worst dpd (may be negative), late loans and
    a several-late flag.  Repeated snapshots count once."""
    m2 = book_month_ends(cfg, 1)[0]
    owed = F.col("date_closed").isNull() & (F.col("balance") > 0)
    snaps = clean_eom_loan(eom_loan.filter((F.col("record_date") == dlit(m2)) & owed))
    owners = account.select(TENANT, "account_id", "member_number")
    late = F.col("dpd") > 0
    agg = (
        snaps.join(owners, [TENANT, "account_id"], "inner")
        .groupBy(TENANT, "member_number")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("balance").cast(DEC25).alias("balance"),
            F.coalesce(F.sum(F.when(late, F.col("balance"))), F.lit(0)).cast(DEC25).alias("late_balance"),
            F.max("dpd").alias("worst_dpd"),
            F.count_if(late).alias("late_loans"),
        )
    )
    return agg.withColumn("several_late", F.col("late_loans") > 1)


def exposure_band(total: Column) -> Column:
    return _bands(total, EXPOSURE_BANDS, "Unknown")


# --------------------------------------------------------------- collections


def collection_activity(collection_history: DataFrame, actions: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per loan over the 90 days before ``as_of``: contacts, contact days,
    promises, promised and paid sums, the latest contact with its age, its
    action (UNSPECIFIED without one) and the latest non-NULL user, promises
    due in the next 30 days, and paid / promised %."""
    as_of = dlit(cfg.as_of)
    acts = actions.select(
        TENANT, "collection_custom_action_id", F.col("description").alias("_action")
    ).dropDuplicates([TENANT, "collection_custom_action_id"])
    h = collection_history.filter(
        F.col("created_timestamp") >= F.date_sub(as_of, 90).cast(T.TimestampNTZType())
    ).join(F.broadcast(acts), [TENANT, "collection_custom_action_id"], "left")
    ts = F.col("created_timestamp")
    promise = F.col("promise_to_pay") == 1
    due = promise & (F.col("promise_to_pay_date") >= as_of) & (F.col("promise_to_pay_date") <= F.date_add(as_of, 30))
    user = F.col("created_by_userid")
    agg = h.groupBy(TENANT, "account_id").agg(
        F.count(F.lit(1)).alias("contacts_90d"),
        F.count_distinct(F.to_date(ts)).alias("contact_days_90d"),
        F.count_if(promise).alias("promises_90d"),
        F.sum("promise_to_pay_amt").cast(DEC25).alias("promised_90d"),
        F.sum("actual_amount_paid").cast(DEC25).alias("collected_90d"),
        F.max(ts).alias("last_contact"),
        F.max_by(F.coalesce("custom_action_description", "_action", F.lit("UNSPECIFIED")), ts).alias("last_action"),
        F.max_by(user, F.when(user.isNotNull(), F.struct(ts, user))).alias("last_user"),
        F.coalesce(F.sum(F.when(due, F.col("promise_to_pay_amt"))), F.lit(0)).cast(DEC25).alias("promises_due_30d"),
    )
    return agg.select(
        "*",
        F.datediff(as_of, F.to_date("last_contact")).alias("days_since_contact"),
        F.when(
            F.col("promised_90d") > 0, round_ratio(F.col("collected_90d") * F.lit(100), F.col("promised_90d"), 2, 2, 2)
        ).alias("effectiveness_pct"),
    )


def collection_queue_status(bridge: DataFrame, queues: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Each collection queue an account is in: queue name, day limits,
    manual and keep flags, date added and days in the queue."""
    q = queues.select(
        TENANT,
        "collection_queue_id",
        F.col("description").alias("queue_name"),
        F.col("days_delinquent_beg").alias("queue_min_days"),
        F.col("days_delinquent_end").alias("queue_max_days"),
    ).dropDuplicates([TENANT, "collection_queue_id"])
    return bridge.join(F.broadcast(q), [TENANT, "collection_queue_id"], "inner").select(
        TENANT,
        "account_id",
        "collection_queue_id",
        "queue_name",
        "queue_min_days",
        "queue_max_days",
        F.coalesce(F.col("manually_added") == 1, F.lit(False)).alias("manually_added"),
        F.coalesce(F.col("keep_in_queue") == 1, F.lit(False)).alias("keep_in_queue"),
        F.col("created_timestamp").alias("date_added"),
        F.datediff(dlit(cfg.as_of), F.to_date("created_timestamp")).alias("days_in_queue"),
    )


def latest_queue(queue_status: DataFrame) -> DataFrame:
    """One queue per account: the latest entry, other columns breaking ties."""
    order = F.struct("date_added", "collection_queue_id")
    cols = [c for c in queue_status.columns if c not in (TENANT, "account_id")]
    best = queue_status.groupBy(TENANT, "account_id").agg(F.max_by(F.struct(*cols), order).alias("_q"))
    return best.select(TENANT, "account_id", *[F.col(f"_q.{c}").alias(c) for c in cols])


def charge_off_recovery(account: DataFrame, charge_off: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Charged-off accounts: days since charge-off, recovered principal,
    interest and fees and their total (NULL if any part is), principal
    recovery % (0 without an original principal) and the recovery status."""
    co = charge_off.dropDuplicates([TENANT, "account_id"])
    j = account.filter(F.col("charge_off_date").isNotNull()).select(TENANT, "account_id", "charge_off_date").join(
        co, [TENANT, "account_id"], "left"
    )
    op = F.col("original_principal")
    status = code("status")
    bk = F.col("bankruptcy")
    return j.select(
        TENANT,
        "account_id",
        "charge_off_date",
        F.datediff(dlit(cfg.as_of), F.col("charge_off_date")).alias("days_since_chargeoff"),
        F.col("original_principal").alias("chargeoff_original_principal"),
        F.col("principal").alias("chargeoff_current_principal"),
        "recovered_principal",
        "recovered_interest",
        "recovered_fees",
        (F.col("recovered_principal") + F.col("recovered_interest") + F.col("recovered_fees"))
        .cast(DEC25)
        .alias("total_recovered"),
        F.when(op > 0, round_ratio(F.col("recovered_principal") * F.lit(100), op, 2, 2, 2))
        .otherwise(F.lit(0).cast(T.DecimalType(18, 2)))
        .alias("recovery_rate_pct"),
        F.when(F.col("collection_agency_id").isNotNull(), "Placed with Agency")
        .when(bk.isNotNull() & (F.trim(bk) != ""), "Bankruptcy")
        .when(status == "C", "Closed")
        .when(status == "A", "Active")
        .otherwise("Other")
        .alias("recovery_status"),
        F.col("last_payment_date").alias("chargeoff_last_payment_date"),
    )


# ----------------------------------------------------------- deferment status


def deferment_status(loan_deferment: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Every deferment with a start date, as of ``as_of``: open-ended, active
    (an end on or after ``as_of``, a future start included), ended within 6
    months, or older; duration to the end or to ``as_of``; audit fields."""
    as_of = dlit(cfg.as_of)
    end = F.col("end_deferment_date")
    d = loan_deferment.filter(F.col("start_date").isNotNull())
    return d.select(
        TENANT,
        "account_id",
        "start_date",
        "end_deferment_date",
        F.when(end.isNull(), "Active (No End Date)")
        .when(end >= as_of, "Active Deferment")
        .when(end >= F.add_months(as_of, -6), "Recently Completed (<6 months)")
        .otherwise("Historical Deferment (>6 months ago)")
        .alias("deferment_status"),
        F.datediff(F.coalesce(end, as_of), F.col("start_date")).alias("duration_days"),
        F.col("fully_processed").alias("fully_processed"),
        F.col("interest_accrued").alias("interest_accrued"),
        F.col("date_of_first_delinquency").alias("delinquent_before_deferment"),
        "account_status_prior_to_deferment",
        F.col("created_timestamp").alias("created_date"),
        F.col("created_by_userid").alias("created_by"),
    )


def latest_deferment(statuses: DataFrame) -> DataFrame:
    """One deferment per loan: the latest by start, other columns breaking ties."""
    cols = [c for c in statuses.columns if c not in (TENANT, "account_id")]
    order = F.struct("start_date", F.col("end_deferment_date").isNull(), "end_deferment_date", "created_date")
    best = statuses.groupBy(TENANT, "account_id").agg(F.max_by(F.struct(*cols), order).alias("_d"))
    return best.select(TENANT, "account_id", *[F.col(f"_d.{c}").alias(c) for c in cols])


def skip_payment_summary(loan_skip_payment: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per loan, skips from 12 months before ``as_of`` on (future ones too):
    count, extensions, last date, fees, completed, an active flag (an
    uncompleted skip on or after ``as_of``), and the latest date and a flag
    for skips in the last 3 months."""
    as_of = dlit(cfg.as_of)
    p = F.col("payment_to_skip")
    recent = p >= F.add_months(as_of, -3)
    s = loan_skip_payment.filter(p >= F.add_months(as_of, -12))
    return s.groupBy(TENANT, "account_id").agg(
        F.count(F.lit(1)).alias("total_skip_payments"),
        F.sum("number_of_extensions").alias("total_extensions"),
        F.max(p).alias("last_skip_payment_date"),
        F.sum("fee_amount").cast(DEC25).alias("total_skip_fees"),
        F.count_if(F.col("skip_completed") == 1).alias("completed_skips"),
        F.max(F.when((F.col("skip_completed") == 0) & (p >= as_of), 1).otherwise(0)).alias("has_active_skip_payment"),
        F.max(F.when(recent, p)).alias("recent_skip_payment_date"),
        F.max(F.when(recent, 1).otherwise(0)).alias("has_recent_skip_payment"),
    )


# --------------------------------------------------------------- book totals


def portfolio_delinquency_summary(book: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Book totals at m1 and m2 per tenant: loans, balance, late loans, late
    balance and both percentages (NULL on a zero base)."""
    m2, m1 = book_month_ends(cfg, 2)
    late = F.col("dpd") > 0
    agg = (
        book.filter(F.col("record_date").isin(m1, m2))
        .groupBy(TENANT, "record_date")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.sum("balance").cast(DEC25).alias("balance"),
            F.count_if(late).alias("late_loans"),
            F.coalesce(F.sum(F.when(late, F.col("balance"))), F.lit(0)).cast(DEC25).alias("late_balance"),
        )
    )
    return agg.select(
        "*",
        pct(F.col("late_loans"), F.col("loans")).alias("late_loans_pct"),
        pct(F.col("late_balance"), F.col("balance")).alias("late_balance_pct"),
    )


def portfolio_delinquency_change(summary: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per tenant, m2 minus m1 for the four totals (a missing month counts as
    0), and the % change of the late balance and late loans (NULL on a zero
    m1 base).  Both months are pivoted in one aggregate."""
    m2, m1 = book_month_ends(cfg, 2)
    is1 = F.col("record_date") == dlit(m1)
    is2 = F.col("record_date") == dlit(m2)
    zero = F.lit(0)
    p = summary.groupBy(TENANT).agg(
        *[F.coalesce(F.sum(F.when(is1, F.col(c))), zero).alias(f"{c}_1") for c in ("loans", "balance", "late_loans", "late_balance")],
        *[F.coalesce(F.sum(F.when(is2, F.col(c))), zero).alias(f"{c}_2") for c in ("loans", "balance", "late_loans", "late_balance")],
    )
    d_late_bal = (F.col("late_balance_2") - F.col("late_balance_1")).cast(DEC25)
    d_late_loans = (F.col("late_loans_2") - F.col("late_loans_1")).cast(T.LongType())
    return p.select(
        TENANT,
        (F.col("loans_2") - F.col("loans_1")).cast(T.LongType()).alias("loans_delta"),
        (F.col("balance_2") - F.col("balance_1")).cast(DEC25).alias("balance_delta"),
        d_late_loans.alias("late_loans_delta"),
        d_late_bal.alias("late_balance_delta"),
        pct(d_late_bal, F.col("late_balance_1")).alias("late_balance_change_pct"),
        pct(d_late_loans, F.col("late_loans_1")).alias("late_loans_change_pct"),
    )


# ------------------------------------------------------------------- reports


def delinquency_history(
    book: DataFrame,
    loan_deferment: DataFrame,
    loan_skip_payment: DataFrame,
    contacts: DataFrame,
    cfg: ReportConfig,
    ordered: bool = False,
) -> DataFrame:
    """Report: each loan at each of the last 12 month-ends with arrears,
    movement against its previous snapshot, share of the book, deferment and
    skip relief and borrower segments.

    The shares come from per-month totals broadcast back; the previous rank
    is a lag over (tenant, loan), so no snapshot is joined to itself; relief
    comes from deferments and skips expanded to the book's month-ends and
    aggregated per snapshot, then equi-joined.
    """
    w = Window.partitionBy(TENANT, "account_id").orderBy("record_date")
    rank = rank_column()
    base = book.join(F.broadcast(month_totals(book)), [TENANT, "record_date"], "left").withColumn("rank", rank)
    base = base.withColumn("previous_rank", F.lag("rank").over(w))
    base = with_relief(base, loan_deferment, loan_skip_payment, book_month_ends(cfg)).join(contacts, [TENANT, "member_number"], "left")
    shares = share_columns()
    fp = first_payment_columns()
    seg = segment_columns()
    rel = relief_columns()
    rd = F.col("record_date")
    end = F.col("deferment_end")
    out = base.select(
        *BOOK_KEY,
        F.concat(F.date_format(rd, "yyyy-MM"), F.lit("-"), F.col("account_id").cast("string")).alias("id_general"),
        F.date_format(rd, "yyyy-MM").alias("period"),
        F.col("account_number").alias("loan_account_number"),
        F.col("date_opened").alias("date_loan_opened"),
        F.col("balance").alias("loan_balance"),
        F.round(shares["share"], 10).alias("loan_balance_pct_month"),
        F.round(shares["late_share"], 10).alias("loan_balance_pct_delinquent"),
        "cb_loan_type",
        bureau_category(F.col("cb_loan_type")).alias("loan_main_category"),
        F.col("number_of_payments").alias("loan_months_term"),
        *[v.alias(k) for k, v in fp.items()],
        "last_payment_date",
        days_late_column().alias("days_delinquency"),
        bracket_label(F.col("rank")).alias("bracket_delinquency"),
        F.col("rank").alias("current_rank"),
        F.col("previous_rank"),
        movement(F.col("rank"), F.col("previous_rank")).alias("delinquency_movement"),
        "credit_score",
        "next_payment_date",
        F.col("member_entity_id").alias("member_id"),
        "member_number",
        F.col("phone").alias("member_phone"),
        F.col("email").alias("member_email"),
        seg["gender_segment"].alias("member_gender"),
        seg["age_segment"].alias("member_age_category"),
        seg["tenure_segment"].alias("member_tenure_category"),
        "credit_score_code",
        seg["rate_tier"].alias("interest_rate_category"),
        F.when(F.col("has_deferment"), 1).otherwise(0).alias("has_loan_deferment"),
        F.col("deferment_start").alias("deferment_start_date"),
        F.col("deferment_end").alias("deferment_end_date"),
        F.when(end.isNull(), "Active (No End Date)")
        .when(end >= rd, "Active Deferment")
        .when(end >= F.add_months(rd, -6), "Recently Completed (<6 months)")
        .otherwise("Historical Deferment (>6 months ago)")
        .alias("deferment_status"),
        F.col("duration_days").alias("deferment_duration_days"),
        F.col("skip_count").alias("total_skip_payments"),
        F.col("skip_fees").alias("total_skip_fees"),
        F.col("last_skip_date").alias("last_skip_payment_date"),
        F.col("has_active_skip").alias("has_active_skip_payment"),
        F.col("has_recent_skip").alias("has_recent_skip_payment"),
        F.col("recent_skip_date").alias("recent_skip_payment_date"),
        rel["relief_status"].alias("deferment_skip_status"),
        F.when(rel["any_active_relief"], 1).otherwise(0).alias("has_any_active_deferment"),
    )
    if ordered:
        out = out.orderBy(F.col("record_date").desc(), "account_id")
    return out


def delinquency_month_over_month(
    book: DataFrame,
    eom_loan: DataFrame,
    account: DataFrame,
    loan_deferment: DataFrame,
    loan_skip_payment: DataFrame,
    collection_history: DataFrame,
    collection_actions: DataFrame,
    queue_bridge: DataFrame,
    queues: DataFrame,
    charge_off: DataFrame,
    contacts: DataFrame,
    cfg: ReportConfig,
    ordered: bool = False,
) -> DataFrame:
    """Report: each loan in the m1 book compared with m2, with vintage, risk
    ratios, borrower context and segments, the roll, member exposure,
    collections, the latest queue entry, charge-off recovery, the latest
    deferment, skip payments, relief status and the book totals of both
    months with their change.

    Everything keyed by loan is joined once on (tenant, account); the member
    exposure on (tenant, member); the per-tenant totals (one row per tenant)
    last, broadcast, since a shuffle on the tenant alone would send a whole
    institution's loans to one task.
    """
    m2, m1 = book_month_ends(cfg, 2)
    book2 = book.filter(F.col("record_date").isin(m1, m2))
    c1 = book2.filter(F.col("record_date") == dlit(m1))
    roll = delinquency_roll(book2, cfg)
    exposure = member_loan_exposure(eom_loan, account, cfg).select(
        TENANT,
        "member_number",
        F.col("loans").alias("member_total_loans"),
        F.col("balance").alias("member_total_loan_balance"),
        F.col("late_balance").alias("member_total_delinquent_balance"),
        F.col("worst_dpd").alias("member_worst_delinquency_days"),
        F.col("late_loans").alias("member_delinquent_loan_count"),
        F.col("several_late").alias("has_multiple_delinquent_loans"),
    )
    # Only loans of the m1 book appear; the rest of each history stays out of the aggregates.
    loans = c1.select(TENANT, "account_id")
    of_book = lambda rows: rows.join(loans, [TENANT, "account_id"], "left_semi")
    collections = collection_activity(of_book(collection_history), collection_actions, cfg)
    queue = latest_queue(collection_queue_status(of_book(queue_bridge), queues, cfg)).withColumnRenamed(
        "collection_queue_id", "current_queue_id"
    )
    recovery = charge_off_recovery(account, of_book(charge_off), cfg)
    deferment = latest_deferment(deferment_status(of_book(loan_deferment), cfg)).select(
        TENANT,
        "account_id",
        F.col("start_date").alias("deferment_start_date"),
        "end_deferment_date",
        F.col("deferment_status").alias("current_deferment_status"),
        F.col("duration_days").alias("deferment_duration_days"),
    )
    skips = skip_payment_summary(of_book(loan_skip_payment), cfg)
    summary = portfolio_delinquency_summary(book2, cfg)
    totals = summary.groupBy(TENANT).agg(
        *[F.max(F.when(F.col("record_date") == dlit(m), F.col(c))).alias(f"{c}_{tag}")
          for m, tag in ((m1, "m1"), (m2, "m2"))
          for c in ("loans", "balance", "late_loans", "late_balance", "late_loans_pct", "late_balance_pct")]
    )
    # The change from m1 to m2 comes from the same per-tenant totals (a
    # missing month counts as 0), so the book summary is computed once.
    zero = F.lit(0)
    d_late_bal = (F.coalesce(F.col("late_balance_m2"), zero) - F.coalesce(F.col("late_balance_m1"), zero)).cast(DEC25)
    d_late_loans = (F.coalesce(F.col("late_loans_m2"), zero) - F.coalesce(F.col("late_loans_m1"), zero)).cast(
        T.LongType()
    )
    totals = totals.select(
        "*",
        (F.coalesce(F.col("loans_m2"), zero) - F.coalesce(F.col("loans_m1"), zero)).cast(T.LongType()).alias(
            "loans_delta"
        ),
        (F.coalesce(F.col("balance_m2"), zero) - F.coalesce(F.col("balance_m1"), zero)).cast(DEC25).alias(
            "balance_delta"
        ),
        d_late_loans.alias("late_loans_delta"),
        d_late_bal.alias("late_balance_delta"),
        pct(d_late_bal, F.coalesce(F.col("late_balance_m1"), zero)).alias("late_balance_change_pct"),
        pct(d_late_loans, F.coalesce(F.col("late_loans_m1"), zero)).alias("late_loans_change_pct"),
    )
    vin = vintage_columns()
    risk = risk_columns()
    ctx = context_columns(cfg)
    seg = segment_columns()
    fp = first_payment_columns()
    joined = (
        c1.join(roll, [TENANT, "account_id"], "left")
        .join(collections, [TENANT, "account_id"], "left")
        .join(queue, [TENANT, "account_id"], "left")
        .join(recovery, [TENANT, "account_id"], "left")
        .join(deferment, [TENANT, "account_id"], "left")
        .join(skips, [TENANT, "account_id"], "left")
        .join(exposure, [TENANT, "member_number"], "left")
        .join(contacts, [TENANT, "member_number"], "left")
        .join(F.broadcast(totals), [TENANT], "left")
    )
    as_of = dlit(cfg.as_of)
    end = F.col("end_deferment_date")
    def_active = F.col("deferment_start_date").isNotNull() & (end.isNull() | (end >= as_of))
    skip_active = F.coalesce(F.col("has_active_skip_payment") == 1, F.lit(False))
    skip_recent = F.coalesce(F.col("has_recent_skip_payment") == 1, F.lit(False))
    relief = (
        F.when(def_active, "DEFERRED (Active)")
        .when(skip_active, "SKIP PAYMENT (Active)")
        .when(skip_recent, "SKIP PAYMENT (Recent - Last 3 months)")
        .when(F.col("deferment_start_date").isNotNull() & (end < as_of) & (end >= F.add_months(as_of, -6)),
              "DEFERRED (Recently Completed)")
        .when(F.col("deferment_start_date").isNotNull() | (F.coalesce(F.col("total_skip_payments"), F.lit(0)) > 0),
              "Has Deferment/Skip History")
        .otherwise("No Deferment/Skip")
    )
    total_bal = F.col("member_total_loan_balance")
    m1_days = days_late_column()
    out = joined.select(
        TENANT,
        "record_date",
        F.date_format("record_date", "yyyy-MM").alias("record_ym"),
        "member_number",
        "account_number",
        "account_id",
        "credit_score",
        F.coalesce(F.col("credit_score_code"), F.lit("No Data")).alias("credit_score_code"),
        "date_opened",
        *[v.alias(k) for k, v in vin.items()],
        "payments_per_year",
        "maturity_date",
        "highest_balance_attained",
        "interest_rate",
        F.col("payment_periodic").alias("scheduled_payment"),
        F.col("amount_delq").alias("delinquent_amount"),
        "last_payment_date",
        "interest_accumulated",
        "balance",
        "next_payment_date",
        *[v.alias(k) for k, v in fp.items()],
        *[v.alias(k) for k, v in risk.items()],
        seg["rate_tier"].alias("interest_rate_category"),
        "loan_purpose_code_id",
        "loan_officer_userid",
        "branch_number",
        *[v.alias(k) for k, v in ctx.items()],
        seg["member_age_years"].alias("member_age_years"),
        seg["age_segment"].alias("member_age_category"),
        seg["gender_segment"].alias("member_gender"),
        F.col("city").alias("member_city"),
        F.col("state").alias("member_state"),
        F.col("occupation").alias("member_occupation"),
        seg["member_tenure_years"].alias("member_tenure_years"),
        seg["tenure_segment"].alias("member_tenure_category"),
        "collection_queue_id",
        "delinquency_status_code_id",
        "date_first_delinquent",
        F.col("number_of_accounts").alias("member_total_accounts"),
        "cb_loan_type",
        bureau_category(F.col("cb_loan_type")).alias("loan_main_category"),
        F.col("phone").alias("member_phone"),
        F.col("email").alias("member_email"),
        m1_days.alias("days_delinquent_m1"),
        bracket_label(F.col("rank_m1")).alias("delinquency_bracket_m1"),
        "rank_m1",
        bracket_label(F.col("rank_m2")).alias("delinquency_bracket_m2"),
        "rank_m2",
        F.col("roll").alias("delinquency_movement"),
        F.col("deteriorated").alias("deterioration_flag"),
        # A member without a loan at m2 shows the loan of this row.
        F.coalesce("member_total_loans", F.lit(1)).alias("member_total_loans"),
        F.coalesce(total_bal, F.col("balance")).cast(DEC25).alias("member_total_loan_balance"),
        F.coalesce("member_total_delinquent_balance", F.lit(0)).cast(DEC25).alias("member_total_delinquent_balance"),
        F.coalesce("member_worst_delinquency_days", m1_days).alias("member_worst_delinquency_days"),
        F.coalesce("member_delinquent_loan_count", F.lit(0)).alias("member_delinquent_loan_count"),
        exposure_band(total_bal).alias("member_exposure_category"),
        F.coalesce("has_multiple_delinquent_loans", F.lit(False)).alias("has_multiple_delinquent_loans"),
        "contacts_90d",
        "contact_days_90d",
        "promises_90d",
        "promised_90d",
        "collected_90d",
        "last_contact",
        "days_since_contact",
        "last_action",
        "last_user",
        "promises_due_30d",
        "effectiveness_pct",
        "queue_name",
        "queue_min_days",
        "queue_max_days",
        F.col("manually_added").alias("manually_added_to_queue"),
        F.col("keep_in_queue").alias("keep_in_current_queue"),
        F.col("date_added").alias("date_added_to_queue"),
        "days_in_queue",
        F.col("charge_off_date").isNotNull().alias("is_charged_off"),
        "days_since_chargeoff",
        "total_recovered",
        "recovery_rate_pct",
        "recovery_status",
        "deferment_start_date",
        "end_deferment_date",
        "current_deferment_status",
        "deferment_duration_days",
        "total_skip_payments",
        "total_extensions",
        "last_skip_payment_date",
        "total_skip_fees",
        "completed_skips",
        "has_active_skip_payment",
        "recent_skip_payment_date",
        "has_recent_skip_payment",
        relief.alias("payment_relief_status"),
        (def_active | skip_active | skip_recent).alias("any_active_relief"),
        *[F.col(f"{c}_{tag}") for tag in ("m1", "m2")
          for c in ("loans", "balance", "late_loans", "late_balance", "late_loans_pct", "late_balance_pct")],
        "loans_delta",
        "balance_delta",
        "late_loans_delta",
        "late_balance_delta",
        "late_balance_change_pct",
        "late_loans_change_pct",
    )
    if ordered:
        out = out.orderBy("account_id")
    return out

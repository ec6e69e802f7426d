"""Member operators: status, names, contacts, demographics, tenure, holdings,
engagement, attrition and posting activity.

Every operator keeps ``credit_union`` in its keys: member and entity numbers
are unique only within one institution.  Aggregates over accounts or postings
are computed per (credit_union, member_number) before they are joined back to
the member table, so a join never multiplies member rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ReportConfig
from ..functions.aggregates import distinct_counts
from ..functions.columns import below, cap_first, code, dlit, text

TENANT = "credit_union"

MEMBER_TYPE_LABELS = {"P": "Personal", "B": "Business", "C": "Corporate Member"}
GENDER_LABELS = {"F": "Female", "M": "Male", "N": "Non-Binary", "O": "Opt Out"}
# Age bands (inclusive lower, inclusive upper, label) of the member reports.
AGE_BANDS = [
    (0, 17, "0-17"),
    (18, 25, "18-25"),
    (26, 35, "26-35"),
    (36, 45, "36-45"),
    (46, 55, "46-55"),
    (56, 65, "56-65"),
    (66, 75, "66-75"),
    (76, 85, "76-85"),
]
# Tenure bands: strict upper bound in days, label.
TENURE_BANDS = [
    (183, "1. Recent (0-6 months)"),
    (365, "2. New (6-12 months)"),
    (1095, "3. Established (1-3 years)"),
    (1825, "4. Mature (3-5 years)"),
]
TENURE_DEFAULT = "5. Veteran (5+ years)"
# Attrition bands: strict upper bound in days from joining to the last closure.
ATTRITION_BANDS = [
    (90, "Early (0-3 months)"),
    (365, "Short (3-12 months)"),
    (1095, "Medium (1-3 years)"),
    (1825, "Long (3-5 years)"),
]
ATTRITION_DEFAULT = "Very Long (5+ years)"
# Credit score bands (inclusive bounds).
SCORE_BANDS = [
    (1, 579, "Very Poor"),
    (580, 669, "Fair"),
    (670, 739, "Good"),
    (740, 799, "Very Good"),
]


def norm(c: str | Column) -> Column:
    """Trimmed, upper-cased text; blank stays blank (a blank flag is a value)."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def _label_map(value: Column, labels: dict[str, str], default: str) -> Column:
    expr = None
    for k, v in labels.items():
        expr = F.when(value == k, v) if expr is None else expr.when(value == k, v)
    return expr.otherwise(default)


# ---------------------------------------------------------------- status


def status_columns(m: DataFrame) -> dict[str, Column]:
    flag = norm("inactive_flag")
    closed = F.col("all_accounts_closed")
    return {
        "is_valid": F.coalesce(F.col("member_number") > 0, F.lit(False)),
        "is_inactive": F.coalesce(flag == "I", F.lit(False)),
        "accounts_closed": F.when(closed == 1, "All Closed")
        .when(closed == 0, "Has Open Accounts")
        .otherwise("Unknown/NULL"),
        "member_status": F.when(
            (F.col("member_number") > 0)
            & F.col("member_type").isNotNull()
            & (closed == 0)
            & flag.isNotNull()
            & (flag != "I"),
            "Active",
        ).otherwise("Inactive"),
        "member_flag_status": F.when(flag == "I", "Inactive").otherwise("Active"),
    }


def member_status_flags(member: DataFrame) -> DataFrame:
    """Validity, inactivity and closure state of each member.

    ``member_status`` is the strict test (valid number, a type, open accounts
    and a flag other than I); ``member_flag_status`` looks at the flag alone.
    """
    cols = status_columns(member)
    return member.select(TENANT, "member_number", *[v.alias(k) for k, v in cols.items()])


def member_type_label(c: str | Column = "member_type") -> Column:
    return _label_map(norm(c), MEMBER_TYPE_LABELS, "Unknown")


# ----------------------------------------------------------------- names


def name_columns() -> dict[str, Column]:
    first = text("name_first")
    middle = text("name_middle")
    last = text("name_last")
    f, m, l_ = cap_first(first), cap_first(middle), cap_first(last)
    full = (
        F.when(l_.isNull(), F.lit(None).cast(T.StringType()))
        .when(f.isNull(), l_)
        .when(m.isNotNull(), F.concat_ws(" ", f, m, l_))
        .otherwise(F.concat_ws(" ", f, l_))
    )
    return {"first_name": f, "middle_name": m, "last_name": l_, "full_name": full}


def member_names(entity: DataFrame) -> DataFrame:
    """Display names: each part capitalised on its first character only."""
    cols = name_columns()
    return entity.select(TENANT, "entity_id", *[v.alias(k) for k, v in cols.items()])


# -------------------------------------------------------- demographics


def age_years(cfg: ReportConfig, basis: str | None = None) -> Column:
    basis = basis or cfg.age_basis
    if basis == "completed":
        return F.timestamp_diff("YEAR", F.col("dob"), dlit(cfg.as_of)).cast(T.IntegerType())
    return (F.lit(cfg.as_of.year) - F.year("dob")).cast(T.IntegerType())


def age_band(age: Column, lettered: bool = False) -> Column:
    expr = None
    bands = AGE_BANDS + [(86, None, "85+")]
    for i, (lo, hi, label) in enumerate(bands):
        lab = f"{chr(ord('A') + i)}. {label}" if lettered else label
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = F.when(cond, lab) if expr is None else expr.when(cond, lab)
    return expr.otherwise("Unknown")


def gender_label(c: str | Column = "gender") -> Column:
    return _label_map(norm(c), GENDER_LABELS, "Unknown")


def member_demographics(entity: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Age by calendar years at ``as_of``, its band, and a gender label."""
    age = age_years(cfg)
    return entity.select(
        TENANT,
        "entity_id",
        age.alias("age"),
        age_band(age).alias("age_band"),
        gender_label().alias("gender_label"),
    )


# ---------------------------------------------------------------- tenure


def member_tenure(member: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Join calendar fields, days of membership and the tenure band."""
    days = F.datediff(dlit(cfg.as_of), F.col("join_date"))
    return member.select(
        TENANT,
        "member_number",
        F.year("join_date").alias("join_year"),
        F.quarter("join_date").alias("join_quarter"),
        F.month("join_date").alias("join_month"),
        days.alias("days_member"),
        below(days, TENURE_BANDS, TENURE_DEFAULT).alias("tenure_band"),
    )


# --------------------------------------------------------- credit score


def score_band(c: str | Column = "credit_score") -> Column:
    s = F.col(c) if isinstance(c, str) else c
    expr = F.when(s.isNull() | (s == 0), "No Score")
    for lo, hi, label in SCORE_BANDS:
        expr = expr.when(s.between(lo, hi), label)
    return expr.when(s >= 800, "Exceptional").otherwise("Unknown")


def credit_score_bands(entity: DataFrame) -> DataFrame:
    """Credit score band of each person; negative scores are Unknown."""
    return entity.select(
        TENANT,
        "entity_id",
        "credit_score",
        score_band().alias("score_band"),
        F.coalesce(F.col("credit_score") > 0, F.lit(False)).alias("has_score"),
    )


# ------------------------------------------------------------- address


def _clean_or_unknown(c: Column) -> Column:
    v = F.upper(F.trim(c))
    return F.when(v.isNull() | (v == ""), F.lit("Unknown")).otherwise(v)


def address_columns() -> dict[str, Column]:
    physical = F.coalesce(F.col("foreign_address") == 1, F.lit(False))

    def pick(mailing: str, phys: str) -> Column:
        return F.when(physical, F.col(phys)).otherwise(F.col(mailing))

    city = _clean_or_unknown(pick("city", "physical_city"))
    state = _clean_or_unknown(pick("state", "physical_state"))
    return {
        "address": F.upper(F.trim(pick("address1", "physical_address1"))),
        "city": city,
        "state": state,
        "zip": _clean_or_unknown(pick("zip", "physical_zip")),
        "country": _clean_or_unknown(pick("country", "physical_country")),
        "city_state": F.concat(city, F.lit(", "), state),
        "address_kind": F.when(physical, "Physical").otherwise("Mailing"),
    }


def member_addresses(entity: DataFrame) -> DataFrame:
    """Physical address for foreign-address people, else mailing; cleaned."""
    cols = address_columns()
    return entity.select(TENANT, "entity_id", *[v.alias(k) for k, v in cols.items()])


# ------------------------------------------------------------ contacts


def entity_contacts(entity: DataFrame, phone_number: DataFrame) -> DataFrame:
    """One primary phone and the e-mail per entity, keyed as ``member_entity_id``.

    Several primary phones would multiply member rows, so the greatest number
    is kept; phones are reduced per entity before the join.
    """
    phones = (
        phone_number.filter(F.col("primary_phone") == 1)
        .groupBy(TENANT, F.col("entity_id").alias("member_entity_id"))
        .agg(F.max(text("phone_number")).alias("phone"))
    )
    ent = entity.select(TENANT, F.col("entity_id").alias("member_entity_id"), text("email1").alias("email"))
    return ent.join(phones, [TENANT, "member_entity_id"], "left")


def member_contacts(member: DataFrame, entity: DataFrame, phone_number: DataFrame) -> DataFrame:
    """One primary phone and the first e-mail per member; members without either kept."""
    return (
        member.select(TENANT, "member_number", "member_entity_id")
        .join(entity_contacts(entity, phone_number), [TENANT, "member_entity_id"], "left")
        .select(TENANT, "member_number", "phone", "email")
    )


# --------------------------------------------------------- product mix

MIX_KINDS = [("S", "savings"), ("D", "checking"), ("L", "loans"), ("C", "certificates")]


def member_open_accounts(account: DataFrame) -> DataFrame:
    """Per (credit_union, member_number): open accounts in total and by kind."""
    disc = code("discriminator")
    open_acc = account.filter(F.col("date_closed").isNull())
    tests = {"open_accounts": F.lit(True), **{name: disc == k for k, name in MIX_KINDS}}
    return distinct_counts(open_acc, [TENANT, "member_number"], "account_id", tests)


def member_product_mix(member: DataFrame, account: DataFrame) -> DataFrame:
    """Open accounts by kind and the product-mix label of every member."""
    counts = member_open_accounts(account)
    out = member.select(TENANT, "member_number").join(counts, [TENANT, "member_number"], "left")
    names = ["open_accounts"] + [n for _, n in MIX_KINDS]
    out = out.fillna(0, subset=names)
    kinds = sum((F.when(F.col(n) > 0, 1).otherwise(0) for _, n in MIX_KINDS), F.lit(0))
    out = out.withColumn("kinds_held", kinds.cast(T.IntegerType()))
    mix = (
        F.when(F.col("open_accounts") == 0, "No Products")
        .when(F.col("kinds_held") == 1, "Single Product")
        .when(F.col("kinds_held").between(2, 3), "Multi Product")
        .when(F.col("kinds_held") == 4, "Full Relationship")
        .otherwise("Unknown")
    )
    return out.select(TENANT, "member_number", *names, "kinds_held", mix.alias("product_mix"))


# ---------------------------------------------------------- engagement


def member_engagement(member: DataFrame, account: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Online, 30-day and 90-day activity labels and the 0-100 engagement score.

    Score: 40 for online banking, 30 for non-dividend activity in 30 days,
    20 for activity in 90 days, 10 for more than one open account.
    """
    counts = member_open_accounts(account).select(TENANT, "member_number", "open_accounts")
    last = F.col("last_nondiv_activity")
    d30 = F.date_sub(dlit(cfg.as_of), 30)
    d90 = F.date_sub(dlit(cfg.as_of), 90)

    def activity(since: Column) -> Column:
        return F.when(last >= since, "Active").when(last.isNotNull(), "Inactive").otherwise("Unknown")

    online = F.col("home_bank_date").isNotNull()
    score = (
        F.when(online, 40).otherwise(0)
        + F.when(last >= d30, 30).otherwise(0)
        + F.when(last >= d90, 20).otherwise(0)
        + F.when(F.coalesce(F.col("open_accounts"), F.lit(0)) > 1, 10).otherwise(0)
    )
    return (
        member.join(counts, [TENANT, "member_number"], "left")
        .select(
            TENANT,
            "member_number",
            F.when(online, "Active").otherwise("Inactive").alias("online_banking_status"),
            activity(d30).alias("activity_30_days"),
            activity(d90).alias("activity_90_days"),
            score.cast(T.IntegerType()).alias("engagement_score"),
        )
    )


# ----------------------------------------------------------- attrition


def member_attrition(member: DataFrame, account: DataFrame) -> DataFrame:
    """Latest closure and stay length of fully closed members; NULL for others."""
    closures = account.groupBy(TENANT, "member_number").agg(F.max("date_closed").alias("_last"))
    gone = F.col("all_accounts_closed") == 1
    last = F.when(gone, F.col("_last"))
    days = F.datediff(last, F.col("join_date"))
    return member.join(closures, [TENANT, "member_number"], "left").select(
        TENANT,
        "member_number",
        last.alias("last_closed"),
        days.alias("days_to_attrition"),
        F.when(days.isNotNull(), below(days, ATTRITION_BANDS, ATTRITION_DEFAULT)).alias(
            "attrition_band"
        ),
    )


# ------------------------------------------------------- key trends


def member_key_trends(member: DataFrame, account: DataFrame) -> DataFrame:
    """Per member: status, join date and balance totals by product kind.

    Closed accounts count.  Balances are summed per member first; with no
    accounts, mean and total are NULL and deposits and loans 0.
    """
    disc = code("discriminator")
    bal = F.col("current_balance")
    per_member = account.groupBy(TENANT, "member_number").agg(
        F.sum(bal).alias("_sum"),
        F.count(bal).alias("_n"),
        F.sum(F.when(disc.isin("S", "D", "C"), bal)).alias("_dep"),
        F.sum(F.when(disc == "L", bal)).alias("_loan"),
    )
    flag = norm("inactive_flag")
    status = F.when(
        (F.col("member_number") > 0)
        & (F.col("all_accounts_closed") == 0)
        & flag.isNotNull()
        & (flag != "I"),
        "Active",
    ).otherwise("Inactive")
    dec25 = T.DecimalType(25, 2)
    return member.join(per_member, [TENANT, "member_number"], "left").select(
        TENANT,
        "member_number",
        status.alias("member_status"),
        "join_date",
        "modified_timestamp",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).cast(T.DecimalType(18, 6)).alias("avg_balance"),
        F.col("_sum").cast(dec25).alias("total_balance"),
        F.coalesce(F.col("_dep"), F.lit(0)).cast(dec25).alias("deposits"),
        F.coalesce(F.col("_loan"), F.lit(0)).cast(dec25).alias("loans"),
        F.when(F.col("all_accounts_closed") == 1, "Yes").otherwise("No").alias("accounts_closed"),
    )


# ------------------------------------------------------ posting KPIs

PERIODS = ("all", "mtd", "30d", "90d", "12m")


def period_starts(cfg: ReportConfig) -> dict[str, Column | None]:
    as_of = dlit(cfg.as_of)
    return {
        "all": None,
        "mtd": F.trunc(as_of, "month"),
        "30d": F.date_sub(as_of, 30),
        "90d": F.date_sub(as_of, 90),
        "12m": F.add_months(as_of, -12),
    }


MEASURES = ("count", "abs_sum", "debit_count", "debit_sum", "credit_count", "credit_sum")


def account_activity(journal: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per (tenant, account): posting counts and sums over the five periods,
    and the first and last posting dates.

    Postings are summed per account before they meet the account table, so
    the busiest account (a tenth of all postings) is collapsed map-side and
    the owner join sees one row per account instead of one per posting.
    Every part adds up across accounts, so a member's figures are the sums
    (and the least and greatest dates) of their accounts' figures.
    """
    amt = F.col("total_amount")
    absamt = F.abs(amt)
    d = F.col("date_actual")
    parts = []
    for p, start in period_starts(cfg).items():
        inp = F.lit(True) if start is None else (d >= start)
        parts += [
            F.count_if(inp).alias(f"count_{p}"),
            F.sum(F.when(inp, absamt)).alias(f"abs_sum_{p}"),
            F.count_if(inp & (amt < 0)).alias(f"debit_count_{p}"),
            F.sum(F.when(inp & (amt < 0), absamt)).alias(f"debit_sum_{p}"),
            F.count_if(inp & (amt > 0)).alias(f"credit_count_{p}"),
            F.sum(F.when(inp & (amt > 0), amt)).alias(f"credit_sum_{p}"),
        ]
    return journal.groupBy(TENANT, "account_id").agg(*parts, F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def member_account_activity(journal: DataFrame, account: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per-account activity with the owner's member number and product type;
    accounts without an owner drop out."""
    owners = account.select(TENANT, "account_id", "member_number", "account_type").filter(
        F.col("member_number").isNotNull()
    )
    return account_activity(journal, cfg).join(owners, [TENANT, "account_id"], "inner")


def _period_totals() -> list[Column]:
    """Member figures from per-account figures: counts and sums add up; an
    empty period has count and sum 0."""
    dec25 = T.DecimalType(25, 2)
    out = []
    for p in PERIODS:
        for m in MEASURES:
            total = F.sum(f"{m}_{p}")
            if m.endswith("count"):
                out.append(total.alias(f"{m}_{p}"))
            else:
                out.append(F.coalesce(total, F.lit(0)).cast(dec25).alias(f"{m}_{p}"))
    return out


def _with_means(df: DataFrame) -> DataFrame:
    for p in PERIODS:
        mean = F.when(F.col(f"count_{p}") > 0, F.col(f"abs_sum_{p}") / F.col(f"count_{p}"))
        df = df.withColumn(f"abs_mean_{p}", mean.cast(T.DecimalType(18, 6)))
    return df


# Headline figures first (lifetime and 30 days), then every other period figure.
KPI_HEADLINE = [
    "count_all",
    "abs_sum_all",
    "debit_count_all",
    "credit_sum_all",
    "count_30d",
    "abs_sum_30d",
    "abs_mean_30d",
]


def kpi_columns() -> list[str]:
    cols = list(KPI_HEADLINE)
    for p in PERIODS:
        for measure in ("count", "abs_sum", "abs_mean", "debit_count", "debit_sum", "credit_count", "credit_sum"):
            name = f"{measure}_{p}"
            if name not in cols:
                cols.append(name)
    return cols


def transaction_period_kpis(journal: DataFrame, account: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Posting counts and sums per member over five periods, in one aggregate.

    Periods by ``date_actual``: lifetime, month to date, 30 days, 90 days and
    12 months back from ``as_of``, with no upper bound.  Voided postings count.
    Debit sums are of absolute amounts.  An empty period has count and sum 0
    and a NULL mean.
    """
    agg = member_account_activity(journal, account, cfg).groupBy(TENANT, "member_number").agg(*_period_totals())
    return _with_means(agg).select(TENANT, "member_number", *kpi_columns())


def activity_score_columns(cfg: ReportConfig) -> dict[str, Column]:
    return {
        "days_since_last": F.datediff(dlit(cfg.as_of), F.col("last_date")),
        "active_30d": F.col("count_30d") > 0,
        "active_90d": F.col("count_90d") > 0,
        "activity_score": (
            F.when(F.col("count_30d") > 0, 20).otherwise(0)
            + F.when(F.col("count_30d") > 5, 10).otherwise(0)
            + F.when(F.col("count_12m") > 52, 20).otherwise(0)
        ).cast(T.IntegerType()),
    }


def transaction_activity_scores(journal: DataFrame, account: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Recency, 30/90-day activity flags and the 0-50 posting-volume score per member."""
    agg = member_account_activity(journal, account, cfg).groupBy(TENANT, "member_number").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *[F.sum(f"count_{p}").alias(f"count_{p}") for p in ("30d", "90d", "12m")],
    )
    cols = activity_score_columns(cfg)
    return agg.select(
        TENANT,
        "member_number",
        "first_date",
        "last_date",
        *[v.alias(k) for k, v in cols.items()],
    )


VOLUME_BANDS = [
    (0, "No Transactions"),
    (12, "Low Volume (≤12/year)"),
    (52, "Medium Volume (13-52/year)"),
    (156, "High Volume (53-156/year)"),
]


def member_transactions(
    journal: DataFrame,
    account: DataFrame,
    account_types: DataFrame,
    member: DataFrame,
    cfg: ReportConfig,
) -> DataFrame:
    """Report: one row per member with postings.

    Period KPIs, 12-month card spend (postings on products flagged as cards),
    activity labels, the volume band, score parts, first and last dates and
    days since the last posting.  One aggregate computes everything; the
    member table only adds the status.
    """
    # One row per (tenant, product type) of the fixed product lookup, so the
    # join never multiplies postings; broadcast, because postings crowd onto
    # a handful of product types and a shuffle on the type would put each
    # busy type into a single task.
    card_types = account_types.groupBy(TENANT, F.upper(F.trim("account_type")).alias("account_type")).agg(
        F.max(F.trim("credit_card") == "1").alias("_is_card")
    )
    accounts = member_account_activity(journal, account, cfg).withColumn(
        "account_type", F.upper(F.trim("account_type"))
    )
    accounts = accounts.join(F.broadcast(card_types), [TENANT, "account_type"], "left")
    # Card spend: the 12-month postings of accounts whose product is a card.
    card = F.coalesce(F.col("_is_card"), F.lit(False))
    agg = accounts.groupBy(TENANT, "member_number").agg(
        *_period_totals(),
        F.coalesce(F.sum(F.when(card, F.col("count_12m"))), F.lit(0)).alias("card_count_12m"),
        F.coalesce(F.sum(F.when(card, F.col("abs_sum_12m"))), F.lit(0))
        .cast(T.DecimalType(25, 2))
        .alias("card_sum_12m"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    agg = _with_means(agg)
    n12 = F.col("count_12m")
    volume = (
        F.when(n12 == 0, VOLUME_BANDS[0][1])
        .when(n12 <= 12, VOLUME_BANDS[1][1])
        .when(n12 <= 52, VOLUME_BANDS[2][1])
        .when(n12 <= 156, VOLUME_BANDS[3][1])
        .otherwise("Very High Volume (>156/year)")
    )
    scores = activity_score_columns(cfg)
    status = member.select(TENANT, "member_number", status_columns(member)["member_status"].alias("member_status"))
    return agg.join(status, [TENANT, "member_number"], "left").select(
        TENANT,
        "member_number",
        "member_status",
        *kpi_columns(),
        "card_count_12m",
        "card_sum_12m",
        F.when(F.col("count_30d") > 0, "Active").otherwise("Inactive").alias("activity_30d"),
        F.when(F.col("count_90d") > 0, "Active").otherwise("Inactive").alias("activity_90d"),
        volume.alias("volume_band"),
        F.when(F.col("count_30d") > 0, 20).otherwise(0).alias("score_30d"),
        F.when(F.col("count_30d") > 5, 10).otherwise(0).alias("score_volume"),
        F.when(n12 > 52, 20).otherwise(0).alias("score_annual"),
        scores["activity_score"].alias("activity_score"),
        "first_date",
        "last_date",
        scores["days_since_last"].alias("days_since_last"),
        F.lit(cfg.as_of).alias("extract_date"),
    )


# ------------------------------------------------------------- member reports

DETAIL_PRODUCT_TYPES = {"S": "Savings", "D": "Checkings", "L": "Loan", "C": "Certificate", "U": "Custom"}


def _flag_labels() -> dict[str, Column]:
    flag = norm("inactive_flag")
    st = status_columns(None)
    return {
        "member_number_is_valid": F.when(F.col("member_number") > 0, "Valid").otherwise("Invalid"),
        "member_inactive_flag_status": F.when(flag == "I", "Inactive Flag").otherwise("Active Flag"),
        "member_accounts_status": st["accounts_closed"],
        "member_inactive_flag_code": F.col("inactive_flag"),
        "member_all_accounts_closed_flag": F.col("all_accounts_closed"),
    }


def member_details(
    account: DataFrame,
    member: DataFrame,
    entity: DataFrame,
    phone_number: DataFrame,
    cfg: ReportConfig,
) -> DataFrame:
    """Report: one row per account, orphans kept, with the owner's name,
    contact, status, age and tenure.  ``date_closed`` is text, ``Still Open``
    for open accounts.  Owners, entities and contacts are one row per key,
    so the account rows are never multiplied."""
    ent = entity.withColumnRenamed("entity_id", "member_entity_id").select(
        TENANT, "member_entity_id", "dob", "address1", "name_first", "name_middle", "name_last"
    )
    owners = member.join(ent, [TENANT, "member_entity_id"], "left").join(
        entity_contacts(entity, phone_number), [TENANT, "member_entity_id"], "left"
    )
    joined = account.join(owners, [TENANT, "member_number"], "left")
    kind = code("discriminator")
    age = age_years(cfg)
    names = name_columns()
    days = F.datediff(dlit(cfg.as_of), F.col("join_date"))
    strict = status_columns(None)["member_status"]
    return joined.select(
        TENANT,
        "account_id",
        "account_number",
        F.coalesce(F.col("description"), F.lit("")).alias("description"),
        "current_balance",
        F.coalesce(F.date_format("date_closed", "yyyy-MM-dd"), F.lit("Still Open")).alias("date_closed"),
        "date_opened",
        F.when(F.col("date_closed").isNull(), "Active").otherwise("Closed").alias("product_status"),
        F.coalesce(*[F.when(kind == k, v) for k, v in DETAIL_PRODUCT_TYPES.items()]).alias("product_type"),
        "member_id",
        "member_number",
        F.col("phone").alias("member_phone"),
        F.col("email").alias("member_email"),
        *[v.alias(k) for k, v in _flag_labels().items()],
        strict.alias("member_status"),
        "address1",
        age.alias("age"),
        age_band(age, lettered=True).alias("age_group"),
        names["full_name"].alias("full_name"),
        "join_date",
        below(days, TENURE_BANDS, TENURE_DEFAULT).alias("member_tenure_category"),
        member_type_label().alias("member_type"),
        F.when(F.col("home_bank_date").isNotNull(), "Active").otherwise("Inactive").alias("online_banking_status"),
    )


def member_profile(
    member: DataFrame,
    entity: DataFrame,
    account: DataFrame,
    phone_number: DataFrame,
    eligibility_group: DataFrame,
    cfg: ReportConfig,
    ordered: bool = False,
) -> DataFrame:
    """Report: one row per member with names, contact, credit band, status,
    tenure, demographics, address, branch, eligibility group, holdings,
    engagement and attrition.

    Account holdings and closures are aggregated per member once and joined
    back; contacts are reduced to one row per member.  ``typed_members_only``
    keeps only members with a number and a type.
    """
    m = member
    if cfg.typed_members_only:
        m = m.filter(F.col("member_number").isNotNull() & F.col("member_type").isNotNull())
    ent = entity.withColumnRenamed("entity_id", "member_entity_id").drop("email1")
    contacts = entity_contacts(entity, phone_number)
    disc = code("discriminator")
    is_open = F.col("date_closed").isNull()
    summary = distinct_counts(
        account,
        [TENANT, "member_number"],
        "account_id",
        {"open_accounts": is_open, **{n: is_open & (disc == k) for k, n in MIX_KINDS}},
        carry={"_last_closed": (F.col("date_closed"), "max")},
    )
    # A code lookup of a few groups per tenant, broadcast: most members sit
    # in one default group, which a shuffle on the group id would send to a
    # single task.
    groups = eligibility_group.select(
        TENANT, "eligibility_group_id", F.col("description").alias("_group")
    ).dropDuplicates([TENANT, "eligibility_group_id"])
    joined = (
        m.join(ent, [TENANT, "member_entity_id"], "left")
        .join(contacts, [TENANT, "member_entity_id"], "left")
        .join(summary, [TENANT, "member_number"], "left")
        .join(F.broadcast(groups), [TENANT, "eligibility_group_id"], "left")
    )
    names = name_columns()
    addr = address_columns()
    age = age_years(cfg)
    days = F.datediff(dlit(cfg.as_of), F.col("join_date"))
    flag = norm("inactive_flag")
    last = F.col("last_nondiv_activity")
    d30 = F.date_sub(dlit(cfg.as_of), 30)
    d90 = F.date_sub(dlit(cfg.as_of), 90)
    open_n = F.coalesce(F.col("open_accounts"), F.lit(0))
    gone = F.col("all_accounts_closed") == 1
    attrition_date = F.when(gone, F.col("_last_closed"))
    lifespan = F.datediff(attrition_date, F.col("join_date"))

    def activity(since: Column) -> Column:
        return F.when(last >= since, "Active").when(last.isNotNull(), "Inactive").otherwise("Unknown")

    kinds = [F.coalesce(F.col(n), F.lit(0)) for n in ("savings", "checking", "loans", "certificates")]
    kinds_held = sum((F.when(k > 0, 1).otherwise(0) for k in kinds), F.lit(0)).cast(T.IntegerType())
    out = joined.select(
        TENANT,
        F.col("member_number").alias("member_id"),
        names["first_name"].alias("first_name"),
        names["middle_name"].alias("middle_name"),
        names["last_name"].alias("last_name"),
        "preferred_name",
        F.col("phone").alias("member_phone"),
        F.col("email").alias("member_email"),
        "credit_score",
        "credit_score_code",
        "credit_score_date",
        score_band().alias("credit_score_category"),
        names["full_name"].alias("full_name"),
        age.alias("age"),
        status_columns(None)["member_status"].alias("member_status"),
        F.when(flag == "I", "Inactive").otherwise("Active").alias("member_flag_status"),
        *[v.alias(k) for k, v in _flag_labels().items()],
        member_type_label().alias("member_type"),
        "join_date",
        F.year("join_date").alias("join_year"),
        F.quarter("join_date").alias("join_quarter"),
        F.month("join_date").alias("join_month"),
        days.alias("member_tenure_days"),
        below(days, TENURE_BANDS, TENURE_DEFAULT).alias("member_tenure_category"),
        gender_label().alias("gender"),
        age_band(age).alias("age_group"),
        addr["address"].alias("address1"),
        addr["city"].alias("city"),
        addr["state"].alias("state"),
        addr["zip"].alias("zip_code"),
        addr["country"].alias("country"),
        addr["city_state"].alias("city_state"),
        addr["address_kind"].alias("address_type_used"),
        F.col("branch_number").alias("branch"),
        F.coalesce(F.col("_group"), F.lit("Unknown")).alias("eligibility_group"),
        F.when(F.col("home_bank_date").isNotNull(), "Active").otherwise("Inactive").alias("online_banking_status"),
        activity(d30).alias("activity_30_days"),
        activity(d90).alias("activity_90_days"),
        open_n.alias("total_account_count"),
        kinds[0].alias("savings_accounts_count"),
        kinds[1].alias("checking_accounts_count"),
        kinds[2].alias("loan_accounts_count"),
        kinds[3].alias("certificate_accounts_count"),
        *[(k > 0).alias(f"has_{n}") for k, n in zip(kinds, ("savings", "checking", "loans", "certificates"))],
        kinds_held.alias("distinct_product_types_count"),
        (kinds[0] + kinds[1] + kinds[2] + kinds[3]).alias("total_products_by_type"),
        F.when(open_n == 0, "No Products")
        .when(kinds_held == 1, "Single Product")
        .when(kinds_held.between(2, 3), "Multi Product")
        .when(kinds_held == 4, "Full Relationship")
        .otherwise("Unknown")
        .alias("product_relationship_category"),
        (
            F.when(F.col("home_bank_date").isNotNull(), 40).otherwise(0)
            + F.when(last >= d30, 30).otherwise(0)
            + F.when(last >= d90, 20).otherwise(0)
            + F.when(open_n > 1, 10).otherwise(0)
        ).alias("engagement_score"),
        F.col("last_nondiv_activity").alias("last_activity_date"),
        F.col("home_bank_date").alias("last_online_banking_date"),
        F.when(gone, "Yes").otherwise("No").alias("all_accounts_closed_legacy"),
        attrition_date.alias("attrition_date"),
        lifespan.alias("member_lifespan_days"),
        F.when(lifespan.isNotNull(), below(lifespan, ATTRITION_BANDS, ATTRITION_DEFAULT)).alias("attrition_category"),
        F.lit(cfg.as_of).alias("data_extract_date"),
    )
    if ordered:
        out = out.orderBy("member_id")
    return out

"""Deposit-account operators: owner statistics, opening channel, product
classification, recent activity, monthly flows and backcast opening balances.

Deposit accounts are savings (S), checking (D), certificates (C) and special
accounts (U).  Member-level counts are aggregated once per
(credit_union, member_number) and joined back, never recomputed per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ReportConfig
from ..functions.aggregates import distinct_counts
from ..functions.columns import code, dated_before, dated_from, dlit

TENANT = "credit_union"
DEPOSIT_KINDS = ("S", "D", "C", "U")
DEC25 = T.DecimalType(25, 2)

# Product names by (kind, account type); other types of a kind take its fallback.
DEPOSIT_PRODUCT_NAMES = {
    ("S", "PSAV"): "Savings",
    ("S", "SSAV"): "Savings",
    ("S", "MMA"): "Money Market",
    ("S", "CCO"): "Share Certificate",
    ("S", "CLUB"): "Club Savings",
    ("S", "HYS"): "High Yield Savings",
    ("S", "YSAV"): "Youth Savings",
    ("S", "SCO"): "Share Certificate",
    ("D", "CHK"): "Checking",
    ("C", "CERT"): "Certificate",
    ("C", "TICD"): "Term Certificate",
    ("C", "RICD"): "IRA Certificate",
}
DEPOSIT_KIND_FALLBACK = {
    "S": "Other Savings",
    "D": "Other Checking",
    "C": "Other Certificate",
    "U": "Special Account",
}
DEPOSIT_CATEGORY = {"S": "SAVINGS", "D": "CHECKING", "C": "CERTIFICATES", "U": "SPECIAL"}
KIND_ORDER = {"S": 1, "D": 2, "C": 3, "U": 4}


def is_deposit(c: str | Column = "discriminator") -> Column:
    return code(c).isin(*DEPOSIT_KINDS)


# ---------------------------------------------------------------- member stats


def member_account_stats(account: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per owner: deposit accounts, closed ones, dormant ones, several-flag.

    Dormant means no activity date or none in the 90 days before ``as_of``.
    A repeated account id counts once, and accounts without an owner don't.
    """
    dormant_before = F.date_sub(dlit(cfg.as_of), 90)
    dep = account.filter(is_deposit() & (F.col("member_number") > 0))
    last = F.col("last_activity")
    out = distinct_counts(
        dep,
        [TENANT, "member_number"],
        "account_id",
        {
            "total": F.lit(True),
            "closed": F.col("date_closed").isNotNull(),
            "dormant": last.isNull() | (last < dormant_before),
        },
    )
    return out.withColumn("has_several", F.col("total") > 1)


# ------------------------------------------------------------------ channel


def opening_channel(has_application: Column, cfg: ReportConfig) -> Column:
    user = F.trim("created_by_userid")
    return (
        F.when(has_application, "Online Application")
        .when(user.isin(*cfg.automation_user_ids), "Automated Process")
        .when(user.rlike("^[0-9]+$"), "Staff-Assisted")
        .when(user == cfg.migration_user_id, "Migration")
        .otherwise("Unknown")
    )


def account_opening_channel(
    account: DataFrame, member_application: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """How each account was opened: an online application by its owner wins,
    then the creating user: automation ids, all-digit staff ids, the
    online-system id, else unknown."""
    applicants = (
        member_application.select(TENANT, "member_number").distinct().withColumn("_applied", F.lit(True))
    )
    return account.join(applicants, [TENANT, "member_number"], "left").select(
        TENANT,
        "account_id",
        "member_number",
        "created_by_userid",
        opening_channel(F.coalesce(F.col("_applied"), F.lit(False)), cfg).alias("estimated_channel"),
    )


# ----------------------------------------------------------- classification


def deposit_product_name(kind: Column, acct_type: Column) -> Column:
    expr = None
    for (k, t), name in DEPOSIT_PRODUCT_NAMES.items():
        cond = (kind == k) & (acct_type == t)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    for k, name in DEPOSIT_KIND_FALLBACK.items():
        expr = expr.when(kind == k, name)
    return expr.otherwise(F.concat(kind, F.lit("-"), acct_type))


def deposit_category(kind: Column) -> Column:
    expr = None
    for k, name in DEPOSIT_CATEGORY.items():
        expr = F.when(kind == k, name) if expr is None else expr.when(kind == k, name)
    return expr.otherwise("OTHER")


def deposit_state(access_control: Column) -> Column:
    return (
        F.when(F.col("date_closed").isNotNull(), "Deleted")
        .when(F.coalesce(access_control, F.lit("")).isin("B", "R"), "Blocked")
        .otherwise("Enabled")
    )


def deposit_classification(account: DataFrame) -> DataFrame:
    """Product name, main category and state (deleted, blocked, enabled) of each deposit account."""
    kind = code("discriminator")
    acct_type = code("account_type")
    return account.filter(kind.isin(*DEPOSIT_KINDS)).select(
        TENANT,
        "account_id",
        kind.alias("discriminator"),
        acct_type.alias("account_type"),
        deposit_product_name(kind, acct_type).alias("product_name"),
        deposit_category(kind).alias("main_category"),
        deposit_state(code("access_control")).alias("account_state"),
    )


# ------------------------------------------------------------ recent activity


def recently_active_accounts(journal: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Distinct (credit_union, account_id) with a non-void posting since ``as_of`` - 90 days."""
    since = F.date_sub(dlit(cfg.as_of), 90)
    return (
        journal.filter((F.col("date_actual") >= since) & (F.coalesce(F.col("void_flag"), F.lit(0)) != 1))
        .select(TENANT, "account_id")
        .distinct()
    )


def recent_account_activity(account: DataFrame, journal: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Flag every account that has a non-void posting in the 90 days up to ``as_of``.

    Dates after ``as_of`` count too: the window has no upper bound.
    """
    active = recently_active_accounts(journal, cfg).withColumn("_hit", F.lit(True))
    return account.select(TENANT, "account_id").join(active, [TENANT, "account_id"], "left").select(
        TENANT, "account_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("recent")
    )


# ------------------------------------------------------------ monthly flows


def year_bounds(as_of: dt.date) -> tuple[dt.date, dt.date]:
    return dt.date(as_of.year, 1, 1), dt.date(as_of.year + 1, 1, 1)


def monthly_account_flows(journal: DataFrame, account: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Non-void postings of the ``as_of`` year by deposit account and month.

    Only accounts of valid members (number > 0).  Postings counts distinct
    posting ids; deposits and withdrawals those with a positive or negative
    amount; credits and debits sum them (debits stay negative).  Months with
    no posting have no row.  The clean journal holds each posting id once,
    so plain counts are distinct counts and no row expansion is needed.
    """
    start, end = year_bounds(cfg.as_of)
    posts = journal.filter(
        dated_from("date_effective", dlit(start))
        & dated_before("date_effective", dlit(end))
        & (F.coalesce(F.col("void_flag"), F.lit(0)) != 1)
    ).select(TENANT, "account_id", "transaction_history_id", "total_amount", "date_effective")
    accts = account.filter(is_deposit() & (F.col("member_number") > 0)).select(TENANT, "account_id")
    amt = F.col("total_amount")
    # Summed per account-month first (map-side partial aggregation collapses
    # the busiest account), then kept for deposit accounts: the semi-join
    # sees one row per account-month instead of one per posting.
    flows = (
        posts.groupBy(TENANT, "account_id", F.trunc("date_effective", "month").alias("month"))
        .agg(
            F.count("transaction_history_id").alias("postings"),
            F.count_if(amt > 0).alias("deposits"),
            F.count_if(amt < 0).alias("withdrawals"),
            F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast(DEC25).alias("credits"),
            F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0)).cast(DEC25).alias("debits"),
        )
        .join(accts, [TENANT, "account_id"], "left_semi")
    )
    return flows.withColumn("net", (F.col("credits") + F.col("debits")).cast(DEC25))


def opening_balance_backcast(flows: DataFrame, account: DataFrame) -> DataFrame:
    """Opening balance of each account-month: today's balance less the net of
    this month and every later one (a suffix sum over the account's months)."""
    bal = account.select(TENANT, "account_id", "current_balance")
    later = Window.partitionBy(TENANT, "account_id").orderBy(F.col("month").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flows.join(bal, [TENANT, "account_id"], "left")
        .withColumn("_after", F.sum("net").over(later))
        .select(
            TENANT,
            "account_id",
            "month",
            F.col("net").cast(DEC25).alias("net"),
            (F.col("current_balance") - F.col("_after")).cast(DEC25).alias("opening_balance"),
        )
    )


def account_monthly_activity(
    journal: DataFrame, account: DataFrame, cfg: ReportConfig, ordered: bool = False
) -> DataFrame:
    """Report: deposit account by month with flows, product fields and opening balance.

    Rows are exactly those of the monthly flows; the account attributes come
    from the account table (one row per account), so nothing multiplies.
    ``ordered`` sorts newest month first, then kind and account.
    """
    flows = monthly_account_flows(journal, account, cfg)
    attrs = account.select(
        TENANT,
        "account_id",
        "member_number",
        code("discriminator").alias("discriminator"),
        "account_type",
        "current_balance",
    )
    later = Window.partitionBy(TENANT, "account_id").orderBy(F.col("month").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = (
        flows.join(attrs, [TENANT, "account_id"], "left")
        .withColumn("_after", F.sum("net").over(later))
        .select(
            TENANT,
            "account_id",
            "member_number",
            "discriminator",
            "account_type",
            "month",
            "postings",
            "credits",
            "debits",
            "net",
            (F.col("current_balance") - F.col("_after")).cast(DEC25).alias("opening_balance"),
        )
    )
    if ordered:
        out = out.orderBy(F.col("month").desc(), "discriminator", "account_id")
    return out


# ----------------------------------------------------------- deposit report


def deposit_accounts(
    account: DataFrame,
    member: DataFrame,
    entity: DataFrame,
    journal: DataFrame,
    member_application: DataFrame,
    phone_number: DataFrame,
    cfg: ReportConfig,
    ordered: bool = False,
) -> DataFrame:
    """Report: one row per deposit account of a valid member (number > 0).

    Carries the opening channel, product name and category, state, 90-day
    activity, and the owner's contact and deposit-account counts.  Owner
    counts and contacts are computed per member and joined once.
    """
    from .members import member_contacts

    kind = code("discriminator")
    acct_type = code("account_type")
    dep = account.filter(kind.isin(*DEPOSIT_KINDS) & (F.col("member_number") > 0))
    stats = member_account_stats(dep, cfg)
    applicants = (
        member_application.select(TENANT, "member_number").distinct().withColumn("_applied", F.lit(True))
    )
    contacts = member_contacts(member, entity, phone_number)
    active = recently_active_accounts(journal, cfg).withColumn("_recent", F.lit(True))
    out = (
        dep.join(stats, [TENANT, "member_number"], "left")
        .join(applicants, [TENANT, "member_number"], "left")
        .join(contacts, [TENANT, "member_number"], "left")
        .join(active, [TENANT, "account_id"], "left")
        .select(
            TENANT,
            "account_id",
            "member_number",
            F.col("phone").alias("member_phone"),
            F.col("email").alias("member_email"),
            opening_channel(F.coalesce(F.col("_applied"), F.lit(False)), cfg).alias("estimated_channel"),
            kind.alias("discriminator"),
            acct_type.alias("account_type"),
            deposit_product_name(kind, acct_type).alias("account_type_description"),
            deposit_category(kind).alias("main_account_category"),
            F.col("date_opened").alias("created_date"),
            F.col("date_closed").alias("deleted_date"),
            deposit_state(code("access_control")).alias("deleted_status"),
            F.when(F.col("_recent"), "Active").otherwise("Inactive").alias("active_status_last_3_months"),
            "account_number",
            "current_balance",
            F.col("total").alias("number_of_accounts_per_member"),
            "has_several",
            F.col("closed").alias("accounts_deleted_per_member"),
            F.col("dormant").alias("accounts_inactive_per_member"),
        )
    )
    if ordered:
        rank = None
        for k, r in KIND_ORDER.items():
            rank = F.when(F.col("discriminator") == k, r) if rank is None else rank.when(F.col("discriminator") == k, r)
        out = out.orderBy("member_number", rank.otherwise(5), F.col("created_date").desc())
    return out

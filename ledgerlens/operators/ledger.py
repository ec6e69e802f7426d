"""General-ledger operators: monthly activity, the dense account-by-month grid
with running balances, account nature, per-line impact, calendar, kind and
risk, branch attribution, the journal report and the accrual
reconciliations.

GL numbers are dotted text (``720.10``) whose integer part is the range that
the rules test; one institution writes them with leading zeros.  Ledger
lines are large; the chart of accounts is a bounded lookup per tenant.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ReportConfig, months_back
from ..functions.columns import code, dated_from, dlit, gl_key, gl_major, round_ratio

TENANT = "credit_union"
DEC25 = T.DecimalType(25, 2)
MONEY = T.DecimalType(15, 2)


# ---------------------------------------------------------- monthly activity


def gl_monthly_activity(ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per (tenant, account number as written, month) from ``ledger_start``:
    lines, debits (negative amounts, kept negative), credits, net and gross.

    Lines of any status count.  The aggregate runs partially before the
    shuffle, so the busy cash-clearing account arrives as one row per task.
    """
    amt = F.col("amount")
    zero = F.lit(0).cast(MONEY)
    return (
        ledger.filter(dated_from("effective_date", dlit(cfg.ledger_start)))
        .groupBy(TENANT, "gl_account_number", F.trunc("effective_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(amt < 0, amt).otherwise(zero)).cast(DEC25).alias("debits"),
            F.sum(F.when(amt > 0, amt).otherwise(zero)).cast(DEC25).alias("credits"),
            F.sum(amt).cast(DEC25).alias("net"),
            F.sum(F.abs(amt)).cast(DEC25).alias("gross"),
        )
    )


# ------------------------------------------------------------------- grid


def grid_bounds(cfg: ReportConfig) -> tuple[dt.date, dt.date]:
    """First and last grid month: the later of ``ledger_start`` and 36 months
    before the ``as_of`` month, through the ``as_of`` month."""
    last = cfg.as_of.replace(day=1)
    first = max(cfg.ledger_start, months_back(last, cfg.ledger_grid_months))
    return first, last


def ledger_accounts(chart: DataFrame) -> DataFrame:
    """Balance-sheet (B) and income (I) accounts of the chart.

    Rows whose numbers differ only by leading zeros are one account, under the
    alphabetically least spelling."""
    kept = chart.withColumn("_type", code("account_type")).filter(F.col("_type").isin("B", "I"))
    return chart_by_key(kept)


def grid_activity(ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Monthly activity of the grid's months alone, so earlier ones aren't read."""
    return gl_monthly_activity(ledger, replace(cfg, ledger_start=grid_bounds(cfg)[0]))


def gl_month_grid(chart: DataFrame, activity: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Every B/I account by every grid month, with lines and net (0 without activity).

    Each account row expands to its months with ``sequence``; no join builds
    the grid.  Activity is summed over all spellings of an account's number
    (leading zeros are ignored) before it joins on (tenant, number, month);
    that of accounts outside the chart, or outside the months, drops.
    """
    first, last = grid_bounds(cfg)
    months = F.explode(F.sequence(dlit(first), dlit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = ledger_accounts(chart).select(TENANT, "_key", "account_number", months)
    act = activity.groupBy(TENANT, gl_key("gl_account_number").alias("_key"), "month").agg(
        F.sum("lines").alias("_lines"), F.sum("net").alias("_net")
    )
    return grid.join(act, [TENANT, "_key", "month"], "left").select(
        TENANT,
        "account_number",
        "month",
        F.coalesce(F.col("_lines"), F.lit(0)).cast(T.LongType()).alias("lines"),
        F.coalesce(F.col("_net"), F.lit(0)).cast(DEC25).alias("net"),
    )


def gl_running_balance(grid: DataFrame) -> DataFrame:
    """Cumulative net per account from zero at its first grid month, and the
    change from the month before (NULL in the first month)."""
    w = Window.partitionBy(TENANT, "account_number").orderBy("month")
    running = grid.withColumn(
        "balance", F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(DEC25)
    )
    return running.withColumn("change", (F.col("balance") - F.lag("balance").over(w)).cast(DEC25)).select(
        TENANT, "account_number", "month", "balance", "change"
    )


# Balance sheet sub-categories by integer range and the sign of the running
# balance, first match wins (the investment and property ranges lie inside
# the loan range and so never match, as the business rule is written).
BALANCE_SUBCATEGORIES = [
    ("B", 701, 799, ">", "ASSETS - Loans to Members"),
    ("B", 740, 750, ">", "ASSETS - Investments"),
    ("B", 770, 780, ">", "ASSETS - Property & Equipment"),
    ("B", 700, 799, "<", "CONTRA-ASSETS - Allowances/Provisions"),
    ("B", 800, 899, "<", "LIABILITIES - Accounts Payable"),
    ("B", 900, 989, "<", "LIABILITIES - Member Deposits"),
    ("B", 990, 999, "<", "EQUITY - Capital & Reserves"),
    ("I", 110, 199, None, "INCOME - Interest & Fees"),
    ("I", 200, 299, None, "EXPENSES - Personnel"),
    ("I", 300, 399, None, "EXPENSES - Operations"),
    ("I", 400, 499, None, "OTHER - Income/Expense"),
]
# Monthly line-count bands (inclusive upper bound).
ACTIVITY_BANDS = [(10, "Low Activity"), (50, "Medium Activity"), (200, "High Activity")]


def balance_class_columns() -> dict[str, Column]:
    t = F.col("_type")
    major = F.col("gl_major")
    bal = F.col("balance")
    sub = None
    for typ, lo, hi, sign, label in BALANCE_SUBCATEGORIES:
        cond = (t == typ) & major.between(lo, hi)
        if sign == ">":
            cond = cond & (bal > 0)
        elif sign == "<":
            cond = cond & (bal < 0)
        sub = F.when(cond, label) if sub is None else sub.when(cond, label)
    coa = F.col("current_balance_from_coa")
    lines = F.col("lines")
    band = F.when(F.coalesce(lines, F.lit(0)) == 0, "No Activity")
    for hi, label in ACTIVITY_BANDS:
        band = band.when(lines <= hi, label)
    return {
        "gl_category": F.when(t == "B", "Balance Sheet").when(t == "I", "Income Statement").otherwise("Other"),
        "gl_subcategory": sub.otherwise("OTHER"),
        "asset_liability_type": F.when((t == "B") & (coa > 0), "ASSET")
        .when((t == "B") & (coa < 0), "LIABILITY/EQUITY")
        .when((t == "B") & (coa == 0), "ZERO BALANCE")
        .when(t == "I", "INCOME/EXPENSE")
        .otherwise("OTHER"),
        "status": F.when(F.col("inactive") == 0, "Active").otherwise("Inactive"),
        "close_date": F.when(F.col("inactive") == 1, F.col("chart_modified")),
        "activity_level": band.otherwise("Very High Activity"),
        "restricted_flag": F.when(F.col("restricted") == 1, "Yes").otherwise("No"),
        "controlled_flag": F.when(code("controlled") == "Y", "Yes").otherwise("No"),
    }


def _chart_attrs(chart: DataFrame) -> DataFrame:
    return ledger_accounts(chart).select(
        TENANT,
        "account_number",
        "_type",
        "description",
        "short_desc",
        gl_major("account_number").alias("gl_major"),
        F.col("balance").alias("current_balance_from_coa"),
        "inactive",
        "restricted",
        "controlled",
        F.col("created_timestamp").alias("open_date"),
        F.col("modified_timestamp").alias("chart_modified"),
        F.col("modified_by_userid").alias("last_modified_by"),
    )


def _balances(chart: DataFrame, ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    grid = gl_month_grid(chart, grid_activity(ledger, cfg), cfg)
    w = Window.partitionBy(TENANT, "account_number").orderBy("month")
    running = grid.withColumn(
        "balance", F.sum("net").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast(DEC25)
    ).withColumn("change", (F.col("balance") - F.lag("balance").over(w)).cast(DEC25))
    return running.join(_chart_attrs(chart), [TENANT, "account_number"], "inner")


def gl_balance_classification(chart: DataFrame, ledger: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Statement, sub-category (by integer range and the running balance's
    sign), asset or liability by today's chart balance, status, close date,
    activity band and the restricted and controlled flags of each
    account-month of the grid."""
    cols = balance_class_columns()
    return _balances(chart, ledger, cfg).select(
        TENANT, "account_number", "month", *[v.alias(k) for k, v in cols.items()]
    )


def gl_monthly_balances(chart: DataFrame, ledger: DataFrame, cfg: ReportConfig, ordered: bool = False) -> DataFrame:
    """Report: the dense account-by-month grid with activity, running balance,
    change, classes and audit fields.  ``ordered`` sorts newest month first,
    then account type and number."""
    cols = balance_class_columns()
    out = _balances(chart, ledger, cfg).select(
        TENANT,
        "account_number",
        "month",
        F.col("_type").alias("account_type"),
        "description",
        "gl_major",
        "lines",
        "net",
        "balance",
        "change",
        F.date_format("month", "yyyy-MM").alias("period"),
        F.date_format("month", "MMMM").alias("month_name"),
        "short_desc",
        *[v.alias(k) for k, v in cols.items()],
        "current_balance_from_coa",
        "open_date",
        F.col("chart_modified").alias("last_modified"),
        "last_modified_by",
    )
    if ordered:
        out = out.orderBy(F.col("month").desc(), "account_type", "account_number")
    return out


# ------------------------------------------------------------ account nature


def nature_columns(t: Column, major: Column) -> dict[str, Column]:
    debit = ((t == "B") & major.between(700, 899)) | ((t == "I") & major.between(200, 399))
    credit = (
        ((t == "B") & major.between(900, 999))
        | ((t == "I") & major.between(110, 199))
        | ((t == "I") & major.between(400, 499))
    )
    high = ((t == "B") & major.between(860, 899)) | ((t == "I") & major.between(110, 199))
    return {
        "nature": F.when(debit, "Debit").when(credit, "Credit").otherwise("Mixed"),
        "high_activity": F.coalesce(high, F.lit(False)),
    }


def gl_account_nature(chart: DataFrame) -> DataFrame:
    """Debit nature for balance-sheet 700-899 and income 200-399; credit
    nature for balance-sheet 900-999 and income 110-199 and 400-499; else
    mixed.  High expected activity for balance-sheet 860-899 and income
    110-199.  Ranges test the integer part of the account number."""
    major = gl_major("account_number")
    cols = nature_columns(code("account_type"), major)
    return chart.select(TENANT, "account_number", major.alias("gl_major"), *[v.alias(k) for k, v in cols.items()])


def chart_by_key(chart: DataFrame) -> DataFrame:
    """The chart keyed by the normalised number (leading zeros stripped), one row per key."""
    keyed = chart.withColumn("_key", gl_key("account_number"))
    payload = [c for c in keyed.columns if c not in (TENANT, "_key")]
    picked = keyed.groupBy(TENANT, "_key").agg(F.min_by(F.struct(*payload), F.col("account_number")).alias("_r"))
    return picked.select(TENANT, "_key", *[F.col(f"_r.{c}").alias(c) for c in payload])


def lines_with_chart(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Ledger lines with their chart account (leading zeros ignored on both sides)."""
    ch = chart_by_key(chart)
    ch = ch.select(
        TENANT,
        "_key",
        code("account_type").alias("_type"),
        gl_major("account_number").alias("_major"),
        F.col("description").alias("gl_name"),
        F.col("short_desc").alias("gl_short_name"),
        F.col("balance").alias("current_account_balance"),
        F.col("inactive").alias("account_inactive"),
        F.col("restricted").alias("account_restricted"),
        F.col("controlled").alias("account_controlled"),
        F.lit(True).alias("_known"),
    )
    # The chart is a fixed lookup; broadcast, since one cash-clearing account
    # alone carries about an eighth of all ledger lines.
    return ledger.withColumn("_key", gl_key("gl_account_number")).join(F.broadcast(ch), [TENANT, "_key"], "left")


def impact_columns() -> dict[str, Column]:
    amt = F.col("amount")
    zero = F.lit(0).cast(MONEY)
    nat = nature_columns(F.col("_type"), F.col("_major"))["nature"]
    side = F.when(amt > 0, "Debit").when(amt < 0, "Credit").otherwise("Zero")
    effect = (
        F.when(F.col("_known").isNull() | (nat == "Mixed") | (amt == 0), "Undefined")
        .when(side == nat, "Increase")
        .otherwise("Decrease")
    )
    return {
        "side": side,
        "debit_amount": F.when(amt > 0, amt).otherwise(zero).cast(MONEY),
        "credit_amount": F.when(amt < 0, -amt).otherwise(zero).cast(MONEY),
        "effect": effect,
    }


def gl_posting_impact(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Debit or credit side of each line (positive is debit), split amounts,
    and whether it increases or decreases its account given the account's
    nature; undefined for mixed accounts, zero amounts or unknown accounts."""
    cols = impact_columns()
    return lines_with_chart(ledger, chart).select(
        TENANT, "record_number", *[v.alias(k) for k, v in cols.items()]
    )


# ----------------------------------------------------------------- calendar


def calendar_columns(d: Column) -> dict[str, Column]:
    day = F.dayofmonth(d)
    wd = (F.weekday(d) + 1).cast(T.IntegerType())
    return {
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "period": F.date_format(d, "yyyy-MM"),
        "month_name": F.date_format(d, "MMMM"),
        "day_name": F.date_format(d, "EEEE"),
        "day": day,
        "weekday": wd,
        "iso_week": F.weekofyear(d),
        "day_of_year": F.dayofyear(d),
        "is_weekend": wd >= 6,
        "week_of_month": F.when(day <= 7, 1).when(day <= 14, 2).when(day <= 21, 3).otherwise(4),
    }


def gl_posting_calendar(ledger: DataFrame) -> DataFrame:
    """Calendar fields of each line's effective date (Monday = 1, ISO week,
    week of month cut at days 7, 14 and 21)."""
    cols = calendar_columns(F.col("effective_date"))
    return ledger.select(TENANT, "record_number", *[v.alias(k) for k, v in cols.items()])


# --------------------------------------------------------------------- kind

SOURCE_LABELS = {
    "CU": "Credit Union System (EOD Processing)",
    "JE": "Journal Entry (Manual/System)",
    "CT": "Certificate/Time Deposit",
    "AP": "Accounts Payable",
    "FA": "Fixed Assets/Depreciation",
}
# Keyword rules on the upper-cased line description, first match wins.  The
# short forms match inside words (REVENUE contains REV).
NATURE_KEYWORDS = [
    (("DIVIDEND", "DIV-"), "Dividend Transaction"),
    (("INTEREST", "INT-"), "Interest Transaction"),
    (("FEE", "CHARGE"), "Fee Transaction"),
    (("SUMMARY",), "Summary/Aggregated Transaction"),
    (("ACCRUAL", "ACCR"), "Accrual Transaction"),
    (("REVERSAL", "REV"), "Reversal Transaction"),
    (("CORRECTION", "CORR"), "Correction Transaction"),
    (("ADJUSTMENT", "ADJ"), "Adjustment Transaction"),
]


def kind_columns() -> dict[str, Column]:
    src = F.col("source")
    entry = F.col("entry_desc")
    desc = F.upper(F.col("description"))
    src_label = None
    for k, v in SOURCE_LABELS.items():
        src_label = F.when(src == k, v) if src_label is None else src_label.when(src == k, v)
    src_label = src_label.otherwise(F.concat(F.lit("Other: "), src))
    entry_label = (
        F.when(entry == "EOD", "End of Day Processing")
        .when(entry.contains("-"), F.concat(F.lit("Manual Entry - User "), F.substring(entry, 1, 2)))
        .when(entry == "CERT ACCRUAL", "Certificate Interest Accrual")
        .when(entry == "INVOICE", "Invoice Payment/Processing")
        .when(entry == "Depreciation", "Asset Depreciation")
        .when(entry.startswith("ME Loan"), "Member Loan Accrual")
        .otherwise(entry)
    )
    nature = None
    for words, label in NATURE_KEYWORDS:
        cond = None
        for w in words:
            c = desc.contains(w)
            cond = c if cond is None else (cond | c)
        nature = F.when(cond, label) if nature is None else nature.when(cond, label)
    processing = (
        F.when((src == "CU") & (entry == "EOD"), "Automated EOD")
        .when((src == "JE") & entry.contains("-"), "Manual Entry")
        .when(src.isin("CT", "AP", "FA"), "System Generated")
        .otherwise("Other Processing")
    )
    return {
        "source_description": src_label,
        "entry_description": entry_label,
        "transaction_nature": nature.otherwise("Regular Transaction"),
        "processing_type": processing,
    }


def gl_posting_kind(ledger: DataFrame) -> DataFrame:
    """Source and entry descriptions (a hyphen marks a manual entry, whose
    first two characters name the user), keyword nature of the line, and
    automated, manual, system or other processing."""
    cols = kind_columns()
    return ledger.select(TENANT, "record_number", "source", "entry_desc", *[v.alias(k) for k, v in cols.items()])


# --------------------------------------------------------------------- risk

SIZE_BANDS = [
    (100, "Small (< $100)"),
    (1000, "Medium ($100 - $1K)"),
    (10000, "Large ($1K - $10K)"),
    (100000, "Very Large ($10K - $100K)"),
]


def risk_columns() -> dict[str, Column]:
    amt = F.col("amount")
    a = F.abs(amt)
    t = F.col("_type")
    major = F.col("_major")
    size = F.when(a == 0, "Zero Amount")
    for hi, label in SIZE_BANDS:
        size = size.when(a < hi, label)
    size = size.otherwise("Exceptional ($100K+)")
    volume = (
        F.when(a > 500000, "Exceptional Volume")
        .when(a > 100000, "Very High Volume")
        .when(a > 10000, "High Volume")
        .otherwise("Standard Volume")
    )
    contra_large = (a > 100000) & (
        ((t == "B") & major.between(700, 899) & (amt < 0)) | ((t == "B") & major.between(900, 999) & (amt > 0))
    )
    desc = F.upper(F.col("description"))
    risk = (
        F.when(amt == 0, "ZERO_RISK")
        .when(F.coalesce(contra_large, F.lit(False)), "HIGH_RISK_LARGE_CONTRA")
        .when((F.col("source") == "JE") & F.col("entry_desc").contains("-") & (a > 10000), "MEDIUM_RISK_MANUAL_LARGE")
        .when(desc.contains("REVERSAL") | desc.contains("CORRECTION"), "MEDIUM_RISK_ADJUSTMENT")
        .otherwise("LOW_RISK")
    )
    return {"size_band": size, "volume_indicator": volume, "risk_level": risk}


def gl_posting_risk(ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Size band and volume flag of each line, and a risk level: zero, large
    contra movement on the balance sheet, large manual journal, reversal or
    correction, else low."""
    cols = risk_columns()
    return lines_with_chart(ledger, chart).select(TENANT, "record_number", *[v.alias(k) for k, v in cols.items()])


# ----------------------------------------------------------------- branches

# Neutral labels per branch number: category, activity level, specialisation,
# member density.  Institutions supply their own through ReportConfig.extra.
DEFAULT_BRANCH_LABELS = {
    "0": ("HEADQUARTERS/CORPORATE", "VERY_HIGH_ACTIVITY", "Corporate/Administrative Members", "VERY_HIGH_DENSITY"),
    "1": ("MAIN_BRANCH/PRIMARY", "HIGHEST_ACTIVITY", "Family/General Membership", "HIGHEST_DENSITY"),
    "2": ("BRANCH_2/BUSINESS_SERVICES", "MINIMAL_ACTIVITY", "Customer/Business Services", "MINIMAL_DENSITY"),
    "3": ("BRANCH_3/COMMUNITY", "LOW_ACTIVITY", "Family/Community Satellite", "LOW_DENSITY"),
    "4": ("BRANCH_4/HIGH_VOLUME", "HIGH_ACTIVITY", "Family/Community Focused", "HIGH_DENSITY"),
    "5": ("BRANCH_5/MIXED_SERVICES", "MEDIUM_ACTIVITY", "Mixed Community/Business", "MEDIUM_DENSITY"),
    "6": ("REMOTE_SERVICES/DIGITAL", "DIGITAL_ONLY", "Digital/Remote Services", "ULTRA_LOW_DENSITY"),
}
BRANCH_FALLBACK = ("OTHER_BRANCH", "UNKNOWN_ACTIVITY", "Unknown Specialization", "UNKNOWN_DENSITY")
REMOTE_BRANCH = "6"


def branch_labels(cfg: ReportConfig) -> dict[str, tuple[str, str, str, str]]:
    return cfg.extra.get("branch_labels", DEFAULT_BRANCH_LABELS)


def branch_columns(cfg: ReportConfig) -> dict[str, Column]:
    bn = F.col("branch_number")
    labels = branch_labels(cfg)
    out = {}
    for i, name in enumerate(["branch_category", "branch_activity_level", "branch_specialization", "branch_member_density"]):
        expr = None
        for k, v in labels.items():
            expr = F.when(bn == k, v[i]) if expr is None else expr.when(bn == k, v[i])
        out[name] = expr.otherwise(BRANCH_FALLBACK[i])
    a = F.abs(F.col("amount"))
    head = cfg.head_office_branch
    src = F.col("source")
    out["branch_transaction_pattern"] = (
        F.when((bn == head) & (a > 1000000), "HQ_LARGE_TRANSACTION")
        .when((bn != head) & (a > 100000), "BRANCH_LARGE_TRANSACTION")
        .when((bn == REMOTE_BRANCH) & (a > 1000), "REMOTE_UNUSUAL_AMOUNT")
        .otherwise("NORMAL_BRANCH_TRANSACTION")
    )
    out["branch_transaction_type"] = (
        F.when((src == "JE") & (bn != head), "BRANCH_MANUAL_ENTRY")
        .when((src == "CU") & (bn == head), "HQ_SYSTEM_TRANSACTION")
        .when((src == "CU") & (bn != head), "BRANCH_SYSTEM_TRANSACTION")
        .otherwise("OTHER_BRANCH_TRANSACTION")
    )
    return out


def lines_with_branch(ledger: DataFrame, branch_config: DataFrame, entity: DataFrame) -> DataFrame:
    """Ledger lines with their branch number and branch name (from the
    branch's entity), joined on (tenant, id) against one row per branch."""
    branches = (
        branch_config.select(TENANT, "branch_config_id", "branch_entity_id", F.trim("branch_number").alias("branch_number"))
        .dropDuplicates([TENANT, "branch_config_id"])
        .join(
            entity.select(TENANT, F.col("entity_id").alias("branch_entity_id"), F.trim("name_last").alias("_bname")),
            [TENANT, "branch_entity_id"],
            "left",
        )
        .select(
            TENANT,
            "branch_config_id",
            "branch_number",
            F.coalesce(F.col("_bname"), F.lit("Unknown Branch")).alias("branch_name"),
        )
    )
    # Broadcast: a few branches per tenant, and the head office books about
    # half of all lines, which a shuffle on the branch would put in one task.
    return ledger.join(F.broadcast(branches), [TENANT, "branch_config_id"], "left").withColumn(
        "branch_name", F.coalesce(F.col("branch_name"), F.lit("Unknown Branch"))
    )


def branch_attribution(ledger: DataFrame, branch_config: DataFrame, entity: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Branch number and name of each ledger line, four configured labels per
    branch, and threshold flags: head office over 1M, other branches over
    100K, the remote branch over 1K; manual or system entry by branch."""
    cols = branch_columns(cfg)
    return lines_with_branch(ledger, branch_config, entity).select(
        TENANT, "record_number", "branch_config_id", "branch_number", "branch_name", *[v.alias(k) for k, v in cols.items()]
    )


# ----------------------------------------------------------------- journal

JOURNAL_SUBCATEGORIES = [
    ("B", 700, 799, "ASSETS - Loans & Investments"),
    ("B", 800, 899, "ASSETS/LIABILITIES - Clearing & Payables"),
    ("B", 900, 999, "LIABILITIES - Deposits & Equity"),
    ("I", 110, 199, "INCOME - Interest & Fees"),
    ("I", 200, 299, "EXPENSES - Personnel & Operations"),
    ("I", 300, 399, "EXPENSES - Operations & Provisions"),
    ("I", 400, 499, "OTHER - Miscellaneous Income/Expense"),
]
ACCOUNTING_CATEGORIES = [
    ("B", 700, 899, "ASSETS"),
    ("B", 900, 999, "LIABILITIES_EQUITY"),
    ("I", 110, 199, "REVENUE"),
    ("I", 200, 399, "EXPENSES"),
    ("I", 400, 499, "OTHER_INCOME"),
]


def _range_label(rules, default: str) -> Column:
    t = F.col("_type")
    major = F.col("_major")
    expr = None
    for typ, lo, hi, label in rules:
        cond = (t == typ) & major.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def gl_journal(
    ledger: DataFrame,
    chart: DataFrame,
    branch_config: DataFrame,
    entity: DataFrame,
    cfg: ReportConfig,
    ordered: bool = False,
) -> DataFrame:
    """Report: every ledger line of the last 36 months on B/I accounts, with
    its account, branch, calendar, impact, kind, risk and audit fields.

    The date bound is a plain range on ``effective_date`` so it reaches the
    scan; the chart and branch lookups are joined once.  ``ordered`` sorts
    newest first.
    """
    since = F.add_months(dlit(cfg.as_of), -cfg.ledger_detail_months)
    lines = ledger.filter(dated_from("effective_date", since))
    joined = lines_with_chart(lines, chart).filter(F.col("_type").isin("B", "I"))
    joined = lines_with_branch(joined, branch_config, entity)
    t = F.col("_type")
    nat = nature_columns(t, F.col("_major"))
    cal = calendar_columns(F.col("effective_date"))
    imp = impact_columns()
    kind = kind_columns()
    risk = risk_columns()
    br = branch_columns(cfg)
    amt = F.col("amount")
    pattern = (
        F.when(nat["nature"] == "Mixed", "UNDEFINED_PATTERN")
        .when(((nat["nature"] == "Debit") & (amt > 0)) | ((nat["nature"] == "Credit") & (amt < 0)), "NORMAL_PATTERN")
        .when(((nat["nature"] == "Debit") & (amt < 0)) | ((nat["nature"] == "Credit") & (amt > 0)), "CONTRA_PATTERN")
        .otherwise("UNDEFINED_PATTERN")
    )
    out = joined.select(
        TENANT,
        F.col("record_number").alias("transaction_id"),
        F.col("gl_account_number").alias("gl_id"),
        "gl_name",
        "gl_short_name",
        F.col("description").alias("transaction_description"),
        F.concat(F.col("gl_account_number"), F.lit("-"), F.col("gl_short_name")).alias("gl_account_concat"),
        "branch_config_id",
        "branch_number",
        "branch_name",
        br["branch_category"].alias("branch_category"),
        br["branch_activity_level"].alias("branch_activity_level"),
        br["branch_specialization"].alias("branch_specialization"),
        br["branch_member_density"].alias("branch_member_density"),
        t.alias("account_type"),
        F.when(t == "B", "Balance Sheet").when(t == "I", "Income Statement").otherwise("Other").alias("account_category"),
        _range_label(JOURNAL_SUBCATEGORIES, "OTHER").alias("gl_subcategory"),
        nat["nature"].alias("account_nature"),
        "effective_date",
        "reference_date",
        F.col("actual_date").alias("posting_date"),
        *[v.alias(k) for k, v in cal.items()],
        "source",
        kind["source_description"].alias("source_description"),
        "entry_desc",
        kind["entry_description"].alias("entry_description"),
        "amount",
        F.abs(amt).alias("abs_amount"),
        *[v.alias(k) for k, v in imp.items()],
        risk["size_band"].alias("size_band"),
        "batch_number",
        "group_id",
        "group_seq",
        "posted_by_user",
        kind["transaction_nature"].alias("transaction_nature"),
        kind["processing_type"].alias("processing_type"),
        F.col("status").alias("record_status"),
        F.col("version").alias("record_version"),
        F.col("created_timestamp").alias("record_created"),
        F.col("created_by_userid").alias("created_by_user"),
        F.col("modified_timestamp").alias("record_modified"),
        "account_inactive",
        "account_restricted",
        "account_controlled",
        "current_account_balance",
        risk["volume_indicator"].alias("volume_indicator"),
        F.when(nat["high_activity"], "High Activity Account").otherwise("Standard Activity Account").alias(
            "expected_activity_level"
        ),
        pattern.alias("transaction_pattern"),
        risk["risk_level"].alias("risk_level"),
        _range_label(ACCOUNTING_CATEGORIES, "UNCATEGORIZED").alias("accounting_category"),
        br["branch_transaction_pattern"].alias("branch_transaction_pattern"),
        br["branch_transaction_type"].alias("branch_transaction_type"),
    )
    if ordered:
        out = out.orderBy(F.col("effective_date").desc(), F.col("transaction_id").desc())
    return out


# ------------------------------------------------------------- accruals

ROLES = ("paid", "accrual")


def accrual_roles(account_types: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Distinct (tenant, GL key, category, role) of the product categories' paid
    (``div_int_acct``) and accrual (``accrual_acct``) accounts."""
    cat = account_types.withColumn("category", code("category")).filter(F.col("category").isin(*categories))
    paid = cat.select(TENANT, gl_key("div_int_acct").alias("_key"), "category", F.lit("paid").alias("role"))
    accr = cat.select(TENANT, gl_key("accrual_acct").alias("_key"), "category", F.lit("accrual").alias("role"))
    return paid.unionByName(accr).filter(F.col("_key").isNotNull() & (F.col("_key") != "")).distinct()


def _accrual_lines(
    ledger: DataFrame, account_types: DataFrame, categories: Sequence[str], cfg: ReportConfig
) -> DataFrame:
    status = F.col("status")
    keep = status.isin("P") | status.isNull() if cfg.posted_only else (status != "D")
    lines = ledger.filter(keep).withColumn("_key", gl_key("gl_account_number"))
    return lines.join(F.broadcast(accrual_roles(account_types, categories)), [TENANT, "_key"], "inner")


def accrual_totals(
    ledger: DataFrame, account_types: DataFrame, categories: Sequence[str], cfg: ReportConfig
) -> DataFrame:
    """Per (tenant, category, role, month): signed and absolute sums, distinct
    batches, lines, first and last date.  One scan of the ledger serves all."""
    amt = F.col("amount")
    return (
        _accrual_lines(ledger, account_types, categories, cfg)
        .groupBy(TENANT, "category", "role", F.trunc("effective_date", "month").alias("month"))
        .agg(
            F.sum(amt).cast(DEC25).alias("total"),
            F.sum(F.abs(amt)).cast(DEC25).alias("abs_total"),
            F.count_distinct("batch_number").alias("batches"),
            F.count(F.lit(1)).alias("lines"),
            F.min("effective_date").alias("first_date"),
            F.max("effective_date").alias("last_date"),
        )
    )


def accrual_monthly_totals(ledger: DataFrame, account_types: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Ledger sums of the paid and accrual GL accounts of loans and of
    certificates by month: signed total, distinct batches, lines, first and
    last date.  Lines with status D or none are left out; an account with
    several categories or roles counts once in each."""
    return accrual_totals(ledger, account_types, ("LOAN", "CERT"), cfg).select(
        TENANT, "category", "role", "month", "total", "batches", "lines", "first_date", "last_date"
    )


def _pivot_roles(totals: DataFrame) -> DataFrame:
    """One row per (tenant, month) with the paid and accrual figures side by side."""
    aggs = []
    for role in ROLES:
        r = F.col("role") == role
        for c in ("total", "abs_total", "batches", "lines", "first_date", "last_date"):
            aggs.append(F.max(F.when(r, F.col(c))).alias(f"{role}_{c}"))
        aggs.append(F.max(r).alias(f"has_{role}"))
    return totals.groupBy(TENANT, "month").agg(*aggs)


def _alert(paid: Column, accrued: Column) -> Column:
    return (
        F.when((paid > 0) & (accrued == 0), "PAID_WITHOUT_ACCRUAL")
        .when((paid == 0) & (accrued > 0), "ACCRUED_NOT_PAID")
        .when(F.abs(paid - accrued) > F.abs(paid) * F.lit(0.05).cast(T.DecimalType(3, 2)), "SIGNIFICANT_VARIANCE")
        .otherwise("NORMAL")
    )


def accrual_variance_alerts(totals: DataFrame, category: str, cfg: ReportConfig) -> DataFrame:
    """Paid against accrued per month: variance, ratio % when accrued > 0,
    alert label, and days from the first accrual to the last payment.

    For loans, paid is the sum of absolute amounts on the paid accounts and
    only months with paid > 0 are kept (unless ``keep_zero_paid``).  For
    certificates, paid is the signed dividend-account sum less the accrual,
    and accrual-only months with a non-zero sum are kept with paid = -accrued
    and the alert forced to accrued-not-paid.
    """
    p = _pivot_roles(totals)
    zero = F.lit(0).cast(DEC25)
    accrued = F.coalesce(F.col("accrual_total"), zero)
    if category == "CERT":
        paid_side = F.coalesce(F.col("has_paid"), F.lit(False))
        paid = F.when(paid_side, F.col("paid_total") - accrued).otherwise(zero - accrued)
        keep = paid_side | (F.coalesce(F.col("has_accrual"), F.lit(False)) & (accrued != 0))
        alert = F.when(paid_side, _alert(paid, accrued)).otherwise("ACCRUED_NOT_PAID")
    else:
        paid = F.coalesce(F.col("paid_abs_total"), zero)
        has_paid = F.coalesce(F.col("has_paid"), F.lit(False))
        keep = has_paid if cfg.keep_zero_paid else (has_paid & (paid > 0))
        alert = _alert(paid, accrued)
    out = p.filter(keep).select(
        TENANT,
        "month",
        F.lit(category).alias("product_type"),
        F.year("month").alias("entry_year"),
        F.month("month").alias("entry_month"),
        F.quarter("month").alias("entry_quarter"),
        F.date_format("month", "yyyy-MM").alias("period"),
        paid.cast(DEC25).alias("total_paid_amount"),
        accrued.cast(DEC25).alias("total_accrued_amount"),
        (paid - accrued).cast(DEC25).alias("variance_paid_vs_accrued"),
        F.when(accrued > 0, round_ratio(paid * F.lit(100), accrued, 2, 2, 2)).alias("paid_to_accrued_ratio_pct"),
        F.coalesce(F.col("paid_batches"), F.lit(0)).alias("paid_transaction_count"),
        F.coalesce(F.col("accrual_batches"), F.lit(0)).alias("accrued_transaction_count"),
        F.coalesce(F.col("paid_lines"), F.lit(0)).alias("paid_gl_entries"),
        F.coalesce(F.col("accrual_lines"), F.lit(0)).alias("accrued_gl_entries"),
        F.col("paid_first_date").alias("paid_earliest_date"),
        F.col("paid_last_date").alias("paid_latest_date"),
        F.col("accrual_first_date").alias("accrued_earliest_date"),
        F.col("accrual_last_date").alias("accrued_latest_date"),
        alert.alias("alert_status"),
        F.datediff(F.col("paid_last_date"), F.col("accrual_first_date")).alias("days_between_accrual_and_payment"),
    )
    return out


def loan_interest_reconciliation(
    ledger: DataFrame, account_types: DataFrame, cfg: ReportConfig, ordered: bool = False
) -> DataFrame:
    """Report: monthly loan interest paid (absolute sum on the paid accounts)
    against interest accrued (signed sum), with variance and alerts."""
    out = accrual_variance_alerts(accrual_totals(ledger, account_types, ["LOAN"], cfg), "LOAN", cfg)
    return out.orderBy(F.col("month").desc()) if ordered else out


def certificate_dividend_reconciliation(
    ledger: DataFrame, account_types: DataFrame, cfg: ReportConfig, ordered: bool = False
) -> DataFrame:
    """Report: monthly certificate dividends paid against accrued; months
    with only accruals are kept.  The variance subtracts the accrual from a
    paid figure already net of it, as the business rule is written."""
    out = accrual_variance_alerts(accrual_totals(ledger, account_types, ["CERT"], cfg), "CERT", cfg)
    return out.orderBy(F.col("month").desc()) if ordered else out


# ------------------------------------------------- postings against the ledger


def ledger_posting_reconciliation(journal: DataFrame, ledger: DataFrame, chart: DataFrame) -> DataFrame:
    """Member postings beside ledger lines, per GL account and month.

    Both sides are summed before they meet, so busy accounts shrink to a row a
    month; a side without rows counts 0, and postings whose chart row is
    missing are kept under UNKNOWN.
    """
    numbers = chart.groupBy(TENANT, F.col("record_number").alias("gl_chart_of_account_id")).agg(
        F.max(gl_key("account_number")).alias("account_number")
    )
    postings = (
        journal.where(~F.col("void_flag").eqNullSafe(1))
        .groupBy(TENANT, "gl_chart_of_account_id", "month")
        .agg(F.count("*").alias("n"), F.sum("total_amount").alias("amount"))
        .join(F.broadcast(numbers), [TENANT, "gl_chart_of_account_id"], "left")
        .select(TENANT, F.coalesce("account_number", F.lit("UNKNOWN")).alias("account_number"), "month",
                F.col("n").alias("postings"), F.col("amount").alias("posted"))
    )
    lines = (
        ledger.where(F.col("status") != "D")
        .groupBy(TENANT, gl_key("gl_account_number").alias("account_number"), "month")
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("booked"))
    )
    money = T.DecimalType(25, 2)
    sums = postings.unionByName(lines, allowMissingColumns=True).groupBy(TENANT, "account_number", "month").agg(
        *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("postings", "lines")),
        *(F.coalesce(F.sum(m), F.lit(0)).cast(money).alias(m) for m in ("posted", "booked")),
    )
    difference = (F.col("booked") - F.col("posted")).cast(money)
    state = (
        F.when(F.col("lines") == 0, "Only Posted")
        .when(F.col("postings") == 0, "Only Booked")
        .when(difference == 0, "Matched")
        .otherwise("Different")
    )
    return sums.select(
        TENANT, "account_number", "month", "postings", "posted", "lines", "booked",
        difference.alias("difference"), state.alias("state"),
    )

"""Dividend operators: the dividend postings, their classification and
implied rates, and the dividend payments report.

Dividends are member postings with code SHDV (share dividend) or CTDV
(certificate dividend), not voided and not zero, from ``dividend_start``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ReportConfig
from ..functions.columns import code, dated_from, dlit, round_ratio

TENANT = "credit_union"
DIVIDEND_CODES = ("SHDV", "CTDV")
# Product names of dividend-bearing accounts by (kind, account type).
DIVIDEND_PRODUCT_NAMES = {
    ("S", "PSAV"): "Primary Savings",
    ("S", "HYS"): "High Yield Savings",
    ("S", "MMA"): "Money Market",
    ("S", "SSAV"): "Secondary Savings",
    ("S", "CLUB"): "Club Account",
    ("S", "TISV"): "Traditional IRA Savings",
    ("S", "RISV"): "Roth IRA Savings",
    ("S", "YSAV"): "Youth Savings",
    ("S", "SPIS"): "SEP IRA Savings",
    ("C", "CERT"): "Certificate of Deposit",
    ("C", "TICD"): "Traditional IRA Certificate",
    ("C", "RICD"): "Roth IRA Certificate",
    ("C", "EICD"): "Education IRA Certificate",
    ("D", "CHK"): "Checking Account",
    ("D", "OTCK"): "Overtime Checking",
}
ACCOUNT_CATEGORIES = {"S": "SAVINGS", "C": "CERTIFICATES", "D": "CHECKING", "L": "LOANS", "U": "SPECIAL"}
# GL account classes by the number's integer prefix.
GL_CLASSES = [
    ("380", "DIVIDEND_EXPENSE"),
    ("901", "MEMBER_DEPOSIT_ACCOUNT"),
    ("903", "CERTIFICATE_ACCOUNT"),
    ("383", "OTHER_DIVIDEND_EXPENSE"),
    ("151", "CASH_ACCOUNT"),
]


def dividend_postings(journal: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Non-void, non-zero SHDV and CTDV postings from ``dividend_start``."""
    tc = F.upper(F.trim("tran_code"))
    return journal.filter(
        dated_from("date_effective", dlit(cfg.dividend_start))
        & tc.isin(*DIVIDEND_CODES)
        & (F.coalesce(F.col("void_flag"), F.lit(0)) != 1)
        & (F.col("total_amount") != 0)
    ).withColumn("tran_code", tc)


def _with_account(divs: DataFrame, account: DataFrame) -> DataFrame:
    acct = account.select(
        TENANT,
        "account_id",
        "account_number",
        F.col("account_type").alias("_raw_type"),
        code("account_type").alias("_type"),
        code("discriminator").alias("_kind"),
        "current_balance",
        F.col("status").alias("account_status"),
    )
    return divs.join(acct, [TENANT, "account_id"], "left")


def implied_rate_columns() -> dict[str, Column]:
    amt = F.col("total_amount")
    bal = F.col("current_balance")
    ok = (F.col("tran_code") == "SHDV") & (amt < 0) & (bal > 100)
    a = F.abs(amt)
    return {
        "monthly_rate": F.when(ok, round_ratio(a * F.lit(100), bal, 4, 2, 2)).cast(T.DecimalType(18, 4)),
        "annual_rate": F.when(ok, round_ratio(a * F.lit(1200), bal, 4, 2, 2)).cast(T.DecimalType(18, 4)),
    }


def dividend_implied_rate(journal: DataFrame, account: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Implied monthly (x100) and annual (x1200) rate of each negative share
    dividend on a current balance over 100, to 4 places; NULL otherwise."""
    rows = _with_account(dividend_postings(journal, cfg), account)
    cols = implied_rate_columns()
    return rows.select(
        TENANT,
        "transaction_history_id",
        "tran_code",
        "total_amount",
        "current_balance",
        *[v.alias(k) for k, v in cols.items()],
    )


def classification_columns() -> dict[str, Column]:
    tc = F.col("tran_code")
    kind = F.col("_kind")
    t = F.col("_type")
    product = None
    for (k, ty), name in DIVIDEND_PRODUCT_NAMES.items():
        cond = (kind == k) & (t == ty)
        product = F.when(cond, name) if product is None else product.when(cond, name)
    product = product.otherwise(F.concat(kind, F.lit(" - "), t))
    cat = None
    for k, name in ACCOUNT_CATEGORIES.items():
        cat = F.when(kind == k, name) if cat is None else cat.when(kind == k, name)
    gl_num = F.regexp_replace(F.trim(F.col("gl_account_number")), "^0+(?=[0-9])", "")
    gl_class = None
    for prefix, name in GL_CLASSES:
        cond = gl_num.startswith(prefix + ".")
        gl_class = F.when(cond, name) if gl_class is None else gl_class.when(cond, name)
    d = F.col("date_effective")
    return {
        "dividend_transaction_id": F.concat(F.lit("TXN_"), tc, F.lit("_"), F.col("transaction_history_id").cast("string")),
        "transaction_type": F.when(tc == "SHDV", "SHARE_DIVIDEND_TO_MEMBER")
        .when(tc == "CTDV", "CERTIFICATE_DIVIDEND")
        .otherwise(F.concat(F.lit("OTHER_DIVIDEND_"), tc)),
        "transaction_year": F.year(d),
        "transaction_month": F.month(d),
        "transaction_quarter": F.quarter(d),
        "period": F.date_format(d, "yyyy-MM"),
        "account_category": cat.otherwise("OTHER"),
        "product_type": product,
        "gl_account_category": gl_class.otherwise("OTHER_GL_ACCOUNT"),
        "business_category": F.when((tc == "SHDV") & (kind == "S"), "SAVINGS_DIVIDEND_PAYMENT")
        .when(tc == "CTDV", "CERTIFICATE_DIVIDEND_PAYMENT")
        .otherwise("OTHER_DIVIDEND_TRANSACTION"),
    }


def _with_gl(rows: DataFrame, chart: DataFrame) -> DataFrame:
    gl = chart.select(
        TENANT,
        F.col("record_number").alias("gl_chart_of_account_id"),
        F.col("account_number").alias("gl_account_number"),
        F.col("description").alias("gl_account_description"),
        F.col("short_desc").alias("gl_account_short_desc"),
    ).dropDuplicates([TENANT, "gl_chart_of_account_id"])
    # Broadcast the fixed chart: dividend postings all land on a few GL accounts.
    return rows.join(F.broadcast(gl), [TENANT, "gl_chart_of_account_id"], "left")


def dividend_classification(journal: DataFrame, account: DataFrame, chart: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Synthetic id, dividend kind, period fields, account category, product
    name (15 named products, else "kind - type"), GL class by the GL number's
    prefix, and business category of each dividend posting."""
    rows = _with_gl(_with_account(dividend_postings(journal, cfg), account), chart)
    cols = classification_columns()
    return rows.select(TENANT, "transaction_history_id", *[v.alias(k) for k, v in cols.items()])


def dividend_payments(
    journal: DataFrame,
    account: DataFrame,
    member: DataFrame,
    chart: DataFrame,
    branch_config: DataFrame,
    entity: DataFrame,
    cfg: ReportConfig,
) -> DataFrame:
    """Report: every dividend posting with member, account, product, GL
    account, branch and implied rate.  Lookups are one row per key, so the
    report has exactly one row per posting."""
    from .ledger import branch_labels, lines_with_branch

    rows = _with_gl(_with_account(dividend_postings(journal, cfg), account), chart)
    members = member.select(TENANT, "member_id", "member_number").dropDuplicates([TENANT, "member_id"])
    rows = rows.join(members, [TENANT, "member_id"], "left")
    rows = lines_with_branch(rows, branch_config, entity)
    cls = classification_columns()
    rates = implied_rate_columns()
    bn = F.col("branch_number")
    branch_cat = None
    for k, labels in branch_labels(cfg).items():
        name = labels[0].split("/")[0]
        branch_cat = F.when(bn == k, name) if branch_cat is None else branch_cat.when(bn == k, name)
    return rows.select(
        TENANT,
        cls["dividend_transaction_id"].alias("dividend_transaction_id"),
        "transaction_history_id",
        "batch_number",
        F.col("tran_code").alias("transaction_code"),
        cls["transaction_type"].alias("transaction_type"),
        F.col("date_effective").alias("transaction_date"),
        cls["transaction_year"].alias("transaction_year"),
        cls["transaction_month"].alias("transaction_month"),
        cls["transaction_quarter"].alias("transaction_quarter"),
        cls["period"].alias("period"),
        F.col("total_amount").alias("amount"),
        F.abs("total_amount").alias("amount_absolute"),
        "member_id",
        "member_number",
        "account_id",
        "account_number",
        F.col("_raw_type").alias("account_type"),
        F.col("_kind").alias("account_discriminator"),
        cls["account_category"].alias("account_category"),
        "current_balance",
        "account_status",
        cls["product_type"].alias("product_type"),
        "gl_account_number",
        "gl_account_description",
        "gl_account_short_desc",
        cls["gl_account_category"].alias("gl_account_category"),
        "branch_config_id",
        "branch_number",
        "branch_name",
        branch_cat.otherwise("OTHER_BRANCH").alias("branch_category"),
        cls["business_category"].alias("business_category"),
        rates["monthly_rate"].alias("estimated_monthly_rate_percent"),
        rates["annual_rate"].alias("estimated_annual_rate_percent"),
        "user_id",
        F.col("description").alias("transaction_description"),
        "created_timestamp",
        "modified_timestamp",
    )

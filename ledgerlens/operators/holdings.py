"""Product holdings: deposits, loans, debit and ATM cards, credit cards and
credit lines stacked in one shape, each member's count of live products,
and the product overview report.

Account numbers repeat across accounts, so account products are identified
by the account id.  The five families are projected to one schema and stacked with
``unionByName`` first; owner status, contact and counts are joined once to
the stack rather than once per family.  Every family keeps only owners with
a valid member number (> 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions.columns import code, dlit
from .deposits import DEPOSIT_KINDS, recently_active_accounts

TENANT = "credit_union"
LIVE_EXCLUDED_CODES = ("34", "36", "41", "43", "07")
DEBIT_TYPES = ("D", "DI", "A")
CREDIT_TYPES = ("C", "PC")
DEPOSIT_PRODUCTS = {
    "S": "Savings Account",
    "D": "Checking Account",
    "C": "Certificate Account",
    "U": "Other Account",
}
DEBIT_PRODUCTS = {"D": "Debit Card", "DI": "Debit Instant Card", "A": "ATM Card"}
CREDIT_PRODUCTS = {"C": "Credit Gold Card", "PC": "Credit Platinum Card"}
MEMBER_CATEGORIES = {"B": "Business", "C": "Corporate", "P": "Member"}

HOLDING_COLUMNS = [
    TENANT,
    "member_number",
    "product_id",
    "main_category",
    "category_product",
    "product_number",
    "date_opened_product",
    "date_closed_product",
    "is_active",
    "recent_activity",
    "origin",
    "live",
]


def _map(value: Column, labels: dict[str, str], default: str | None) -> Column:
    expr = None
    for k, v in labels.items():
        expr = F.when(value == k, v) if expr is None else expr.when(value == k, v)
    return expr.otherwise(default) if default is not None else expr


def product_holdings(
    account: DataFrame,
    account_loan: DataFrame,
    eft_card_file: DataFrame,
    journal: DataFrame,
    cfg: ReportConfig,
) -> DataFrame:
    """Every product held by a valid member, in one shape.

    Deposit accounts and loans are active while open (loans: also not
    charged off).  A card closes on its block date, or its expiry once past;
    it is active when unblocked, unexpired, code 00, not lost and used; it is
    recent when used in the 90 days up to ``as_of``.  Accounts are recent
    with a non-void posting in those 90 days.  ``live`` is the separate test
    behind the member's live-product count: blocked deposits and card-type
    loans are not live, and a card needs only a code outside 34, 36, 41, 43
    and 07 besides being unblocked, unexpired, not lost and used.
    """
    as_of = dlit(cfg.as_of)
    kind = code("discriminator")
    acct_type = code("account_type")
    valid = F.col("member_number") > 0
    recent = recently_active_accounts(journal, cfg).withColumn("_recent", F.lit(True))
    accts = account.filter(valid).join(recent, [TENANT, "account_id"], "left")
    open_ = F.col("date_closed").isNull()
    not_charged = F.col("charge_off_date").isNull()
    acct_recent = F.coalesce(F.col("_recent"), F.lit(False))
    access = code("access_control")

    # The three account-based families come from one pass over the accounts:
    # each account yields up to three holding rows (0 deposit, 1 loan, 2
    # credit line), so the accounts, their terms and the recent-activity flag
    # (read from the journal) are each read once rather than once per family.
    # Only the family code is exploded and the columns are computed after it,
    # so a reader that skips a column (the live count skips recent activity)
    # still prunes what feeds it.
    terms = account_loan.select(TENANT, "account_id", "credit_limit", F.lit(True).alias("_has_terms"))
    with_terms = accts.join(terms, [TENANT, "account_id"], "left")
    is_loan = (kind == "L") & F.coalesce(F.col("_has_terms"), F.lit(False))
    loan_live = open_ & not_charged
    codes = F.array(
        F.when(kind.isin(*DEPOSIT_KINDS), F.lit(0)),
        F.when(is_loan & ~acct_type.isin(*cfg.card_loan_types), F.lit(1)),
        F.when(is_loan & (F.col("credit_limit") > 0), F.lit(2)),
    )
    fam = F.col("_family")

    def by_family(deposit, loan, line) -> Column:
        return F.when(fam == 0, deposit).when(fam == 1, loan).otherwise(line)

    account_products = with_terms.withColumn("_family", F.explode(F.array_compact(codes))).select(
        TENANT,
        "member_number",
        F.concat(
            by_family(F.lit("ACCOUNT_"), F.lit("LOAN_"), F.lit("CREDIT_ACCOUNT_")),
            F.col("account_id").cast("string"),
        ).alias("product_id"),
        by_family(F.lit("Accounts"), F.lit("Loans"), F.lit("Cards")).alias("main_category"),
        by_family(_map(kind, DEPOSIT_PRODUCTS, None), F.lit("Loan"), F.lit("Credit Card Account")).alias(
            "category_product"
        ),
        F.col("account_number").alias("product_number"),
        F.col("date_opened").alias("date_opened_product"),
        F.col("date_closed").alias("date_closed_product"),
        by_family(open_, loan_live, loan_live).alias("is_active"),
        acct_recent.alias("recent_activity"),
        by_family(F.lit("account"), F.lit("account_loan"), F.lit("account_loan_credit")).alias("origin"),
        by_family(open_ & (access.isNull() | ~access.isin("B", "R")), loan_live, loan_live).alias("live"),
    )

    cards = eft_card_file.filter(valid).withColumn("_type", F.upper(F.trim("card_type")))
    reject = F.trim("reject_code")
    lost = F.col("lost_or_stolen")
    not_lost = lost.isNotNull() & (F.trim(lost) == "")
    used = F.col("last_pin_used_date").isNotNull()
    unblocked = F.col("block_date").isNull()
    unexpired = F.col("expire_date") >= as_of
    card_active = F.coalesce(unblocked & unexpired & (reject == "00") & not_lost & used, F.lit(False))
    card_live = F.coalesce(
        unblocked & unexpired & ~F.coalesce(reject, F.lit("")).isin(*LIVE_EXCLUDED_CODES) & not_lost & used,
        F.lit(False),
    )
    closed_on = F.when(F.col("block_date").isNotNull(), F.col("block_date")).when(
        F.col("expire_date") < as_of, F.col("expire_date")
    )
    card_recent = F.coalesce(F.col("last_pin_used_date") >= F.date_sub(as_of, 90), F.lit(False))

    def card_arm(types, labels, fallback, tag, origin):
        return cards.filter(F.col("_type").isin(*types)).select(
            TENANT,
            "member_number",
            F.concat(F.col("member_number").cast("string"), F.lit(tag), F.col("record_number").cast("string")).alias(
                "product_id"
            ),
            F.lit("Cards").alias("main_category"),
            _map(F.col("_type"), labels, fallback).alias("category_product"),
            F.col("record_number").cast("string").alias("product_number"),
            F.col("issue_date").alias("date_opened_product"),
            closed_on.alias("date_closed_product"),
            card_active.alias("is_active"),
            card_recent.alias("recent_activity"),
            F.lit(origin).alias("origin"),
            card_live.alias("live"),
        )

    debit = card_arm(DEBIT_TYPES, DEBIT_PRODUCTS, "Other Debit Card", "_CARD_", "eft_card_file_debit")
    credit = card_arm(CREDIT_TYPES, CREDIT_PRODUCTS, "Other Credit Card", "_CREDITCARD_", "eft_card_file_credit")
    return account_products.unionByName(debit).unionByName(credit).select(*HOLDING_COLUMNS)


def live_product_count(holdings: DataFrame) -> DataFrame:
    """Per member, the number of live products (a non-card loan with a
    credit limit counts twice: as a loan and as a credit line)."""
    return (
        holdings.filter(F.col("live"))
        .groupBy(TENANT, "member_number")
        .agg(F.count(F.lit(1)).alias("live_products"))
    )


def product_overview(
    holdings: DataFrame,
    member: DataFrame,
    contacts: DataFrame,
    ordered: bool = False,
) -> DataFrame:
    """Report: one row per product held, with the owner's status labels,
    category and contact, and the owner's live-product count (NULL when the
    owner has none)."""
    from .members import status_columns

    st = status_columns(member)
    flag = F.upper(F.trim("inactive_flag"))
    owners = member.select(
        TENANT,
        "member_number",
        st["member_status"].alias("member_status"),
        _map(F.upper(F.trim("member_type")), MEMBER_CATEGORIES, "Unknown").alias("member_category"),
        F.when(F.col("member_number") > 0, "Valid").otherwise("Invalid").alias("member_number_is_valid"),
        F.when(flag == "I", "Inactive Flag").otherwise("Active Flag").alias("member_inactive_flag_status"),
        st["accounts_closed"].alias("member_accounts_status"),
        F.col("inactive_flag").alias("member_inactive_flag_code"),
        F.col("all_accounts_closed").alias("member_all_accounts_closed_flag"),
    )
    counts = live_product_count(holdings)
    out = (
        holdings.join(counts, [TENANT, "member_number"], "left")
        .join(owners, [TENANT, "member_number"], "left")
        .join(contacts, [TENANT, "member_number"], "left")
        .select(
            TENANT,
            F.col("member_number").alias("id_member"),
            "product_id",
            F.col("phone").alias("member_phone"),
            F.col("email").alias("member_email"),
            "main_category",
            "category_product",
            "product_number",
            "date_opened_product",
            "date_closed_product",
            F.col("live_products").alias("number_of_products_for_member"),
            F.when(F.col("is_active"), "Active").otherwise("Inactive").alias("product_is_active"),
            F.when(F.col("recent_activity"), "With Recent Activity")
            .otherwise("No Recent Activity")
            .alias("recent_activity_status"),
            "member_status",
            F.col("origin").alias("table_name_origin"),
            "member_category",
            "member_number_is_valid",
            "member_inactive_flag_status",
            "member_accounts_status",
            "member_inactive_flag_code",
            "member_all_accounts_closed_flag",
        )
    )
    if ordered:
        out = out.orderBy("id_member", "main_category", "category_product", F.col("product_is_active").desc())
    return out

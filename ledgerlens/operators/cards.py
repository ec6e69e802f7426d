"""Card operators: physical card state, credit lines, each member's card mix
and preferred card products, card spend by channel and by product, and the
card portfolio report.

Physical cards come from ``eft_card_file`` and are classified through the
global ``card_product`` lookup (no tenant column).  Credit lines are loan
accounts with a credit limit.  The fixed product lookup is broadcast, since
cards are joined to it on the card type alone; per-member lookups are joined
on (tenant, member), where adaptive execution broadcasts them when their
measured size is small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ReportConfig
from ..functions.columns import code, dlit

TENANT = "credit_union"
DEC25 = T.DecimalType(25, 2)
DEBIT_ORDER = ("D", "DI", "A")
CREDIT_ORDER = ("PC", "C")
FRAUD_CODES = ("34", "43")
LOST_CODES = ("36", "41")
SPECIAL_CODE = "07"
# Labels of the owner's preferred product in card spend by product.
DEBIT_PRODUCT_LABELS = {"D": "Debit", "DI": "Debit Instant", "A": "ATM"}
CREDIT_PRODUCT_LABELS = {"PC": "Credit Platinum", "C": "Credit Gold"}
# Credit-line arrears brackets: (low, high, label) in days past due.
LINE_BRACKETS = [
    (1, 30, "1-30 Days"),
    (31, 60, "31-60 Days"),
    (61, 90, "61-90 Days"),
    (91, 120, "91-120 Days"),
]


def _yes(c: str) -> Column:
    return F.coalesce(code(c) == "Y", F.lit(False))


# ------------------------------------------------------- preferred product


def preferred_card_product(eft_card_file: DataFrame) -> DataFrame:
    """Per member: the best debit type held (D, then DI, then A) and the best
    credit type (PC, then C), whatever the card's state."""
    t = F.upper(F.trim("card_type"))
    held = eft_card_file.filter(F.col("member_number").isNotNull()).groupBy(TENANT, "member_number").agg(
        *[F.max(F.when(t == k, 1).otherwise(0)).alias(f"_has_{k}") for k in DEBIT_ORDER + CREDIT_ORDER]
    )

    def first_held(order: tuple[str, ...]) -> Column:
        expr = None
        for k in order:
            cond = F.col(f"_has_{k}") == 1
            expr = F.when(cond, k) if expr is None else expr.when(cond, k)
        return expr

    return held.select(
        TENANT,
        "member_number",
        first_held(DEBIT_ORDER).alias("best_debit"),
        first_held(CREDIT_ORDER).alias("best_credit"),
    )


# ------------------------------------------------------- physical cards


def card_products(card_product: DataFrame) -> DataFrame:
    """The card-type lookup keyed by the normalised type, active products only."""
    return card_product.filter(F.col("inactive_flag") == 0).select(
        F.upper(F.trim("card_type")).alias("_type"),
        F.col("description").alias("product_description"),
        "card_issuer",
        _yes("credit_card").alias("_credit"),
        _yes("debit_card").alias("_debit"),
        _yes("atm_card").alias("_atm"),
    ).dropDuplicates(["_type"])


def physical_card_columns(cfg: ReportConfig) -> dict[str, Column]:
    as_of = dlit(cfg.as_of)
    credit, debit, atm = F.col("_credit"), F.col("_debit"), F.col("_atm")
    reject = F.trim("reject_code")
    lost = F.col("lost_or_stolen")
    status = (
        F.when(F.col("block_date").isNotNull(), "Blocked")
        .when(reject.isin(*FRAUD_CODES), "Fraud Block")
        .when(reject.isin(*LOST_CODES), "Lost/Stolen Block")
        .when(reject == SPECIAL_CODE, "Special Handling")
        .when(F.col("expire_date") < as_of, "Expired")
        .when(F.col("last_pin_used_date").isNotNull(), "Active")
        .when(F.col("issue_date").isNotNull(), "Issued Not Used")
        .otherwise("Unknown")
    )
    fraud = reject.isin(*FRAUD_CODES) | (lost.isNotNull() & (F.trim(lost) != ""))
    zero = F.lit(0).cast(T.DecimalType(15, 2))
    return {
        "card_type": F.when(credit, F.concat(F.col("product_description"), F.lit(" Credit Card"))).otherwise(
            F.coalesce(F.col("product_description"), F.lit("Unknown Card"))
        ),
        "card_brand": F.coalesce(F.col("card_issuer"), F.lit("Unknown")),
        "card_source": F.when(credit, "Physical Credit")
        .when(debit, "Physical Debit")
        .when(atm, "Physical ATM")
        .otherwise("Physical Other"),
        "status": status,
        "fraud_incident": F.coalesce(fraud, F.lit(False)),
        "balance": F.when(credit, zero).otherwise(
            F.coalesce(F.col("share_acct_bal"), F.col("draft_acct_bal"), zero)
        ),
        "is_activated": F.col("last_pin_used_date").isNotNull(),
    }


def physical_cards(eft_card_file: DataFrame, card_product: DataFrame) -> DataFrame:
    cards = eft_card_file.withColumn("_type", F.upper(F.trim("card_type")))
    # The product lookup is fixed (one row per card type); broadcast, since
    # the join key is the card type alone and most cards share a few types.
    return cards.join(F.broadcast(card_products(card_product)), "_type", "inner")


def physical_card_status(eft_card_file: DataFrame, card_product: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Cards of active products: type and brand from the product lookup, the
    card's state (blocked, fraud, lost, special handling, expired, used,
    issued, unknown), the fraud flag and the balance shown (0 for credit
    cards, else the share, then the draft balance).  Cards of unknown
    products drop out."""
    cols = physical_card_columns(cfg)
    return physical_cards(eft_card_file, card_product).select(
        TENANT,
        "record_number",
        "member_number",
        F.col("_type").alias("raw_card_type"),
        F.substring(F.col("record_number").cast("string"), -4, 4).alias("last_4_digits"),
        *[v.alias(k) for k, v in cols.items()],
        F.col("issue_date").alias("creation_date"),
        F.col("block_date").alias("deleted_date"),
        F.col("expire_date").alias("expiration_date"),
        F.col("last_pin_used_date").alias("activation_date"),
    )


# ---------------------------------------------------------- credit lines


def credit_lines(account: DataFrame, account_loan: DataFrame) -> DataFrame:
    terms = account_loan.select(
        TENANT, "account_id", "credit_limit", "next_payment_date", "funded_date", "credit_expiration",
        "last_payment_date",
    )
    return (
        account.filter((code("discriminator") == "L") & (F.col("member_number") > 0))
        .join(terms, [TENANT, "account_id"], "inner")
        .filter(F.col("credit_limit") > 0)
    )


def credit_line_columns(cfg: ReportConfig) -> dict[str, Column]:
    as_of = dlit(cfg.as_of)
    nxt = F.col("next_payment_date")
    days = F.datediff(as_of, nxt)
    st = code("status")
    status = (
        F.when(F.col("date_closed").isNotNull(), "Closed")
        .when(F.col("charge_off_date").isNotNull(), "Charged Off")
        .when(nxt.isNotNull() & (days > 30), "Delinquent")
        .when(F.col("current_balance") > F.col("credit_limit"), "Over Limit")
        .when(st == "ACTIVE", "Active")
        .when(st == "CLOSED", "Closed")
        .when(st == "FROZEN", "Frozen")
        .otherwise("Active")
    )
    bracket = F.when(nxt.isNull(), "Unknown").when(days <= 0, "Current")
    for lo, hi, label in LINE_BRACKETS:
        bracket = bracket.when(days.between(lo, hi), label)
    bracket = bracket.when(days > 120, "120+ Days").otherwise("Current")
    used_pct = F.round(F.col("current_balance") * F.lit(100) / F.col("credit_limit"), 2)
    return {
        "credit_limit": F.col("credit_limit"),
        "credit_used": F.col("current_balance"),
        "credit_used_percentage": used_pct.cast(T.DecimalType(18, 2)),
        "status": status,
        "delinquency_bracket": bracket,
        "start_date": F.coalesce(F.col("funded_date"), F.col("date_opened")),
        "fraud_incident": F.coalesce(
            F.col("charge_off_date").isNotNull() | (st == "FRAUD"), F.lit(False)
        ),
    }


def credit_line_status(account: DataFrame, account_loan: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Each credit line (loan account of a valid member with a limit > 0):
    utilisation %, status (closed, charged off, over 30 days late, over limit,
    then the stored status), 30-day arrears bracket, start and fraud flag."""
    cols = credit_line_columns(cfg)
    return credit_lines(account, account_loan).select(
        TENANT, "account_id", "member_number", *[v.alias(k) for k, v in cols.items()]
    )


# -------------------------------------------------------------- card mix


def _card_sources(eft_card_file: DataFrame, card_product: DataFrame, account: DataFrame, account_loan: DataFrame):
    phys = physical_cards(eft_card_file, card_product).select(
        TENANT,
        "member_number",
        F.when(F.col("_credit"), "Physical Credit")
        .when(F.col("_debit"), "Physical Debit")
        .when(F.col("_atm"), "Physical ATM")
        .otherwise("Physical Other")
        .alias("card_source"),
    )
    lines = credit_lines(account, account_loan).select(
        TENANT, "member_number", F.lit("Credit Account").alias("card_source")
    )
    return phys.unionByName(lines)


def member_card_mix_from(sources: DataFrame) -> DataFrame:
    src = F.col("card_source")
    agg = sources.filter(F.col("member_number").isNotNull()).groupBy(TENANT, "member_number").agg(
        F.max(src.isin("Physical Debit", "Physical ATM")).alias("_debit"),
        F.max(src.isin("Physical Credit", "Credit Account")).alias("_credit"),
    )
    mix = (
        F.when(F.col("_debit") & F.col("_credit"), "Both")
        .when(F.col("_debit"), "Debit Only")
        .when(F.col("_credit"), "Credit Only")
        .otherwise("Unknown")
    )
    return agg.select(TENANT, "member_number", mix.alias("member_card_portfolio"))


def member_card_mix(
    eft_card_file: DataFrame, card_product: DataFrame, account: DataFrame, account_loan: DataFrame
) -> DataFrame:
    """Per member: Both, Debit Only (ATM cards count), Credit Only or Unknown,
    over physical cards of active products and credit lines."""
    return member_card_mix_from(_card_sources(eft_card_file, card_product, account, account_loan))


# -------------------------------------------------------------- portfolio


def card_portfolio(
    eft_card_file: DataFrame,
    card_product: DataFrame,
    account: DataFrame,
    account_loan: DataFrame,
    member: DataFrame,
    entity: DataFrame,
    phone_number: DataFrame,
    cfg: ReportConfig,
    ordered: bool = False,
) -> DataFrame:
    """Report: one row per physical card of an active product or credit line,
    in one shape, with an inactivity flag (no activity date or none in 90
    days) and the member's card mix and contact."""
    from .members import member_contacts

    as_of = dlit(cfg.as_of)
    pc = physical_card_columns(cfg)
    phys = physical_cards(eft_card_file, card_product).select(
        TENANT,
        "member_number",
        F.col("record_number").cast("string").alias("card_id"),
        F.substring(F.col("record_number").cast("string"), -4, 4).alias("last_4_digits"),
        pc["card_type"].alias("card_type"),
        pc["card_brand"].alias("card_brand"),
        F.col("issue_date").alias("creation_date"),
        F.col("block_date").alias("deleted_date"),
        F.col("expire_date").alias("expiration_date"),
        pc["balance"].alias("balance_or_credit_limit"),
        F.when(F.col("_credit"), F.lit(0)).cast(T.DecimalType(15, 2)).alias("credit_used"),
        F.when(F.col("_credit"), F.lit(0)).cast(T.DecimalType(18, 2)).alias("credit_used_percentage"),
        pc["status"].alias("status"),
        F.lit("N/A").alias("delinquency_bracket"),
        F.col("last_pin_used_date").alias("activation_date"),
        pc["is_activated"].alias("is_activated"),
        pc["fraud_incident"].alias("fraud_incident"),
        F.col("last_pin_used_date").alias("last_activity_date"),
        pc["card_source"].alias("card_source"),
    )
    lc = credit_line_columns(cfg)
    lines = credit_lines(account, account_loan).select(
        TENANT,
        "member_number",
        F.col("account_id").cast("string").alias("card_id"),
        F.lit("****").alias("last_4_digits"),
        F.lit("Credit Account").alias("card_type"),
        F.lit("Unknown").alias("card_brand"),
        lc["start_date"].alias("creation_date"),
        F.col("date_closed").alias("deleted_date"),
        F.col("credit_expiration").alias("expiration_date"),
        F.col("credit_limit").alias("balance_or_credit_limit"),
        F.col("current_balance").alias("credit_used"),
        F.when(F.col("credit_limit") > 0, lc["credit_used_percentage"])
        .otherwise(F.lit(0))
        .cast(T.DecimalType(18, 2))
        .alias("credit_used_percentage"),
        lc["status"].alias("status"),
        lc["delinquency_bracket"].alias("delinquency_bracket"),
        lc["start_date"].alias("activation_date"),
        lc["start_date"].isNotNull().alias("is_activated"),
        lc["fraud_incident"].alias("fraud_incident"),
        F.col("last_payment_date").alias("last_activity_date"),
        F.lit("Credit Account").alias("card_source"),
    )
    cards = phys.unionByName(lines)
    mix = member_card_mix_from(cards.select(TENANT, "member_number", "card_source"))
    contacts = member_contacts(member, entity, phone_number)
    last = F.col("last_activity_date")
    out = (
        cards.join(mix, [TENANT, "member_number"], "left")
        .join(contacts, [TENANT, "member_number"], "left")
        .select(
            TENANT,
            "member_number",
            F.col("phone").alias("member_phone"),
            F.col("email").alias("member_email"),
            "card_id",
            "last_4_digits",
            "card_type",
            "card_brand",
            "creation_date",
            "deleted_date",
            "expiration_date",
            "balance_or_credit_limit",
            "credit_used",
            "credit_used_percentage",
            "status",
            "delinquency_bracket",
            "activation_date",
            "is_activated",
            (last.isNull() | (F.datediff(as_of, last) > 90)).alias("inactivity_flag"),
            "fraud_incident",
            "card_source",
            "member_card_portfolio",
        )
    )
    if ordered:
        out = out.orderBy("member_number", "card_source", "card_type", F.col("creation_date").desc())
    return out


# ------------------------------------------------------------ card spend


def _channel(tran_code: Column) -> Column:
    return (
        F.when(tran_code.startswith("DRWDA"), "ATM")
        .when(tran_code.startswith("DRWD"), "Debit")
        .when(tran_code.startswith("TLTC"), "Credit")
    )


def card_activity_by_channel(journal: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Monthly card spend by channel (ATM, debit, credit) from ``card_start``.

    Voided postings count.  Postings are first reduced per (month, channel,
    account, member) so that the distinct counts run over small rows and a
    very busy account collapses to one row per month before the shuffle.
    """
    tc = F.upper(F.trim("tran_code"))
    base = journal.filter(F.col("date_actual") >= dlit(cfg.card_start)).select(
        TENANT,
        F.trunc("date_actual", "month").alias("month"),
        _channel(tc).alias("channel"),
        "account_id",
        "member_id",
        F.abs("total_amount").alias("_amt"),
    ).filter(F.col("channel").isNotNull())
    per_pair = base.groupBy(TENANT, "month", "channel", "account_id", "member_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_amt").alias("_sum")
    )
    out = per_pair.groupBy(TENANT, "month", "channel").agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("_n").alias("postings"),
        F.sum("_sum").alias("_total"),
    )
    return out.select(
        TENANT,
        "month",
        "channel",
        "members",
        "accounts",
        "postings",
        (F.col("_total") / F.col("postings")).cast(T.DecimalType(18, 6)).alias("abs_mean"),
        F.col("_total").cast(DEC25).alias("abs_sum"),
    )


def card_activity_by_product(
    journal: DataFrame, eft_card_file: DataFrame, account: DataFrame, cfg: ReportConfig
) -> DataFrame:
    """Monthly card spend by the owner's preferred card product.

    Postings from ``card_start`` whose code starts DRWD (debit) or TLT
    (credit).  The four-character code prefix picks the branch: DRWD labels
    by the owner's best debit type, TLT by the best credit type, each with a
    no-card fallback.  As written, a four-character prefix never equals TLT,
    so credit postings fall to Other unless ``match_credit_prefix`` is set.
    A debit card is counted as account plus member, any other as the account.
    """
    tc = F.upper(F.trim("tran_code"))
    posts = journal.filter(
        (F.col("date_actual") >= dlit(cfg.card_start)) & (tc.startswith("DRWD") | tc.startswith("TLT"))
    ).select(
        TENANT,
        "account_id",
        "member_id",
        "transaction_history_id",
        F.trunc("date_actual", "month").alias("month"),
        F.substring(tc, 1, 4).alias("_prefix"),
        F.abs("total_amount").alias("_amt"),
    )
    owners = account.select(TENANT, "account_id", F.col("member_number").alias("_owner"))
    best = preferred_card_product(eft_card_file).withColumnRenamed("member_number", "_owner")
    is_debit = F.col("_prefix") == "DRWD"
    is_credit = F.col("_prefix").startswith("TLT") if cfg.match_credit_prefix else (F.col("_prefix") == "TLT")
    debit_label = None
    for k, v in DEBIT_PRODUCT_LABELS.items():
        cond = F.col("best_debit") == k
        debit_label = F.when(cond, v) if debit_label is None else debit_label.when(cond, v)
    debit_label = debit_label.otherwise("Debit (No Card)")
    credit_label = None
    for k, v in CREDIT_PRODUCT_LABELS.items():
        cond = F.col("best_credit") == k
        credit_label = F.when(cond, v) if credit_label is None else credit_label.when(cond, v)
    credit_label = credit_label.otherwise("Credit (Unknown)")
    product = F.when(is_debit, debit_label).when(is_credit, credit_label).otherwise("Other")
    card_kind = F.when(is_debit, "DEBIT").when(is_credit, "CREDIT").otherwise("ACCOUNT")
    # Postings are summed per (month, code prefix, account, member) before the
    # owner lookups: the product depends only on the prefix and the owner, so
    # the joins see one row per account-month instead of one per posting.
    pre = posts.groupBy(TENANT, "month", "_prefix", "account_id", "member_id").agg(
        F.count(F.lit(1)).alias("_n0"), F.sum("_amt").alias("_sum0")
    )
    labelled = (
        pre.join(owners, [TENANT, "account_id"], "inner")
        .join(best, [TENANT, "_owner"], "left")
        .select(
            TENANT, "month", product.alias("card_product"), card_kind.alias("_kind"), "account_id",
            "member_id", "_n0", "_sum0",
        )
    )
    per_pair = labelled.groupBy(TENANT, "month", "card_product", "_kind", "account_id", "member_id").agg(
        F.sum("_n0").alias("_n"), F.sum("_sum0").cast(DEC25).alias("_sum")
    )
    card_key = F.when(
        F.col("_kind") == "DEBIT", F.struct(F.col("_kind"), F.col("account_id"), F.col("member_id"))
    ).otherwise(F.struct(F.col("_kind"), F.col("account_id"), F.lit(None).cast("long").alias("member_id")))
    card_key = F.when(
        (F.col("_kind") == "DEBIT") & F.col("member_id").isNull(), F.lit(None)
    ).otherwise(card_key)
    out = per_pair.groupBy(TENANT, "month", "card_product").agg(
        F.count_distinct("member_id").alias("members"),
        F.count_distinct(card_key).alias("cards"),
        F.sum("_n").alias("postings"),
        F.sum("_sum").alias("_total"),
    )
    return out.select(
        TENANT,
        "month",
        "card_product",
        "members",
        "cards",
        "postings",
        (F.col("_total") / F.col("postings")).cast(T.DecimalType(18, 6)).alias("abs_mean"),
        F.col("_total").cast(DEC25).alias("abs_sum"),
    )

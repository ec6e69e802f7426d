"""Cleaning of the delivered journals and snapshots.

The extracts repeat rows and resend changed rows: a voided posting comes back
with a later ``modified_timestamp``, a ledger line with a higher ``version``.
Every report reads the cleaned form, one row per business key.

The newest version is picked with ``row_number`` over the business key, kept
where it is 1.  Spark plans that filter as a window group limit: each task
keeps only the newest row per key it saw before the shuffle, as a partial
aggregate would.  Unlike an aggregate that packs the row into a struct, the
window lets column pruning through, so a report that reads four columns of
the journal scans and shuffles four columns, not every memo.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import code, gl_major, month_start


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (compared left to right).

    Rows that tie on every ordering column must be copies of each other, which
    the extracts promise; any of them is then the same answer.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    ranked = df.withColumn("_version_rank", F.row_number().over(newest_first))
    return ranked.filter(F.col("_version_rank") == 1).drop("_version_rank")


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The clean member journal: the newest version of each posting.

    One row per (credit_union, transaction_history_id), the row with the
    greatest ``modified_timestamp``; ``tran_code`` trimmed and upper-cased;
    ``month`` is the first day of ``date_effective``'s month.
    """
    newest = latest_by(raw, ["credit_union", "transaction_history_id"], ["modified_timestamp"])
    return newest.withColumn("tran_code", F.upper(F.trim("tran_code"))).withColumn(
        "month", month_start("date_effective")
    )


def clean_ledger(raw: DataFrame) -> DataFrame:
    """The clean general ledger: the newest version of each line.

    Greatest ``version`` wins, ties broken by the greatest ``modified_timestamp``.
    ``status`` and ``source`` become codes; ``gl_major`` is the integer part of
    the account number; ``month`` the first day of ``effective_date``'s month.
    """
    newest = latest_by(raw, ["credit_union", "record_number"], ["version", "modified_timestamp"])
    return (
        newest.withColumn("status", code("status"))
        .withColumn("source", code("source"))
        .withColumn("gl_major", gl_major("gl_account_number"))
        .withColumn("month", month_start("effective_date"))
    )


def clean_eom_loan(raw: DataFrame) -> DataFrame:
    """Month-end loan snapshots, one row per (credit_union, account_id, record_date).

    Adds ``is_month_end`` (record_date is the last day of its month) and
    ``dpd``, days from the next payment date to the snapshot, which may be
    negative and is NULL without a due date.
    """
    keys = ["credit_union", "account_id", "record_date"]
    dedup = raw.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in raw.columns if c not in keys]
    )
    return (
        dedup.withColumn("account_type", F.upper(F.trim("account_type")))
        .withColumn("is_month_end", F.col("record_date") == F.last_day("record_date"))
        .withColumn("dpd", F.datediff("record_date", "next_payment_date").cast(T.IntegerType()))
    )

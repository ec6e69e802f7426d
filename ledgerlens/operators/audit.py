"""Ledger reports for auditors: restated months and months out of the ordinary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ReportConfig
from ..functions.columns import code, dlit, gl_key, month_start
from .ledger import TENANT

MONEY = T.DecimalType(25, 2)
MIDDLE = T.DecimalType(25, 4)


def ledger_restatements(gl_history: DataFrame) -> DataFrame:
    """How each account and month's total changed after it was first reported.

    ``gl_history`` holds all versions of the ledger's lines as delivered.  At
    the end of a month, a line is known in its greatest version delivered by
    then, and counts unless that is deleted (status D) or has no status.  One
    row per account, month and later month in which lines or sum changed.

    Each line gives the difference that a month made to it, so lines are
    compared with their own earlier versions alone; the differences add up.
    """
    status = code("status")
    version = F.struct(
        "version",
        "modified_timestamp",
        gl_key("gl_account_number").alias("account_number"),
        month_start("effective_date").alias("month"),
        F.coalesce(status != "D", F.lit(False)).alias("counts"),
        "amount",
    )
    line = Window.partitionBy(TENANT, "record_number").orderBy("known_month")
    states = (
        gl_history.groupBy(TENANT, "record_number", month_start("modified_timestamp").alias("known_month"))
        .agg(F.max(version).alias("_new"))
        .withColumn("_new", F.max("_new").over(line))
        .withColumn("_old", F.lag("_new").over(line))
    )
    part = lambda state, sign: F.struct(
        F.col(f"{state}.account_number"), F.col(f"{state}.month"), F.lit(sign).alias("sign"), F.col(f"{state}.amount"),
        F.coalesce(F.col(f"{state}.counts"), F.lit(False)).alias("counts"),
    )
    differences = states.select(TENANT, "known_month", F.explode(F.array(part("_new", 1), part("_old", -1))).alias("_d"))
    changes = (
        differences.where("_d.counts")
        .groupBy(TENANT, "_d.account_number", "_d.month", "known_month")
        .agg(F.sum("_d.sign").alias("_lines"), F.sum(F.col("_d.sign") * F.col("_d.amount")).cast(MONEY).alias("change"))
        .where("_lines != 0 or change != 0")
    )
    so_far = Window.partitionBy(TENANT, "account_number", "month").orderBy("known_month")
    return changes.select(
        TENANT, "account_number", "month", "known_month",
        F.sum("_lines").over(so_far).alias("lines"),
        F.sum("change").over(so_far).cast(MONEY).alias("total"),
        "change",
    )


def _median(values: Column) -> Column:
    """The middle of an array, or the mean of its two middle values, exactly."""
    ordered, n = F.array_sort(values), F.size(values)
    at = lambda k: F.element_at(ordered, k.cast("int"))
    return ((at(F.floor((n + 1) / 2)) + at(F.floor(n / 2) + 1)) / 2).cast(MIDDLE)


def gl_unusual_months(grid: DataFrame, cfg: ReportConfig, width: int = 10, least: int = 12) -> DataFrame:
    """Months in which an account's net lay far from its own usual range.

    ``grid`` is the account-by-month grid; months without lines and the one
    still running are left out, and so are accounts with fewer than ``least``
    others.  The range is ``width`` times the median distance from the median,
    which one extreme month, however large, hardly moves.
    """
    rows = grid.where((F.col("lines") > 0) & (F.col("month") < dlit(cfg.as_of.replace(day=1))))
    months = rows.groupBy(TENANT, "account_number").agg(F.collect_list("net").alias("_nets"))  # one per grid month
    months = months.where(F.size("_nets") >= least).withColumn("usual", _median(F.col("_nets")))
    distances = F.transform("_nets", lambda net: F.abs(net - F.col("usual")))
    months = months.withColumn("spread", _median(distances))
    return months.select(TENANT, "account_number", "usual", "spread").join(rows, [TENANT, "account_number"]).select(
        TENANT, "account_number", "month", "net", "usual", "spread",
        (F.abs(F.col("net") - F.col("usual")) > width * F.col("spread")).alias("unusual"),
    )

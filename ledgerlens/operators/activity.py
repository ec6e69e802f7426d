"""When accounts are in use, what they hold from day to day, and how many members are active."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import ReportConfig
from ..functions.columns import dlit, month_start
from .deposits import is_deposit

TENANT = "credit_union"
MONEY = T.DecimalType(25, 2)


def activity_spells(journal: DataFrame, cfg: ReportConfig, days: int = 90) -> DataFrame:
    """Spells in which each account was in use or idle, from its first posting to ``as_of``.

    An account is active on a day if it has a posting that isn't void on that
    day or one of the ``days`` before.  Postings are counted per day first, so
    the busiest account is a row per day.
    """
    as_of, account = dlit(cfg.as_of), [TENANT, "account_id"]
    counted = journal.where(~F.col("void_flag").eqNullSafe(1) & (F.col("date_actual") <= as_of))
    daily = counted.groupBy(*account, F.col("date_actual").alias("day")).agg(F.count("*").alias("n"))
    by_day = Window.partitionBy(*account).orderBy("day")
    apart = F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > days + 1, F.lit(True))
    spells = (
        daily.withColumn("_starts", apart.cast("int"))
        .withColumn("_spell", F.sum("_starts").over(by_day))
        .groupBy(*account, "_spell")
        .agg(F.min("day").alias("start"), F.max("day").alias("last"), F.sum("n").alias("n"))
    )
    active_to = F.least(F.date_add("last", days), as_of)
    next_start = F.lead("start").over(Window.partitionBy(*account).orderBy("_spell"))
    idle_to = F.coalesce(F.date_sub(next_start, 1), as_of)
    run = lambda state, start, end, n: F.struct(
        F.lit(state).alias("state"), start.alias("start_date"), end.alias("end_date"), n.alias("postings")
    )
    runs = F.array(
        run("Active", F.col("start"), F.col("_active_to"), F.col("n")),
        run("Idle", F.date_add("_active_to", 1), F.col("_idle_to"), F.lit(0).cast("long")),
    )
    rows = spells.withColumns({"_active_to": active_to, "_idle_to": idle_to}).select(*account, F.inline(runs))
    length = (F.datediff("end_date", "start_date") + 1).alias("days")
    return rows.where("start_date <= end_date").select(*account, "state", "start_date", "end_date", length, "postings")


def average_daily_balance(account: DataFrame, journal: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Average and lowest day-end balance of each deposit account per month of the ``as_of`` year.

    A day's balance is today's less all later postings, so it stays the same
    from one day with postings to the next.  These stretches are cut at month
    ends and weighted by their days.
    """
    keys, as_of, new_year = [TENANT, "account_id"], dlit(cfg.as_of), dlit(dt.date(cfg.as_of.year, 1, 1))
    accounts = account.where(is_deposit() & (F.col("member_number") > 0)).dropDuplicates(keys)
    postings = journal.where(~F.col("void_flag").eqNullSafe(1) & (F.col("date_effective") > new_year))
    daily = postings.groupBy(*keys, F.col("date_effective").alias("day")).agg(F.sum("total_amount").cast(MONEY).alias("amount"))
    days = daily.unionByName(accounts.select(*keys, new_year.alias("day"), F.lit(0).cast(MONEY).alias("amount")))
    newest_first = Window.partitionBy(*keys).orderBy(F.col("day").desc())
    stretches = days.select(
        *keys, "day",
        F.coalesce(F.date_sub(F.lag("day").over(newest_first), 1), as_of).alias("to_day"),
        F.coalesce(F.sum("amount").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("later"),
    ).where(F.col("day") <= as_of)
    months = F.sequence(F.trunc("day", "month"), F.trunc(F.least("to_day", as_of), "month"), F.expr("INTERVAL 1 MONTH"))
    parts = (
        stretches.join(accounts.select(*keys, "current_balance", "date_opened", "date_closed"), keys)
        .withColumn("month", F.explode(months))
        .withColumn("_from", F.greatest("day", "month", "date_opened"))
        .withColumn("_to", F.least("to_day", F.last_day("month"), as_of, "date_closed"))
        .where("_from <= _to")
        .withColumn("_days", F.datediff("_to", "_from") + 1)
        .withColumn("_balance", F.col("current_balance") - F.col("later"))
    )
    return parts.groupBy(*keys, "month").agg(
        F.sum("_days").cast("int").alias("days"),
        (F.sum(F.col("_balance") * F.col("_days")).cast("double") / F.sum("_days")).alias("average"),
        F.min("_balance").cast(MONEY).alias("lowest"),
    )


# ------------------------------------------------------------ distinct members

SUMMARIES = f"month date, members binary, {TENANT} string"
#: Twice this power of two in bytes bounds a summary, and its error shrinks with the root: here under 1%.
SUMMARY_SIZE = 14


def add_member_summaries(postings: DataFrame, path: str) -> None:
    """Add postings to the stored monthly summaries of who was active.

    A summary tells how many different members it has seen and can be joined
    with others.  Rows of any month may come at any time, also again: they go
    into a further summary of that month, and nothing older is read.
    """
    by_month = postings.where("member_id is not null").groupBy(month_start("date_effective").alias("month"), TENANT)
    summaries = by_month.agg(F.hll_sketch_agg("member_id", SUMMARY_SIZE).alias("members"))
    summaries.select("month", "members", TENANT).write.mode("append").parquet(path)


def distinct_members_by_period(spark: SparkSession, path: str) -> DataFrame:
    """Members with postings per month, quarter and year, from the stored summaries alone."""
    periods = F.array(*(
        F.struct(F.lit(name).alias("period"), F.trunc("month", name).alias("start")) for name in ("Month", "Quarter", "Year")
    ))
    rows = spark.read.schema(SUMMARIES).parquet(path).select(TENANT, "members", F.inline(periods))
    members = F.hll_sketch_estimate(F.hll_union_agg("members")).cast("double")
    return rows.groupBy(TENANT, "period", "start").agg(members.alias("members"))

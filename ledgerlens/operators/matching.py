"""Pairing member postings with the ledger lines that booked them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import gl_key
from .ledger import TENANT

KEY = [TENANT, "account_number", "amount"]
RUNS = T.ArrayType(
    T.StructType().add("posted", "integer").add("n", "integer").add("booked", "integer").add("m", "integer").add("length", "integer")
)


def pair_days(days: Column, within: int) -> Column:
    """Match one account and amount's postings to lines by day, first come, first served.

    ``days`` holds each day's number, postings and lines, in order.  Every result
    ``(posted, n, booked, m, length)`` pairs ``length`` postings of day
    ``posted`` from the ``n``-th on with lines of day ``booked`` from the
    ``m``-th on.  Lines too old for a posting are too old for all later ones,
    so the days of postings and lines are walked through once, side by side.
    """

    def in_reach(day: Column, place: Column) -> Column:
        # Each day stands there once, so those in reach are at most ``within`` places away.
        places = F.sequence(F.greatest(place - within, F.lit(0)), F.least(place + within, F.size(days) - 1))
        near = F.transform(places, lambda p: F.get(days, p))
        lines = F.filter(near, lambda d: (day.postings > 0) & (d.lines > 0) & (F.abs(d.day - day.day) <= within))
        return F.transform(
            lines, lambda d: F.struct(day.day.alias("posted"), day.postings, d.day.alias("booked"), d.lines)
        )

    def take(last: Column, pair: Column) -> Column:
        taken = F.when(pair.posted == last.posted, last.taken).otherwise(0)
        used = F.when(pair.booked == last.booked, last.used).when(pair.booked < last.booked, pair.lines).otherwise(0)
        length = F.least(pair.postings - taken, pair.lines - used)
        run = F.struct(pair.posted, taken.alias("n"), pair.booked, used.alias("m"), length.alias("length"))
        now = F.struct(
            pair.posted,
            (taken + length).alias("taken"),
            pair.booked,
            (used + length).alias("used"),
            F.concat(last.runs, F.array(run)).alias("runs"),
        )
        return F.when(length > 0, now).otherwise(last)

    before = F.lit(-(2**31)).cast("int")
    start = F.struct(
        before.alias("posted"),
        F.lit(0).alias("taken"),
        before.alias("booked"),
        F.lit(0).alias("used"),
        F.array().cast(RUNS).alias("runs"),
    )
    return F.aggregate(F.flatten(F.transform(days, in_reach)), start, take, lambda last: last.runs)


def posting_line_matches(journal: DataFrame, ledger: DataFrame, chart: DataFrame, days: int = 3) -> DataFrame:
    """Pair each posting with a ledger line of its account and amount, at most ``days`` apart.

    Postings choose in order of date and id, each the oldest line that is still
    free.  Every posting and line stands in exactly one row, alone if need be;
    postings whose account isn't in the chart stay alone under UNKNOWN.

    The choice is made on the numbers of postings and lines per day, a short
    list however many there are; rows then find each other by their place in
    the day, so a common amount on a busy account is spread over its days.
    """
    numbers = chart.groupBy(TENANT, F.col("record_number").alias("gl_chart_of_account_id")).agg(
        F.max(gl_key("account_number")).alias("account_number")
    )
    in_day = lambda order: (F.row_number().over(Window.partitionBy(*KEY, "day").orderBy(order)) - 1).cast("int")
    postings = (
        journal.where(~F.col("void_flag").eqNullSafe(1))
        .join(F.broadcast(numbers), [TENANT, "gl_chart_of_account_id"], "left")
        .select(
            TENANT, F.coalesce("account_number", F.lit("UNKNOWN")).alias("account_number"), F.col("total_amount").alias("amount"),
            "transaction_history_id", "date_effective", F.unix_date("date_effective").alias("day"),
        )
    )
    lines = ledger.where(F.col("status") != "D").select(
        TENANT, gl_key("gl_account_number").alias("account_number"), "amount",
        "record_number", "effective_date", F.unix_date("effective_date").alias("day"),
    )
    one, none = F.lit(1), F.lit(0)
    both = postings.where("account_number != 'UNKNOWN'").select(*KEY, "day", one.alias("p"), none.alias("l")).unionByName(
        lines.select(*KEY, "day", none.alias("p"), one.alias("l"))
    )
    by_day = both.groupBy(*KEY, "day").agg(F.sum("p").cast("int").alias("postings"), F.sum("l").cast("int").alias("lines"))
    keys = by_day.groupBy(*KEY).agg(
        F.array_sort(F.collect_list(F.struct("day", "postings", "lines"))).alias("_days"),  # one entry per day
        F.sum("postings").alias("_p"), F.sum("lines").alias("_l"),
    ).where("_p > 0 and _l > 0")
    runs = keys.select(*KEY, F.explode(pair_days(F.col("_days"), days)).alias("_run"))
    pairs = runs.select(*KEY, "_run.*", F.explode(F.sequence(none, F.col("_run.length") - 1)).alias("_k")).select(
        *KEY, F.col("posted").alias("day"), (F.col("n") + F.col("_k")).alias("_n"),
        "booked", (F.col("m") + F.col("_k")).alias("_m"),
    )
    chosen = postings.withColumn("_n", in_day("transaction_history_id")).join(pairs, [*KEY, "day", "_n"], "left").drop("day", "_n")
    offered = lines.withColumn("_m", in_day("record_number")).withColumnRenamed("day", "booked")
    state = (
        F.when(F.col("record_number").isNull(), "Only Posted")
        .when(F.col("transaction_history_id").isNull(), "Only Booked")
        .otherwise("Matched")
    )
    return chosen.join(offered, [*KEY, "booked", "_m"], "full").select(
        *KEY, "transaction_history_id", "date_effective", "record_number", "effective_date", state.alias("state")
    )

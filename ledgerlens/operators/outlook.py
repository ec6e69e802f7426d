"""How the loan book is likely to move: vintages and a roll-rate forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import dlit
from .delinquency import TENANT, rank_column

DEC25 = T.DecimalType(25, 2)
#: The state after the seven arrears ranks: loans that have left the book.
LEFT = 7


def loan_vintage_performance(book: DataFrame) -> DataFrame:
    """Per opening quarter and age in months: loans, balance, and how many of the
    quarter's loans had been 60 days late by that age.

    A loan counts once, at the age when it first was 60 days late, and a
    running sum over the quarter's few ages adds them up.
    """
    opened = F.col("date_opened")
    months = lambda d: F.year(d) * 12 + F.month(d)
    rows = book.where(opened <= F.col("record_date")).select(
        TENANT,
        "account_id",
        F.trunc(opened, "quarter").alias("vintage"),
        (months("record_date") - months(opened)).cast("int").alias("age"),
        "balance",
        "dpd",
    )
    loans = rows.groupBy(TENANT, "vintage", "account_id").agg(F.min(F.when(F.col("dpd") >= 60, F.col("age"))).alias("age"))
    sizes = loans.groupBy(TENANT, "vintage").agg(F.count("*").alias("vintage_loans"))
    falls = loans.where("age is not null").groupBy(TENANT, "vintage", "age").agg(F.count("*").alias("falls"))
    ages = rows.groupBy(TENANT, "vintage", "age").agg(
        F.count("*").alias("loans"), F.sum("balance").cast(DEC25).alias("balance")
    )
    so_far = Window.partitionBy(TENANT, "vintage").orderBy("age")
    return (
        ages.join(falls, [TENANT, "vintage", "age"], "left")
        .withColumn("ever_late", F.coalesce(F.sum("falls").over(so_far), F.lit(0)))
        .join(sizes, [TENANT, "vintage"])
        .select(
            TENANT, "vintage", "age", "loans", "balance", "vintage_loans", "ever_late",
            (F.col("ever_late") / F.col("vintage_loans") * 100).alias("ever_late_pct"),
        )
    )


def delinquency_forecast(book: DataFrame, month_ends: list[dt.date], steps: int = 12) -> DataFrame:
    """Each tenant's balance by arrears rank over the next months, if loans keep
    moving between ranks as they did between the given month-ends.

    The moves of a tenant form a small matrix of rates; one row per tenant is
    carried forward step by step.  No new loans are assumed.
    """
    ends = sorted(month_ends)
    ranks = book.select(TENANT, "account_id", "record_date", "balance", rank_column().alias("rank"))
    loan = Window.partitionBy(TENANT, "account_id").orderBy("record_date")
    after = F.add_months(F.date_add("record_date", 1), 1)  # the day after the next month-end
    follows = F.date_add(F.lead("record_date").over(loan), 1) == after
    moves = ranks.select("*", F.when(follows, F.lead("rank").over(loan)).alias("next")).where(
        F.col("record_date") < dlit(ends[-1])
    )
    moves = moves.groupBy(TENANT, F.col("rank").alias("i"), F.coalesce("next", F.lit(LEFT)).alias("j")).count()
    total = F.sum("count").over(Window.partitionBy(TENANT, "i"))
    rates = moves.select(TENANT, F.struct("i", "j", (F.col("count") / total).alias("rate")).alias("move"))
    rates = rates.groupBy(TENANT).agg(F.collect_list("move").alias("moves"))  # at most 7 by 8 for a tenant
    now = ranks.where(F.col("record_date") == dlit(ends[-1]))
    owed = lambda i: F.coalesce(F.sum(F.when(F.col("rank") == i, F.col("balance"))).cast("double"), F.lit(0.0))
    now = now.groupBy(TENANT).agg(F.array(*map(owed, range(LEFT + 1))).alias("now"))

    # The share of rank i that goes to j; a rank without moves, and what has left, stays where it is.
    stays = "exists(moves, m -> m.i = i) = false and i = j"
    rate = f"if({stays}, 1D, aggregate(filter(moves, m -> m.i = i and m.j = j), 0D, (s, m) -> s + m.rate))"
    matrix = F.expr(f"transform(sequence(0, {LEFT}), j -> transform(sequence(0, {LEFT}), i -> {rate}))")
    step = "transform(rates, r -> aggregate(zip_with(r, path[0], (x, y) -> x * y), 0D, (s, x) -> s + x))"
    path = F.expr(f"reverse(aggregate(sequence(1, {steps}), array(now), (path, k) -> array_prepend(path, {step})))")
    none = F.expr("cast(array() as array<struct<i: int, j: int, rate: double>>)")
    tenants = now.join(rates, TENANT, "left").withColumn("moves", F.coalesce("moves", none))
    rows = tenants.withColumn("rates", matrix).select(TENANT, F.posexplode(path).alias("step", "balances"))
    return rows.select(TENANT, "step", F.posexplode("balances").alias("state", "balance"))

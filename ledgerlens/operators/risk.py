"""Each loan's risk of being late at the next month-end, learned from the past.

How often a loan was late before says most about the next month.  Past
month-ends are counted by a few such features first, so the model is fitted on
some hundred weighted rows however many loans there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import dlit
from .delinquency import TENANT

FEATURES = ("late_now", "far_late", "due_soon", "late_months", "late_share", "always_on_time")


def snapshot_history(book: DataFrame) -> DataFrame:
    """Every snapshot with what was known of its loan by then, and ``late_next``.

    ``late_next`` tells whether the loan's row at the next month-end is late; it
    is NULL where there is none.  A loan has at most one row per month-end.
    """
    late = F.coalesce(F.col("dpd") > 0, F.lit(False))
    loan = Window.partitionBy(TENANT, "account_id").orderBy("record_date")
    so_far = loan.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.lead("record_date").over(loan) == F.last_day(F.date_add("record_date", 1))
    return book.select(
        TENANT, "account_id", "record_date",
        late.cast("int").alias("late_now"),
        F.coalesce(F.col("dpd") > 30, F.lit(False)).cast("int").alias("far_late"),
        F.coalesce(F.col("dpd").between(-20, 0), F.lit(False)).cast("int").alias("due_soon"),
        F.sum(late.cast("int")).over(so_far).cast("int").alias("late_months"),
        F.count("*").over(so_far).cast("int").alias("months"),
        F.when(follows, F.lead(late).over(loan)).alias("late_next"),
    )


def _features() -> dict[str, Column]:
    own = {name: F.col(name).cast("double") for name in FEATURES[:4]}
    return own | {
        "late_share": F.col("late_months") / F.col("months"),
        "always_on_time": (F.col("late_months") == 0).cast("double"),
    }


def late_payment_risk(book: DataFrame, month_ends: list[dt.date]) -> DataFrame:
    """Score each loan of the last two month-ends, ``m1`` and ``m2``.

    The model learns from snapshots up to ``m1``, and a row's score from its
    loan's snapshots up to its own date.  Where the past has no month followed
    by another, or all loans fared alike, every loan gets the share that was
    late (0 without any).
    """
    m2, m1 = sorted(month_ends, reverse=True)[:2]
    rows = snapshot_history(book)
    known = ["late_now", "far_late", "due_soon", "late_months", "months"]
    past = rows.where((F.col("record_date") < dlit(m1)) & F.col("late_next").isNotNull())
    counts = past.groupBy(*known, F.col("late_next").cast("double").alias("label")).agg(F.count("*").cast("double").alias("weight"))
    # In one partition and order, sums come out the same each time.
    table = counts.select("*", *[v.alias(f"_{k}") for k, v in _features().items()]).coalesce(1).sortWithinPartitions(*known, "label")
    total = counts.groupBy("label").agg(F.sum("weight").alias("n")).collect()
    if len(total) < 2:
        risk = F.lit(total[0].label if total else 0.0)
    else:
        vectors = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="features").transform(table)
        model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(vectors)
        terms = [F.lit(float(w)) * column for w, column in zip(model.coefficients, _features().values(), strict=True)]
        risk = 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))
    scored = rows.where(F.col("record_date") >= dlit(m1))
    return scored.select(
        TENANT, "account_id", "record_date",
        F.when(F.col("record_date") == dlit(m1), F.col("late_next")).alias("late_next"), risk.alias("risk"),
    )

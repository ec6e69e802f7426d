"""Aggregation helpers shared by the reports.

Several reports count, per member, the distinct accounts that meet a test
(open, closed, dormant, of a kind).  Written as one ``count_distinct`` per
test, Spark plans an ``Expand`` that copies every input row once per distinct
count before the shuffle.  ``distinct_counts`` computes the same numbers in
two plain aggregations instead: once per (keys, item), then per keys.  Both
steps combine map-side, so a busy key is collapsed before it is shuffled and
no row is copied.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_counts(
    df: DataFrame,
    keys: Sequence[str],
    item: str,
    tests: Mapping[str, Column],
    carry: Mapping[str, tuple[Column, str]] | None = None,
) -> DataFrame:
    """Per ``keys``: for each named test, the number of distinct non-NULL
    ``item`` values with at least one row meeting it.

    Equal to ``count_distinct(when(test, item))`` for every test, including
    when repeated items disagree.  ``carry`` adds other aggregates that can be
    taken in two steps, as ``name -> (column, "max" | "min" | "sum")``.
    """
    carry = dict(carry or {})
    present = F.col(item).isNotNull()
    per_item = df.groupBy(*keys, item).agg(
        *[F.max(F.coalesce(test, F.lit(False)) & present).alias(name) for name, test in tests.items()],
        *[getattr(F, how)(c).alias(name) for name, (c, how) in carry.items()],
    )
    return per_item.groupBy(*keys).agg(
        *[F.count_if(F.col(name)).alias(name) for name in tests],
        *[getattr(F, how)(F.col(name)).alias(name) for name, (_, how) in carry.items()],
    )

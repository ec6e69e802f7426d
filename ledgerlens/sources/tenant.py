"""Attaching each institution's external id and name to report rows.

The tenant map and the institution table are tiny (one row per institution)
and are reduced to one row per tenant code before the join, so a report's
rows are never multiplied.  The lookup is broadcast: joined by shuffle on the
tenant alone, the largest institution's rows would all go to one task.  Codes are matched case-folded and trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TENANT = "credit_union"


def tenant_lookup(tenant_map: DataFrame, credit_union_info: DataFrame, active_only: bool = False) -> DataFrame:
    """One row per tenant code: the external id (``idfi``) and the name.

    With several names the smallest is taken; ``active_only`` ignores
    institutions flagged inactive.
    """
    ids = tenant_map.groupBy(F.upper(F.trim("tenant_code")).alias("_code")).agg(F.min("idfi").alias("idfi"))
    info = credit_union_info
    if active_only:
        info = info.filter(F.coalesce(F.upper(F.trim("flag_inactive")), F.lit("N")).isin("N", "0", ""))
    names = info.groupBy(F.upper(F.trim(TENANT)).alias("_code")).agg(
        F.min("credit_union_name").alias("credit_union_name")
    )
    return ids.join(names, "_code", "full")


def with_tenant(df: DataFrame, tenant_map: DataFrame, credit_union_info: DataFrame, active_only: bool = False) -> DataFrame:
    """``df`` with ``idfi`` and ``credit_union_name`` after ``credit_union``."""
    lookup = tenant_lookup(tenant_map, credit_union_info, active_only)
    joined = df.withColumn("_code", F.upper(F.trim(TENANT))).join(F.broadcast(lookup), "_code", "left").drop("_code")
    rest = [c for c in df.columns if c != TENANT]
    return joined.select(TENANT, "idfi", "credit_union_name", *rest)

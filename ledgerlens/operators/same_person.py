"""People recorded twice under slightly different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import text

TENANT = "credit_union"


def _pieces(name: Column, edits: int) -> Column:
    """The name in ``edits + 1`` pieces of equal length or nearly so: number, start and text of each."""
    n = edits + 1
    start = lambda k: F.floor(F.length(name) * k / n).cast("int")
    return F.array(*(
        F.struct(
            F.lit(k).alias("piece"), F.length(name).alias("length"),
            F.substr(name, start(k) + 1, start(k + 1) - start(k)).alias("part"),
        )
        for k in range(n)
    ))


def _places(name: Column, edits: int) -> Column:
    """Every part of the name that could be a piece of a name at most ``edits`` edits away and no longer.

    Some piece stands unchanged with no more edits before it than pieces, and
    no more after it than the rest of ``edits``.  So piece ``k`` is shifted by
    at most ``k``, and what follows it changes in length by at most ``edits - k``.
    """
    n = edits + 1
    options = []
    for shorter in range(edits + 1):
        length = F.length(name) - shorter
        for k in range(n):
            start = F.floor(length * k / n).cast("int")
            size = F.floor(length * (k + 1) / n).cast("int") - start
            for shift in range(max(-k, shorter - edits + k), min(k, shorter + edits - k) + 1):
                at = start + shift
                part = F.when((at >= 0) & (at + size <= F.length(name)), F.substr(name, at + 1, size))
                options.append(F.struct(F.lit(k).alias("piece"), length.alias("length"), part.alias("part")))
    return F.array_distinct(F.filter(F.array(*options), lambda x: x["part"].isNotNull()))


def possible_same_person(entity: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of a tenant's entities with nearly the same name and the same birth date or e-mail.

    If a name takes at most ``edits`` edits to become another, one of its
    ``edits + 1`` pieces stands unchanged in the other, at most that far from
    its place.  Only names that share a piece, besides the date or e-mail, are
    compared, so many people with one date don't all meet each other.  Either
    side has several rows a person, many more than Spark expects from the
    table's size, so they are joined by a shuffle and never broadcast.
    """
    first, last = text("name_first"), text("name_last")
    mail = F.lower(text("email1"))
    people = entity.dropDuplicates([TENANT, "entity_id"]).select(
        TENANT, "entity_id", F.lower(F.concat(first, F.lit(" "), last)).alias("name"), "dob", mail.alias("mail")
    ).where("name is not null")
    link = F.explode(F.array(F.struct(F.lit("dob").alias("by"), F.col("dob").cast("string").alias("value")),
                             F.struct(F.lit("mail").alias("by"), F.col("mail").alias("value"))))
    linked = people.withColumn("_link", link).select("*", "_link.*").drop("_link").where("value is not null")
    keys = [TENANT, "by", "value", "piece", "length", "part"]
    shorter = linked.select("*", F.inline(_pieces(F.col("name"), edits)))
    longer = linked.select("*", F.inline(_places(F.col("name"), edits)))
    own = ["entity_id", "name", "dob", "mail"]
    longer = longer.select(*keys, *[F.col(c).alias(f"_{c}") for c in own])
    pairs = shorter.select(*keys, *own).hint("merge").join(longer, keys)
    distance = F.levenshtein("name", "_name", edits)
    close = pairs.where("entity_id != _entity_id").withColumn("edits", distance).where(F.col("edits") >= 0)
    same = lambda c: F.coalesce(F.col(c) == F.col(f"_{c}"), F.lit(False))
    return close.select(
        TENANT, F.least("entity_id", "_entity_id").alias("entity_id"), F.greatest("entity_id", "_entity_id").alias("other_id"),
        "edits", same("dob").alias("same_dob"), same("mail").alias("same_email"),
    ).distinct()

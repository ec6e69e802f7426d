"""Households: people and organisations that share contact details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import text
from ..functions.components import connected_components

TENANT = "credit_union"


def household_groups(entity: DataFrame, phone_number: DataFrame) -> DataFrame:
    """The household of each entity: all whom any chain of shared e-mails,
    phone numbers, or last names with address and zip connects.

    ``household_id`` is the smallest entity id in it and ``members`` its size.
    Everybody with a value is linked to the smallest entity id that has it, so
    a number shared by thousands gives thousands of links, not millions.
    """
    upper = lambda c: F.upper(text(c))
    people = entity.select(TENANT, "entity_id").distinct()
    home = F.concat_ws("\n", upper("name_last"), upper("address1"), F.substring(upper("zip"), 1, 5))
    complete = text("name_last").isNotNull() & text("address1").isNotNull() & text("zip").isNotNull()
    own = entity.select(
        TENANT,
        "entity_id",
        F.explode(F.array(F.concat(F.lit("mail "), upper("email1")), F.when(complete, F.concat(F.lit("home "), home)))).alias(
            "value"
        ),
    )
    digits = F.nullif(F.regexp_replace("phone_number", "[^0-9]", ""), F.lit(""))
    phones = phone_number.select(TENANT, "entity_id", F.concat(F.lit("call "), digits).alias("value"))
    shared = own.union(phones.join(people, [TENANT, "entity_id"], "left_semi")).where("value is not null")
    first = shared.groupBy(TENANT, "value").agg(F.min("entity_id").alias("first"), F.max("entity_id").alias("last"))
    links = shared.join(first.where("first < last"), [TENANT, "value"]).select(
        F.struct(TENANT, "entity_id").alias("a"), F.struct(TENANT, F.col("first").alias("entity_id")).alias("b")
    )
    groups = connected_components(links.distinct())
    groups = groups.select("node.*", F.col("component.entity_id").alias("found"))
    placed = people.join(groups, [TENANT, "entity_id"], "left").select(
        TENANT, "entity_id", F.coalesce("found", "entity_id").alias("household_id")
    )
    sizes = placed.groupBy(TENANT, "household_id").agg(F.count("*").alias("members"))
    return placed.join(sizes, [TENANT, "household_id"]).select(TENANT, "entity_id", "household_id", "members")

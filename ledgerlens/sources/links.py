"""Checking that the delivered tables fit together before reports run.

A row whose member, account, person or ledger account wasn't delivered drops
out of every report that joins to it, without a trace.  The audit counts such
rows per institution and puts them aside for whoever delivers the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import gl_key
from .ingest import TENANT, write_whole
from .tables import Tables

#: Table and column of each link, and the table and column it must lead to.
LINKS = [
    ("account", "member_number", "cu_member", "member_number"),
    ("eft_card_file", "member_number", "cu_member", "member_number"),
    ("loan_application", "member_number", "cu_member", "member_number"),
    ("account_loan", "account_id", "account", "account_id"),
    ("loan_application", "account_id", "account", "account_id"),
    ("transaction_history", "account_id", "account", "account_id"),
    ("eom_loan", "account_id", "account", "account_id"),
    ("loan_deferment", "account_id", "account", "account_id"),
    ("loan_skip_payment", "account_id", "account", "account_id"),
    ("collection_history", "account_id", "account", "account_id"),
    ("cu_member", "member_entity_id", "entity", "entity_id"),
    ("phone_number", "entity_id", "entity", "entity_id"),
    ("transaction_history", "gl_chart_of_account_id", "gl_chart_of_accounts", "record_number"),
    ("gl_history", "gl_account_number", "gl_chart_of_accounts", "account_number"),
]
LINK = ["table_name", "column_name"]
KEY = [TENANT, "value"]


def _value(column: str) -> Column:
    """The linked value as text; ledger numbers match whatever their leading zeros."""
    return (gl_key(column) if column.endswith("account_number") else F.col(column).cast("string")).alias("value")


def source_audit(tables: Tables, folder: str) -> DataFrame:
    """Rows, empty links and orphans per institution, table and linking column.

    An orphan has a value that the other table lacks within the institution.
    Orphans are written whole to ``<folder>/orphans/<table>``, by the column
    that failed; a row that fails in two columns is there twice.

    Values are counted before they are looked up, so a busy account is one row
    in the join.  The missing values are written first: there are normally few,
    and the orphans are then picked out without shuffling their table.
    """
    spark = tables.spark
    values, totals = [], []
    for name, column, other, key in LINKS:
        link = [F.lit(name).alias("table_name"), F.lit(column).alias("column_name")]
        rows = tables.get(name).groupBy(TENANT, _value(column)).agg(F.count("*").alias("rows"))
        known = tables.get(other).select(TENANT, _value(key)).distinct()
        values.append(rows.where("value is not null").join(known, KEY, "left_anti").select(*KEY, "rows", *link))
        empty = F.count_if(F.col(column).isNull()).alias("empty")
        totals.append(tables.get(name).groupBy(TENANT).agg(F.count("*").alias("rows"), empty).select(TENANT, *link, "rows", "empty"))
    missing = write_whole(reduce(DataFrame.unionByName, values), f"{folder}/missing", LINK)

    for name in dict.fromkeys(link[0] for link in LINKS):
        failed = []
        for column in (link[1] for link in LINKS if link[0] == name):
            lost = missing.where((F.col("table_name") == name) & (F.col("column_name") == column)).select(*KEY)
            rows = tables.get(name).withColumn("value", _value(column)).join(lost, KEY, "left_semi")
            failed.append(rows.drop("value").withColumn("failed_column", F.lit(column)))
        write_whole(reduce(DataFrame.unionByName, failed), f"{folder}/orphans/{name}", ["failed_column"])

    orphans = missing.groupBy(TENANT, *LINK).agg(F.sum("rows").alias("orphans"))
    counted = reduce(DataFrame.unionByName, totals).join(F.broadcast(orphans), [TENANT, *LINK], "left")
    return counted.select(TENANT, *LINK, "rows", "empty", F.coalesce("orphans", F.lit(0)).cast("long").alias("orphans"))

"""Writing finished reports as tables, by institution.

Every run writes a folder of its own and enters it in a small log when it is
whole.  Readers take the newest run in the log, so a run that stops changes
nothing for them, and a finished one replaces all rows of the one before, those
of institutions that have vanished included.  Earlier runs stay until someone
removes them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TENANT = "credit_union"
RUNS = "run string, finished timestamp, columns string"


def publish(report: DataFrame, folder: str, order: list[str | Column]) -> DataFrame:
    """Write ``report`` as the newest table in ``folder`` and return it as written.

    Rows are ranged over the files by institution and ``order``, so a large
    institution fills several files and each file is in order.
    """
    spark, run = report.sparkSession, uuid.uuid4().hex
    ranged = report.repartitionByRange(TENANT, *order).sortWithinPartitions(TENANT, *order)
    ranged.write.partitionBy(TENANT).parquet(f"{folder}/{run}")
    entry = spark.range(1).select(
        F.lit(run).alias("run"), F.current_timestamp().alias("finished"), F.lit(report.schema.json()).alias("columns")
    )
    entry.write.mode("append").parquet(f"{folder}/runs")
    return published(spark, folder)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The report that the newest finished run wrote to ``folder``."""
    newest = spark.read.schema(RUNS).parquet(f"{folder}/runs").orderBy(F.col("finished").desc(), "run").first()
    schema = StructType.fromJson(json.loads(newest.columns))
    return spark.read.schema(schema).parquet(f"{folder}/{newest.run}").select(schema.names)

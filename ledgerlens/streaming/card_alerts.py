"""Alerts on unusual card spend, kept current from a stream of raw postings.

Postings arrive in any order, some years late, and are resent with changes, so
no watermark may drop them.  What is known lies in tables rather than in the
stream's state, each batch in a folder of its own:

* ``versions``: the newest version of each posting in the batch, by ranges of
  ids, to find what a resent posting said before;
* ``changes``: card spend that the batch added (1) or took back (-1), by month;
* ``alerts``: for each account and day that the batch touched, its alerts anew.

A batch reads only what earlier ones wrote and replaces only its own folders, so
one that is repeated after a stop leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import code, month_start
from ..sources.ingest import IDS_TOGETHER, TENANT
from ..sources.schemas import SCHEMAS
from ..sources.tables import read_or_empty

#: First letters of the posting codes of card spend.
CARD_CODES = ("DRWD", "TLTC")
POSTING = [TENANT, "transaction_history_id"]
CELL = [TENANT, "account_id", "day"]
#: ``spent`` is NULL where the posting isn't card spend or is void.
FACTS = "account_id long, created_timestamp timestamp_ntz, spent decimal(15,2)"
VERSIONS = f"{TENANT} string, transaction_history_id long, modified_timestamp timestamp_ntz, {FACTS}, batch long, id_range long"
CHANGES = f"{TENANT} string, transaction_history_id long, {FACTS}, sign int, batch long, month date"
#: Each touched account and day also has a row without a posting, which stands where no alert is left.
ALERTS = (
    f"{TENANT} string, account_id long, day date, transaction_history_id long, created_timestamp timestamp_ntz, "
    "spend decimal(25,2), batch long"
)


def start_card_alerts(
    spark: SparkSession,
    landing_path: str,
    folder: str,
    limit: int = 1000,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Watch the postings in ``landing_path`` and keep the alerts in ``folder``.

    A posting raises an alert if its account's card spend in the 24 hours up to
    it is over ``limit``.  ``folder`` also holds the stream's checkpoint: started
    again with the same folder, the stream goes on where it stopped.
    """
    reader = spark.readStream.schema(SCHEMAS["transaction_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    update = lambda batch, number: update_alerts(batch, number, folder, limit)
    writer = reader.parquet(landing_path).writeStream.foreachBatch(update)
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def card_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts as they stand: for each account and day, those of the last batch that touched it."""
    rows = read_or_empty(spark, f"{folder}/alerts", ALERTS)
    newest = rows.withColumn("_last", F.max("batch").over(Window.partitionBy(*CELL)))
    alerts = newest.where("batch = _last and transaction_history_id is not null")
    return alerts.select(*POSTING, "account_id", "created_timestamp", "spend")


def update_alerts(batch: DataFrame, number: int, folder: str, limit: int) -> None:
    """Take in batch ``number`` of raw postings."""
    spark = batch.sparkSession
    fresh = _replace(_newest_versions(batch), f"{folder}/versions", number, VERSIONS, "id_range")
    earlier = read_or_empty(spark, f"{folder}/versions", VERSIONS).where(F.col("batch") < number)
    changes = _replace(_changes(earlier, fresh), f"{folder}/changes", number, CHANGES, "month")

    touched = changes.select(TENANT, "account_id", F.explode(_days_reached()).alias("day")).distinct()
    # At most one row per month of history; a day's spend also reaches back to the day before.
    reached = F.explode(F.array(month_start("day"), month_start(F.date_sub("day", 1))))
    months = [row.month for row in touched.select(reached.alias("month")).distinct().collect()]
    known = read_or_empty(spark, f"{folder}/changes", CHANGES).where((F.col("batch") <= number) & F.col("month").isin(months))
    alerts = _spend_by_day(known, touched).where(F.col("spend") > limit)
    _replace(alerts.unionByName(touched, allowMissingColumns=True), f"{folder}/alerts", number, ALERTS)


def _replace(rows: DataFrame, path: str, number: int, schema: str, *partitions: str) -> DataFrame:
    """Write what batch ``number`` adds to a table, in place of what an interrupted try left."""
    spread = rows.hint("rebalance", *partitions) if partitions else rows
    writer = spread.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partitions).parquet(f"{path}/batch={number}")
    return read_or_empty(rows.sparkSession, path, schema).where(F.col("batch") == number)


def _newest_versions(postings: DataFrame) -> DataFrame:
    is_card = F.substring(code("tran_code"), 1, 4).isin(*CARD_CODES) & ~F.col("void_flag").eqNullSafe(1)
    version = F.struct("modified_timestamp", "account_id", "created_timestamp", F.when(is_card, F.abs("total_amount")).alias("spent"))
    newest = postings.groupBy(*POSTING).agg(F.max(version).alias("_v")).select(*POSTING, "_v.*")
    return newest.withColumn("id_range", F.floor(F.col("transaction_history_id") / IDS_TOGETHER).cast("long"))


def _changes(earlier: DataFrame, fresh: DataFrame) -> DataFrame:
    """Spend to add and to take back, where a posting's newest version now says something else."""
    ranges = F.broadcast(fresh.select("id_range").distinct())  # at most a row per million ids
    before = earlier.join(ranges, "id_range", "left_semi").join(fresh.select(*POSTING), POSTING, "left_semi")
    version = F.struct("modified_timestamp", F.struct("account_id", "created_timestamp", "spent").alias("facts"))
    both = before.withColumn("_old", F.lit(True)).unionByName(fresh.withColumn("_old", F.lit(False)))
    states = both.groupBy(*POSTING).agg(F.max(version).alias("_now"), F.max(F.when(F.col("_old"), version)).alias("_then"))
    changed = states.where("not _now.facts <=> _then.facts")
    signed = lambda state, sign: F.struct(F.col(f"{state}.facts.*"), F.lit(sign).alias("sign"))
    rows = changed.select(*POSTING, signed("_now", 1).alias("_c")).unionByName(
        changed.select(*POSTING, signed("_then", -1).alias("_c"))
    )
    return rows.select(*POSTING, "_c.*").where("spent is not null").withColumn("month", month_start("created_timestamp"))


def _days_reached() -> Column:
    """A posting counts towards the spend of its own day and of the next."""
    day = F.to_date("created_timestamp")
    return F.array(day, F.date_add(day, 1))


def _spend_by_day(changes: DataFrame, days: DataFrame) -> DataFrame:
    """Each card posting on the given ``days`` of an account, with the spend of the 24 hours up to it.

    Spend from the day before is there when the day begins and leaves 24 hours
    after it was made, so a running sum within the day gives the last 24 hours.
    Even the busiest account is thus split by day, and each row is read once.
    """
    facts = [TENANT, "account_id", "transaction_history_id", "created_timestamp", "spent"]
    reaching = changes.withColumn("day", F.explode(_days_reached())).join(days, CELL, "left_semi")
    rows = reaching.groupBy(*facts, "day").agg(F.sum("sign").alias("_n")).where("_n > 0")
    move = lambda at, amount, own: F.struct(at.alias("at"), amount.alias("amount"), F.lit(own).alias("own"))
    made, spent = F.col("created_timestamp"), F.col("spent")
    carried = F.array(
        move(F.col("day").cast("timestamp_ntz"), spent, False),
        move(made + F.expr("INTERVAL '24' HOUR"), (-spent).cast("decimal(15,2)"), False),
    )
    moves = F.when(F.to_date(made) == F.col("day"), F.array(move(made, spent, True))).otherwise(carried)
    so_far = Window.partitionBy(*CELL).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = rows.select(*facts, "day", F.inline(moves)).withColumn("spend", F.sum("amount").over(so_far).cast("decimal(25,2)"))
    return running.where("own").select(*CELL, "transaction_history_id", "created_timestamp", "spend")

"""Ingest jobs: load the raw extracts with their declared schemas, keep the
newest version of each record, and write the clean tables partitioned by
tenant and month, where every report reads them.

A full ingest replaces the whole table, so rows that have left a month, or
tenants that have left altogether, leave nothing behind; after a stop, running
it again gives the same table.  A merge replaces only the (tenant, month)
partitions that its batch touches, from a staged copy that outlives a stop.
Written tables are always read with their declared schema: guessed partition
types would turn a tenant ``001`` into the number 1.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import code, text
from .clean import clean_eom_loan, clean_ledger, clean_transactions, latest_by
from .schemas import SCHEMAS
from .tables import read_if_present, read_or_empty, read_table

TENANT = "credit_union"
JOURNAL_KEY = [TENANT, "transaction_history_id"]
JOURNAL_PARTITIONS = [TENANT, "month"]


def write_partitioned(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are.

    Each task writes a file into every partition it holds rows of, so rows
    that come from a shuffle should be ``rebalanced`` first."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def rebalanced(df: DataFrame, partitions: list[str]) -> DataFrame:
    """``df`` dealt out by its partition columns: adaptive execution gathers
    each partition's rows into few tasks, splits a large one (the biggest
    tenant's months) over several and merges small ones, so each partition gets
    a few files of a sensible size instead of one small file from every task."""
    return df.hint("rebalance", *partitions)


def write_whole(df: DataFrame, path: str, partitions: list[str]) -> DataFrame:
    """Replace the table at ``path`` by ``df`` and return it as written."""
    (
        rebalanced(df, partitions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partitions)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ------------------------------------------------------------------ journal

#: Postings with neighbouring ids share a partition of the month index.
IDS_TOGETHER = 1_000_000
MONTH_INDEX = f"transaction_history_id long, month date, {TENANT} string, id_range long"
INDEX_PARTITIONS = [TENANT, "id_range"]
#: Full loads of a journal: ``started`` before its old rows go, ``finished`` once the new ones are whole.
LOADS = "load string, state string, at timestamp"


def ingest_transaction_history(spark: SparkSession, raw_path: str, journal_path: str) -> DataFrame:
    """Load raw postings, keep the newest version of each, and write the
    clean journal partitioned by tenant and month.  Returns the clean rows."""
    return write_journal(clean_transactions(read_table(spark, raw_path, "transaction_history")), journal_path)


def write_journal(clean: DataFrame, journal_path: str) -> DataFrame:
    """Replace the journal, and the index of each posting's month beside it.

    Merges that were staged for the journal before are void from then on.
    """
    spark, load = clean.sparkSession, uuid.uuid4().hex
    _append(spark, f"{journal_path}.loads", LOADS, (load, "started"))
    rows = write_whole(clean, journal_path, JOURNAL_PARTITIONS)
    write_whole(_month_index(rows), f"{journal_path}.months", INDEX_PARTITIONS)
    _append(spark, f"{journal_path}.loads", LOADS, (load, "finished"))
    return rows


def read_journal(spark: SparkSession, journal_path: str) -> DataFrame:
    """The clean journal with its partition columns, postings that wait to be merged included.

    While any wait, the newest version of each posting is picked as it is
    read; otherwise these are the rows as written.
    """
    waiting = _waiting_postings(spark, journal_path)
    if waiting is None:
        return read_table(spark, journal_path, "journal")
    merged = read_or_empty(spark, journal_path, SCHEMAS["journal"])
    arrived = clean_transactions(waiting).select(*merged.columns)
    return latest_by(merged.unionByName(arrived), JOURNAL_KEY, ["modified_timestamp"])


def _append(spark: SparkSession, path: str, schema: str, values: tuple[str | int, ...]) -> None:
    """Add one row to a small log: ``values`` and the time."""
    names = [field.split()[0] for field in schema.split(", ")]
    row = spark.range(1).select(*map(F.lit, values), F.current_timestamp()).toDF(*names)
    row.write.mode("append").parquet(path)


def _month_index(journal: DataFrame) -> DataFrame:
    id_range = F.floor(F.col("transaction_history_id") / IDS_TOGETHER).cast("long")
    return journal.select("transaction_history_id", "month", TENANT, id_range.alias("id_range"))


def _last_load(spark: SparkSession, journal_path: str) -> Row | None:
    log = read_if_present(spark, f"{journal_path}.loads", LOADS)
    return None if log is None else log.orderBy(F.col("at").desc(), "state").first()


def current_load(spark: SparkSession, journal_path: str) -> str:
    """The full load that the journal's rows come from; empty if it was never loaded in full."""
    last = _last_load(spark, journal_path)
    if last is None:
        return ""
    if last.state != "finished":
        raise RuntimeError(f"the last full load of {journal_path} stopped half-way; run it again before merging")
    return last.load


#: What has become of each staged merge: ``staged`` once it is whole, then ``copied``.
MERGES = "staging string, load string, state string, at timestamp"


def merge_into_journal(spark: SparkSession, batch: DataFrame, journal_path: str, staging_root: str) -> DataFrame:
    """Merge a batch of raw postings into the clean journal in place, or start it.

    For every (tenant, posting id) the row with the greatest
    ``modified_timestamp`` wins across the journal and the batch.  Postings
    that the journal already has in the same or a later version are left out
    first, so replaying a batch rewrites nothing.  Only the partitions that
    the others touch are rewritten: their own, and those holding older
    versions of them (a resent posting may move to another month).  Where
    those lie is looked up in the month index, of which only the ranges of ids
    in the batch are read, however long the journal has grown.

    The merged partitions are first written to a new folder under
    ``staging_root``, which belongs to this journal, and then copied over the
    journal's.  A stop while copying may leave a partition missing from the
    journal, but not from the staged copy: the next merge, or
    ``finish_merges``, copies that again before anything else, unless the
    journal was loaded in full since.

    A touched partition left with no rows (every posting in it moved to
    another month) is rewritten empty, found from the files its rows were
    read from; there is normally none.
    """
    _merge(spark, batch, journal_path, staging_root)
    return read_journal(spark, journal_path)


def _merge(spark: SparkSession, batch: DataFrame, journal_path: str, staging_root: str) -> None:
    finish_merges(spark, journal_path, staging_root)
    staging, load = f"{staging_root}/{uuid.uuid4().hex}", current_load(spark, journal_path)
    batch = _keep(clean_transactions(batch), f"{staging}/batch")
    found = read_if_present(spark, journal_path, SCHEMAS["journal"])
    existing = spark.createDataFrame([], SCHEMAS["journal"]) if found is None else found
    index_path = f"{journal_path}.months"
    index = read_if_present(spark, index_path, MONTH_INDEX)
    months = _month_index(existing) if index is None else index
    held = _keep(_months_of(batch, months), f"{staging}/held")
    fresh = _keep(_not_yet_in(existing, held, batch), f"{staging}/fresh")
    if found is not None and fresh.isEmpty():
        return
    added = _month_index(fresh)
    moved = held.join(fresh.select(*JOURNAL_KEY), JOURNAL_KEY, "left_semi")
    touched = added.select(*JOURNAL_PARTITIONS).unionByName(moved.select(*JOURNAL_PARTITIONS)).distinct()
    touched = _keep(touched, f"{staging}/touched")
    # At most one row per (tenant, month): broadcast, so the journal is
    # filtered where it lies instead of being shuffled by tenant and month,
    # and dynamic partition pruning reads only the touched partitions.
    current = existing.join(F.broadcast(touched), JOURNAL_PARTITIONS, "left_semi")
    columns = fresh.columns
    merged = latest_by(
        current.select(*columns).unionByName(fresh.select(*columns)),
        JOURNAL_KEY,
        ["modified_timestamp"],
    )
    write_partitioned(rebalanced(merged.select(*columns), JOURNAL_PARTITIONS), f"{staging}/rows", JOURNAL_PARTITIONS)
    staged = read_table(spark, f"{staging}/rows", "journal")
    emptied = _emptied_partition_folders(existing, touched, staged)
    spark.createDataFrame([(folder,) for folder in emptied], "folder string").write.parquet(f"{staging}/emptied")
    if found is None or index is not None:  # before the rows arrive: a month too many costs time, one too few a posting
        rebalanced(added, INDEX_PARTITIONS).write.mode("append").partitionBy(*INDEX_PARTITIONS).parquet(index_path)
    _append(spark, f"{staging_root}/log", MERGES, (staging, load, "staged"))
    _copy_staged(staged, staging, journal_path)
    _append(spark, f"{staging_root}/log", MERGES, (staging, load, "copied"))


def _keep(df: DataFrame, path: str) -> DataFrame:
    """Write what several steps of a merge read, so that it is worked out once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _months_of(batch: DataFrame, months: DataFrame) -> DataFrame:
    """The rows of the month index for the postings in ``batch``."""
    wanted = _month_index(batch)
    ranges = F.broadcast(wanted.select(*INDEX_PARTITIONS).distinct())  # at most a row per tenant and million ids
    keys = [*INDEX_PARTITIONS, "transaction_history_id"]
    return months.join(ranges, INDEX_PARTITIONS, "left_semi").join(wanted.select(*keys), keys, "left_semi")


def _not_yet_in(journal: DataFrame, held: DataFrame, batch: DataFrame) -> DataFrame:
    """The postings of ``batch`` that ``journal`` lacks or has in an older version; ``held`` says in which months."""
    where = F.broadcast(held.select(*JOURNAL_PARTITIONS).distinct())
    versions = journal.join(where, JOURNAL_PARTITIONS, "left_semi").select(*JOURNAL_KEY, F.col("modified_timestamp").alias("_held"))
    newer = F.col("_held").isNull() | (F.col("modified_timestamp") > F.col("_held"))
    return batch.join(versions, JOURNAL_KEY, "left").where(newer).select(*batch.columns)


def finish_merges(spark: SparkSession, journal_path: str, staging_root: str) -> None:
    """Copy into the journal what was staged whole but not copied whole: one merge at most.

    A merge staged before the journal's last full load is left alone: the load
    had those postings too, maybe in later versions.
    """
    load = current_load(spark, journal_path)
    log = read_or_empty(spark, f"{staging_root}/log", MERGES).where(F.col("load") == load)
    open_merges = log.groupBy("staging").agg(F.min("state").alias("state")).where("state = 'staged'")
    for staging, _ in open_merges.collect():
        _copy_staged(read_table(spark, f"{staging}/rows", "journal"), staging, journal_path)
        _append(spark, f"{staging_root}/log", MERGES, (staging, load, "copied"))


def _copy_staged(rows: DataFrame, staging: str, journal_path: str) -> None:
    """Copy the merged ``rows`` of ``staging`` over the journal's partitions and empty those left without rows."""
    spark = rows.sparkSession
    write_partitioned(rows, journal_path, JOURNAL_PARTITIONS)  # staged in files of a sensible size
    data = T.StructType([f for f in rows.schema.fields if f.name not in JOURNAL_PARTITIONS])
    for (folder,) in read_or_empty(spark, f"{staging}/emptied", "folder string").collect():
        spark.createDataFrame([], data).write.mode("overwrite").parquet(folder)


def _emptied_partition_folders(existing: DataFrame, touched: DataFrame, staged: DataFrame) -> list[str]:
    """Folders of touched journal partitions that the merge leaves without rows.

    The list holds one entry per such partition (bounded by the tenants and
    months a batch touches, normally empty), not rows of data.
    """
    gone = touched.join(staged.select(*JOURNAL_PARTITIONS).distinct(), JOURNAL_PARTITIONS, "left_anti")
    files = existing.select(*JOURNAL_PARTITIONS, F.input_file_name().alias("_file"))
    files = files.join(F.broadcast(gone), JOURNAL_PARTITIONS, "left_semi")
    folders = files.select(F.regexp_extract("_file", "^(.*)/[^/]+$", 1).alias("_folder")).distinct()
    return sorted(r["_folder"] for r in folders.collect())


# --------------------------------------------------------- waiting postings

#: Fewer postings than this go on waiting: a merge takes its time for every month it touches, however few there are.
FEWEST_TO_MERGE = 1_000_000
#: The lots of waiting postings that were merged, with their number of rows.
LOTS = "load string, postings long, at timestamp"


def take_in_postings(spark: SparkSession, batch: DataFrame, journal_path: str, staging_root: str) -> None:
    """Add a small batch of raw postings to the journal without rewriting its months each time.

    The batch is put with the postings that wait beside the journal, where
    ``read_journal`` finds it at once.  All of them are merged together when as
    many wait as were merged before, and no fewer than ``FEWEST_TO_MERGE``, so
    the merges get rarer as the journal grows.  A batch taken in twice changes
    nothing.  As with merges, one process at a time may change a journal.
    """
    folder, merged = _open_lot(spark, journal_path, current_load(spark, journal_path))
    batch.write.mode("append").parquet(folder)
    if read_table(spark, folder, "transaction_history").count() >= max(merged, FEWEST_TO_MERGE):
        merge_waiting_postings(spark, journal_path, staging_root)


def merge_waiting_postings(spark: SparkSession, journal_path: str, staging_root: str) -> None:
    """Merge all waiting postings into the journal's months, where date filters reach the files again.

    The lot is closed only after its merge: a stop in between has it merged
    again, which changes nothing.
    """
    load = current_load(spark, journal_path)
    waiting = _waiting_postings(spark, journal_path)
    if waiting is None:
        finish_merges(spark, journal_path, staging_root)
        return
    _merge(spark, waiting, journal_path, staging_root)
    _append(spark, f"{journal_path}.lots", LOTS, (load, waiting.count()))


def _open_lot(spark: SparkSession, journal_path: str, load: str) -> tuple[str, int]:
    """The folder of the postings that wait now, and how many were merged from earlier ones.

    A full load begins anew: it had the postings that waited before, maybe in later versions.
    """
    log = read_if_present(spark, f"{journal_path}.lots", LOTS)
    closed = [] if log is None else log.where(F.col("load") == load).collect()  # a row per merge of a lot
    return f"{journal_path}.waiting/{load or 'unloaded'}/{len(closed)}", sum(lot.postings for lot in closed)


def _waiting_postings(spark: SparkSession, journal_path: str) -> DataFrame | None:
    last = _last_load(spark, journal_path)
    folder, _ = _open_lot(spark, journal_path, last.load if last else "")
    return read_if_present(spark, folder, SCHEMAS["transaction_history"])


# ------------------------------------------------------------------- ledger


def ingest_gl_history(spark: SparkSession, raw_path: str, ledger_path: str) -> DataFrame:
    """Load raw ledger lines, keep the newest version of each (greatest
    version, then modification time), and write the ledger partitioned by
    tenant and month."""
    clean = clean_ledger(read_table(spark, raw_path, "gl_history"))
    return write_whole(clean, ledger_path, [TENANT, "month"])


# --------------------------------------------------------------- snapshots


def ingest_eom_loan(spark: SparkSession, raw_path: str, snapshot_path: str) -> DataFrame:
    """Load loan snapshots, collapse exact repeats, flag true month-end rows
    and compute days past due; write partitioned by tenant and record date."""
    clean = clean_eom_loan(read_table(spark, raw_path, "eom_loan"))
    return write_whole(clean, snapshot_path, [TENANT, "record_date"])


# ----------------------------------------------------------------- accounts


def normalise_account_rows(account: DataFrame, member: DataFrame) -> DataFrame:
    """Codes trimmed and upper-cased (empty becomes NULL), missing-text
    sentinels in the description resolved to NULL, the owner checked within
    the tenant, and the open flag."""
    owners = member.select(TENANT, "member_number").distinct().withColumn("_found", F.lit(True))
    desc = F.col("description")
    return account.join(owners, [TENANT, "member_number"], "left").select(
        TENANT,
        "account_id",
        "member_number",
        code("discriminator").alias("discriminator"),
        code("account_type").alias("account_type"),
        code("status").alias("status"),
        code("access_control").alias("access_control"),
        F.when(text(desc).isNotNull(), desc).alias("description"),
        (F.coalesce(F.col("_found"), F.lit(False)) & F.coalesce(F.col("member_number") > 0, F.lit(False))).alias(
            "owner_found"
        ),
        F.col("date_closed").isNull().alias("is_open"),
    )


def normalise_accounts(
    spark: SparkSession, account_path: str, member_path: str, clean_path: str, orphans_path: str
) -> DataFrame:
    """Write the cleaned account master by tenant and, as a side output, the
    accounts whose owner is not found.  Returns the cleaned accounts."""
    clean = normalise_account_rows(
        read_table(spark, account_path, "account"), read_table(spark, member_path, "cu_member")
    )
    written = write_whole(clean, clean_path, [TENANT])
    write_whole(written.filter(~F.col("owner_found")), orphans_path, [TENANT])
    return written

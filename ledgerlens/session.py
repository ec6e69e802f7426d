"""Spark session settings for the reports.

Adaptive execution re-plans joins and coalesces shuffle partitions at run
time, and splits skewed join partitions: one institution holds about a third
of all rows and one business account a tenth of all postings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

REPORT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark remove the checkpoint files of a checkpointed book once no
    # report refers to it, so a long-lived session does not pile them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, app: str = "ledgerlens", scratch: str | None = None, **conf: str
) -> SparkSession:
    """A session with the settings of the reports.

    ``scratch`` is a checkpoint folder for local runs, used only where the
    installation names none.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**REPORT_CONF, **conf}.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    if scratch and not session.conf.get("spark.checkpoint.dir", None):
        session.stop()  # the setting can only be given at the start
        session = builder.config("spark.checkpoint.dir", scratch).getOrCreate()
    return session


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir``); it must be set, since a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from it.

    Used for an intermediate that several branches of a report read (the
    month-end loan book): it is computed once instead of once per branch,
    its lineage is cut, and the written copy survives the loss of executors.
    """
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table under the shared checkpoint folder and continue from that.

    Like ``materialize``, for jobs of many large steps: Parquet is smaller than
    a checkpoint, later steps read only the columns they use, and what was
    shuffled for the table is removed at once, so the job takes the disk of its
    largest step.  The tables stay until the folder is cleared.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/ledgerlens/steps/{uuid.uuid4().hex}"
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)

"""Loading the banking extracts as DataFrames.

``Tables`` gives lazy access to each input by name.  A table comes from a
Parquet folder (``<root>/<name>.parquet``), from a catalog prefix, or from a
DataFrame the caller passes in; all three go through the declared schema.
Nothing is read until a report asks for the table, and only the columns a
report selects reach the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path`` on any storage Spark can read, or None if nothing is there.

    Only a missing path counts as absent; any other failure is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame if nothing is there yet."""
    found = read_if_present(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a caller's DataFrame to the declared schema; missing columns become NULL."""
    cols = []
    present = set(df.columns)
    for f in SCHEMAS[name].fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


class Tables:
    """Named access to the input tables.

    ``root`` is a folder holding ``<name>.parquet``; ``catalog`` a prefix such
    as ``"bank.raw"`` for ``spark.table``; ``frames`` DataFrames by name, which
    win over both.  A table that exists nowhere raises ``KeyError`` unless the
    report treats it as optional (``has``).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        catalog: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.catalog = catalog
        self.frames = dict(frames or {})
        self._cache: dict[str, DataFrame] = {}

    def _find(self, name: str) -> DataFrame | None:
        if name in self._cache:
            return self._cache[name]
        df = None
        if name in self.frames:
            df = conform(self.frames[name], name)
        elif self.root is not None:
            df = read_if_present(self.spark, f"{self.root.rstrip('/')}/{name}.parquet", SCHEMAS[name])
        if df is None and self.catalog is not None and self.spark.catalog.tableExists(f"{self.catalog}.{name}"):
            df = conform(self.spark.table(f"{self.catalog}.{name}"), name)
        if df is not None:
            self._cache[name] = df
        return df

    def has(self, name: str) -> bool:
        return self._find(name) is not None

    def get(self, name: str) -> DataFrame:
        df = self._find(name)
        if df is None:
            raise KeyError(f"table {name!r} is not available")
        return df

    def optional(self, name: str) -> DataFrame:
        """The table if present, else an empty frame of its schema."""
        if self.has(name):
            return self.get(name)
        return self.spark.createDataFrame([], SCHEMAS[name])

    def with_frames(self, **frames: DataFrame) -> "Tables":
        merged = dict(self.frames)
        merged.update(frames)
        return Tables(self.spark, self.root, self.catalog, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.get(name)

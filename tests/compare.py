"""Comparing a Spark result with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _duck_type(spark_type: T.DataType) -> str:
    if isinstance(spark_type, T.DecimalType):
        return f"DECIMAL({spark_type.precision},{spark_type.scale})"
    return {
        T.StringType: "VARCHAR",
        T.LongType: "BIGINT",
        T.IntegerType: "INTEGER",
        T.DateType: "DATE",
        T.BooleanType: "BOOLEAN",
        T.DoubleType: "DOUBLE",
        T.TimestampNTZType: "TIMESTAMP",
    }[type(spark_type)]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(df: DataFrame, sql: str, source_dir: str, stated_only: bool = False) -> None:
    """Assert same columns, same types and the same multiset of rows.

    With ``stated_only``, columns of ``df`` that the statement doesn't state are left out.
    """
    rel = duck(source_dir).sql(sql)
    duck_cols = list(rel.columns)
    duck_types = [str(t) for t in rel.types]
    if stated_only:
        df = df.select(duck_cols)
    spark_cols = df.columns
    assert spark_cols == duck_cols, f"columns differ:\n spark {spark_cols}\n duck  {duck_cols}"
    spark_types = [_duck_type(f.dataType) for f in df.schema.fields]
    assert spark_types == duck_types, f"types differ:\n spark {spark_types}\n duck  {duck_types}"
    got = rows_of(df.collect())
    want = rows_of(rel.fetchall())
    if got != want:
        extra = list((got - want).elements())[:5]
        missing = list((want - got).elements())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} duck {sum(want.values())}\n"
            f" only in spark: {extra}\n only in duck: {missing}"
        )

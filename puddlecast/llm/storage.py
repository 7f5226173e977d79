"""Intermediate tables kept on shared storage, so that lost executors cost no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from puddlecast.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the session's shared scratch folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

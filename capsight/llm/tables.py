"""Scans of the corpus tables and intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capsight.session import scratch_path


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``embeddings``, ``labels``) of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> str:
    """Write a result to a new folder below the shared checkpoint folder; returns the folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once below the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the rows only once; a lost
    executor costs a re-read, not a recomputation.
    """
    return df.sparkSession.read.schema(df.schema).parquet(store(df, name))

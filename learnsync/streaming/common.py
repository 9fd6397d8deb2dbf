"""Helpers shared by the streaming queries."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landed_path(path: str) -> str:
    """A path usable as a streaming file source: a folder, a glob, or one file.

    A single file is turned into a glob that matches exactly that file (its last character
    in brackets), since the file source lists folders or globs.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def landed_schema(spark: SparkSession, path: str) -> StructType:
    """The schema of already landed parquet files (footers only)."""
    return spark.read.parquet(path).schema


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Every micro-batch output written under ``root/batch=<id>``; empty if none yet."""
    try:
        return spark.read.schema(schema).parquet(root)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error

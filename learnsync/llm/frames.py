"""Small helpers shared by the corpus operations."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnsync.operators.ranking import number_within

TEXTS_PER_BATCH = "512"
BYTES_PER_BATCH = str(16 << 20)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Have texts travel to Python workers in batches that stay small when texts are long.

    Sets the session's rows and bytes per Arrow batch, which hold until they are set again.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return docs


def small_table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A frame over a few computed rows, written into the plan as one literal.

    ``schema`` is a DDL list of columns in the order of the row's values.
    """
    names = [part.split()[0] for part in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    parsed = F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':')}>>".replace(",:", ","))
    return spark.range(1).select(F.inline(parsed))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it in ``body`` any number of times."""
    return F.transform(F.array(value), body)[0]


def never_null(column: Column) -> Column:
    """A text key that keeps NULL apart from every value and can be joined on."""
    return F.when(column.isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), column.cast("string")))


def numbered(df: DataFrame, group: str, order: Sequence[str], output: str) -> DataFrame:
    """Number rows 0, 1, 2, ... within ``group``; a group of any size is split over many tasks."""
    return number_within(df, [group], order, output)

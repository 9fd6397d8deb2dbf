"""HTML character references in course names.

Decoding follows the HTML standard as implemented by Python's ``html.unescape`` (named
references such as ``&amp;`` and ``&apos;``, numeric ones such as ``&#39;``).  It runs in an
Arrow-batched pandas UDF, and only over values that contain ``&``; ``decode_entities_by_value``
goes further and decodes each distinct value once, then joins the result back.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _unescape(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else html.unescape(v))


def decode_entities(c: Column) -> Column:
    """Decode HTML character references once; text without ``&`` never leaves the JVM."""
    return F.when(F.instr(c, "&") > 0, _unescape(c)).otherwise(c)


def decode_entities_by_value(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add ``output``: ``column`` decoded, calling Python once per distinct value with ``&``.

    Many rows share few values (every enrollment of a course carries the course's name), so
    the distinct values are decoded and joined back.  Adaptive execution broadcasts the
    decoded values when their measured size is small and falls back to a sort-merge join
    otherwise.
    """
    raw, decoded_name = "__entity_raw", "__entity_decoded"
    decoded = (
        df.select(F.col(column).alias(raw))
        .where(F.instr(raw, "&") > 0)
        .distinct()
        .select(raw, _unescape(F.col(raw)).alias(decoded_name))
    )
    joined = df.join(decoded, df[column] == decoded[raw], "left")
    return joined.withColumn(output, F.coalesce(decoded_name, F.col(column))).drop(raw, decoded_name)

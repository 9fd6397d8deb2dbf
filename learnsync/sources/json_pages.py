"""Listings in the JSON form that the LMS sends: pages, each an array of records.

A page that was cut off or garbled on its way is set aside as a whole; the page usually arrives again.
The order of a listing is that of its pages and of the records in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from learnsync.functions.numbers import parse_int

# Room for so many records in a page, when page and position are made into one number.
PAGE_ROOM = 1_000_000
PAGE_NUMBER = r"(\d+)\.json[^/]*$"


def read_pages(spark: SparkSession, path: str, listing: str) -> DataFrame:
    """Pages landed as files, one array each, whose names end in the page number: ``page-12.json``."""
    files = spark.read.text(path, wholetext=True)
    number = F.regexp_extract(F.col("_metadata.file_path"), PAGE_NUMBER, 1).try_cast("bigint")
    return files.select(
        F.lit(listing).alias("listing"), number.alias("page"), F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("body")
    )


def read_lines(spark: SparkSession, path: str, listing: str) -> DataFrame:
    """Records of JSON Lines files, whose names end in a number; the result is as that of ``page_records``.

    Lines that hold no object are left out.
    """
    files = spark.read.text(path, wholetext=True)
    number = F.regexp_extract(F.col("_metadata.file_path"), PAGE_NUMBER.replace("json", "jsonl?"), 1).try_cast("bigint")
    lines = files.select(number.alias("page"), F.posexplode(F.split("value", "\n")).alias("pos", "record"))
    return _with_ids(lines.where(F.json_object_keys("record").isNotNull()).withColumn("listing", F.lit(listing)))


def is_whole(body: Column) -> Column:
    """Whether a page is a complete JSON array."""
    return F.json_array_length(body).isNotNull()


def damaged_pages(pages: DataFrame) -> DataFrame:
    """``listing``, ``page`` and ``received_at`` of deliveries that can't be read."""
    return pages.where(~F.coalesce(is_whole(F.col("body")), F.lit(False))).select("listing", "page", "received_at")


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of a whole page: ``listing``, ``page``, ``pos``, ``record_id``, ``record`` (JSON text).

    ``pages`` has ``listing``, ``page``, ``received_at`` and ``body``.  A page that arrived whole several
    times counts once, as received last.
    """
    whole = pages.where(is_whole(F.col("body"))).groupBy("listing", "page").agg(
        F.max(F.struct("received_at", "body"))["body"].alias("body")
    )
    return _with_ids(whole.select("listing", "page", F.posexplode(F.from_json("body", "array<string>")).alias("pos", "record")))


def _with_ids(records: DataFrame) -> DataFrame:
    return records.select("listing", "page", "pos", parse_int(F.get_json_object("record", "$.id")).alias("record_id"), "record")


def typed_listing(records: DataFrame, schema: StructType) -> DataFrame:
    """Records of one listing as a table with the columns of ``schema``.

    ``id`` becomes a number, ``ord`` is made of page and position, and columns that the records don't
    have are NULL.
    """
    texts = StructType([StructField(field.name, StringType()) for field in schema if field.name != "ord"])
    parsed = records.select((F.col("page") * PAGE_ROOM + F.col("pos")).alias("ord"), F.from_json("record", texts).alias("r"))
    columns = {"id": parse_int(F.col("r.id")), "ord": F.col("ord")}
    return parsed.select(
        *[columns.get(field.name, F.col(f"r.`{field.name}`").try_cast(field.dataType)).alias(field.name) for field in schema]
    )

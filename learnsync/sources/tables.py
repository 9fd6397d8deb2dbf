"""The landed input tables of a sync run and how they are read.

Each table is one parquet dataset (a file or a folder of files) named after the table inside
a data folder.  Reads are lazy: nothing is scanned until a job needs the columns it selects,
so column pruning and filter pushdown reach the parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "learner_listing",
    "course_listing",
    "lms_responses",
    "unit_timeline",
    "template_options",
    "sync_cursor",
    "contact_map",
    "course_map",
    "enrollment_map",
    "crm_responses",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class SyncTables:
    """The inputs of one run: landed listings and responses plus the state earlier runs left."""

    learner_listing: DataFrame
    course_listing: DataFrame
    lms_responses: DataFrame
    unit_timeline: DataFrame
    template_options: DataFrame
    sync_cursor: DataFrame
    contact_map: DataFrame
    course_map: DataFrame
    enrollment_map: DataFrame
    crm_responses: DataFrame

    def replace(self, **changes: DataFrame) -> "SyncTables":
        values = {name: getattr(self, name) for name in TABLE_NAMES}
        values.update(changes)
        return SyncTables(**values)


def load_tables(spark: SparkSession, data_dir: str) -> SyncTables:
    return SyncTables(**{name: read_table(spark, data_dir, name) for name in TABLE_NAMES})

"""The outbox: payloads handed to the CRM dispatcher, partitioned by run, entity and action.

Layout: ``<root>/run_id=<run>/entity=<entity>/action=<action>/``.  Each entity of a run is
written with overwrite into its own folder, so writing a run again replaces exactly that
run's partitions and leaves other runs untouched.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

OUTBOX_SCHEMA = StructType(
    [
        StructField("record_key", StringType()),
        StructField("payload", StringType()),
        StructField("run_id", StringType()),
        StructField("entity", StringType()),
        StructField("action", StringType()),
    ]
)
_SAFE = re.compile(r"^[A-Za-z0-9._-]+$")


def write_outbox(records: DataFrame, root: str, run_id: str, entities: list[str]) -> None:
    """Write ``(entity, action, record_key, payload)`` records of ``entities`` for ``run_id``.

    Every listed entity's folder is replaced, also when it has no records this time.
    """
    if not _SAFE.match(run_id):
        raise ValueError(f"run id must match {_SAFE.pattern}: {run_id!r}")
    for entity in entities:
        if not _SAFE.match(entity):
            raise ValueError(f"entity must match {_SAFE.pattern}: {entity!r}")
        (
            records.where(F.col("entity") == entity)
            .select("action", "record_key", "payload")
            .write.mode("overwrite")
            .partitionBy("action")
            .parquet(f"{root.rstrip('/')}/run_id={run_id}/entity={entity}")
        )


def read_outbox(spark: SparkSession, root: str, run_id: str | None = None) -> DataFrame:
    """The outbox as ``(run_id, entity, action, record_key, payload)``; one run if given."""
    df = spark.read.schema(OUTBOX_SCHEMA).parquet(root)
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df.select("run_id", "entity", "action", "record_key", "payload")

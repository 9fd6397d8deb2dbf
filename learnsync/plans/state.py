"""Versioned sync state on plain parquet: id maps, documents, template catalog, watermark, claims.

A version is a folder ``v=<n>`` holding one parquet dataset per state table.  It counts only
once a row for it is appended to the ``_commits`` dataset, which happens after every table of
the version is written; readers take the newest committed version.  A run that stops before
its commit leaves an uncommitted folder that the next attempt at the same version overwrites,
so state either advances as a whole or not at all, and nothing being read is overwritten.

Large tables are keyed: their rows are dealt to buckets by a hash of the key, and a version holds
a list of which earlier version wrote the current file of each bucket.  A merge rewrites only the
buckets that its rows fall into.

Runs that build the same version exclude each other by a claim, a file that can be created once.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

COMMITS_SCHEMA = StructType(
    [
        StructField("version", LongType()),
        StructField("run_id", StringType()),
        StructField("committed_at", TimestampType()),
    ]
)
BUCKETS = 16
# After so many seconds a claim that was never released counts as left by a run that died.
LEASE_SECONDS = 6 * 3600


class RunActive(RuntimeError):
    """Another run is building the next state version."""


class StateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def latest_version(self) -> int | None:
        commits = self._commits()
        if commits is None:
            return None
        value = commits.agg(F.max("version").alias("v")).first()["v"]
        return None if value is None else int(value)

    def path(self, version: int, name: str) -> str:
        return f"{self.root}/v={version:06d}/{name}"

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        if version is None:
            raise LookupError(f"no committed state under {self.root}")
        return self.spark.read.parquet(self.path(version, name))

    def write(self, version: int, name: str, frame: DataFrame) -> None:
        frame.write.mode("overwrite").parquet(self.path(version, name))

    def commit(self, version: int, run_id: str) -> None:
        row = [(version, run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        self.spark.createDataFrame(row, COMMITS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_commits"
        )

    @contextmanager
    def claim(self, version: int, lease_seconds: int = LEASE_SECONDS) -> Iterator[Callable[[], None]]:
        """Hold the right to build ``version``; ``RunActive`` if another run holds it.

        The claim is released when the block ends, also by an error.  A claim that was not released
        because its run was killed is passed over after ``lease_seconds``.  Gives a function that
        raises ``RunActive`` if another run has passed over this claim since; call it before a commit.
        """
        folder = f"{self.root}/_claims/v={version:06d}"
        attempt = 0
        while not create_once(self.spark, f"{folder}/{attempt}-taken"):
            released = exists(self.spark, f"{folder}/{attempt}-released")
            if not released and age_seconds(self.spark, f"{folder}/{attempt}-taken") < lease_seconds:
                raise RunActive(f"another run is building version {version} under {self.root}")
            attempt += 1

        def still_held() -> None:
            if exists(self.spark, f"{folder}/{attempt + 1}-taken"):
                raise RunActive(f"another run took over version {version} under {self.root}")

        try:
            if self.latest_version() is not None and self.latest_version() >= version:
                raise RunActive(f"version {version} under {self.root} was committed meanwhile")
            yield still_held
        finally:
            create_once(self.spark, f"{folder}/{attempt}-released")


def _file(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    system, found = _file(spark, path)
    return system.exists(found)


def age_seconds(spark: SparkSession, path: str) -> float:
    system, found = _file(spark, path)
    return time.time() - system.getFileStatus(found).getModificationTime() / 1000


def create_once(spark: SparkSession, path: str) -> bool:
    """Create an empty file; false if it exists.  Of several callers at once only one gets true."""
    system, found = _file(spark, path)
    if system.getScheme() == "file":  # Hadoop's local file system looks first and creates later
        local = urlparse(found.toString()).path
        os.makedirs(os.path.dirname(local), exist_ok=True)
        try:
            os.close(os.open(local, os.O_CREAT | os.O_EXCL))
        except FileExistsError:
            return False
        return True
    try:
        system.create(found, False).close()
    except Py4JJavaError:
        if system.exists(found):
            return False
        raise
    return True


def replace_rows(keys: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """New rows take the place of all earlier ones with their key."""
    return lambda old, new: old.join(new.select(*keys).distinct(), keys, "left_anti").unionByName(new)


class KeyedTable:
    """A state table in buckets.  ``combine(old, new)`` says what a merge leaves of each key."""

    def __init__(
        self,
        store: StateStore,
        name: str,
        keys: list[str],
        schema: str | StructType,
        combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        buckets: int = BUCKETS,
    ):
        self.store, self.name, self.keys, self.buckets = store, name, keys, buckets
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.combine = combine or replace_rows(keys)

    def _places(self, version: int | None) -> dict[int, int]:
        """The version that wrote each bucket: one number per bucket."""
        if version is None:
            return {}
        return {row["bucket"]: row["version"] for row in self.store.read(self.name, version).collect()}

    def _read(self, places: dict[int, int]) -> DataFrame:
        paths = [f"{self.store.root}/{self.name}/v={version:06d}/bucket={bucket}" for bucket, version in sorted(places.items())]
        if not paths:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.schema(self.schema).parquet(*paths)

    def read(self, version: int | None) -> DataFrame:
        return self._read(self._places(version))

    def has_rows(self, version: int) -> bool:
        return bool(self._places(version))

    def read_near(self, version: int | None, rows: DataFrame) -> DataFrame:
        """The buckets that the keys of ``rows`` fall into."""
        touched = self._touched(rows)
        return self._read({bucket: at for bucket, at in self._places(version).items() if bucket in touched})

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def _touched(self, rows: DataFrame) -> set[int]:
        return {row["bucket"] for row in rows.select(self._bucket().alias("bucket")).distinct().collect()}

    def merge(self, version: int, base: int | None, rows: DataFrame) -> int:
        """Write the table of ``version``: that of ``base`` with ``rows`` merged in.

        Returns how many buckets were written; all others stay where they are.  ``rows`` are read
        twice, so they should come from files.
        """
        rows = rows.select(*self.schema.names)
        places, touched = self._places(base), self._touched(rows)
        if touched:
            old = self._read({bucket: at for bucket, at in places.items() if bucket in touched})
            merged = self.combine(old, rows) if places else rows
            (
                merged.withColumn("bucket", self._bucket())
                .repartition("bucket")
                .write.mode("overwrite")
                .partitionBy("bucket")
                .parquet(f"{self.store.root}/{self.name}/v={version:06d}")
            )
        self._list(version, {**places, **dict.fromkeys(touched, version)})
        return len(touched)

    def start(self, version: int) -> None:
        """Write ``version`` of the table without rows."""
        self._list(version, {})

    def _list(self, version: int, places: dict[int, int]) -> None:
        index = self.store.spark.createDataFrame(list(places.items()), "bucket int, version long")
        self.store.write(version, self.name, index.coalesce(1))

"""Table writers: snapshots with a commit log, day-partitioned facts, guards.

Nothing here overwrites a table a plan is still reading: every dimension
image is written to a new snapshot folder and becomes current only when its
row is appended to the commit log after the write succeeded. A job killed
mid-write therefore leaves the previous snapshot current.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY_EXTRACT = 50001


class EmptyExtractError(RuntimeError):
    """An extract found no rows (error 50001); the stage was left as it was."""

    def __init__(self, what: str):
        super().__init__(f"error {EMPTY_EXTRACT}: {what} extracted no rows")
        self.code = EMPTY_EXTRACT
        self.what = what


class ValidationError(RuntimeError):
    """A batch broke a rule; nothing was written."""

    def __init__(self, what: str, failures: dict[str, int]):
        detail = ", ".join(f"{rule}: {count}" for rule, count in failures.items() if count)
        super().__init__(f"{what} not written; failed rules: {detail}")
        self.failures = failures


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise error 50001 when ``df`` is empty; ``isEmpty`` stops at the first row."""
    if df.isEmpty():
        raise EmptyExtractError(what)
    return df


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise


def materialise(df: DataFrame, tag: str, *by: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and read it back.

    Used where a result feeds several later actions (or rounds of an
    iteration): the plan above runs once, and the lineage is cut, so a lost
    executor costs a re-read, not a recomputation of everything before.
    Rows with equal values in the columns ``by`` get a folder of their own.
    """
    from starloom.session import new_run_dir

    path = new_run_dir(df.sparkSession, tag)
    if by:
        df.write.partitionBy(*by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_LOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class SnapshotStore:
    """Versioned tables under one root folder, each with an append-only commit log.

    Writing different tables from concurrent jobs is safe: each table has its
    own folder and log.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Snapshots this store object committed itself; saves re-reading the log.
        self._committed: dict[str, str] = {}

    def _log_path(self, name: str) -> str:
        # One log per table, so jobs writing different tables at once share no folder.
        return f"{self.root}/{name}/_commits"

    def current_path(self, name: str) -> str | None:
        if name in self._committed:
            return self._committed[name]
        log = read_parquet_or_none(self.spark, self._log_path(name))
        if log is None:
            return None
        latest = (
            log.filter(F.col("table_name") == name)
            .orderBy(F.col("committed_at").desc(), F.col("snapshot").desc())
            .select("snapshot")
            .limit(1)
            .collect()
        )
        return f"{self.root}/{name}/{latest[0][0]}" if latest else None

    def read(self, name: str) -> DataFrame | None:
        path = self.current_path(name)
        return self.spark.read.parquet(path) if path else None

    def write(self, name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as a new snapshot of ``name``, commit it, return it read back."""
        snapshot = f"s{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{snapshot}"
        seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        rows = int(seen.get["rows"])
        entry = self.spark.createDataFrame(
            [(name, snapshot, rows, dt.datetime.now(dt.timezone.utc))], _LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(self._log_path(name))
        self._committed[name] = path
        return self.spark.read.parquet(path)

"""Session helpers: building a session and locating the shared working folder.

Jobs that write tables (stages, dimension snapshots, fact partitions,
streaming checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage on a cluster
(HDFS, object store), because executors can be lost and lineage is cut by
writing there. Only a local-mode session without that setting gets a fresh
temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Rows that a task can sort or count in little memory.
ROWS_PER_TASK = 1_000_000
_CHECKPOINT_KEY = "spark.checkpoint.dir"
_local_fallback: dict[str, str] = {}


def build_session(
    app_name: str = "starloom",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins at runtime (broadcasting sides that turn
    out small, splitting skewed partitions); the UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context). A
    local-mode session without one gets a new temporary folder; a cluster
    session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        return configured.rstrip("/")
    context = spark.sparkContext
    app = context.applicationId
    if app in _local_fallback:
        return _local_fallback[app]
    context_dir = context.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    if not (context.master or "").startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write their tables there"
        )
    folder = tempfile.mkdtemp(prefix="starloom-")
    _local_fallback[app] = folder
    context.setCheckpointDir(folder + "/checkpoints")
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def tasks_for(rows: DataFrame) -> int:
    """Partitions that give a task about ``ROWS_PER_TASK`` of ``rows``; the session's number at least."""
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-rows.count() // ROWS_PER_TASK))


@contextmanager
def enough_tasks(rows: DataFrame) -> Iterator[None]:
    """Shuffle into as many partitions as the number of ``rows`` needs, for jobs that run inside.

    Otherwise each task of a join or a window would sort a share that grows with
    the table. Adaptive execution joins partitions that turn out small.
    """
    conf = rows.sparkSession.conf
    before = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(tasks_for(rows)))
    try:
        yield
    finally:
        conf.set("spark.sql.shuffle.partitions", before)


def in_parallel(work: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent pieces of work as concurrent Spark jobs of one session.

    Each piece runs in its own thread; Spark schedules their jobs side by
    side, so several small tables do not wait on each other.
    """
    with ThreadPoolExecutor(max_workers=max(len(work), 1)) as pool:
        futures = {name: pool.submit(fn) for name, fn in work.items()}
        return {name: future.result() for name, future in futures.items()}

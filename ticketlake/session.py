"""Session helpers: the shared work folder and small-table guards."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}

# Settings these jobs are designed for on a large cluster (pass them to the
# session builder or spark-submit). Adaptive execution sizes shuffle
# partitions from the data and splits skewed join partitions; 256 MB input
# splits and post-shuffle partitions keep tasks well inside executor memory.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.ui.enabled": "false",
}


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, tables, models and run metrics.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh private folder, so that
    tests and single-machine runs work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        key = sc.applicationId
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="ticketlake-")
        root = _LOCAL_ROOTS[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def table_path(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """Path of a table under the work root; a run id makes it unique per run."""
    parts = [work_root(spark), "ticketlake", name]
    if run_id:
        parts.append(f"run={run_id}")
    return os.path.join(*parts)


def new_run_id() -> str:
    return uuid.uuid4().hex[:16]


def scalar(df: DataFrame):
    """First value of a one-row aggregate (collects a single scalar)."""
    row = df.first()
    return None if row is None else row[0]


def bounded_broadcast(df: DataFrame, max_rows: int, what: str) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows.

    The frame is cached first so the count and the join read it once. A larger
    frame is returned unhinted and Spark plans a shuffle join instead.
    """
    df = df.persist()
    n = df.count()
    if n <= max_rows:
        return F.broadcast(df)
    return df


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared work folder (cuts lineage)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table of this run in the shared work folder and read it back.

    Later steps start from the files, whichever executors are lost meanwhile.
    Unlike after a checkpoint, Spark plans them by the true size of the data,
    which matters in loops: estimates of joins would multiply in each round.
    """
    path = table_path(df.sparkSession, name, new_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Changes when files of ``path`` do: their number, and a sum over names, sizes and times. Reads no content."""
    files = spark.read.format("binaryFile").load(path)
    hashed = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(hashed)).first())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Equivalent to submitting with ``--py-files``: the package is zipped into
    the shared work folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = work_root(spark)
    if "://" in root and not root.startswith("file:"):
        # addPyFile uploads the archive from the driver, so a driver-side file suffices.
        out_dir = tempfile.mkdtemp(prefix="ticketlake-pyfiles-")
    else:
        out_dir = os.path.join(root.replace("file://", "").replace("file:", ""), "ticketlake", "pyfiles", new_run_id())
        os.makedirs(out_dir, exist_ok=True)
    archive = os.path.join(out_dir, "ticketlake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


MAX_TASK_GROUPS = 4096


def spread(df: DataFrame, keys: list[str], groups: int) -> DataFrame:
    """Hash-partition by ``keys`` into one partition per group (capped).

    Used before compute-heavy grouped Python stages (model fits, distance
    tiles): their inputs are small in bytes, so adaptive execution would
    otherwise coalesce them into a few partitions and run the fits serially.
    An explicit partition count is never coalesced.
    """
    return df.repartition(max(1, min(int(groups), MAX_TASK_GROUPS)), *keys)

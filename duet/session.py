"""Session helpers: a sensible local session and the shared work folder.

Jobs that persist snapshots, models or streaming progress write below one
shared folder. On a cluster that folder is the one the cluster names in
``spark.checkpoint.dir``; when a local session (a laptop, a test) has no such setting, the
catalog's warehouse folder is used instead and the checkpoint directory is
set below it, so ``DataFrame.checkpoint()`` works everywhere.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


# The participant roll-up and the wide statistics aggregate dozens of columns at
# once; their partial-aggregation buffers exceed Spark's default limit of 100
# fields for whole-stage code generation, which would fall back to slower
# interpreted evaluation.
WIDE_CODEGEN_FIELDS = 1000


def allow_wide_codegen(spark: SparkSession) -> None:
    """Raise the session's whole-stage codegen field limit if it is below ``WIDE_CODEGEN_FIELDS``."""
    current = int(spark.conf.get("spark.sql.codegen.maxFields", "100"))
    if current < WIDE_CODEGEN_FIELDS:
        spark.conf.set("spark.sql.codegen.maxFields", str(WIDE_CODEGEN_FIELDS))


# A scorecard takes up to fifty times as much memory in a task as in its compressed file, so
# a task that reads a default part of 128 MB sorts and caches gigabytes.
WIDE_SCAN_BYTES = 8 * 1024 * 1024


def limit_wide_scans(spark: SparkSession) -> None:
    """Let a task read at most ``WIDE_SCAN_BYTES`` of a file, unless the session has a limit of its own."""
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(WIDE_SCAN_BYTES))


def lift_scan_limit(spark: SparkSession) -> None:
    """Undo ``limit_wide_scans``, for jobs whose tasks each write many files."""
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) == str(WIDE_SCAN_BYTES):
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


# Java hardly optimizes the long methods that Spark generates for rows of fifty columns: a scan took
# up to seventeen times as long in one of them as in Spark's separate operators.
LONG_METHOD_BYTES = 3000


def avoid_long_methods(spark: SparkSession) -> None:
    """Generate no methods above ``LONG_METHOD_BYTES`` of bytecode for a whole stage, unless the session has a limit of its own."""
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) is None:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(LONG_METHOD_BYTES))


def local_session(app_name: str = "duet", cores: int = 8, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a local session configured like the cluster profile."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.codegen.maxFields", str(WIDE_CODEGEN_FIELDS))
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme_local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this library's persisted outputs.

    Reads ``spark.checkpoint.dir`` from the session. If it is unset, a local session uses
    the warehouse folder and registers a checkpoint directory below it, and a cluster
    raises ``ValueError``, since its machines may not share that folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if not current and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if current:
        # getCheckpointDir() is <dir>/<uuid>; our folders live beside it.
        return posixpath.dirname(current.rstrip("/"))
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    root = posixpath.join(_strip_scheme_local(warehouse).rstrip("/"), "_duet")
    # Registered as the checkpoint directory itself, so the branch above finds it again.
    sc.setCheckpointDir(root)
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``shared_path(spark, "snapshots", "entities")``."""
    return posixpath.join(shared_root(spark), "duet", *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        root = shared_root(spark)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)


def materialize(df):
    """Cut lineage by writing ``df`` to the reliable checkpoint directory.

    Used for intermediate tables that are scanned many times (training sets,
    fold assignments) so that a lost executor never forces recomputation of the
    expensive join and roll-up upstream.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

"""Utilities for Spark sessions, shared scratch storage and DataFrame size estimation."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_JOBS = 8
_SMALL_SCAN_BYTES_PER_CORE = 2 * 1024 * 1024
_SCANNED_BYTES_PER_FILE = 64 * 1024 * 1024
# Approximate ratio of in-memory size to Parquet size.
_IN_MEMORY_EXPANSION_FACTOR = 16
# Spark's default size estimate for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session, or create one that takes its master from ``spark-submit``."""
    return (
        SparkSession.builder.appName("cardmart")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def default_settings(spark: SparkSession, defaults: Mapping[str, str]):
    """Like ``session_settings``, but only apply settings that are not already set."""
    unset = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return session_settings(spark, unset)


def get_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` and ``FileSystem`` for a path on any storage Spark supports."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    hadoop_path, file_system = get_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file at the path."""
    hadoop_path, file_system = get_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    In local mode, fall back to a temporary directory if none is configured.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder in shared storage and return its path.

    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if unscoped.
    """
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/cardmart-{label}-{uuid.uuid4().hex}"
    )
    hadoop_path, file_system = get_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    scope = _scratch_scope.get()
    if scope is None:
        file_system.deleteOnExit(hadoop_path)
    else:
        scope.callback(file_system.delete, hadoop_path, True)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within a block or decorated function when it exits.

    DataFrames built inside the scope must not be used afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet in shared scratch storage and read it back.

    The result survives executor loss, supports column pruning, and has size statistics that
    downstream joins use to choose between broadcast and shuffle.
    """
    folder = create_scratch_folder(df.sparkSession, label)
    df.write.mode("append").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _estimate_scan_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the partition count needed to keep the in-memory size per partition bounded."""
    spark = df.sparkSession
    scan_bytes = _estimate_scan_bytes(df)
    if scan_bytes >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    target_bytes = _get_bytes_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return max(
        spark.sparkContext.defaultParallelism,
        scan_bytes * _IN_MEMORY_EXPANSION_FACTOR // target_bytes,
    )


def compact_for_write(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame no larger than its source tables to avoid writing small files.

    Otherwise each shuffle partition can produce a file whose overhead far outweighs its few rows.
    Upstream stages keep their own partitioning.
    """
    spark = df.sparkSession
    min_files = _estimate_scan_bytes(df) // _SCANNED_BYTES_PER_FILE
    num_files = max(spark.sparkContext.defaultParallelism, min_files)
    return (
        df.repartition(num_files)
        if 2 * num_files < get_shuffle_partitions(spark)
        else df
    )


def materialize_summary(df: DataFrame, label: str) -> DataFrame:
    """Materialize narrow rows, such as keys, labels and totals, using ``compact_for_write``."""
    return materialize(compact_for_write(df), label)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``.

    This is the total file size for a scan, but an overestimate after joins.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_bytes_setting(spark: SparkSession, name: str) -> int:
    size = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgt]?)b?", size).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t").index(unit)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return _get_bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def fits_broadcast_in_memory(df: DataFrame) -> bool:
    """Return whether stored data's estimated in-memory size is within the broadcast threshold."""
    return estimate_size_bytes(
        df
    ) * _IN_MEMORY_EXPANSION_FACTOR <= get_broadcast_threshold(df.sparkSession)


def materialize_unless_small(df: DataFrame, label: str) -> DataFrame:
    """Materialize a derived DataFrame unless it is already known to be small enough to broadcast.

    An aggregate or filter of a large table is often tiny, but its size is unknown until computed.
    """
    return df if fits_broadcast(df) else materialize(df, label)


def repartition_small_scan(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition a scan across all cores if it is too small to use them otherwise.

    Compressed text costs far more to parse than its size suggests. Larger scans are unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < num_cores * _SMALL_SCAN_BYTES_PER_CORE
    return df.repartition(num_cores, *cols) if is_small else df


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run an action on each item as concurrent Spark jobs and return results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]

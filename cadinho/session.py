"""Spark session setup and shared storage for intermediate results."""

import atexit
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cadinho.sources.folder import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls per column, which adds up on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Refreshing many tables overflows the default codegen cache of 100 classes, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_exit_stack = ExitStack()
atexit.register(_exit_stack.close)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("cadinho").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark SQL settings within a `with` block and restore the previous values on exit."""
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


def case_sensitive_names(spark: SparkSession) -> AbstractContextManager[None]:
    """Make column names case-sensitive, like JSON keys, within a `with` block."""
    return session_settings(spark, {"spark.sql.caseSensitive": "true"})


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, which needs no shared storage."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder shared by all executors. Local mode defaults to a temp folder removed at exit."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = _exit_stack.enter_context(
            tempfile.TemporaryDirectory(prefix="cadinho-", ignore_cleanup_errors=True)
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder.at(spark, path)


def require_shared_storage(spark: SparkSession, *paths: str | None) -> None:
    """On a cluster, fail fast if executors cannot read the checkpoint folder or any of `paths`."""
    if not is_local(spark):
        for path in filter(None, (spark.conf.get(CHECKPOINT_SETTING, None), *paths)):
            Folder.at(spark, path).require_shared()


def new_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named subfolder of the shared folder."""
    return get_shared_folder(spark).new_child(prefix)


def staging_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[Folder]:
    """Create a temporary work folder that is deleted when the `with` block exits."""
    return get_shared_folder(spark).temporary_child(prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, folder: Folder | None = None, *partition_by: str) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which is faster to read for large results and supports column pruning.

    If `folder` is omitted, write to a staging folder that is deleted at process exit.
    """
    folder = folder or _exit_stack.enter_context(
        staging_folder(df.sparkSession, "staged")
    )
    folder.write_parquet(df, *partition_by)
    return folder.read_parquet(df.schema)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` on the executors within a `with` block; lost cache blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small metadata DataFrame through Arrow, so its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small tables can use the task slots that large ones leave idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap each call separately: threads must not share one copy of the job's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]

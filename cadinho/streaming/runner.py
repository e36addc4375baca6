"""Helpers to read file streams, start streaming jobs and replay stored tables through them.

A job in this package is a function that takes streaming DataFrames and returns an unstarted `DataStreamWriter`.
Spark retries interrupted micro-batches, so every job's writes are idempotent.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cadinho.operators.combine import session_of
from cadinho.session import run_concurrently, session_settings, staging_folder
from cadinho.sources.tables import TableStore

BATCH_ID_COLUMN = "batch_id"

# Late events are never dropped, so state never expires and must be able to grow beyond the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_DELIVERY_COLUMN = "delivery"
_SEED = 11


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they appear under `path`, including its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(path)


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a job, or resume it from `checkpoint_path`. The number of state partitions is fixed on the first run."""
    settings = {
        name: value
        for name, value in _ROCKSDB_STATE_STORE_CONF.items()
        if spark.conf.get(name, None) is None
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    with session_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_path).start()


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    state_partitions: int | None = None,
) -> None:
    """Process all available data, then stop."""
    start(
        spark, writer.trigger(availableNow=True), checkpoint_path, state_partitions
    ).awaitTermination()


def append_batch(
    store: TableStore, table: str, df: DataFrame, batch_id: int, *partition_by: str
) -> int:
    """Append a micro-batch idempotently by overwriting its own batch ID partitions, nested under `partition_by`."""
    return store.overwrite_partitions(
        table,
        df.selectExpr("*", f"{batch_id}L AS {BATCH_ID_COLUMN}"),
        *partition_by,
        BATCH_ID_COLUMN,
    )


def replay(
    job: Callable[..., DataStreamWriter],
    tables: Mapping[str, DataFrame],
    num_deliveries: int = 3,
) -> None:
    """Replay stored tables through a streaming job to backfill its output or test checkpoint recovery.

    Rows are randomly split into `num_deliveries` file deliveries. After each one, the job resumes from its checkpoint,
    processes the available data and stops. The job receives one stream per table as keyword arguments.
    """
    spark = session_of(tables)
    with staging_folder(spark, "replay") as staging_dir:

        def stage_deliveries(name: str) -> int:
            assigned_df = tables[name].withColumn(
                _DELIVERY_COLUMN, floor(rand(_SEED) * num_deliveries)
            )
            (staging_dir / "waiting" / name).write_parquet(
                assigned_df, _DELIVERY_COLUMN
            )
            (staging_dir / "arrived" / name).create()
            return tables[name].rdd.getNumPartitions()

        state_partitions = 2 * max(
            sum(run_concurrently(spark, stage_deliveries, tables)), 1
        )
        streams = {
            name: read_parquet_stream(
                spark, (staging_dir / "arrived" / name).path, tables[name].schema
            )
            for name in tables
        }
        for delivery in range(num_deliveries):
            for name in tables:
                delivery_dir = (
                    staging_dir / "waiting" / name / f"{_DELIVERY_COLUMN}={delivery}"
                )
                if delivery_dir.exists():
                    delivery_dir.move_to(staging_dir / "arrived" / name / str(delivery))
                elif delivery == 0:
                    # An empty Parquet file still triggers a micro-batch, which lets the job create its tables.
                    (staging_dir / "arrived" / name / "0").write_parquet(
                        tables[name].limit(0)
                    )
            run_available_now(
                spark, job(**streams), (staging_dir / "progress").path, state_partitions
            )

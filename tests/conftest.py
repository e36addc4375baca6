import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from cadinho.session import build_session
from cadinho.sources.warehouse import Warehouse

# Each example runs a Spark job over a batch of values, so a few examples are enough and shrinking is too slow.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# On a local filesystem, Hadoop may spawn a process per file created. Most are success markers and checksums, so disable them.
LOCAL_FS_CONF = {
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Retry failed tasks, as a cluster would.
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            **LOCAL_FS_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def other_spark(spark: SparkSession) -> SparkSession:
    """A session with ANSI mode off, a non-UTC time zone, and auto-broadcast disabled so joins shuffle as they do at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "other_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def split_spark(spark: SparkSession) -> SparkSession:
    """A session with AQE partition coalescing disabled, so small test data still exercises partition boundary handling."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse.in_folder(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["mounted folder", "hadoop folder", "catalog"])
def any_warehouse(
    request: pytest.FixtureRequest, spark: SparkSession, tmp_path: Path
) -> Warehouse:
    if request.param == "catalog":
        return Warehouse.in_catalog(spark, f"spark_catalog.{{tier}}_{uuid4().hex}")
    return Warehouse.in_folder(
        spark, tmp_path.as_uri() if request.param == "hadoop folder" else str(tmp_path)
    )

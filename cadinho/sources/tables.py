"""Storage interfaces that jobs use to read and write the tables of one tier."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import suppress
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, expr, struct

from cadinho.session import run_concurrently
from cadinho.sources.folder import Folder

Properties = Mapping[str, Any]


class TableSource(ABC):
    """Read-only access to tables by name."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table has been published."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Return the table's current rows."""

    def read_all(self, *tables: str) -> dict[str, DataFrame]:
        """Return DataFrames keyed by table name, listing their files concurrently."""
        return dict(
            zip(tables, run_concurrently(self.spark, self.read, tables), strict=True)
        )

    def columns(self, table: str) -> list[str]:
        return self.read(table).columns

    def row_count(self, table: str) -> int:
        return self.read(table).count()

    def is_empty(self, table: str) -> bool:
        return self.read(table).isEmpty()

    def properties(self, table: str) -> Properties:
        """Return the table's JSON properties, or an empty mapping if the table does not exist."""
        return {}


class TableStore(TableSource):
    """Read-write access to tables, with one writer per table at a time. Writes return the number of rows written."""

    @abstractmethod
    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        properties: Properties | None = None,
    ) -> int:
        """Create the table, or replace its data, schema and properties."""

    @abstractmethod
    def overwrite_partitions(
        self, table: str, rows: DataFrame, *partition_by: str
    ) -> int:
        """Replace only the partitions present in `rows`, using Spark's dynamic partition overwrite.

        Writing each load to its own partition makes this an idempotent append.
        """

    def read_partitions(
        self, table: str, column: str, values: Collection[int]
    ) -> DataFrame:
        """Return the rows where `column`, the table's first partition column, is in `values`."""
        return self.read(table).filter(col(column).isin(list(values)))

    def rewrite_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        partitions: Collection[Sequence[int]],
    ) -> None:
        """Overwrite the given `partitions` with the matching `rows`, clearing any partition that has none.

        A dynamic overwrite cannot clear a partition. In the rare case that one must become empty, the whole table is
        rewritten without it.
        """

        def in_partitions(targets: Collection[Sequence[int]]) -> Column:
            return concat_ws("/", *partition_by).isin(
                ["/".join(map(str, values)) for values in targets]
            )

        rows, observation = observe_partitions(
            rows.filter(in_partitions(partitions)), partition_by
        )
        self.overwrite_partitions(table, rows, *partition_by)
        if stale_partitions := set(map(tuple, partitions)) - set(
            map(tuple, observation.get["partitions"])
        ):
            self.replace(
                table,
                self.read(table).filter(~in_partitions(stale_partitions)),
                partition_by=partition_by,
            )


class ParquetFiles(TableSource):
    """A read-only folder with one Parquet file or directory per table, named according to `pattern`."""

    def __init__(
        self, spark: SparkSession, path: str, pattern: str = "{table}.parquet"
    ):
        super().__init__(spark)
        self._folder = Folder.at(spark, path)
        self._pattern = pattern
        self._opened: dict[str, DataFrame] = {}

    def exists(self, table: str) -> bool:
        return self._location(table).exists()

    def read(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self.spark.read.parquet(self._location(table).path)
        return self._opened[table]

    def prefetch(self, tables: Iterable[str]) -> Self:
        """Load table schemas concurrently before a job runs. Read errors are deferred until the table is used."""

        def try_read(table: str) -> None:
            with suppress(Exception):
                self.read(table)

        run_concurrently(self.spark, try_read, filter(self.exists, tables))
        return self

    def _location(self, table: str) -> Folder:
        return self._folder / self._pattern.format(table=table)


def counted(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row count metric, `observation.get["rows"]`, to avoid a second scan after a write."""
    observation = Observation()
    return rows.observe(observation, expr("count(*) AS rows")), observation


def observe_partitions(
    rows: DataFrame, partition_by: Sequence[str]
) -> tuple[DataFrame, Observation]:
    """Attach a metric, `observation.get["partitions"]`, that collects the distinct partition values."""
    observation = Observation()
    return (
        rows.observe(
            observation, collect_set(struct(*partition_by)).alias("partitions")
        ),
        observation,
    )

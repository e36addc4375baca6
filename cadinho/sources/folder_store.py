"""Parquet tables in plain folders, for clusters without a catalog.

Overwriting a table in place deletes the old files before the new ones exist, so a failed job would lose data.
Instead, `replace` writes to a new folder and then commits it by updating a pointer file:

    <root>/<table>/current.json
    <root>/<table>/data-<random>/[<column>=<value>/]part-*.parquet

Partitions use Spark's native layout and are overwritten in place. Folders that `current.json` no longer references are
left for a retention policy to clean up.
"""

import json
import re
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cadinho.sources.folder import Folder
from cadinho.sources.tables import Properties, TableStore, counted

_TABLE_NAME_PATTERN = re.compile(r"[^\W_][\w-]*")
_POINTER_FILE = "current.json"


@dataclass(frozen=True)
class VersionPointer:
    """Table metadata stored in `current.json`. Overwriting a partition invalidates the stored row count."""

    folder: str
    schema: dict
    partition_by: list[str]
    rows: int | None
    properties: Properties

    @property
    def fields(self) -> StructType:
        return StructType.fromJson(self.schema)


class FolderStore(TableStore):
    """A store for tables under one root folder. `replace` is atomic: readers see either the old or the new version."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark)
        self.root = Folder.at(spark, path)

    def exists(self, table: str) -> bool:
        return (self._home(table) / _POINTER_FILE).exists()

    def read(self, table: str) -> DataFrame:
        pointer = self._pointer(table)
        return (self._home(table) / pointer.folder).read_parquet(pointer.fields)

    def read_partitions(
        self, table: str, column: str, values: Collection[int]
    ) -> DataFrame:
        """Read the requested partitions without listing the other partition folders."""
        pointer = self._pointer(table)
        data_folder = self._home(table) / pointer.folder
        paths = [
            folder.path
            for value in values
            if (folder := data_folder / f"{column}={value}").exists()
        ]
        return (
            self.spark.read.schema(pointer.fields)
            .option("basePath", data_folder.path)
            .parquet(*paths)
        )

    def columns(self, table: str) -> list[str]:
        return self._pointer(table).fields.names

    def row_count(self, table: str) -> int:
        stored_count = self._pointer(table).rows
        return super().row_count(table) if stored_count is None else stored_count

    def is_empty(self, table: str) -> bool:
        stored_count = self._pointer(table).rows
        return super().is_empty(table) if stored_count is None else stored_count == 0

    def properties(self, table: str) -> Properties:
        return self._pointer(table).properties if self.exists(table) else {}

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        properties: Properties | None = None,
    ) -> int:
        data_folder = self._home(table).new_child("data")
        rows, observation = counted(rows)
        data_folder.write_parquet(rows, *partition_by)
        row_count = observation.get["rows"]
        schema = rows.schema.jsonValue()
        self._publish(
            table,
            VersionPointer(
                data_folder.name,
                schema,
                list(partition_by),
                row_count,
                dict(properties or {}),
            ),
        )
        return row_count

    def overwrite_partitions(
        self, table: str, rows: DataFrame, *partition_by: str
    ) -> int:
        if not self.exists(table):
            return self.replace(table, rows, partition_by=partition_by)
        pointer = self._pointer(table)
        stored_dtypes = {
            field.name: field.dataType.simpleString() for field in pointer.fields
        }
        if (stored_dtypes, pointer.partition_by) != (
            dict(rows.dtypes),
            [*partition_by],
        ):
            raise ValueError(f"{table} was written with another schema or layout")
        if pointer.rows is not None:
            self._publish(table, replace(pointer, rows=None))
        rows, observation = counted(rows)
        writer = (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
        )
        writer.parquet((self._home(table) / pointer.folder).path)
        return observation.get["rows"]

    def _publish(self, table: str, pointer: VersionPointer) -> None:
        self._home(table).write_text(_POINTER_FILE, json.dumps(asdict(pointer)))

    def _pointer(self, table: str) -> VersionPointer:
        if not self.exists(table):
            raise LookupError(f"no table {table} in {self.root.path}")
        return VersionPointer(**json.loads(self._home(table).read_text(_POINTER_FILE)))

    def _home(self, table: str) -> Folder:
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"not a table name: {table!r}")
        return self.root / table

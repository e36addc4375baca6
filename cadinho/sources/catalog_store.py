"""Managed tables in a Spark catalog, in any format the cluster supports."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cadinho.functions.names import quoted
from cadinho.session import checkpoint
from cadinho.sources.tables import Properties, TableStore, counted

TRANSACTIONAL_FORMATS = frozenset({"delta", "iceberg"})
_PROPERTY = "cadinho.properties"
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "dynamic"}


class CatalogStore(TableStore):
    """A store for catalog tables named `<namespace>.<table>`; the namespace may be `schema` or `catalog.schema`.

    Writes are atomic only in transactional formats. For other formats, rows are checkpointed before an existing table
    is overwritten, so a job can read the table it overwrites and a failed computation leaves the old data intact.
    A missing namespace is created at `location`, which defaults to the catalog's warehouse directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        table_format: str = "parquet",
        location: str | None = None,
    ):
        super().__init__(spark)
        self._namespace = ".".join(quoted(part) for part in namespace.split("."))
        self._format = table_format
        self._location = location

    def name(self, table: str) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return f"{self._namespace}.{quoted(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        # Streaming queries write through their own session, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def properties(self, table: str) -> Properties:
        if not self.exists(table):
            return {}
        table_properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()
        )
        return json.loads(table_properties.get(_PROPERTY, "{}"))

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        properties: Properties | None = None,
    ) -> int:
        location_clause = (
            f" LOCATION {_quote_sql_string(self._location)}" if self._location else ""
        )
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace}{location_clause}"
        )
        if self._format in TRANSACTIONAL_FORMATS:
            options = {"overwriteSchema": "true"}
        else:
            # On later writes, file formats read partitionOverwriteMode from table options; others use writer options.
            options = _DYNAMIC_OVERWRITE_OPTIONS if partition_by else {}
            rows = checkpoint(rows) if self.exists(table) else rows
        rows, observation = counted(rows)
        rows.write.saveAsTable(
            self.name(table),
            self._format,
            "overwrite",
            [*partition_by] or None,
            **options,
        )
        properties_literal = _quote_sql_string(json.dumps(dict(properties or {})))
        self.spark.sql(
            f"ALTER TABLE {self.name(table)} SET TBLPROPERTIES ('{_PROPERTY}' = {properties_literal})"
        )
        return observation.get["rows"]

    def overwrite_partitions(
        self, table: str, rows: DataFrame, *partition_by: str
    ) -> int:
        if not self.exists(table):
            return self.replace(table, rows, partition_by=partition_by)
        rows, observation = counted(rows.select(*map(quoted, self.columns(table))))
        rows.write.options(**_DYNAMIC_OVERWRITE_OPTIONS).insertInto(
            self.name(table), overwrite=True
        )
        return observation.get["rows"]


def _quote_sql_string(text: str) -> str:
    """Quote `text` as a SQL string literal, escaping dollar signs to prevent Spark variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )

"""The warehouse, which groups the table stores of all tiers."""

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from cadinho.sources.catalog_store import CatalogStore
from cadinho.sources.folder_store import FolderStore
from cadinho.sources.tables import TableStore


@dataclass(frozen=True)
class Warehouse:
    """Table stores for each medallion tier, plus landed responses, quarantined input and run reports."""

    landing: TableStore
    bronze: TableStore
    silver: TableStore
    gold: TableStore
    quarantine: TableStore
    reports: TableStore

    @classmethod
    def in_folder(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Create a warehouse that stores tables at `<path>/<tier>/<table>`."""
        return cls(*(FolderStore(spark, f"{path}/{tier.name}") for tier in fields(cls)))

    @classmethod
    def in_catalog(
        cls,
        spark: SparkSession,
        namespace: str,
        table_format: str = "parquet",
        path: str | None = None,
    ) -> "Warehouse":
        """Create a warehouse of managed tables. `namespace` is a template such as `{tier}.funds` or `funds_{tier}`.

        If `path` is set, new namespaces store their files at `<path>/<tier>`.
        """
        if "{tier}" not in namespace:
            raise ValueError(
                "the namespace must contain {tier}, or the tiers would overwrite each other"
            )

        def create_store(tier: str) -> CatalogStore:
            return CatalogStore(
                spark,
                namespace.format(tier=tier),
                table_format,
                path and f"{path}/{tier}",
            )

        return cls(*(create_store(tier.name) for tier in fields(cls)))

"""Silver layer: cast all-string Bronze tables to typed tables with normalized column names."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cadinho.functions.names import (
    numbered_silver_names,
    silver_names,
    source_keys,
    stored_name,
)
from cadinho.functions.shapes import TEXT
from cadinho.operators.inference import InferenceConfig, cast_columns, infer_types
from cadinho.plans.report import TableOutcome, SkipTable, attempt_concurrently
from cadinho.plans.resume import (
    build_fingerprint,
    reuse_if_up_to_date,
    read_table_fingerprint,
)
from cadinho.session import run_concurrently, case_sensitive_names
from cadinho.sources.tables import TableSource, TableStore
from cadinho.transfers import AUDIT_COLUMN

TIER = "silver"


@dataclass(frozen=True)
class TypingConfig:
    """Column naming and typing settings for Silver. Both mappings are keyed by table and use Silver column names.

    declared: explicit type names that override inference. Columns missing from the table are ignored.
    keys: key columns. If inferred as decimal they remain strings, so that `7.0` does not match id 7.
    number_collisions: disambiguate colliding column names with a number instead of failing the table.
    """

    inference: InferenceConfig = InferenceConfig()
    declared: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    keys: Mapping[str, Collection[str]] = field(default_factory=dict)
    number_collisions: bool = False

    def names_for(self, columns: Sequence[str]) -> list[str]:
        normalize_names = (
            numbered_silver_names if self.number_collisions else silver_names
        )
        names = map(stored_name, normalize_names(source_keys(columns)))
        return [name if name == AUDIT_COLUMN else next(names) for name in columns]

    def types_for(self, table: str, df: DataFrame) -> dict[str, str]:
        declared = {
            name: type_name
            for name, type_name in self.declared.get(table, {}).items()
            if name in df.columns
        }
        inferred = infer_types(df.drop(*declared), self.inference)
        key_overrides = {
            name: TEXT
            for name in self.keys.get(table, ())
            if inferred.get(name) == "decimal"
        }
        return inferred | key_overrides | declared

    def settings_for(self, table: str) -> tuple:
        """Return all settings that affect the table's column names and types."""
        declared = dict(self.declared.get(table, {}))
        keys = sorted(self.keys.get(table, ()))
        return self.inference, declared, keys, self.number_collisions


def refresh_silver(
    bronze: TableSource,
    silver: TableStore,
    endpoints: Sequence[str],
    typing_config: TypingConfig = TypingConfig(),
    run_id: str | None = None,
) -> list[TableOutcome]:
    """Overwrite each endpoint's Silver table without dropping rows, using one pass to infer types and one to write.

    Missing or empty Bronze tables are skipped. A table with colliding column names fails with an error listing them.
    """

    def refresh_table(endpoint: str) -> int:
        if not bronze.exists(endpoint):
            raise SkipTable("there is no Bronze table")
        if bronze.is_empty(endpoint):
            raise SkipTable("the Bronze table is empty")
        fingerprint = build_fingerprint(
            run_id,
            read_table_fingerprint(bronze, endpoint),
            *typing_config.settings_for(endpoint)
        )
        reuse_if_up_to_date(silver, endpoint, fingerprint)
        column_names = typing_config.names_for(bronze.columns(endpoint))
        df = bronze.read(endpoint).toDF(*column_names)
        types = typing_config.types_for(endpoint, df)
        return silver.replace(
            endpoint,
            cast_columns(df, types),
            properties={"types": types, **fingerprint},
        )

    with case_sensitive_names(silver.spark):
        return attempt_concurrently(silver.spark, TIER, endpoints, refresh_table)


def publish_split(
    table: str,
    valid_df: DataFrame,
    rejected_df: DataFrame,
    store: TableStore,
    quarantine: TableStore,
) -> list[int]:
    """Write valid rows to `store` and rejected rows to `quarantine` as `table`, and return both row counts."""
    writes = [(store, valid_df), (quarantine, rejected_df)]
    return run_concurrently(
        store.spark, lambda write: write[0].replace(table, write[1]), writes
    )

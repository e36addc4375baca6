"""Derive current rows, changes and versions from full loads appended to one table.

Each load is first deduplicated by key with an aggregate, so a window over a key holds at most one row per load.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    lag,
    lit,
    max_by,
    struct,
    when,
)


def get_last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `order_by` columns of each key's last row in that order (nulls first) and its row count, `copies`."""
    last_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("best"), count("*").alias("copies")
    )
    return last_rows.select(*keys, "best.*", "copies")


@dataclass(frozen=True)
class LoadHistory:
    """A table in which each value of the timestamp column `load` identifies one full load.

    Rows with a null `key` are ignored. For duplicate keys in a load, the row with the greatest `tracked` values is used.
    """

    rows: DataFrame
    key: str
    tracked: Sequence[str]
    load: str

    @property
    def identified(self) -> DataFrame:
        return self.rows.filter(col(self.key).isNotNull())

    def load_times(self, after: datetime | None = None) -> list[datetime]:
        """Return the load timestamps in ascending order, optionally only those later than `after`."""
        df = (
            self.identified.filter(col(self.load) > after) if after else self.identified
        )
        return sorted(df.select(self.load).distinct().toArrow()[self.load].to_pylist())

    def snapshot(self, load_time: datetime | None) -> DataFrame:
        """Return the key and tracked columns of one load, or an empty snapshot if `load_time` is `None`."""
        df = self.identified.filter(col(self.load) == lit(load_time))
        return get_last_row_per_key(df, [self.key], self.tracked).drop("copies")

    def latest(self, as_of: datetime) -> DataFrame:
        """Return each key's latest row at or before `as_of`, even if the key is missing from later loads."""
        history = self.identified.filter(col(self.load) <= as_of)
        return get_last_row_per_key(
            history, [self.key], [self.load, *self.tracked]
        ).select(self.key, *self.tracked, self.load)

    def last_changes(self) -> DataFrame:
        """Return the latest load's inserts, deletes and updates, with `old_` and `new_` values."""
        previous_load, latest_load = [None, None, *self.load_times()][-2:]
        values = struct(*self.tracked)
        pairs = (
            self.identified.filter(col(self.load).isin(previous_load, latest_load))
            .groupBy(self.key)
            .agg(
                F.max(when(col(self.load) == lit(previous_load), values)).alias("old"),
                F.max(when(col(self.load) == lit(latest_load), values)).alias("new"),
            )
        )
        return pairs.filter("old IS DISTINCT FROM new").selectExpr(
            self.key,
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
            *(
                f"{side}.{name} AS {side}_{name}"
                for name in self.tracked
                for side in ("old", "new")
            ),
        )

    def versions(self) -> DataFrame:
        """Build an SCD Type 2 history: one row per sequence of consecutive loads in which a key has the same values.

        `valid_from` is the version's first load and `valid_to` the load after its last, or null while it is current.
        """
        load_times = self.load_times()
        next_load_entries = [
            lit(load_time)
            for pair in zip(load_times, load_times[1:])
            for load_time in pair
        ]
        next_load = (
            create_map(*next_load_entries)[col(self.load)]
            if next_load_entries
            else lit(None).cast("timestamp")
        )
        key_window = Window.partitionBy(self.key).orderBy(self.load)
        # A row continues a version if the previous row has the same values and its `next_load` is this row's load.
        expected = lag(struct("next_load", *self.tracked)).over(key_window)
        is_new_version = ~expected.eqNullSafe(
            struct(col(self.load).alias("next_load"), *self.tracked)
        )
        return (
            get_last_row_per_key(self.identified, [self.key, self.load], self.tracked)
            .withColumn("next_load", next_load)
            .withColumn(
                "version_no", count_if(is_new_version).over(key_window).cast("int")
            )
            .groupBy(self.key, "version_no", *self.tracked)
            .agg(
                F.min(self.load).alias("valid_from"),
                max_by("next_load", self.load).alias("valid_to"),
            )
        )


def merge_snapshot(
    current: DataFrame | None, snapshot: DataFrame, key: str, load_time: datetime | None
) -> DataFrame:
    """Upsert a full snapshot into `current`, soft-deleting the keys that are missing from the snapshot.

    The result has the snapshot's columns plus `first_seen`, `last_seen`, `active` and `change`, which is inserted,
    updated, deactivated, or null for an unchanged row.
    """
    value_columns = [name for name in snapshot.columns if name != key]
    seen_at = lit(load_time).cast("timestamp")
    incoming = snapshot.withColumns(
        {"first_seen": seen_at, "last_seen": seen_at, "active": lit(True)}
    )
    if current is None:
        return incoming.withColumn("change", lit("inserted"))
    has_changed = " OR ".join(
        f"old.{name} IS DISTINCT FROM new.{name}" for name in [*value_columns, "active"]
    )
    return (
        current.alias("old")
        .join(incoming.alias("new"), key, "full")
        .selectExpr(
            key,
            *(
                f"if(new.active, new.{name}, old.{name}) AS {name}"
                for name in value_columns
            ),
            "coalesce(old.first_seen, new.first_seen) AS first_seen",
            "coalesce(new.last_seen, old.last_seen) AS last_seen",
            "new.active IS NOT NULL AS active",
            f"""CASE WHEN old.active IS NULL THEN 'inserted'
                     WHEN new.active IS NULL THEN if(old.active, 'deactivated', NULL)
                     WHEN {has_changed} THEN 'updated' END AS change""",
        )
    )

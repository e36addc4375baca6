"""Maintain a current-state table by merging successive full loads instead of overwriting it."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Observation
from pyspark.sql.functions import expr

from cadinho.operators.inference import cast_columns
from cadinho.operators.snapshots import LoadHistory, merge_snapshot
from cadinho.sources.tables import TableStore

MERGE_REPORT_SCHEMA = (
    "load timestamp, inserted bigint, updated bigint, deactivated bigint"
)


class MergeResult(NamedTuple):
    """Change counts for one load. A row counts as updated if its values differ or it is reactivated."""

    load: datetime
    inserted: int
    updated: int
    deactivated: int


def merge_loads(
    history: LoadHistory, store: TableStore, table: str, types: Mapping[str, str]
) -> list[MergeResult]:
    """Merge pending loads into `table`, oldest first, casting the columns in `types`.

    The last applied load is stored as a table property, so a rerun resumes after it and never applies a load twice.
    """
    last_applied = store.properties(table).get("last_load")
    results = []
    for load_time in history.load_times(
        after=datetime.fromisoformat(last_applied) if last_applied else None
    ):
        current_df = store.read(table) if store.exists(table) else None
        merged_df = merge_snapshot(
            current_df,
            cast_columns(history.snapshot(load_time), types),
            history.key,
            load_time,
        )
        change_counts = Observation()
        count_exprs = (
            expr(f"count_if(change = '{change}') AS {change}")
            for change in MergeResult._fields[1:]
        )
        output_df = merged_df.observe(change_counts, *count_exprs).drop("change")
        store.replace(table, output_df, properties={"last_load": load_time.isoformat()})
        results.append(MergeResult(load_time, **change_counts.get))
    if not store.exists(table):
        empty_df = cast_columns(history.snapshot(None), types)
        store.replace(
            table, merge_snapshot(None, empty_df, history.key, None).drop("change")
        )
    return results

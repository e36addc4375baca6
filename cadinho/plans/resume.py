"""Resume an interrupted run without rebuilding the tables it has already written.

Every table is stored with a fingerprint: a hash of the run id and the table's inputs, including the fingerprints of
its upstream tables. A retry with the same id reuses a table only if its fingerprint still matches, so any change
invalidates everything downstream. Without a run id, every fingerprint is unique.
"""

import hashlib
import json
import uuid

from pyspark.sql import DataFrame

from cadinho.plans.report import ReuseTable
from cadinho.sources.tables import Properties, TableSource

_FINGERPRINT_PROPERTY = "built_from"


def read_table_fingerprint(source: TableSource, table: str) -> str | None:
    """Return a stored table's fingerprint. Externally written tables have none and are treated as unchanged."""
    return get_fingerprint(source.properties(table))


def get_fingerprint(properties: Properties) -> str | None:
    return properties.get(_FINGERPRINT_PROPERTY)


def build_fingerprint(run_id: str | None, *inputs: object) -> dict[str, str]:
    """Return the fingerprint property for a table built from `inputs`. DataFrames are hashed by their distinct rows."""
    payload = (
        json.dumps([run_id, *inputs], default=_serialize_input, sort_keys=True)
        if run_id
        else uuid.uuid4().hex
    )
    return {_FINGERPRINT_PROPERTY: hashlib.sha256(payload.encode()).hexdigest()}


def is_up_to_date(store: TableSource, table: str, fingerprint: dict[str, str]) -> bool:
    return read_table_fingerprint(store, table) == fingerprint[_FINGERPRINT_PROPERTY]


def reuse_if_up_to_date(
    store: TableSource, table: str, fingerprint: dict[str, str]
) -> None:
    """Raise `ReuseTable` to skip the write if the stored table already has this fingerprint."""
    if is_up_to_date(store, table, fingerprint):
        raise ReuseTable(store.row_count(table))


def _serialize_input(value: object) -> str:
    if isinstance(value, DataFrame):
        return repr(
            (
                value,
                value.distinct().selectExpr("count(*)", "bit_xor(xxhash64(*))").first(),
            )
        )
    return repr(value)

"""Compare sampled and approximate query results with exact values."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cadinho.queries import estimates, silver
from cadinho.queries.common_sql import PATTERNS
from cadinho.queries.inputs import ACCOUNTS
from cadinho.transfers import AUDIT_COLUMN


def values(data_dir, table, column):
    return pq.read_table(data_dir / f"{table}.parquet")[column].drop_null().to_pylist()


def test_inferred_types_match_sampled_values(spark, rough_dir):
    def matches_type(value, type_name):
        return type_name == "string" or re.fullmatch(
            PATTERNS[type_name], value, re.ASCII
        )

    results = silver.infer_sampled(spark, str(rough_dir)).collect()
    assert len(results) == 27
    for row in results:
        column_values = values(rough_dir, row.table_name, row.column_name)
        assert row.sample_size == len(row.sample_values) == min(50, len(column_values))
        assert Counter(row.sample_values) <= Counter(column_values)
        matching_types = (
            name
            for name in PATTERNS
            if column_values
            and all(matches_type(value, name) for value in row.sample_values)
        )
        assert row.type_name == next(matching_types, "string")
        assert row.unmatched == sum(
            not matches_type(value, row.type_name) for value in column_values
        )


def test_approx_distinct_counts_are_within_tolerance(other_spark, rough_dir):
    accounts = pq.read_table(rough_dir / f"{ACCOUNTS}.parquet").to_pylist()
    results = estimates.distinct_values(other_spark, str(rough_dir)).collect()
    assert len(results) == 11 * 7
    for column, day, non_null_count, estimate in results:
        column_values = [
            row[column]
            for row in accounts
            if row[column] is not None and day in ("all", f"{row[AUDIT_COLUMN]:%F}")
        ]
        assert (non_null_count, estimate) == (
            len(column_values),
            pytest.approx(len(set(column_values)), rel=0.03),
        )


def test_amount_quantiles_are_within_rank_tolerance(spark, rough_dir):
    results = estimates.amount_quantiles(spark, str(rough_dir)).collect()
    assert len(results) == 25
    for table, percentile, count, amount in results:
        column_values = values(rough_dir, table, estimates.AMOUNTS[table])
        assert count == len(column_values)
        assert amount in column_values
        assert (
            sum(value < amount for value in column_values)
            <= (percentile / 100 + 0.001) * count + 1
        )
        assert (
            sum(value <= amount for value in column_values)
            >= (percentile / 100 - 0.001) * count - 1
        )


def test_hot_keys_are_detected_within_tolerance(spark, rough_dir):
    results = estimates.hot_keys(spark, str(rough_dir)).collect()
    for table, key in estimates.SKEW_PRONE_KEYS:
        counts = Counter(values(rough_dir, table, key))
        rows_by_key = {row.key_value: row for row in results if row[:2] == (table, key)}
        assert {
            value for value, count in counts.items() if count >= 0.01 * counts.total()
        } <= set(rows_by_key)
        for value, row in rows_by_key.items():
            assert row.value_count == counts.total()
            assert counts[value] >= 0.005 * counts.total()
            assert abs(row.rows_estimate - counts[value]) <= 0.001 * counts.total()


def test_foreign_key_containment_is_within_tolerance(spark, rough_dir):
    results = estimates.link_discovery(spark, str(rough_dir)).collect()
    assert len(results) == 44
    for candidate, parent, containment in results:
        candidate_values, parent_values = (
            set(values(rough_dir, *name.split("."))) for name in (candidate, parent)
        )
        assert containment == pytest.approx(
            len(candidate_values & parent_values) / len(candidate_values), abs=0.03
        )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (silver.infer_sampled, 27),
        (estimates.distinct_values, 11),
        (estimates.amount_quantiles, 0),
        (estimates.hot_keys, 0),
        (estimates.link_discovery, 44),
    ],
)
def test_empty_tables(spark, empty_dir, query, rows):
    assert len(query(spark, str(empty_dir)).collect()) == rows

"""Compare the catalog replay of all runs with a reference implementation that uses Python lists of records."""

import json
import re
from collections import defaultdict

from cadinho.queries import medallion
from cadinho.queries.common_sql import ALL_LINKS, SCANS_CTE
from cadinho.transfers import LINEAGE, MEMBER_TAX_IDS
from tests.support import to_multiset, run_duckdb_sql, collect_tuples


def parse_integer(value):
    """Parse a digit string as a bigint, or return None. The reference SQL prefixes JSON numbers with U+0001."""
    match = isinstance(value, str) and re.fullmatch("\x01?([0-9]+)", value)
    return int(match[1]) if match and int(match[1]) < 2**63 else None


def filter_table_by_keys(table, column, keys):
    run_at, columns, rows = table
    return (
        run_at,
        columns,
        [row for row in rows if parse_integer(row.get(column)) in keys - {None}],
    )


def replay(data_dir):
    runs = defaultdict(lambda: defaultdict(list))
    for row in run_duckdb_sql(
        f"WITH {SCANS_CTE} SELECT run_at, endpoint, record FROM yielded", data_dir
    ).to_pylist():
        runs[row["run_at"]][row["endpoint"]].append(json.loads(row["record"]))
    bronze, silver, gold = {}, {}, {}
    for (run_at,) in collect_tuples(
        run_duckdb_sql("SELECT DISTINCT run_at FROM api_respostas ORDER BY 1", data_dir)
    ):
        for endpoint, rows in runs[run_at].items():
            column_map = {
                key: re.sub("[ /:.-]", "_", key.lower()).strip()
                for row in rows
                for key in row
            }
            bronze[endpoint] = run_at, list(column_map), rows
            if len(set(column_map.values())) == len(column_map):
                silver[endpoint] = (
                    run_at,
                    list(column_map.values()),
                    [{column_map[key]: row[key] for key in row} for row in rows],
                )
        for root in (root for root in LINEAGE.roots if root.table in silver):
            gold[root.table] = filter_table_by_keys(
                silver[root.table], root.column, set(map(int, MEMBER_TAX_IDS))
            )
        for child, foreign_key, parent, parent_key in ALL_LINKS:
            if child in silver and parent in gold and (parent_rows := gold[parent][2]):
                gold[child] = filter_table_by_keys(
                    silver[child],
                    foreign_key,
                    {parse_integer(row.get(parent_key)) for row in parent_rows},
                )
        for tier, tables in {"bronze": bronze, "silver": silver, "gold": gold}.items():
            for endpoint, (fetched_at, columns, rows) in tables.items():
                yield run_at, tier, endpoint, len(rows), sorted(columns), (
                    fetched_at if rows else None
                )


def test_catalog_matches_reference_after_each_run(spark, rough_dir):
    assert to_multiset(medallion.catalog_runs(spark, str(rough_dir))) == to_multiset(
        replay(rough_dir)
    )


def test_catalog_is_empty_without_runs(spark, empty_dir):
    assert medallion.catalog_runs(spark, str(empty_dir)).collect() == []

"""Reconcile stored Gold tables against Silver and the member list.

Gold can silently go stale when a child table is skipped because its parent is empty, or after a partial refresh.
"""

from pyspark.sql import DataFrame

from cadinho.operators.integrity import compare_tables
from cadinho.plans.gold import CascadeFilter, build_gold_views

GOLD_AUDIT = "gold_audit"


def audit_gold(cascade: CascadeFilter) -> DataFrame:
    """Count each table's `stored_rows`, `stale_rows` (stored but not expected) and `missing_rows`.

    Covers the tables that exist in Silver along with all their ancestors. A missing Gold table is treated as empty.
    """
    silver = cascade.silver
    gold = cascade.gold
    lineage = cascade.lineage
    tables = [
        table
        for table in lineage.tables
        if all(map(silver.exists, lineage.ancestry(table)))
    ]
    if not tables:
        raise LookupError("Silver has none of the root tables")
    expected = build_gold_views(silver, lineage.leading_to(*tables), cascade.members)
    stored = {
        table: gold.read(table) if gold.exists(table) else expected[table].limit(0)
        for table in tables
    }
    return compare_tables(stored, expected)

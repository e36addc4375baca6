"""DuckDB SQL equivalents of the queries in `cadinho.queries.drills`."""

from cadinho.queries.common_sql import gold_ctes, union_all
from cadinho.queries.gold_sql import DEPTHS

FINISHING_ATTEMPTS_SQL = f"WITH {gold_ctes()}" + union_all(
    f"SELECT '{table}' AS table_name, {1 if depth < 2 else 2} AS attempt, count(*) AS gold_rows FROM gold_{table}"
    for table, depth in DEPTHS.items()
)

EMPTY_ROOT_SQL = f"""
WITH {gold_ctes()},
sizes AS (
    SELECT (SELECT count(*) FROM gold_plano_acao) AS plans, (SELECT count(*) FROM gold_plano_acao_meta) AS goals,
           (SELECT count(*) FROM gold_plano_acao_meta_acao) AS actions)
SELECT 'skip' AS policy, 'plano_acao' AS table_name, 'written' AS status, plans AS rows_before, 0::BIGINT AS rows_after
FROM sizes
UNION ALL SELECT 'skip', 'plano_acao_meta', 'skipped', goals, goals FROM sizes
UNION ALL SELECT 'skip', 'plano_acao_meta_acao', if(goals > 0, 'written', 'skipped'), actions, actions FROM sizes
UNION ALL SELECT 'clear', 'plano_acao', 'written', plans, 0 FROM sizes
UNION ALL SELECT 'clear', 'plano_acao_meta', 'written', goals, 0 FROM sizes
UNION ALL SELECT 'clear', 'plano_acao_meta_acao', 'written', actions, 0 FROM sizes
"""

STALE_CHILDREN_SQL = f"WITH {gold_ctes()}" + union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS stored_rows, count(*) AS stale_rows, 0::BIGINT AS missing_rows
        FROM gold_{table} WHERE {depth} > 0"""
    for table, depth in DEPTHS.items()
)

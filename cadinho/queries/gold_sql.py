"""DuckDB SQL equivalents of the queries in `cadinho.queries.gold`."""

from cadinho.queries.common_sql import TYPED_LINKS, cast, gold_ctes, union_all

_WITH_GOLD_CTES = f"WITH {gold_ctes()}"
_PARENTS = {child: parent for child, _, parent, _ in TYPED_LINKS}

DEPTHS = {
    "plano_acao": 0,
    "programa_beneficiario": 0,
    "plano_acao_historico": 1,
    "plano_acao_meta": 1,
    "programa": 1,
    "relatorio_gestao": 1,
    "plano_acao_meta_acao": 2,
    "relatorio_gestao_analise": 2,
    "relatorio_gestao_analise_responsavel": 3,
}

PLANS_SQL = f"{_WITH_GOLD_CTES} SELECT * FROM gold_plano_acao"
BENEFICIARIES_SQL = f"{_WITH_GOLD_CTES} SELECT * FROM gold_programa_beneficiario"
PROGRAMMES_SQL = f"{_WITH_GOLD_CTES} SELECT * FROM gold_programa"
REPORT_REVIEWS_SQL = f"{_WITH_GOLD_CTES} SELECT * FROM gold_relatorio_gestao_analise"
REPORT_REVIEW_SIGNERS_SQL = (
    f"{_WITH_GOLD_CTES} SELECT * FROM gold_relatorio_gestao_analise_responsavel"
)
GOAL_ACTIONS_SQL = f"{_WITH_GOLD_CTES} SELECT * FROM gold_plano_acao_meta_acao"

PLAN_CHILDREN_SQL = _WITH_GOLD_CTES + union_all(
    f"SELECT '{table}' AS table_name, id_plano_acao, count(*) AS gold_rows FROM gold_{table} GROUP BY id_plano_acao"
    for table in ("plano_acao_historico", "plano_acao_meta", "relatorio_gestao")
)

CASCADE_COUNTS_SQL = _WITH_GOLD_CTES + union_all(
    f"""SELECT '{table}' AS table_name, {depth} AS depth, if(runs, 'written', 'skipped') AS status,
               (SELECT count(*) FROM {table}) AS silver_rows,
               if(runs, (SELECT count(*) FROM gold_{table}), NULL) AS gold_rows
        FROM (SELECT {f"EXISTS (FROM gold_{_PARENTS[table]})" if depth else "true"} AS runs)"""
    for table, depth in DEPTHS.items()
)

WHOLESALE_COUNTS_SQL = """
WITH gold_region AS (FROM region WHERE r_name = 'EUROPE'),
gold_nation AS (FROM nation WHERE n_regionkey IN (SELECT r_regionkey FROM gold_region)),
gold_customer AS (FROM customer WHERE c_nationkey IN (SELECT n_nationkey FROM gold_nation)),
gold_orders AS (FROM orders WHERE o_custkey IN (SELECT c_custkey FROM gold_customer)),
gold_lineitem AS (FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM gold_orders)),
gold_part AS (FROM part WHERE p_partkey IN (SELECT l_partkey FROM gold_lineitem)),
gold_supplier AS (FROM supplier WHERE s_suppkey IN (SELECT l_suppkey FROM gold_lineitem))
""" + union_all(
    f"""SELECT '{table}' AS table_name, {min(depth, 5)} AS depth, (SELECT count(*) FROM {table}) AS source_rows,
               (SELECT count(*) FROM gold_{table}) AS gold_rows"""
    for depth, table in enumerate(
        ("region", "nation", "customer", "orders", "lineitem", "part", "supplier")
    )
)

KEY_SETS_SQL = _WITH_GOLD_CTES + union_all(
    f"""SELECT DISTINCT '{parent}' AS parent, {parent_key} AS key_value, '{foreign_key}' AS link_name
        FROM gold_{parent} WHERE {parent_key} IS NOT NULL"""
    for foreign_key, parent, parent_key in sorted({link[1:] for link in TYPED_LINKS})
)

DROPPED_ACTIONS_SQL = f"""{_WITH_GOLD_CTES}
SELECT id_acao, id_meta_plano_acao, valor_acao,
       CASE WHEN id_meta_plano_acao IS NULL THEN 'null_link'
            WHEN NOT EXISTS (FROM plano_acao_meta g WHERE g.id_meta_plano_acao = a.id_meta_plano_acao) THEN 'no_goal'
            WHEN NOT EXISTS (FROM plano_acao_meta g JOIN plano_acao USING (id_plano_acao)
                             WHERE g.id_meta_plano_acao = a.id_meta_plano_acao) THEN 'no_plan'
            ELSE 'not_member' END AS reason
FROM plano_acao_meta_acao a ANTI JOIN gold_plano_acao_meta USING (id_meta_plano_acao)
"""

MEMBER_ACCOUNTS_SQL = f"""{_WITH_GOLD_CTES}
SELECT {cast("trim(id_plano_acao, ' ')", "bigint")} AS plan_key, id_plano_acao, id_dado_bancario, situacao_conta,
       data_atualizacao
FROM bronze_plano_acao_dado_bancario WHERE plan_key IN (SELECT id_plano_acao FROM gold_plano_acao)
"""

"""DuckDB SQL equivalents of the queries in `cadinho.queries.medallion`."""

from cadinho.queries.common_sql import (
    ALL_LINKS,
    MEMBER_NUMBERS,
    SCANS_CTE,
    SILVER_NAME,
    cast,
    json_field,
    record_fields_subquery,
    inferred_type,
    union_all,
)

_ROOTS = {
    "plano_acao": "cnpj_ente_recebedor_plano_acao",
    "programa_beneficiario": "cnpj_beneficiario_programa",
}
_PARENT_HAS_ROWS = dict.fromkeys(_ROOTS, "true") | {
    link[0]: f"EXISTS (FROM gold_{link[2]})" for link in ALL_LINKS
}


def _bigint_field(key: str) -> str:
    return cast(f"ltrim(record ->> '{key}', chr(1))", "bigint")


_GOLD_TABLES = [
    f"gold_{root} AS (FROM silver WHERE endpoint = '{root}' AND {_bigint_field(tax_id_column)} IN {MEMBER_NUMBERS})"
    for root, tax_id_column in _ROOTS.items()
] + [
    f"""gold_{child} AS (
        FROM silver WHERE endpoint = '{child}' AND {_bigint_field(foreign_key)} IN (SELECT {_bigint_field(parent_key)} FROM gold_{parent}))"""
    for child, foreign_key, parent, parent_key in ALL_LINKS
]

_TIERS_CTE = f"""{SCANS_CTE},
colliding AS (
    SELECT endpoint FROM (SELECT DISTINCT endpoint, unnest(json_keys(record)) AS key_name FROM newest)
    GROUP BY endpoint HAVING count(DISTINCT {SILVER_NAME}) < count(*)),
silver AS MATERIALIZED (FROM newest WHERE endpoint NOT IN (FROM colliding)),
{", ".join(_GOLD_TABLES)}"""

# Variant for jobs that disambiguate colliding column names, so no endpoint is dropped from Silver.
_TOLERANT_TIERS_CTE = f"{SCANS_CTE}, silver AS (FROM newest), {', '.join(_GOLD_TABLES)}"

TIER_COUNTS_SQL = f"WITH {_TIERS_CTE}" + union_all(
    f"""SELECT '{endpoint}' AS endpoint,
               (SELECT nullif(count(*), 0) FROM newest n WHERE n.endpoint = '{endpoint}') AS bronze_rows,
               nullif(count(*), 0) AS silver_rows,
               if(count(*) > 0 AND {parent_has_rows}, (SELECT count(*) FROM gold_{endpoint}), NULL) AS gold_rows
        FROM silver s WHERE s.endpoint = '{endpoint}'"""
    for endpoint, parent_has_rows in _PARENT_HAS_ROWS.items()
)

INFERRED_SCHEMAS_SQL = f"""
WITH {_TIERS_CTE}, sizes AS (SELECT endpoint, count(*) AS table_rows FROM silver GROUP BY ALL)
SELECT endpoint, {SILVER_NAME} AS column_name, {inferred_type("value")} AS type_name, table_rows
FROM {record_fields_subquery("silver")} JOIN sizes USING (endpoint) GROUP BY ALL
"""

MEMBER_HISTORY_SQL = f"""
WITH {_TOLERANT_TIERS_CTE}
SELECT {_bigint_field("id_plano_acao")} AS id_plano_acao, {_bigint_field("id_historico")} AS id_historico,
       {json_field("situacao")} AS situacao, {cast("(record ->> 'data_historico')", "timestamp")} AS data_historico,
       run_at AS data_atualizacao
FROM gold_plano_acao_historico
"""

PLAN_REVIEW_SIGNERS_SQL = f"""
WITH {_TOLERANT_TIERS_CTE}
SELECT {_bigint_field("plano_acao_analise_fk")} AS plano_acao_analise_fk, {json_field("nome_responsavel")} AS nome_responsavel,
       {json_field("cargo_responsavel")} AS cargo_responsavel, run_at AS data_atualizacao
FROM gold_plano_acao_analise_responsavel
"""

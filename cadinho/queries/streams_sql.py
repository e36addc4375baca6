"""DuckDB SQL queries that reproduce the final results of `cadinho.queries.streams`."""

from cadinho.queries.common_sql import (
    RESPONSES_CTE,
    cast,
    count_where,
    json_field,
    record_fields_subquery,
    gold_ctes,
    inferred_type,
)

APPENDED_RECORDS_SQL = f"""
WITH {RESPONSES_CTE}
SELECT run_at, endpoint, count(*) AS responses, count(*) - count(r.records) AS quarantined,
       coalesce(sum(len(r.records)), 0)::BIGINT AS records
FROM responses r GROUP BY ALL
"""

READINESS_SQL = f"""
WITH {RESPONSES_CTE},
scans AS (
    SELECT run_at, endpoint, slice_id,
           coalesce(list(DISTINCT page_no) FILTER (WHERE records IS NOT NULL), []) AS landed,
           coalesce(list(page_no) FILTER (WHERE len(records) = 0 AND page_no >= 0), []) AS ends
    FROM responses GROUP BY ALL),
judged AS (
    SELECT *, len([n FOR n IN ends IF len([p FOR p IN landed IF p BETWEEN 0 AND n]) - 1 = n]) > 0 AS complete
    FROM scans)
SELECT run_at, endpoint, count(*) AS scans, {count_where("complete")} AS complete_scans,
       sum(len(landed))::BIGINT AS landed_pages, bool_and(complete) AS ready
FROM judged GROUP BY ALL
"""

WATCHED_TYPES_SQL = f"""
WITH {RESPONSES_CTE}
SELECT endpoint, key_name, {inferred_type("value")} AS type_name, count(value) AS filled_values,
       min(fetched_at) AS first_seen
FROM {record_fields_subquery("all_records")} GROUP BY ALL
"""

NEWEST_PLANS_SQL = f"""
WITH {RESPONSES_CTE},
plans AS (
    SELECT *, {json_field("id_plano_acao")} AS id, {json_field("situacao")} AS situacao, {json_field("valor_total")} AS amount
    FROM all_records WHERE endpoint = 'plano_acao')
SELECT {cast("id", "bigint")} AS id_plano_acao, situacao, {cast("amount", "decimal")} AS valor_total,
       run_at AS data_atualizacao
FROM plans WHERE id_plano_acao IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_plano_acao ORDER BY run_at DESC, response_id DESC, position DESC) = 1
"""

MEMBER_EVENTS_SQL = f"""
WITH {gold_ctes()}
SELECT DISTINCT id_plano_acao, id_historico, situacao, data_historico FROM gold_plano_acao_historico
"""

DAILY_STATUS_COUNTS_SQL = """
SELECT make_timestamp(epoch_us(data_historico))::DATE AS event_day, situacao, count(*) AS event_count,
       max(data_historico) AS last_event_at
FROM (SELECT DISTINCT id_historico, id_plano_acao, situacao, data_historico FROM plano_acao_historico)
WHERE data_historico IS NOT NULL AND situacao IS NOT NULL GROUP BY ALL
"""

RELEASED_REVIEWS_SQL = f"""
WITH {gold_ctes()}
SELECT id_relatorio_gestao, id_relatorio_gestao_analise, resultado, data_analise FROM gold_relatorio_gestao_analise
"""

"""DuckDB SQL equivalents of the queries in `cadinho.queries.bronze`."""

from cadinho.queries.common_sql import (
    RESPONSES_CTE,
    SCANS_CTE,
    count_where,
    json_field,
    record_fields_subquery,
    matches_type_pattern,
    json_objects,
    json_text,
    with_surrogate_escapes,
)
from cadinho.transfers import PRIMARY_KEYS

_AUDIT_CTE = f"""{SCANS_CTE},
scans AS (
    SELECT run_at, endpoint, slice_id, stop_page,
           coalesce(any_value(CASE WHEN http_status = 404 THEN 'not_found'
                                   WHEN coalesce(http_status, 0) <> 200 THEN 'http_error'
                                   WHEN len(records) = 0 THEN 'end' ELSE 'bad_body' END)
                    FILTER (WHERE page_no = stop_page), 'missing') AS stop_reason,
           coalesce(sum(len(records)) FILTER (WHERE page_no >= 0 AND page_no < stop_page), 0)::BIGINT AS records,
           {count_where("page_no >= 0 AND page_no < stop_page - 1 AND len(records) < page_limit")} AS short_pages,
           {count_where("page_no > stop_page")} AS pages_beyond
    FROM pages JOIN stops USING (run_at, endpoint, slice_id) GROUP BY ALL),
runs AS (
    SELECT run_at, endpoint, count(*) AS scans, {count_where("stop_reason <> 'end'")} AS broken_scans,
           sum(records)::BIGINT AS records
    FROM scans GROUP BY ALL)"""

INGESTED_COLUMNS_SQL = f"""
WITH {SCANS_CTE}, sizes AS (SELECT endpoint, count(*) AS table_rows FROM newest GROUP BY ALL)
SELECT endpoint, key_name AS column_name, run_at AS data_atualizacao, table_rows, count(value) AS filled_rows,
       {count_where(matches_type_pattern("value", "bigint"))} AS digit_rows
FROM {record_fields_subquery("newest")} JOIN sizes USING (endpoint) GROUP BY ALL
"""

COMPLETE_RUNS_SQL = f"""
WITH {_AUDIT_CTE},
chosen AS (
    SELECT endpoint, max(run_at) FILTER (WHERE broken_scans = 0 AND records > 0) AS run_at,
           {count_where("broken_scans > 0")} AS failed_runs
    FROM runs GROUP BY ALL),
contents AS (
    SELECT endpoint, run_at, count(*) AS table_rows, len(list_distinct(flatten(list(json_keys(record))))) AS key_count
    FROM yielded GROUP BY ALL)
SELECT endpoint, run_at AS data_atualizacao, table_rows, key_count, failed_runs
FROM chosen LEFT JOIN contents USING (endpoint, run_at)
"""

RUN_REPORT_SQL = f"""
WITH {_AUDIT_CTE}
SELECT *, CASE WHEN records = 0 THEN 'skipped' WHEN broken_scans > 0 THEN 'partial' ELSE 'written' END AS status,
       (SELECT arg_max(earlier.records, earlier.run_at) FROM runs earlier
        WHERE earlier.endpoint = runs.endpoint AND earlier.run_at <= runs.run_at AND earlier.records > 0) AS table_rows
FROM runs
"""

SCAN_AUDIT_SQL = f"WITH {_AUDIT_CTE} SELECT * FROM scans"

RECORD_HISTORY_SQL = f"""
WITH {RESPONSES_CTE}
SELECT response_id, position::INT AS position, endpoint, slice_id,
       page_no::BIGINT * page_limit + position AS record_offset, run_at AS data_atualizacao,
       len(list_distinct(json_keys(record)))::INT AS key_count,
       {with_surrogate_escapes(json_text("record"))} AS raw_json
FROM all_records
WHERE response_id IN (
    SELECT max(response_id) FROM responses WHERE records IS NOT NULL GROUP BY run_at, endpoint, slice_id, page_no)
"""

PLAN_ROWS_SQL = f"""
WITH {SCANS_CTE}
SELECT {json_field("id_plano_acao")} AS id_plano_acao, {json_field("id_programa")} AS id_programa,
       {json_field("cnpj_ente_recebedor_plano_acao")} AS cnpj_ente_recebedor_plano_acao,
       {json_field("nome_ente_recebedor")} AS nome_ente_recebedor, {json_field("data_inicio_vigencia")} AS data_inicio_vigencia,
       {json_field("valor_total")} AS valor_total,
       CASE (record -> 'prioritario')::VARCHAR WHEN 'true' THEN 'True' WHEN 'false' THEN 'False'
            ELSE {json_field("prioritario")} END AS prioritario,
       {json_field("objetivo")} AS objetivo, {json_field("fundo")} AS fundo, run_at AS data_atualizacao
FROM newest WHERE endpoint = 'plano_acao'
"""

REJECTED_RESPONSES_SQL = rf"""
WITH {RESPONSES_CTE}
SELECT response_id, endpoint,
       CASE WHEN http_status IS NULL THEN 'no_response' WHEN http_status = 404 THEN 'not_found'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'wrong_shape' END AS reason,
       EXISTS (FROM responses retry
               WHERE retry.records IS NOT NULL AND retry.response_id > bad.response_id AND retry.run_at = bad.run_at
                 AND retry.endpoint = bad.endpoint AND retry.slice_id = bad.slice_id
                 AND retry.page_no = bad.page_no) AS recovered
FROM responses bad WHERE records IS NULL
"""

_KINDS = ("null", "string", "number", "boolean", "nested")
_KIND_COUNTS = ", ".join(
    f"count(*) FILTER (WHERE kind = '{kind}') AS {kind}_values" for kind in _KINDS
)

KEY_INVENTORY_SQL = f"""
WITH {RESPONSES_CTE}, sizes AS (SELECT endpoint, count(*) AS records FROM all_records GROUP BY ALL)
SELECT endpoint, key_name, records, count(*) AS present, {_KIND_COUNTS}
FROM {record_fields_subquery("all_records")} JOIN sizes USING (endpoint) GROUP BY ALL
"""

SCHEMA_DRIFT_SQL = f"""
WITH {RESPONSES_CTE},
keys AS (SELECT endpoint, run_at, key_name, count(*) AS records FROM {record_fields_subquery("all_records")} GROUP BY ALL),
steps AS (
    SELECT endpoint, run_at, lag(run_at) OVER (PARTITION BY endpoint ORDER BY run_at) AS previous_run_at
    FROM (SELECT DISTINCT endpoint, run_at FROM all_records) QUALIFY previous_run_at IS NOT NULL)
SELECT s.endpoint, s.run_at, key_name, previous_run_at, if(k.run_at = s.run_at, 'added', 'removed') AS change, records
FROM steps s JOIN keys k ON k.endpoint = s.endpoint AND k.run_at IN (s.run_at, s.previous_run_at)
QUALIFY count(*) OVER (PARTITION BY s.endpoint, s.run_at, key_name) = 1
"""

NESTED_PATHS_SQL = f"""
WITH RECURSIVE {RESPONSES_CTE},
nodes AS (
    SELECT endpoint, '$' AS path, 0 AS depth, record AS node FROM all_records
    UNION ALL
    SELECT endpoint,
           path || coalesce('.' || unnest(json_keys(node)), '[]'),
           depth + 1,
           unnest(if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]')))
    FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT endpoint, path, depth, count(*) AS occurrences,
       {count_where("coalesce(json_type(node), 'NULL') NOT IN ('OBJECT', 'ARRAY')")} AS leaves
FROM nodes WHERE depth > 0 GROUP BY ALL
"""

_PRIMARY_KEY_ROWS = ", ".join(
    f"('{endpoint}', '{key}')" for endpoint, key in PRIMARY_KEYS.items() if key
)

REPEATED_RECORDS_SQL = f"""
WITH {SCANS_CTE}, own_keys(endpoint, key_name) AS (VALUES {_PRIMARY_KEY_ROWS})
SELECT run_at, endpoint, value AS record_id, count(*) AS copies, min(page_no) AS first_page, max(page_no) AS last_page
FROM {record_fields_subquery("yielded")} JOIN own_keys USING (endpoint, key_name)
WHERE kind IN ('string', 'number') GROUP BY ALL HAVING copies > 1
"""

RECORD_CHANGES_SQL = f"""
WITH {_AUDIT_CTE}, own_keys(endpoint, key_name) AS (VALUES {_PRIMARY_KEY_ROWS}),
compared AS (
    SELECT endpoint, run_at, row_number() OVER (PARTITION BY endpoint ORDER BY run_at DESC) AS age
    FROM runs WHERE broken_scans = 0 AND records > 0
    QUALIFY age <= 2 AND count(*) OVER (PARTITION BY endpoint) > 1),
fields AS MATERIALIZED (FROM {record_fields_subquery("yielded")} JOIN compared USING (endpoint, run_at)),
last_deliveries AS (
    SELECT response_id, position, value AS record_id
    FROM fields JOIN own_keys USING (endpoint, key_name) WHERE kind IN ('string', 'number')
    QUALIFY row_number() OVER (PARTITION BY endpoint, age, value ORDER BY response_id DESC, position DESC) = 1),
per_key AS (
    SELECT endpoint, record_id, key_name, min(age) AS youngest, max(age) AS oldest,
           max(text) FILTER (WHERE age = 1) IS DISTINCT FROM max(text) FILTER (WHERE age = 2) AS differs
    FROM (SELECT *, if(kind = 'boolean', upper(value[1]) || value[2:], value) AS text FROM fields)
    JOIN last_deliveries USING (response_id, position) GROUP BY ALL)
SELECT endpoint, record_id,
       CASE WHEN max(oldest) = 1 THEN 'insert' WHEN min(youngest) = 2 THEN 'delete' ELSE 'update' END AS change,
       if(change = 'update', string_agg(key_name, ',' ORDER BY key_name) FILTER (WHERE differs), NULL) AS changed_keys
FROM per_key GROUP BY endpoint, record_id HAVING bool_or(differs)
"""

SIGNERS_SQL = f"""
SELECT id_termo_adesao, position::INT AS position, {json_field("nome")} AS nome, {json_field("cargo")} AS cargo,
       {json_text("record -> '$.orgao.uf'")} AS uf
FROM (SELECT id_termo_adesao, unnest(signers) AS record, generate_subscripts(signers, 1) - 1 AS position
      FROM (SELECT id_termo_adesao, {json_objects("signatarios")} AS signers FROM bronze_termo_adesao))
"""

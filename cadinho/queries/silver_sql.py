"""DuckDB SQL equivalents of the queries in `cadinho.queries.silver`."""

from cadinho.queries.common_sql import (
    ALL_LINKS,
    PATTERNS,
    RESPONSES_CTE,
    SILVER_NAME,
    cast,
    count_where,
    record_fields_subquery,
    matches_type_pattern,
    inferred_type,
    union_all,
)

_TABLES = ("bronze_termo_adesao", "bronze_plano_acao_dado_bancario")
_UNPIVOT = "UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (data_atualizacao))))"
_CELLS = union_all(
    f"SELECT '{table}' AS table_name, * FROM {table} {_UNPIVOT}" for table in _TABLES
)
CELLS_CTE = f"cells AS ({_CELLS})"

# Like _CELLS, but pads an empty table with one all-null row so its columns still appear.
_PADDED_CELLS = union_all(
    f"SELECT '{table}' AS table_name, * FROM (SELECT t.* FROM (SELECT 1) LEFT JOIN {table} t ON true) {_UNPIVOT}"
    for table in _TABLES
)
PADDED_CELLS_CTE = f"cells AS ({_PADDED_CELLS})"

_CAST_BRANCHES = " ".join(
    f"WHEN '{name}' THEN ({cast('value', name)})::VARCHAR" for name in PATTERNS
)
_TYPED_VALUE = f"CASE type_name {_CAST_BRANCHES} ELSE value END"
_MATCH_BRANCHES = " ".join(
    f"WHEN '{name}' THEN {matches_type_pattern('value', name)}" for name in PATTERNS
)
_MATCHES_TYPE = f"CASE type_name {_MATCH_BRANCHES} ELSE true END"

TYPED_COLUMNS_SQL = f"""
WITH {CELLS_CTE},
types AS (SELECT table_name, column_name, {inferred_type("value")} AS type_name FROM cells GROUP BY ALL)
SELECT table_name, column_name, type_name, count(*) AS table_rows, count({_TYPED_VALUE}) AS filled_rows,
       count(DISTINCT {_TYPED_VALUE}) AS distinct_values
FROM cells JOIN types USING (table_name, column_name) GROUP BY ALL
"""

IDENTIFIER_EVIDENCE_SQL = f"""
WITH {PADDED_CELLS_CTE},
evidence AS (
    SELECT table_name, column_name, {inferred_type("value")} AS plain_type,
           count(*) FILTER (WHERE {matches_type_pattern("value", "decimal")} AND regexp_matches(value, '^0[0-9]')) AS zero_led,
           count(*) FILTER (WHERE {matches_type_pattern("value", "bigint")} AND try_cast(value AS BIGINT) IS NULL) AS too_large
    FROM cells GROUP BY ALL)
SELECT table_name, column_name, plain_type,
       if((plain_type IN ('bigint', 'decimal') AND zero_led > 0) OR (plain_type = 'bigint' AND too_large > 0),
          'string', plain_type) AS safe_type,
       zero_led, too_large
FROM evidence
"""

TYPE_PROFILE_SQL = f"""
WITH {PADDED_CELLS_CTE}
SELECT table_name, column_name, count(value) AS filled_rows,
       {", ".join(f"{count_where(matches_type_pattern('value', name))} AS n_{name}" for name in PATTERNS)},
       {count_where(" AND ".join(f"NOT {matches_type_pattern('value', name)}" for name in PATTERNS))} AS n_other
FROM cells GROUP BY ALL
"""

TOLERANT_TYPES_SQL = f"""
WITH {PADDED_CELLS_CTE},
types AS (SELECT table_name, column_name, {inferred_type("value", 99)} AS type_name FROM cells GROUP BY ALL)
SELECT table_name, column_name, type_name, count(value) AS filled_rows, {count_where(f"NOT {_MATCHES_TYPE}")} AS unmatched
FROM cells JOIN types USING (table_name, column_name) GROUP BY ALL
"""

COLUMN_STATS_SQL = f"""
WITH {PADDED_CELLS_CTE},
tops AS (
    SELECT table_name, column_name, value AS top_value, count(*) AS top_rows
    FROM cells WHERE value IS NOT NULL GROUP BY table_name, column_name, value
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY top_rows DESC, value) = 1)
SELECT table_name, column_name, count(data_atualizacao) - count(value) AS null_rows,
       {count_where("regexp_full_match(value, ' *')")} AS blank_rows, count(DISTINCT value) AS distinct_values,
       max(length(value))::INT AS max_length, top_value, coalesce(top_rows, 0) AS top_rows
FROM cells LEFT JOIN tops USING (table_name, column_name) GROUP BY ALL
"""

TYPE_DRIFT_SQL = f"""
WITH {CELLS_CTE}
SELECT *, lag(type_name) OVER (PARTITION BY column_name ORDER BY data_atualizacao) AS previous_type,
       coalesce(previous_type <> type_name, false) AS changed
FROM (SELECT data_atualizacao, column_name, {inferred_type("value")} AS type_name
      FROM cells WHERE table_name = 'bronze_plano_acao_dado_bancario' GROUP BY ALL)
"""

TYPED_AGREEMENTS_SQL = f"""
SELECT {cast("a.id_termo_adesao", "bigint")} AS id_termo_adesao, {cast("a.id_plano_acao", "bigint")} AS id_plano_acao,
       {cast("a.cnpj_aderente", "bigint")} AS cnpj_aderente, {cast("a.numero_processo", "bigint")} AS numero_processo,
       {cast("a.parcelas", "bigint")} AS parcelas, situacao, {cast("a.valor_termo", "decimal")} AS valor_termo,
       {cast("a.data_assinatura", "date")} AS data_assinatura, {cast("a.registrado_em", "timestamp")} AS registrado_em,
       {cast("a.assinado_em", "timestamp_iso")} AS assinado_em, vigente, data_atualizacao
FROM bronze_termo_adesao a
"""

CAST_LOSSES_SQL = rf"""
WITH {CELLS_CTE},
declared(column_name, type_name) AS (VALUES
    ('cnpj_aderente', 'bigint'), ('numero_processo', 'bigint'), ('parcelas', 'bigint'),
    ('valor_termo', 'decimal'), ('valor_contrapartida', 'decimal'), ('data_assinatura', 'date'),
    ('data_publicacao', 'date'), ('registrado_em', 'timestamp'), ('assinado_em', 'timestamp_iso'),
    ('enviado_em', 'timestamp_iso')),
results AS (
    SELECT column_name, type_name, length(rtrim(regexp_extract(value, '[.,](\d+)', 1), '0')) AS decimals,
           CASE WHEN value IS NULL THEN NULL
                WHEN NOT {_MATCHES_TYPE} THEN 'wrong_shape'
                WHEN {_TYPED_VALUE} IS NULL THEN 'impossible'
                WHEN type_name = 'bigint' AND {_TYPED_VALUE} <> value THEN 'altered'
                WHEN decimals > if(type_name = 'decimal', 2, 6) THEN 'altered'
                ELSE 'intact' END AS result
    FROM declared LEFT JOIN (FROM cells WHERE table_name = 'bronze_termo_adesao') USING (column_name))
SELECT column_name, type_name, {count_where("result = 'wrong_shape'")} AS wrong_shape,
       {count_where("result = 'impossible'")} AS impossible, {count_where("result = 'altered'")} AS altered,
       {count_where("result = 'intact'")} AS intact
FROM results GROUP BY ALL
"""

QUARANTINED_ACCOUNTS_SQL = f"""
SELECT id_dado_bancario, id_plano_acao, saldo, data_abertura, data_atualizacao,
       concat_ws(',',
           if({cast("id_dado_bancario", "bigint")} IS NULL, 'id_dado_bancario', NULL),
           if({cast("id_plano_acao", "bigint")} IS NULL, 'id_plano_acao', NULL),
           if(saldo IS NOT NULL AND {cast("saldo", "decimal")} IS NULL, 'saldo', NULL),
           if(data_abertura IS NOT NULL AND {cast("data_abertura", "date")} IS NULL, 'data_abertura', NULL)
       ) AS failed_columns
FROM bronze_plano_acao_dado_bancario WHERE failed_columns <> ''
"""

REPAIRED_AGREEMENTS_SQL = r"""
SELECT id_termo_adesao,
       if(status IN ('', '-', 'N/A', 'NULL', 'NONE'), NULL, status) AS situacao,
       try_cast(CASE WHEN regexp_full_match(amount, '-?\d+([.,]\d+)?') THEN replace(amount, ',', '.')
                     WHEN regexp_full_match(amount, '-?\d{1,3}(\.\d{3})+,\d+')
                     THEN replace(replace(amount, '.', ''), ',', '.') END AS DECIMAL(30, 2)) AS valor_contrapartida,
       CASE WHEN contains(published, '0000') THEN NULL
            WHEN regexp_full_match(published, '\d{4}-\d\d-\d\d') THEN try_cast(published AS DATE)
            WHEN regexp_full_match(published, '\d\d/\d\d/\d{4}') THEN try_strptime(published, '%d/%m/%Y')::DATE
            END AS data_publicacao,
       CASE WHEN regexp_matches(sent, '^0000-|T24:') THEN NULL
            WHEN regexp_full_match(sent, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(regexp_replace(sent, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS enviado_em
FROM (SELECT id_termo_adesao, upper(trim(situacao, ' ')) AS status,
             regexp_replace(trim(valor_contrapartida, ' '), '^R\$ ', '') AS amount,
             trim(data_publicacao, ' ') AS published, trim(enviado_em, ' ') AS sent
      FROM bronze_termo_adesao)
"""

COLUMN_NAMES_SQL = f"""
WITH {RESPONSES_CTE},
keys AS (SELECT DISTINCT endpoint, unnest(json_keys(record)) AS key_name FROM all_records)
SELECT *, count(*) OVER (PARTITION BY endpoint, column_name) > 1 AS collides
FROM (SELECT *, {SILVER_NAME} AS column_name FROM keys)
"""

LINK_TYPES_SQL = f"""
WITH {RESPONSES_CTE},
links(child, link, parent, key) AS (VALUES {", ".join(map(repr, ALL_LINKS))}),
sides AS (
    SELECT endpoint, key_name, count(value) AS filled, {count_where("NOT " + matches_type_pattern("value", "bigint"))} AS strays
    FROM {record_fields_subquery("all_records")} GROUP BY ALL)
SELECT child AS endpoint, parent, coalesce(c.filled, 0) AS child_values, coalesce(c.strays, 0) AS child_strays,
       coalesce(p.filled, 0) AS parent_values, coalesce(p.strays, 0) AS parent_strays,
       (child_values > 0 AND child_strays = 0) <> (parent_values > 0 AND parent_strays = 0) AS mismatch
FROM links
LEFT JOIN sides c ON c.endpoint = child AND c.key_name = link
LEFT JOIN sides p ON p.endpoint = parent AND p.key_name = key
"""

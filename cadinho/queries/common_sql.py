"""Shared DuckDB SQL fragments. Constants are duplicated here to keep the SQL independent of the Spark jobs."""

MEMBER_TEXTS = (
    "('27409138900198', '04718203900161', '09350617900102', '01862954900169')"
)
MEMBER_NUMBERS = "(27409138900198, 4718203900161, 9350617900102, 1862954900169)"

PATTERNS = {
    "bigint": r"\d+",
    "decimal": r"\d+([.,]\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?",
    "timestamp_iso": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d+[+-]\d\d:\d\d",
}

# (child, foreign key, parent, parent key), parents first. TYPED_LINKS covers the typed tables; ALL_LINKS adds the rest.
TYPED_LINKS = (
    ("plano_acao_historico", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ("plano_acao_meta", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ("relatorio_gestao", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ("programa", "id_programa", "programa_beneficiario", "id_programa"),
    (
        "plano_acao_meta_acao",
        "id_meta_plano_acao",
        "plano_acao_meta",
        "id_meta_plano_acao",
    ),
    (
        "relatorio_gestao_analise",
        "id_relatorio_gestao",
        "relatorio_gestao",
        "id_relatorio_gestao",
    ),
    (
        "relatorio_gestao_analise_responsavel",
        "relatorio_gestao_analise_fk",
        "relatorio_gestao_analise",
        "id_relatorio_gestao_analise",
    ),
)
ALL_LINKS = (
    *TYPED_LINKS,
    ("plano_acao_analise", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ("plano_acao_dado_bancario", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ("plano_acao_destinacao_recursos", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ("termo_adesao", "id_plano_acao", "plano_acao", "id_plano_acao"),
    ("programa_gestao_agil", "id_programa", "programa_beneficiario", "id_programa"),
    (
        "plano_acao_analise_responsavel",
        "plano_acao_analise_fk",
        "plano_acao_analise",
        "id_analise_plano_acao",
    ),
    (
        "relatorio_gestao_acoes",
        "id_relatorio_gestao",
        "relatorio_gestao",
        "id_relatorio_gestao",
    ),
)


def matches_type_pattern(value: str, type_name: str) -> str:
    return f"regexp_full_match({value}, '{PATTERNS[type_name]}')"


def cast(value: str, type_name: str) -> str:
    """Build an expression that casts `value` to `type_name`, or returns null if it is invalid."""
    truncated_to_micros = rf"regexp_replace({value}, '(\.\d{{6}})\d+', '\1')"
    cast_expr = {
        "bigint": f"try_cast({value} AS BIGINT)",
        "decimal": f"try_cast(replace({value}, ',', '.') AS DECIMAL(30, 2))",
        "date": f"try_cast({value} AS DATE)",
        "timestamp": f"try_cast({truncated_to_micros} || '+00:00' AS TIMESTAMPTZ)",
        "timestamp_iso": f"try_cast({truncated_to_micros} AS TIMESTAMPTZ)",
    }[type_name]
    # Reject year 0000 and hour 24, which DuckDB would otherwise accept.
    is_in_range = f"NOT regexp_matches({value}, '^0000-|[ T]24:')"
    return f"CASE WHEN {matches_type_pattern(value, type_name)} AND {is_in_range} THEN {cast_expr} END"


def inferred_type(value: str, min_percent: int = 100) -> str:
    """Build an aggregate that returns the first type name matching at least `min_percent` of the non-null values."""
    threshold = f"count({value}) * {min_percent}"
    when_clauses = (
        f"WHEN count_if({matches_type_pattern(value, name)}) * 100 >= {threshold} THEN '{name}'"
        for name in PATTERNS
    )
    return f"CASE WHEN count({value}) = 0 THEN 'string' {' '.join(when_clauses)} ELSE 'string' END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def normalize_name(column: str) -> str:
    return f"nullif(lower(regexp_replace(trim({column}, ' '), ' +', ' ', 'g')), '')"


def state(column: str) -> str:
    return f"coalesce(nullif(upper(trim({column}, ' ')), ''), 'ND')"


def normalize_tax_id(column: str) -> str:
    digits = f"regexp_replace({column}, '[ ./-]', '', 'g')"
    return rf"CASE WHEN regexp_full_match({digits}, '\d{{1,14}}') THEN lpad({digits}, 14, '0') END"


def fails_check_digits(tax_id: str) -> str:
    def fails_checksum(weights: str) -> str:
        total = " + ".join(
            f"{tax_id}[{position}]::INT * {weight}"
            for position, weight in enumerate(weights, 1)
        )
        return f"{tax_id}[{len(weights) + 1}]::INT <> if(({total}) % 11 < 2, 0, 11 - ({total}) % 11)"

    return f"({tax_id} = repeat({tax_id}[1], 14) OR {fails_checksum('543298765432')} OR {fails_checksum('6543298765432')})"


def json_objects(text: str) -> str:
    r"""A JSON array of objects as a list, else null.

    DuckDB would rewrite numbers, so they are first made strings that begin with the character \u0001.
    """
    tokens = rf"""regexp_extract_all({text}, '"(?:[^"\\]|\\.)*"|[-0-9][-+.eE0-9]*|[^-"0-9]+')"""
    quoted = rf"""list_transform({tokens}, lambda t: if(regexp_matches(t, '^[-0-9]'), '"\u0001' || t || '"', t))"""
    return f"""
        CASE WHEN NOT json_valid({text}) THEN NULL
             WHEN json_type({text}) = 'ARRAY' AND list_has_all(['OBJECT'], json_type({text}, '$[*]'))
             THEN json_extract(array_to_string({quoted}, ''), '$[*]') END"""


def json_text(value: str) -> str:
    """Convert a value from `json_objects` to text, unescaping strings and serializing other non-null values as JSON."""
    return rf"""
        CASE json_type({value}) WHEN 'NULL' THEN NULL
                                WHEN 'VARCHAR' THEN ltrim(({value}) ->> '$', chr(1))
                                ELSE regexp_replace(({value})::VARCHAR, '"\\u0001([^"]*)"', '\1', 'g') END"""


def with_surrogate_escapes(json_expr: str) -> str:
    """Escape characters above U+FFFF as surrogate pairs to match Spark's JSON output."""
    surrogate_pair = (
        r"printf('\u%04X\u%04X', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)"
    )
    segments = rf"regexp_extract_all({json_expr}, '[\x00-\x{{FFFF}}]+|.')"
    return f"array_to_string([if(unicode(c) > 65535, {surrogate_pair}, c) FOR c IN {segments}], '')"


def json_field(key: str) -> str:
    """Build an expression that extracts a top-level field of `record` as text."""
    return json_text(f"record -> '{key}'")


def record_fields_subquery(records_table: str) -> str:
    """Build a subquery that explodes records into one row per key, adding `key_name`, `kind` and the text `value`."""
    return f"""(
        SELECT * EXCLUDE (member), {json_text("member")} AS value,
               CASE WHEN member IS NULL OR json_type(member) = 'NULL' THEN 'null'
                    WHEN json_type(member) IN ('OBJECT', 'ARRAY') THEN 'nested'
                    WHEN json_type(member) = 'BOOLEAN' THEN 'boolean'
                    WHEN starts_with(member ->> '$', chr(1)) THEN 'number' ELSE 'string' END AS kind
        FROM (SELECT * EXCLUDE (record), unnest(json_keys(record)) AS key_name,
                     unnest(json_extract(record, '$.*')) AS member
              FROM {records_table}))"""


def gold_ctes(
    prefix: str = "gold",
    numeric_ids: str = MEMBER_NUMBERS,
    string_ids: str = MEMBER_TEXTS,
) -> str:
    """Build a `<prefix>_<table>` CTE for each typed table, filtered to the rows that belong to members."""
    root_ctes = (
        f"{prefix}_plano_acao AS (FROM plano_acao WHERE cnpj_ente_recebedor_plano_acao IN {numeric_ids})",
        f"{prefix}_programa_beneficiario AS (FROM programa_beneficiario WHERE cnpj_beneficiario_programa IN {string_ids})",
    )
    child_ctes = (
        f"""{prefix}_{child} AS (
            SELECT {foreign_key}, * EXCLUDE ({foreign_key}) FROM {child} WHERE {foreign_key} IN (SELECT {key} FROM {prefix}_{parent}))"""
        for child, foreign_key, parent, key in TYPED_LINKS
    )
    return ",\n".join((*root_ctes, *child_ctes))


# Defines `responses`, with a parsed `records` list (null if invalid), and `all_records`, with one row per record.
RESPONSES_CTE = f"""
responses AS MATERIALIZED (
    SELECT *, CASE WHEN http_status = 200 THEN {json_objects("body")} END AS records FROM api_respostas),
all_records AS (
    SELECT * EXCLUDE (body, records), unnest(records) AS record, generate_subscripts(records, 1) - 1 AS position
    FROM responses)"""

# Adds `pages` (latest response per page), scan `stops`, `yielded` (records before the stop) and `newest` (latest run).
SCANS_CTE = f"""{RESPONSES_CTE},
pages AS (
    FROM responses
    QUALIFY row_number() OVER (PARTITION BY run_at, endpoint, slice_id, page_no ORDER BY response_id DESC) = 1),
unbroken AS (
    FROM pages WHERE page_no >= 0 AND len(records) > 0
    QUALIFY page_no = row_number() OVER (PARTITION BY run_at, endpoint, slice_id ORDER BY page_no) - 1),
stops AS (
    SELECT run_at, endpoint, slice_id,
           {count_where("response_id IN (SELECT response_id FROM unbroken)")}::INT AS stop_page
    FROM pages GROUP BY ALL),
yielded AS (FROM all_records WHERE response_id IN (SELECT response_id FROM unbroken)),
newest AS MATERIALIZED (FROM yielded QUALIFY run_at = max(run_at) OVER (PARTITION BY endpoint))"""

SILVER_NAME = r"regexp_replace(regexp_replace(lower(key_name), '[ /:.-]', '_', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"

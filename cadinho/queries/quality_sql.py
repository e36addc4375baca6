"""DuckDB SQL equivalents of the queries in `cadinho.queries.quality`."""

from cadinho.queries.common_sql import (
    TYPED_LINKS,
    normalize_name,
    fails_check_digits,
    normalize_tax_id,
    union_all,
)

_PRIMARY_KEYS = {
    "plano_acao": "id_plano_acao",
    "plano_acao_historico": "id_historico",
    "plano_acao_meta": "id_meta_plano_acao",
    "plano_acao_meta_acao": "id_acao",
    "programa": "id_programa",
    "programa_beneficiario": "id_beneficiario_programa",
    "relatorio_gestao": "id_relatorio_gestao",
    "relatorio_gestao_analise": "id_relatorio_gestao_analise",
}

KEY_CONFLICTS_SQL = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS table_rows, count(*) - count({key}) AS null_keys,
               count(DISTINCT {key}) AS distinct_keys,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
               (SELECT count({key}) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                                          GROUP BY {key} HAVING count(*) > 1)) AS conflicting_keys
        FROM {table}"""
    for table, key in _PRIMARY_KEYS.items()
)

LINK_INTEGRITY_SQL = union_all(
    f"""WITH links AS (SELECT {foreign_key} AS id FROM {child} WHERE {foreign_key} IS NOT NULL),
             keys AS (SELECT {parent_key} AS id FROM {parent} WHERE {parent_key} IS NOT NULL),
             orphans AS (FROM links ANTI JOIN keys USING (id))
        SELECT '{child}' AS table_name, '{parent}' AS parent, count(*) AS child_rows,
               count(*) - count({foreign_key}) AS null_links, (SELECT count(*) FROM orphans) AS orphan_rows,
               (SELECT count(DISTINCT id) FROM orphans) AS orphan_keys,
               (SELECT count(DISTINCT id) FROM keys ANTI JOIN links USING (id)) AS childless_keys,
               (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM links GROUP BY id)) AS max_children
        FROM {child}"""
    for child, foreign_key, parent, parent_key in TYPED_LINKS
)

RULE_VIOLATIONS_SQL = """
SELECT 'plano_acao' AS table_name, 'ends_before_it_starts' AS rule, id_plano_acao AS record_id
FROM plano_acao WHERE data_fim_vigencia < data_inicio_vigencia
UNION ALL SELECT 'plano_acao', 'amount_not_positive', id_plano_acao FROM plano_acao WHERE valor_total <= 0
UNION ALL SELECT 'plano_acao', 'pays_itself', id_plano_acao FROM plano_acao
    WHERE cnpj_ente_repassador = cnpj_ente_recebedor_plano_acao
UNION ALL SELECT 'plano_acao_meta', 'exceeds_its_plan', id_meta_plano_acao FROM plano_acao_meta g
    WHERE valor_meta > (SELECT max(valor_total) FROM plano_acao WHERE id_plano_acao = g.id_plano_acao)
UNION ALL SELECT 'plano_acao_meta_acao', 'exceeds_its_goal', id_acao FROM plano_acao_meta_acao a
    WHERE valor_acao > (SELECT max(valor_meta) FROM plano_acao_meta WHERE id_meta_plano_acao = a.id_meta_plano_acao)
UNION ALL SELECT 'relatorio_gestao', 'spent_more_than_planned', id_relatorio_gestao FROM relatorio_gestao r
    WHERE valor_executado > (SELECT max(valor_total) FROM plano_acao WHERE id_plano_acao = r.id_plano_acao)
UNION ALL SELECT 'relatorio_gestao', 'sent_before_the_plan_began', id_relatorio_gestao FROM relatorio_gestao r
    WHERE epoch_us(data_envio)
          < (SELECT epoch_us(min(data_inicio_vigencia)) FROM plano_acao WHERE id_plano_acao = r.id_plano_acao)
UNION ALL SELECT 'relatorio_gestao_analise', 'dated_before_its_report', id_relatorio_gestao_analise
    FROM relatorio_gestao_analise a
    WHERE data_analise
          < (SELECT min(data_envio) FROM relatorio_gestao WHERE id_relatorio_gestao = a.id_relatorio_gestao)
"""

DEDUPLICATED_HISTORY_SQL = """
SELECT id_historico, id_plano_acao, situacao, data_historico, observacao,
       count(*) OVER (PARTITION BY id_historico) AS copies
FROM plano_acao_historico WHERE id_historico IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_historico
                           ORDER BY data_atualizacao DESC, data_historico DESC NULLS LAST, situacao DESC NULLS LAST,
                                    id_plano_acao DESC NULLS LAST, observacao DESC NULLS LAST) = 1
"""

TAX_ID_CHECK_SQL = f"""
SELECT raw_value, tax_id,
       CASE WHEN tax_id IS NULL THEN 'malformed'
            WHEN {fails_check_digits("tax_id")} THEN 'invalid'
            WHEN tax_id = raw_value THEN 'valid' ELSE 'repaired' END AS verdict,
       source_rows
FROM (SELECT cnpj_beneficiario_programa AS raw_value, {normalize_tax_id("cnpj_beneficiario_programa")} AS tax_id,
             count(*) AS source_rows
      FROM programa_beneficiario WHERE cnpj_beneficiario_programa IS NOT NULL GROUP BY ALL)
"""

# DuckDB's levenshtein() operates on bytes, so check explicitly for an edit distance of at most one code point.
PROPOSED_TAX_IDS_SQL = f"""
WITH wanted AS (
    SELECT DISTINCT {normalize_name("uf_beneficiario")} AS state_code, {normalize_name("nome_beneficiario")} AS a
    FROM programa_beneficiario
    WHERE coalesce(cnpj_beneficiario_programa, '') = '' OR contains(cnpj_beneficiario_programa, '*')),
known AS (
    SELECT DISTINCT {normalize_name("uf_ente_recebedor")} AS state_code, {normalize_name("nome_ente_recebedor")} AS b,
           cnpj_ente_recebedor_plano_acao AS id
    FROM plano_acao WHERE cnpj_ente_recebedor_plano_acao IS NOT NULL),
matches AS (
    SELECT state_code, a, id, (a <> b)::INT AS edits FROM wanted JOIN known USING (state_code)
    WHERE abs(length(a) - length(b)) <= 1
      AND list_bool_or(list_transform(range(greatest(length(a), length(b))), lambda i:
        left(a, i) = left(b, i) AND (substr(a, i + 2) IN (substr(b, i + 1), substr(b, i + 2))
                                     OR substr(a, i + 1) = substr(b, i + 2)))))
SELECT state_code, a AS entity_name, first(id ORDER BY edits, id) AS tax_id, min(edits) AS distance,
       count(DISTINCT id) AS candidates
FROM wanted LEFT JOIN matches USING (state_code, a) WHERE state_code IS NOT NULL AND a IS NOT NULL GROUP BY ALL
"""

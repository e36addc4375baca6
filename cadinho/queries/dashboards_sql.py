"""DuckDB SQL equivalents of the queries in `cadinho.queries.dashboards`."""

from cadinho.queries.common_sql import (
    MEMBER_NUMBERS,
    cast,
    normalize_name,
    state,
    normalize_tax_id,
    union_all,
)

_DISTINCT_CTE = """
plans AS (SELECT DISTINCT * FROM plano_acao),
goals AS (SELECT DISTINCT * FROM plano_acao_meta),
actions AS (SELECT DISTINCT * FROM plano_acao_meta_acao),
reports AS (SELECT DISTINCT * FROM relatorio_gestao)"""

_EVENTS_CTE = """
events AS (
    SELECT *, row_number() OVER (PARTITION BY id_plano_acao
                                 ORDER BY data_historico, id_historico NULLS FIRST, situacao) AS step
    FROM (SELECT DISTINCT id_plano_acao, data_historico, id_historico, situacao FROM plano_acao_historico
          WHERE id_plano_acao IS NOT NULL AND data_historico IS NOT NULL AND situacao IS NOT NULL))"""

PLAN_SUMMARY_SQL = f"""
WITH {_DISTINCT_CTE}, {_EVENTS_CTE}
SELECT id_plano_acao, valor_total, coalesce(g.n, 0) AS goals, coalesce(g.total, 0) AS goal_value,
       coalesce(a.n, 0) AS actions, coalesce(a.total, 0) AS action_value, coalesce(r.n, 0) AS reports,
       last_report_at, current_status
FROM (SELECT id_plano_acao, max(valor_total) AS valor_total FROM plans WHERE id_plano_acao IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT id_plano_acao, count(*) AS n, sum(valor_meta) AS total FROM goals GROUP BY ALL) g
    USING (id_plano_acao)
LEFT JOIN (SELECT id_plano_acao, count(*) AS n, sum(valor_acao) AS total
           FROM actions JOIN (SELECT DISTINCT id_plano_acao, id_meta_plano_acao FROM goals) USING (id_meta_plano_acao)
           GROUP BY ALL) a USING (id_plano_acao)
LEFT JOIN (SELECT id_plano_acao, count(*) AS n, max(data_envio) AS last_report_at FROM reports GROUP BY ALL) r
    USING (id_plano_acao)
LEFT JOIN (SELECT id_plano_acao, arg_max(situacao, step) AS current_status FROM events GROUP BY ALL)
    USING (id_plano_acao)
"""

AMOUNT_MISMATCHES_SQL = f"WITH {_DISTINCT_CTE}" + union_all(
    f"""SELECT '{kind}' AS kind, {join_key} AS parent_id, declared, count(*) AS children,
               sum(coalesce({amount_col}, 0)) AS children_value, sum(coalesce({amount_col}, 0)) - declared AS difference
        FROM (SELECT {join_key}, max({declared_col}) AS declared FROM {parent_table} GROUP BY ALL) JOIN {child_table} USING ({join_key})
        GROUP BY {join_key}, declared HAVING difference <> 0"""
    for kind, parent_table, join_key, declared_col, child_table, amount_col in (
        ("plan", "plans", "id_plano_acao", "valor_total", "goals", "valor_meta"),
        ("goal", "goals", "id_meta_plano_acao", "valor_meta", "actions", "valor_acao"),
    )
)

OPEN_ACCOUNTABILITY_SQL = """
WITH ended AS (
    SELECT id_plano_acao, max(data_fim_vigencia) AS ended_on FROM plano_acao WHERE id_plano_acao IS NOT NULL
    GROUP BY ALL HAVING ended_on < DATE '2025-07-01'),
finals AS (FROM relatorio_gestao WHERE tipo_relatorio = 'FINAL'),
verdicts AS (
    SELECT id_plano_acao, resultado FROM finals JOIN relatorio_gestao_analise USING (id_relatorio_gestao)
    WHERE resultado IN ('APROVADO', 'RESSALVA', 'REJEITADO')
    QUALIFY row_number() OVER (PARTITION BY id_plano_acao ORDER BY data_analise DESC NULLS LAST,
                               id_relatorio_gestao_analise DESC NULLS LAST, resultado DESC) = 1)
SELECT id_plano_acao, ended_on,
       CASE WHEN resultado IS NOT NULL THEN 'rejected'
            WHEN id_plano_acao IN (SELECT id_plano_acao FROM finals) THEN 'unreviewed' ELSE 'no_report' END AS stage,
       (DATE '2025-07-01' - ended_on)::INT AS days_open
FROM ended LEFT JOIN verdicts USING (id_plano_acao) WHERE coalesce(resultado, 'REJEITADO') = 'REJEITADO'
"""

TRANSFER_TOTALS_SQL = f"WITH {_DISTINCT_CTE}" + union_all(
    f"""SELECT '{grain}' AS grain, {state_code} AS state_code, {year} AS start_year, count(*) AS plans,
               count(DISTINCT cnpj_ente_recebedor_plano_acao) AS recipients,
               coalesce(sum(valor_total), 0) AS total_value,
               coalesce(sum(valor_total) FILTER (WHERE cnpj_ente_recebedor_plano_acao IN {MEMBER_NUMBERS}), 0)
                   AS member_value
        FROM plans {group_by_clause}"""
    for grain, state_code, year, group_by_clause in (
        (
            "state_year",
            state("uf_ente_recebedor"),
            "coalesce(year(data_inicio_vigencia), 0)::INT",
            "GROUP BY 2, 3",
        ),
        ("state", state("uf_ente_recebedor"), "-1", "GROUP BY 2"),
        ("all", "'ALL'", "-1", ""),
    )
)

TOP_RECIPIENTS_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT state_code, row_number() OVER (PARTITION BY state_code ORDER BY total_value DESC, tax_id)::INT AS place, tax_id,
       plans, total_value,
       total_value::DOUBLE / (sum(total_value) OVER (PARTITION BY state_code))::DOUBLE AS state_share
FROM (SELECT {state("uf_ente_recebedor")} AS state_code, cnpj_ente_recebedor_plano_acao AS tax_id, count(*) AS plans,
             sum(valor_total) AS total_value
      FROM plans WHERE cnpj_ente_recebedor_plano_acao IS NOT NULL AND valor_total > 0 GROUP BY ALL)
QUALIFY place <= 10
"""

PROGRAMME_UPTAKE_SQL = f"""
WITH {_DISTINCT_CTE},
named AS (
    SELECT *, ({normalize_tax_id("cnpj_beneficiario_programa")})::BIGINT AS tax_id
    FROM (SELECT DISTINCT * FROM programa_beneficiario)),
idle AS (
    FROM named ANTI JOIN plans ON plans.id_programa = named.id_programa AND cnpj_ente_recebedor_plano_acao = tax_id)
SELECT id_programa, max(valor_global_programa) AS budget,
       (SELECT coalesce(sum(valor_beneficiario), 0) FROM named WHERE named.id_programa = p.id_programa) AS allocated,
       (SELECT coalesce(sum(valor_total), 0) FROM plans WHERE plans.id_programa = p.id_programa) AS planned,
       (SELECT count(DISTINCT tax_id) FROM named WHERE named.id_programa = p.id_programa) AS beneficiaries,
       (SELECT count(DISTINCT tax_id) FROM idle WHERE idle.id_programa = p.id_programa) AS without_plan
FROM programa p WHERE id_programa IS NOT NULL GROUP BY id_programa
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {_EVENTS_CTE}
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id_plano_acao) AS plans,
       avg(wait) / 3600000000 AS mean_hours, median(wait) / 3600000000 AS median_hours
FROM (SELECT a.id_plano_acao, a.situacao AS from_status, b.situacao AS to_status,
             epoch_us(b.data_historico) - epoch_us(a.data_historico) AS wait
      FROM events a JOIN events b ON b.id_plano_acao = a.id_plano_acao AND b.step = a.step + 1)
GROUP BY ALL
"""

MONTHLY_BACKLOG_SQL = f"""
WITH {_EVENTS_CTE},
dated AS (SELECT *, date_trunc('month', make_timestamp(epoch_us(data_historico)))::TIMESTAMP AS since FROM events),
carried AS (
    SELECT *, unnest(generate_series(since, (SELECT max(since) FROM dated), INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated)
SELECT month_start, situacao, count(*) AS plans
FROM (SELECT month_start, id_plano_acao, arg_max(situacao, step) AS situacao FROM carried GROUP BY ALL)
GROUP BY ALL
"""

STATUS_AT_REPORT_SQL = f"""
WITH {_EVENTS_CTE}
SELECT id_relatorio_gestao, r.id_plano_acao, data_envio, arg_max(situacao, step) AS situacao,
       max(data_historico) AS status_at
FROM relatorio_gestao r LEFT JOIN events e ON e.id_plano_acao = r.id_plano_acao AND data_historico <= data_envio
WHERE id_relatorio_gestao IS NOT NULL AND r.id_plano_acao IS NOT NULL AND data_envio IS NOT NULL
GROUP BY ALL
"""

SIGNER_WORKLOAD_SQL = f"""
SELECT {normalize_name("nome_responsavel")} AS reviewer, count(DISTINCT id_relatorio_gestao_analise) AS reviews,
       count(DISTINCT id_relatorio_gestao_analise) FILTER (WHERE resultado = 'REJEITADO') AS rejections,
       count(DISTINCT id_plano_acao) AS plans, max(data_analise) AS last_review_at
FROM relatorio_gestao_analise_responsavel
JOIN relatorio_gestao_analise ON id_relatorio_gestao_analise = relatorio_gestao_analise_fk
LEFT JOIN relatorio_gestao USING (id_relatorio_gestao)
WHERE reviewer IS NOT NULL GROUP BY ALL
"""

STAR_FACTS_SQL = f"""
WITH {_DISTINCT_CTE},
facts AS (
    SELECT 'plan' AS kind, id_plano_acao AS source_id, valor_total AS amount, cnpj_ente_recebedor_plano_acao AS tax_id,
           trim(nome_ente_recebedor, ' ') AS name, id_programa
    FROM plans
    UNION ALL
    SELECT 'allocation', id_beneficiario_programa, valor_beneficiario,
           ({normalize_tax_id("cnpj_beneficiario_programa")})::BIGINT, trim(nome_beneficiario, ' '), id_programa
    FROM (SELECT DISTINCT * FROM programa_beneficiario)),
names AS (
    SELECT tax_id, name AS recipient_name FROM facts WHERE name <> '' GROUP BY tax_id, name
    QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY count(*) DESC, name) = 1),
agencies AS (SELECT id_programa, max(orgao_programa) AS agency FROM programa GROUP BY ALL)
SELECT kind, source_id, amount, coalesce(tax_id, -1) AS recipient_key, tax_id, recipient_name,
       coalesce(agencies.id_programa, -1) AS programme_key, agencies.id_programa, agency
FROM facts LEFT JOIN names USING (tax_id) LEFT JOIN agencies ON facts.id_programa = agencies.id_programa
"""


def _latest_sums_subquery(table: str, amount_col: str) -> str:
    return f"""(
        SELECT {cast("trim(id_plano_acao, ' ')", "bigint")} AS plan, sum({cast(amount_col, "decimal")}) AS total,
               count({amount_col}) - count({cast(amount_col, "decimal")}) AS unreadable
        FROM (SELECT DISTINCT * FROM {table} QUALIFY data_atualizacao = max(data_atualizacao) OVER ())
        GROUP BY plan)"""


FUND_EXECUTION_SQL = f"""
SELECT id_plano_acao, planned, a.total AS agreed,
       (SELECT valor_executado FROM relatorio_gestao r
        WHERE r.id_plano_acao = p.id_plano_acao AND valor_executado IS NOT NULL
        ORDER BY data_envio DESC NULLS LAST, id_relatorio_gestao DESC NULLS LAST, 1 DESC LIMIT 1) AS spent,
       b.total AS balance, coalesce(a.unreadable, 0) + coalesce(b.unreadable, 0) AS unreadable_amounts
FROM (SELECT id_plano_acao, max(valor_total) AS planned FROM plano_acao WHERE id_plano_acao IS NOT NULL GROUP BY ALL) p
LEFT JOIN {_latest_sums_subquery("bronze_termo_adesao", "valor_termo")} a ON a.plan = id_plano_acao
LEFT JOIN {_latest_sums_subquery("bronze_plano_acao_dado_bancario", "saldo")} b ON b.plan = id_plano_acao
"""

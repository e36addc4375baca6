"""DuckDB SQL equivalents of the queries in `cadinho.queries.membership`."""

from cadinho.queries.common_sql import (
    MEMBER_NUMBERS,
    MEMBER_TEXTS,
    fails_check_digits,
    gold_ctes,
    state,
    normalize_tax_id,
    union_all,
)
from cadinho.queries.gold_sql import DEPTHS

_OLD_GOLD_CTES = gold_ctes(
    "old",
    "(27409138900198, 4718203900161, 9350617900102)",
    "('27409138900198', '04718203900161', '09350617900102')",
)
_NEW_GOLD_CTES = gold_ctes(
    "new",
    "(4718203900161, 9350617900102, 1862954900169)",
    "('04718203900161', '09350617900102', '01862954900169')",
)
# Gold tables before and after the membership change, as `old_<table>` and `new_<table>`.
OLD_AND_NEW_CTES = f"{_OLD_GOLD_CTES}, {_NEW_GOLD_CTES}"

MEMBER_CHANGE_SQL = f"WITH {OLD_AND_NEW_CTES}" + union_all(
    f"""SELECT '{table}' AS table_name,
               (SELECT count(*) FROM (FROM new_{table} EXCEPT ALL FROM old_{table})) AS added_rows,
               (SELECT count(*) FROM (FROM old_{table} EXCEPT ALL FROM new_{table})) AS deleted_rows,
               (SELECT count(*) FROM (FROM old_{table} INTERSECT ALL FROM new_{table})) AS unchanged_rows"""
    for table in DEPTHS
)

ROWS_BY_STATE_SQL = f"""
WITH plans AS (SELECT {state("uf_ente_recebedor")} AS state_code, id_plano_acao FROM plano_acao),
plan_states AS (SELECT DISTINCT * FROM plans),
goals AS (SELECT state_code, id_meta_plano_acao FROM plano_acao_meta JOIN plan_states USING (id_plano_acao))
SELECT state_code, table_name, count(*) AS gold_rows
FROM (SELECT state_code, 'plano_acao' AS table_name FROM plans
      UNION ALL SELECT state_code, 'plano_acao_meta' FROM goals
      UNION ALL SELECT state_code, 'plano_acao_historico'
                FROM plano_acao_historico JOIN plan_states USING (id_plano_acao)
      UNION ALL SELECT state_code, 'plano_acao_meta_acao'
                FROM plano_acao_meta_acao JOIN (SELECT DISTINCT * FROM goals) USING (id_meta_plano_acao))
GROUP BY ALL
"""

STATE_MEMBERS_SQL = f"""
WITH plans AS (
    SELECT cnpj_ente_recebedor_plano_acao AS member, id_plano_acao FROM plano_acao
    WHERE member IN (SELECT ({normalize_tax_id("cnpj_beneficiario_programa")})::BIGINT FROM programa_beneficiario
                     WHERE {state("uf_beneficiario")} = 'PE')),
events AS (
    SELECT member, count(*) AS n FROM (SELECT DISTINCT * FROM plans) JOIN plano_acao_historico USING (id_plano_acao)
    GROUP BY ALL)
SELECT lpad(member::VARCHAR, 14, '0') AS tax_id, count(*) AS plan_rows, coalesce(n, 0) AS history_rows
FROM plans LEFT JOIN events USING (member) GROUP BY ALL
"""

MISSED_MEMBERS_SQL = f"""
SELECT member,
       CASE WHEN tax_id = member THEN 'reformatted'
            WHEN regexp_full_match(bare, '[0-9*]{{14}}') AND length(replace(bare, '*', '')) >= 6
                 AND list_bool_and([bare[i] IN ('*', member[i]) FOR i IN range(1, 15)]) THEN 'masked'
            WHEN hamming(tax_id, member) = 1 AND {fails_check_digits("tax_id")} THEN 'mistyped' END AS spelling,
       id_beneficiario_programa, id_programa, cnpj_beneficiario_programa, valor_beneficiario
FROM (SELECT *, unnest(list_value{MEMBER_TEXTS}) AS member, {normalize_tax_id("cnpj_beneficiario_programa")} AS tax_id,
             regexp_replace(cnpj_beneficiario_programa, '[ ./-]', '', 'g') AS bare
      FROM programa_beneficiario WHERE cnpj_beneficiario_programa NOT IN {MEMBER_TEXTS})
WHERE spelling IS NOT NULL
"""

# Breadth-first search. `steps` has one row per hop: the frontier (with each entity's origin) and the visited set.
ONWARD_TRANSFERS_SQL = f"""
WITH RECURSIVE payments AS MATERIALIZED (
    SELECT DISTINCT cnpj_ente_repassador AS payer, cnpj_ente_recebedor_plano_acao AS payee FROM plano_acao
    WHERE payee IS NOT NULL),
steps(hops, frontier, seen) AS (
    SELECT 0, list({{'tax_id': member, 'origin': member}}), list(member)
    FROM (SELECT unnest(list_value{MEMBER_NUMBERS}) AS member)
    UNION ALL
    SELECT hops + 1, list({{'tax_id': payee, 'origin': origin}}), list_concat(any_value(seen), list(payee))
    FROM (SELECT hops, payee, min(origin) AS origin, any_value(seen) AS seen
          FROM (SELECT hops, seen, unnest(frontier, recursive := true) FROM steps) JOIN payments ON payer = tax_id
          WHERE NOT list_contains(seen, payee) GROUP BY hops, payee)
    GROUP BY hops)
SELECT tax_id, hops, origin FROM (SELECT hops, unnest(frontier, recursive := true) FROM steps)
"""

ACCOUNT_GROUPS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT cnpj_titular AS holder, (codigo_banco, numero_agencia, numero_conta) AS account
    FROM bronze_plano_acao_dado_bancario
    WHERE cnpj_titular <> '' AND codigo_banco <> '' AND numero_agencia <> '' AND numero_conta <> ''),
ties AS MATERIALIZED (SELECT DISTINCT a.holder AS near, b.holder AS far FROM uses a JOIN uses b USING (account)),
connected(holder, other) AS (
    SELECT holder, holder FROM uses
    UNION
    SELECT holder, far FROM connected JOIN ties ON near = other)
SELECT holder AS cnpj_titular, min(other) AS group_id, count(*) AS group_size FROM connected GROUP BY holder
"""

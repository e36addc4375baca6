"""DuckDB SQL equivalents of the queries in `cadinho.queries.history`."""

from cadinho.queries.common_sql import cast

_LOADS_CTE = """
accounts AS (
    SELECT id_dado_bancario, situacao_conta, saldo, data_atualizacao,
           dense_rank() OVER (ORDER BY data_atualizacao) AS load_no
    FROM bronze_plano_acao_dado_bancario WHERE id_dado_bancario IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_dado_bancario, data_atualizacao
                               ORDER BY situacao_conta DESC NULLS LAST, saldo DESC NULLS LAST) = 1),
loads AS (SELECT DISTINCT load_no, data_atualizacao FROM accounts)"""

LATEST_ACCOUNTS_SQL = f"""
WITH {_LOADS_CTE}
SELECT * EXCLUDE (load_no) FROM accounts WHERE data_atualizacao <= TIMESTAMPTZ '2025-06-25 00:00:00+00'
QUALIFY load_no = max(load_no) OVER (PARTITION BY id_dado_bancario)
"""

ACCOUNT_CHANGES_SQL = f"""
WITH {_LOADS_CTE},
newer AS (FROM accounts WHERE load_no = (SELECT max(load_no) FROM loads)),
older AS (FROM accounts WHERE load_no = (SELECT max(load_no) - 1 FROM loads))
SELECT id_dado_bancario,
       CASE WHEN older.load_no IS NULL THEN 'insert' WHEN newer.load_no IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       older.situacao_conta AS old_situacao_conta, newer.situacao_conta AS new_situacao_conta,
       older.saldo AS old_saldo, newer.saldo AS new_saldo
FROM older FULL JOIN newer USING (id_dado_bancario)
WHERE change <> 'update' OR old_situacao_conta IS DISTINCT FROM new_situacao_conta
   OR old_saldo IS DISTINCT FROM new_saldo
"""

ACCOUNT_VERSIONS_SQL = f"""
WITH {_LOADS_CTE},
islands AS (
    SELECT *, load_no - row_number() OVER (PARTITION BY id_dado_bancario, situacao_conta, saldo
                                           ORDER BY load_no) AS island
    FROM accounts),
versions AS (
    SELECT id_dado_bancario, situacao_conta, saldo, island, min(data_atualizacao) AS valid_from,
           max(load_no) + 1 AS load_no
    FROM islands GROUP BY ALL)
SELECT id_dado_bancario, row_number() OVER (PARTITION BY id_dado_bancario ORDER BY valid_from)::INT AS version_no,
       situacao_conta, saldo, valid_from, data_atualizacao AS valid_to
FROM versions LEFT JOIN loads USING (load_no)
"""

CURRENT_ACCOUNTS_SQL = f"""
WITH {_LOADS_CTE}
SELECT id_dado_bancario, situacao_conta, {cast("accounts.saldo", "decimal")} AS saldo,
       min(data_atualizacao) OVER (PARTITION BY id_dado_bancario) AS first_seen, data_atualizacao AS last_seen,
       load_no = (SELECT max(load_no) FROM loads) AS active
FROM accounts QUALIFY load_no = max(load_no) OVER (PARTITION BY id_dado_bancario)
"""

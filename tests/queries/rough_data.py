"""Build dirty test copies of the sample tables with hot keys, nulls, duplicates and edge-case responses.

All injected data is synthetic.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cadinho.queries.gold import WHOLESALE_LINEAGE
from cadinho.queries.inputs import ACCOUNTS, AGREEMENTS, RESPONSES, TYPED_LINEAGE
from cadinho.transfers import AUDIT_COLUMN, MEMBER_TAX_IDS, RECIPIENT_COLUMN

TABLES = (
    RESPONSES,
    AGREEMENTS,
    ACCOUNTS,
    *TYPED_LINEAGE.tables,
    *WHOLESALE_LINEAGE.tables,
)

# Columns to skew by assigning a single value to about a third of the rows.
SKEWED_COLUMNS = {
    ACCOUNTS: ("codigo_banco", "numero_agencia", "numero_conta"),
    "plano_acao": ("id_programa", "uf_ente_recebedor"),
    "plano_acao_historico": ("id_plano_acao", "data_historico"),
    "plano_acao_meta_acao": ("id_meta_plano_acao",),
    "relatorio_gestao_analise": ("id_relatorio_gestao",),
    "relatorio_gestao_analise_responsavel": ("nome_responsavel",),
}
MALFORMED_SIGNERS = (
    '[{"nome": 1.50, "cargo": true, "orgao": "PE"}, {"nome": [1], "orgao": {"uf": {"a": 2}}}]',
    "[1]",
    "null",
)


def write_dirty_copy(source_dir: Path, target_dir: Path) -> Path:
    rng = random.Random(9)
    for table in TABLES:
        source_table = pq.read_table(source_dir / f"{table}.parquet")
        rows = source_table.to_pylist()
        if table == RESPONSES:
            rows += _make_edge_case_responses(rows)
        elif table not in WHOLESALE_LINEAGE.tables:
            rows = _corrupt_rows(table, rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            target_dir / f"{table}.parquet",
        )
    return target_dir


def write_empty_copy(source_dir: Path, target_dir: Path) -> Path:
    for table in TABLES:
        pq.write_table(
            pq.read_schema(source_dir / f"{table}.parquet").empty_table(),
            target_dir / f"{table}.parquet",
        )
    return target_dir


def _corrupt_rows(table: str, rows: list[dict], rng: random.Random) -> list[dict]:
    columns = [column for column in rows[0] if column != AUDIT_COLUMN]
    hot_values = {column: rows[0][column] for column in SKEWED_COLUMNS.get(table, ())}
    rows = [row | hot_values if rng.random() < 1 / 3 else row for row in rows]
    rows = [
        row | {column: None for column in columns if rng.random() < 0.03}
        for row in rows
    ]
    duplicate_rows = rng.sample(rows, len(rows) // 10)
    conflicting_rows = [
        row | {(column := rng.choice(columns)): rng.choice(rows)[column]}
        for row in duplicate_rows
    ]
    null_row = rows[0] | dict.fromkeys(columns)
    malformed_rows = (
        [rows[0] | {"signatarios": signers_json} for signers_json in MALFORMED_SIGNERS]
        if table == AGREEMENTS
        else []
    )
    return [
        *rows,
        *duplicate_rows,
        *conflicting_rows,
        null_row,
        null_row,
        *malformed_rows,
    ]


def _make_edge_case_responses(rows: list[dict]) -> list[dict]:
    """Build an extra slice of edge-case responses for each run, plus a newer run with no valid response."""
    plans = [
        {
            "id_plano_acao": "0042",
            RECIPIENT_COLUMN: int(MEMBER_TAX_IDS[1]),
            "prioritario": "true",
            "a.b": [[], {"c": None}],
        },
        {},
    ]
    events = [
        {"id_plano_acao": 42, "id_historico": "x", "situacao": 7},
        {"id_plano_acao": "42.0", "id_historico": True},
    ]
    pages = [
        ("plano_acao", 0, json.dumps(plans)),
        (
            "plano_acao",
            1,
            '[{"id_plano_acao": 42, "valor_total": 14028003.575, "fundo": [1e+20, 1.10]}]',
        ),
        ("plano_acao", 2, " [ ] "),
        ("plano_acao_historico", 0, json.dumps(events * 2)),
        ("plano_acao_historico", 1, '[{"id_plano_acao": 42}] trailing'),
        ("plano_acao_historico", 2, "[null]"),
        ("plano_acao_historico", 3, "[{'id_plano_acao': 42}]"),
    ]
    run_timestamps = sorted({row["run_at"] for row in rows})
    template = rows[0] | {"slice_id": 10**6, "http_status": 200}
    extra_responses = [
        template
        | {"run_at": run_at, "endpoint": endpoint, "page_no": page_no, "body": body}
        for run_at in run_timestamps
        for endpoint, page_no, body in pages
    ]
    extra_responses.append(
        template
        | {"run_at": run_timestamps[-1] + timedelta(days=7), "page_no": 0, "body": None}
    )
    first_id = max(row["response_id"] for row in rows) + 1
    return [
        row | {"response_id": response_id}
        for response_id, row in enumerate(extra_responses, first_id)
    ]

"""Check queries against hand-computed results on small synthetic tables with ties, nulls and duplicate IDs."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import zip_longest

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cadinho.queries import bronze, dashboards, gold, medallion, quality
from cadinho.queries.inputs import ACCOUNTS, AGREEMENTS, RESPONSES
from cadinho.transfers import (
    AUDIT_COLUMN,
    BENEFICIARY_COLUMN,
    MEMBER_TAX_IDS,
    RECIPIENT_COLUMN,
)
from tests.support import ResponseLog, to_multiset, week_timestamp

MEMBER_TAX_ID = int(MEMBER_TAX_IDS[1])
START, END = date(2024, 1, 1), date(2025, 6, 21)


def at(month, day, hour=0):
    return datetime(2024, month, day, hour, tzinfo=UTC)


# Each entry lists the relevant column names, then the rows. Short rows are padded with nulls.
TABLES = {
    "plano_acao": (
        f"id_plano_acao id_programa {RECIPIENT_COLUMN} valor_total uf_ente_recebedor nome_ente_recebedor "
        "data_inicio_vigencia data_fim_vigencia",
        (1, 7, MEMBER_TAX_ID, 100, "pe ", "Recife", START, END),
        (1, 7, MEMBER_TAX_ID, 100, "pe ", "Recife", START, END),
        (2, 7, 5, 60, "PE", "b", START, END),
        (2, 9, 5, 40, "PE", " B ", None, START),
        (3, None, None, None, "", None, START, END),
        (None, -1, -1, 10),
    ),
    "programa": (
        "id_programa valor_global_programa orgao_programa",
        (7, 500, "A"),
        (7, 400, "B"),
        (-1,),
        (None, 1),
    ),
    "programa_beneficiario": (
        f"id_beneficiario_programa id_programa {BENEFICIARY_COLUMN} valor_beneficiario nome_beneficiario",
        (1, 7, "04.718.203/9001-61", 30, "Olinda"),
        (2, 7, "6", None, " "),
        (3, 7, "**6", 5, "Masked"),
    ),
    "plano_acao_meta": (
        "id_meta_plano_acao id_plano_acao valor_meta",
        *[(10, 1, 70), (10, 1, 70), (10, 1, 30), (20, 2, None), (30, 99, 5)],
    ),
    "plano_acao_meta_acao": (
        "id_acao id_meta_plano_acao valor_acao",
        *[(1, 10, 50), (1, 10, 50), (2, 20, 8), (3, 30, 5), (4, 40, 1), (5, None, 1)],
    ),
    "plano_acao_historico": (
        "id_historico id_plano_acao situacao data_historico",
        (5, 1, "A", at(1, 31)),
        (5, 1, "A", at(1, 31)),
        (2, 1, "C", at(1, 31, 2)),
        (None, 1, "B", at(1, 31, 2)),
        (3, 2, "A", at(2, 29, 18)),
        (4, 2, "B", at(3, 1)),
        (6, 2, None, at(4, 1)),
    ),
    "relatorio_gestao": (
        "id_relatorio_gestao id_plano_acao tipo_relatorio data_envio valor_executado",
        (11, 1, "FINAL", at(1, 31, 2), 20),
        (12, 1, "PARCIAL", at(1, 1), 90),
        (13, 1, "PARCIAL", at(5, 1), None),
        (21, 2, "FINAL", None, 3),
    ),
    "relatorio_gestao_analise": (
        "id_relatorio_gestao_analise id_relatorio_gestao resultado data_analise",
        *[
            (1, 11, "APROVADO", at(6, 1)),
            (2, 11, "REJEITADO", at(6, 1)),
            (3, 21, "aprovado"),
            (4, None),
        ],
    ),
    "relatorio_gestao_analise_responsavel": (
        "relatorio_gestao_analise_fk nome_responsavel",
        *[
            (1, "Ana  Lú"),
            (2, " ANA LÚ"),
            (2, "ana lú"),
            (3, "Ana Lú"),
            (4, "Rui"),
            (9, "Zé"),
            (1, " "),
        ],
    ),
    AGREEMENTS: (
        "id_plano_acao valor_termo situacao",
        *[
            ("1", "10,005"),
            ("1", "10,005"),
            (" 01 ", "10.005", "x"),
            ("1.0", "7"),
            ("2", "R$ 1"),
            ("2", None),
        ],
    ),
    ACCOUNTS: (
        f"id_plano_acao saldo {AUDIT_COLUMN}",
        *[
            ("1", "99", week_timestamp(1)),
            ("2", "0", week_timestamp(2)),
            ("2", "9" * 29, week_timestamp(2)),
            ("8", "1", week_timestamp(2)),
        ],
    ),
}

RESPONSE_LOG = (
    ResponseLog()
    .page("e", 0, '[{"a": 1, "a": "1", "b": null}, {}]')
    .page("e", 1, '[{"cut": 1}')
    .page("e", 0, [], run=1)
    .page("e", 0, [{"a": True, "B": [{"c": []}, 2]}, {"B": 1.5}], run=2)
)

EXPECTED = {
    dashboards.plan_summary: [
        (1, 100, 2, 100, 1, 50, 3, at(5, 1), "C"),
        (2, 60, 1, 0, 1, 8, 1, None, "B"),
        (3, None, 0, 0, 0, 0, 0, None, None),
    ],
    dashboards.amount_reconciliation: [
        ("plan", 2, 60, 1, 0, -60),
        ("goal", 10, 70, 1, 50, -20),
    ],
    dashboards.open_accountability: [
        (1, END, "rejected", 10),
        (2, END, "unreviewed", 10),
        (3, END, "no_report", 10),
    ],
    dashboards.transfer_totals: [
        ("state_year", "PE", 2024, 2, 2, 160, 100),
        ("state_year", "PE", 0, 1, 1, 40, 0),
        ("state_year", "ND", 2024, 1, 0, 0, 0),
        ("state_year", "ND", 0, 1, 1, 10, 0),
        ("state", "PE", -1, 3, 2, 200, 100),
        ("state", "ND", -1, 2, 1, 10, 0),
        ("all", "ALL", -1, 5, 3, 210, 100),
    ],
    dashboards.top_recipients: [
        ("PE", 1, 5, 2, 100, 0.5),
        ("PE", 2, MEMBER_TAX_ID, 1, 100, 0.5),
        ("ND", 1, -1, 1, 10, 1.0),
    ],
    dashboards.programme_uptake: [(7, 500, 35, 160, 2, 1), (-1, None, 0, 10, 0, 0)],
    dashboards.status_transitions: [
        ("A", "B", 2, 2, 4.0, 4.0),
        ("B", "C", 1, 1, 0.0, 0.0),
    ],
    dashboards.monthly_backlog: [
        (date(2024, month, 1), status, 1)
        for month, status in [(1, "C"), (2, "C"), (2, "A"), (3, "C"), (3, "B")]
    ],
    dashboards.status_at_report: [
        (11, 1, at(1, 31, 2), "C", at(1, 31, 2)),
        (12, 1, at(1, 1), None, None),
        (13, 1, at(5, 1), "C", at(1, 31, 2)),
    ],
    dashboards.signer_workload: [("ana lú", 3, 1, 2, at(6, 1)), ("rui", 1, 0, 0, None)],
    dashboards.star_schema: [
        ("plan", 1, 100, MEMBER_TAX_ID, MEMBER_TAX_ID, "Olinda", 7, 7, "B"),
        ("plan", 2, 60, 5, 5, "B", 7, 7, "B"),
        ("plan", 2, 40, 5, 5, "B", -2, None, None),
        ("plan", 3, None, -2, None, None, -2, None, None),
        ("plan", None, 10, -1, -1, None, -1, -1, None),
        ("allocation", 1, 30, MEMBER_TAX_ID, MEMBER_TAX_ID, "Olinda", 7, 7, "B"),
        ("allocation", 2, None, 6, 6, None, 7, 7, "B"),
        ("allocation", 3, 5, -2, None, None, 7, 7, "B"),
    ],
    dashboards.fund_execution: [
        (1, 100, Decimal("20.02"), 20, None, 0),
        (2, 60, None, 3, 0, 2),
        (3, None, None, None, None, 0),
    ],
    quality.link_integrity: [
        ("plano_acao_historico", "plano_acao", 7, 0, 0, 0, 1, 4),
        ("plano_acao_meta", "plano_acao", 5, 0, 1, 1, 1, 3),
        ("plano_acao_meta_acao", "plano_acao_meta", 6, 1, 1, 1, 0, 2),
        ("programa", "programa_beneficiario", 4, 1, 1, 1, 0, 2),
        ("relatorio_gestao", "plano_acao", 4, 0, 0, 0, 1, 3),
        ("relatorio_gestao_analise", "relatorio_gestao", 4, 1, 0, 0, 2, 2),
        (
            "relatorio_gestao_analise_responsavel",
            "relatorio_gestao_analise",
            7,
            0,
            1,
            1,
            0,
            2,
        ),
    ],
    quality.key_conflicts: [
        ("plano_acao", 6, 1, 3, 1, 1),
        ("plano_acao_historico", 7, 1, 5, 1, 0),
        ("plano_acao_meta", 5, 0, 3, 1, 1),
        ("plano_acao_meta_acao", 6, 0, 5, 1, 0),
        ("programa", 4, 1, 2, 0, 1),
        ("programa_beneficiario", 3, 0, 3, 0, 0),
        ("relatorio_gestao", 4, 0, 4, 0, 0),
        ("relatorio_gestao_analise", 4, 0, 4, 0, 0),
    ],
    gold.dropped_actions: [
        (2, 20, 8, "not_member"),
        (3, 30, 5, "no_plan"),
        (4, 40, 1, "no_goal"),
        (5, None, 1, "null_link"),
    ],
    bronze.key_discovery: [
        ("e", "a", 4, 2, 0, 1, 0, 1, 0),
        ("e", "b", 4, 1, 1, 0, 0, 0, 0),
        ("e", "B", 4, 2, 0, 0, 1, 0, 1),
    ],
    bronze.schema_drift: [
        ("e", week_timestamp(2), "b", week_timestamp(0), "removed", 1),
        ("e", week_timestamp(2), "B", week_timestamp(0), "added", 2),
    ],
    bronze.nested_paths: [
        ("e", "$.a", 1, 2, 2),
        ("e", "$.b", 1, 1, 1),
        ("e", "$.B", 1, 2, 1),
        ("e", "$.B[]", 2, 2, 1),
        ("e", "$.B[].c", 3, 1, 0),
    ],
}


@pytest.fixture(scope="module")
def small_dir(spark, data_root, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("small")
    for table, (columns, *rows) in TABLES.items():
        records = [
            {AUDIT_COLUMN: week_timestamp(0)} | dict(zip_longest(columns.split(), row))
            for row in rows
        ]
        schema = pq.read_schema(data_root / "sf0.001" / f"{table}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table}.parquet"
        )
    return write_responses(spark, data_dir, RESPONSE_LOG)


def write_responses(spark, data_dir, log):
    log.frame(spark).write.parquet(str(data_dir / f"{RESPONSES}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, small_dir, query):
    assert to_multiset(query(spark, small_dir)) == to_multiset(EXPECTED[query])


def test_member_history_ignores_name_collisions_from_unused_fields(spark, tmp_path):
    plan = {
        "id_plano_acao": 1,
        RECIPIENT_COLUMN: MEMBER_TAX_ID,
        "a b": 1,
        "a-b": 2,
        "Data Atualizacao": 3,
    }
    event = {
        "id_plano_acao": "01",
        "SITUACAO": "other",
        "situacao": "ENVIADO",
        AUDIT_COLUMN: "theirs",
    }
    log = ResponseLog().scan("plano_acao", [plan]).scan("plano_acao_historico", [event])
    history_df = medallion.member_history(spark, write_responses(spark, tmp_path, log))
    assert to_multiset(history_df) == to_multiset(
        [(1, None, "ENVIADO", None, week_timestamp(0))]
    )


def test_query_raises_when_required_table_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(medallion.HISTORY_TYPES, "situacao", "made-up type")
    log = ResponseLog().scan("plano_acao_historico", [{"situacao": "ENVIADO"}])
    with pytest.raises(RuntimeError, match="silver plano_acao_historico"):
        medallion.member_history(spark, write_responses(spark, tmp_path, log))


def test_each_run_overwrites_catalog_data_and_schema_unless_table_fails(
    spark, tmp_path
):
    plans = "plano_acao"
    goals = "plano_acao_meta"
    key = "id_plano_acao"
    log = (
        ResponseLog()
        .scan(plans, [{key: 1, RECIPIENT_COLUMN: MEMBER_TAX_ID, "Old": 1}])
        .scan(goals, [{key: 1}, {key: 2}])
    )
    log.scan(
        plans, [{RECIPIENT_COLUMN: MEMBER_TAX_ID, AUDIT_COLUMN: 1}, {}], run=1
    ).scan(goals, [{"A": 1, "a": 2}], run=1)
    assert to_multiset(
        medallion.catalog_runs(spark, write_responses(spark, tmp_path, log), "by_hand")
    ) == to_multiset(
        [
            (
                week_timestamp(0),
                "bronze",
                plans,
                1,
                ["Old", RECIPIENT_COLUMN, key],
                week_timestamp(0),
            ),
            (
                week_timestamp(0),
                "silver",
                plans,
                1,
                [RECIPIENT_COLUMN, key, "old"],
                week_timestamp(0),
            ),
            (
                week_timestamp(0),
                "gold",
                plans,
                1,
                [RECIPIENT_COLUMN, key, "old"],
                week_timestamp(0),
            ),
            (week_timestamp(0), "bronze", goals, 2, [key], week_timestamp(0)),
            (week_timestamp(0), "silver", goals, 2, [key], week_timestamp(0)),
            (week_timestamp(0), "gold", goals, 1, [key], week_timestamp(0)),
            (
                week_timestamp(1),
                "bronze",
                plans,
                2,
                [RECIPIENT_COLUMN, AUDIT_COLUMN],
                week_timestamp(1),
            ),
            (
                week_timestamp(1),
                "silver",
                plans,
                2,
                [RECIPIENT_COLUMN, AUDIT_COLUMN],
                week_timestamp(1),
            ),
            (
                week_timestamp(1),
                "gold",
                plans,
                1,
                [RECIPIENT_COLUMN, AUDIT_COLUMN],
                week_timestamp(1),
            ),
            (week_timestamp(1), "bronze", goals, 1, ["A", "a"], week_timestamp(1)),
            (week_timestamp(1), "silver", goals, 2, [key], week_timestamp(0)),
            (week_timestamp(1), "gold", goals, 0, [key], None),
        ]
    )
    assert spark.table(f"silver_by_hand.{plans}").count() == 2

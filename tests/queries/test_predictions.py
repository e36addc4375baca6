"""Evaluate the models on holdout reports submitted after the cutoff, whose reviews are excluded from training."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cadinho.models import reports, segments
from cadinho.queries import predictions
from cadinho.queries.inputs import read_table, read_tables
from cadinho.session import create_small_dataframe
from tests.support import to_multiset, run_duckdb_sql

OUTCOMES_SQL = """
SELECT id_relatorio_gestao, sent >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AS held_out, rejected,
       reviewed < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS known, (epoch(reviewed) - epoch(sent)) / 86400 AS days
FROM (SELECT id_relatorio_gestao, min(data_envio) AS sent FROM relatorio_gestao GROUP BY ALL)
LEFT JOIN (SELECT id_relatorio_gestao, max((resultado = 'REJEITADO')::INT) AS rejected, min(data_analise) AS reviewed
           FROM relatorio_gestao_analise GROUP BY ALL) USING (id_relatorio_gestao)
WHERE id_relatorio_gestao IS NOT NULL AND sent IS NOT NULL
"""
RECIPIENT_FEATURES_SQL = """
SELECT cnpj_ente_recebedor_plano_acao AS tax_id, ln(1 + count(*)),
       coalesce(ln(1 + avg(valor_total) FILTER (WHERE valor_total > 0)), 0)
FROM (SELECT DISTINCT * FROM plano_acao) WHERE tax_id IS NOT NULL GROUP BY tax_id
"""


def join_outcomes(scores, outcomes):
    scores = scores.toPandas()
    assert sorted(scores.id_relatorio_gestao) == sorted(
        outcomes[outcomes.held_out].id_relatorio_gestao
    )
    return scores.merge(outcomes)


def test_rejection_risk_meets_auc_threshold(spark, data_root):
    data_dir = data_root / "sf0.01"
    outcomes = run_duckdb_sql(OUTCOMES_SQL, data_dir).to_pandas()
    scored = join_outcomes(predictions.rejection_risk(spark, str(data_dir)), outcomes)
    assert scored.risk.between(0, 1).all()
    rejected_risks, accepted_risks = (
        scored[scored.rejected == label].risk.to_numpy() for label in (1, 0)
    )
    roc_auc = (
        np.sign(np.subtract.outer(rejected_risks, accepted_risks)).mean() + 1
    ) / 2
    assert roc_auc >= 0.70


def test_review_delay_outperforms_median_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    outcomes = run_duckdb_sql(OUTCOMES_SQL, data_dir).to_pandas()
    scored = join_outcomes(predictions.review_delay(spark, str(data_dir)), outcomes)
    assert scored.predicted_days.between(0, 1000).all()
    delays = scored.query("days >= 0")
    median = outcomes.query("days >= 0 and known == True").days.median()
    assert (delays.predicted_days - delays.days).abs().mean() <= 0.75 * (
        median - delays.days
    ).abs().mean()


@pytest.mark.parametrize("model", [reports.rejection_risk, reports.review_delay])
def test_holdout_reviews_do_not_leak_into_scores(spark, rough_dir, model):
    table_names = (
        "relatorio_gestao",
        "relatorio_gestao_analise",
        "plano_acao",
        "programa",
    )
    tables = read_tables(spark, str(rough_dir), *table_names)
    scores = model(*tables.values(), predictions.CUTOFF).collect()
    assert all(score is not None for _, score in scores)

    # Mark every holdout report's reviews as rejected and backdate them to well before the cutoff.
    is_holdout = col(reports.REPORT).isin([report_id for report_id, _ in scores])
    tables["relatorio_gestao_analise"] = tables["relatorio_gestao_analise"].withColumns(
        {
            "resultado": when(is_holdout, "REJEITADO").otherwise(col("resultado")),
            "data_analise": when(
                is_holdout, predictions.CUTOFF.replace(year=2022)
            ).otherwise(col("data_analise")),
        }
    )
    assert to_multiset(model(*tables.values(), predictions.CUTOFF)) == to_multiset(
        scores
    )


def predict_risks(spark, training_rows, holdout_rows):
    """Return rejection risks for synthetic holdout reports. Rows are (agency, spend ratio, days late, rejected)."""
    rows = [
        (n, n >= len(training_rows), *row)
        for n, row in enumerate([*training_rows, *holdout_rows])
    ]
    df = create_small_dataframe(
        spark,
        rows,
        "id long, new boolean, orgao_programa string, spent int, late int, bad boolean",
    )
    input_df = df.coalesce(1).selectExpr(
        *(f"id AS {key}" for key in (reports.REPORT, reports.PLAN, reports.PROGRAMME)),
        "orgao_programa",
        "spent AS valor_executado",
        "1 AS valor_total",
        "'FINAL' AS tipo_relatorio",
        "if(bad, 'REJEITADO', 'APROVADO') AS resultado",
        "timestamp(if(new, '2024-06-01', '2023-06-01')) AS data_envio",
        "data_envio AS data_analise",
        "date_sub(data_envio, late) AS data_fim_vigencia",
    )
    return [
        risk
        for _, risk in sorted(
            reports.rejection_risk(*[input_df] * 4, predictions.CUTOFF).collect()
        )
    ]


def test_outliers_increase_risk_with_small_training_set(spark):
    training_rows = [("a", 2 * (n % 2), 100 * (n % 2), n % 2 == 1) for n in range(19)]
    cases = [(0, 0), (2, 0), (9, 0), (0, 400), (0, 800)]
    baseline, overspent, very_overspent, late, very_late = predict_risks(
        spark, training_rows, [("a", *case, None) for case in cases]
    )
    assert (
        baseline < 0.1
        and baseline < overspent < very_overspent
        and baseline < late <= very_late
    )


def test_rare_agency_affects_risk(spark):
    training_rows = [(f"agency {n}", 1, 0, False) for n in range(200)] * 2 + [
        ("rare", 1, 0, True)
    ]
    rare_risk, unseen_risk = predict_risks(
        spark, training_rows, [("rare", 1, 0, None), (None, 1, 0, None)]
    )
    assert rare_risk > 0.5 > unseen_risk


def test_segments_have_low_within_cluster_variance(spark, rough_dir):
    segments_df = predictions.recipient_segments(spark, str(rough_dir))
    assert to_multiset(segments_df.drop("segment")) == to_multiset(
        run_duckdb_sql(RECIPIENT_FEATURES_SQL, rough_dir)
    )
    recipients = segments_df.toPandas()
    features = recipients[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    within_cluster_sse = (
        ((scaled - scaled.groupby(recipients.segment).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert set(recipients.segment) == set(range(5))
    assert within_cluster_sse <= 0.40 * (scaled**2).sum().sum()


def test_single_recipient_is_assigned_a_segment(spark, rough_dir):
    single_plan_df = read_table(spark, str(rough_dir), "plano_acao").dropna().limit(1)
    assert [
        row.segment for row in segments.recipient_segments(single_plan_df).collect()
    ] == [0]


@pytest.mark.parametrize(
    "query",
    [
        predictions.rejection_risk,
        predictions.review_delay,
        predictions.recipient_segments,
    ],
)
def test_empty_tables(spark, empty_dir, query):
    assert query(spark, str(empty_dir)).collect() == []

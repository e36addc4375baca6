from pyspark.sql.functions import lit

from cadinho.marts import workload
from cadinho.operators.skew import splittable_join
from tests.support import to_multiset


def test_avoids_join_fan_out_for_report_with_many_reviews_and_plans(spark, monkeypatch):
    joined_dfs = []
    monkeypatch.setattr(
        workload,
        "splittable_join",
        lambda *args: joined_dfs.append(splittable_join(*args)) or joined_dfs[-1],
    )
    report_id = lit(1).alias(workload.REPORT)
    signatures_df = spark.range(1000).selectExpr(
        "id AS relatorio_gestao_analise_fk", "'Ana' AS nome_responsavel"
    )
    review_results_df = spark.range(1000).selectExpr(
        f"id AS {workload.REVIEW}", "'' AS resultado", "1 AS data_analise"
    )
    reviews_df = review_results_df.select("*", report_id)
    reports_df = spark.range(1000).toDF(workload.PLAN).select("*", report_id)
    assert to_multiset(
        workload.signer_workload(signatures_df, reviews_df, reports_df)
    ) == to_multiset([("ana", 1000, 0, 1000, 1)])
    assert max(df.count() for df in joined_dfs) == 1000

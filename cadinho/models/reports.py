"""Predict rejection risk and time to first review for management reports.

Both models train on data known before a cutoff and score reports submitted at or after it. This prevents label
leakage: the reviews of a scored report never influence any score.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    datediff,
    exp,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    signum,
    when,
)

from cadinho.functions.calendar import MICROS_PER_DAY, micros_between, utc_date
from cadinho.operators.skew import splittable_join
from cadinho.session import stage

REPORT = "id_relatorio_gestao"
PLAN = "id_plano_acao"
PROGRAMME = "id_programa"
CATEGORIES = ("tipo_relatorio", "orgao_programa")

# A small ridge penalty keeps coefficients finite for rare categories and perfectly separable labels.
RIDGE_PENALTY = 1e-4
# Distributed floating-point sums vary slightly between runs, so scores are rounded for reproducibility.
SCORE_DIGITS = 6


def rejection_risk(
    reports: DataFrame,
    reviews: DataFrame,
    plans: DataFrame,
    programmes: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Predict the probability (`risk`) that any review rejects a report, using logistic regression."""
    labels = (
        reviews.filter((col("data_analise") < cutoff) & col("resultado").isNotNull())
        .groupBy(REPORT)
        .agg(expr("double(bool_or(resultado = 'REJEITADO')) AS label"))
    )
    examples = report_features(reports, plans, programmes).join(labels, REPORT, "left")
    numeric_cols = ["share_spent", "share_unknown", "years_late"]
    scores = _fit_and_score(
        examples,
        cutoff,
        numeric_cols,
        LogisticRegression(regParam=RIDGE_PENALTY),
        _logistic,
        prior=0.5,
    )
    return scores.select(REPORT, F.round("prediction", SCORE_DIGITS).alias("risk"))


def review_delay(
    reports: DataFrame,
    reviews: DataFrame,
    plans: DataFrame,
    programmes: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Predict the number of days until a report's first review (`predicted_days`).

    Delays are skewed and scale with agency and report type, so the model is linear in the log-transformed delay.
    This targets the median delay, which keeps the absolute error low.
    """
    first_reviews = (
        reviews.filter(col("data_analise") < cutoff)
        .groupBy(REPORT)
        .agg(F.min("data_analise").alias("reviewed_at"))
    )
    delay_days = micros_between("sent_at", "reviewed_at") / MICROS_PER_DAY
    examples = (
        report_features(reports, plans, programmes)
        .join(first_reviews, REPORT, "left")
        .withColumn("label", when(delay_days >= 0, log1p(delay_days)))
    )
    scores = _fit_and_score(
        examples,
        cutoff,
        [],
        LinearRegression(regParam=RIDGE_PENALTY),
        lambda x: x,
        prior=0.0,
    )
    predicted_days = greatest(expm1("prediction"), lit(0.0))
    return scores.select(
        REPORT, F.round(predicted_days, SCORE_DIGITS).alias("predicted_days")
    )


def report_features(
    reports: DataFrame, plans: DataFrame, programmes: DataFrame
) -> DataFrame:
    """Build one feature row per submitted report from its first submission. Features are never null."""
    first_submissions = (
        reports.dropna(subset=[REPORT, "data_envio"])
        .groupBy(REPORT)
        .agg(
            expr(
                f"min(struct(data_envio AS sent_at, {PLAN}, tipo_relatorio, valor_executado)) AS first"
            )
        )
        .select(REPORT, "first.*")
    )
    plan_attrs = plans.groupBy(PLAN).agg(
        *(
            F.max(name).alias(name)
            for name in (PROGRAMME, "valor_total", "data_fim_vigencia")
        )
    )
    agencies = programmes.groupBy(PROGRAMME).agg(
        F.max("orgao_programa").alias("orgao_programa")
    )
    enriched = splittable_join(
        splittable_join(first_submissions, plan_attrs, PLAN, "left"),
        agencies,
        PROGRAMME,
        "left",
    )

    share_spent = _dampen_outliers(
        expr("try_divide(double(valor_executado), double(valor_total))")
    )
    years_late = greatest(
        datediff(utc_date("sent_at"), "data_fim_vigencia") / 365, lit(0.0)
    )
    return enriched.select(
        REPORT,
        "sent_at",
        coalesce(share_spent, lit(0.0)).alias("share_spent"),
        share_spent.isNull().cast("double").alias("share_unknown"),
        _dampen_outliers(years_late).alias("years_late"),
        *(concat_ws("=", lit(name), name).alias(name) for name in CATEGORIES),
    )


def _dampen_outliers(value: Column) -> Column:
    """Apply a signed log transform, which preserves order and keeps outliers from dominating the fit."""
    return signum(value) * log1p(F.abs(value))


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_and_score(
    examples: DataFrame,
    cutoff: datetime,
    numeric_cols: list[str],
    estimator: Estimator,
    inverse_link: Callable[[Column], Column],
    prior: float,
) -> DataFrame:
    """Fit a linear model on labelled reports submitted before `cutoff` and score those submitted at or after it.

    Each category has its own coefficient. If all training labels are equal, `prediction` is that label; if there
    are no labels, it is `prior`.
    """
    examples = stage(
        examples.select(REPORT, "sent_at", "label", *CATEGORIES, *numeric_cols)
    )
    training_df = examples.filter((col("sent_at") < cutoff) & col("label").isNotNull())
    scoring_df = examples.filter(col("sent_at") >= cutoff)
    min_label, max_label = training_df.selectExpr("min(label)", "max(label)").first()
    if min_label == max_label:
        return scoring_df.withColumn(
            "prediction", lit(prior if min_label is None else min_label)
        )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORIES]
        for suffix in ("index", "indicators")
    )
    stages = [
        StringIndexer(
            inputCols=[*CATEGORIES], outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"),
        estimator,
    ]
    indexer, *_, model = Pipeline(stages=stages).fit(training_df).stages
    # Score with column expressions: the fitted model references its session, which is not always serialisable.
    weights = iter(model.coefficients.toArray().tolist())
    terms = [col(name) * next(weights) for name in numeric_cols]
    for index_col, categories in zip(index_cols, indexer.labelsArray):
        terms.append(
            lit([*(next(weights) for _ in categories), 0.0])[col(index_col).cast("int")]
        )
    return indexer.transform(scoring_df).withColumn(
        "prediction", inverse_link(sum(terms, lit(model.intercept)))
    )

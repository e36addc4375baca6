"""Star schema for dashboards: plan and allocation fact tables with shared recipient and programme dimensions.

Dimensions are keyed by tax id or programme id, so keys are stable across refreshes. Each dimension also has one
*unknown member* row with an unused negative key, for facts whose foreign key is null, invalid or unmatched.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from cadinho.functions.tax_ids import restore_tax_id
from cadinho.operators.combine import labelled_union, union_all
from cadinho.operators.skew import deduplicate_rows, splittable_join
from cadinho.session import (
    run_concurrently,
    create_small_dataframe,
    stage,
    staging_folder,
)
from cadinho.sources.tables import TableSource, TableStore
from cadinho.transfers import BENEFICIARY_COLUMN, RECIPIENT_COLUMN

FACTS = {"plan": "fact_plan", "allocation": "fact_allocation"}
RECIPIENTS = "dim_recipient"
PROGRAMMES = "dim_programme"
SURROGATE_KEYS = {RECIPIENTS: "recipient_key", PROGRAMMES: "programme_key"}


def publish_star(
    plans: DataFrame, allocations: DataFrame, programmes: DataFrame, gold: TableStore
) -> None:
    """Overwrite the dimension and fact tables, then raise unless every fact matches exactly one row per dimension."""
    spark = gold.spark
    with staging_folder(spark, "facts") as folder:
        facts = stage(_build_facts(plans, allocations), folder, "kind")
        agencies = programmes.groupBy("id_programa").agg(
            F.max("orgao_programa").alias("agency")
        )
        dimensions = [
            (RECIPIENTS, _build_recipient_dimension(facts), "tax_id"),
            (PROGRAMMES, agencies, "id_programa"),
        ]
        unknown_recipient, unknown_programme = run_concurrently(
            spark, lambda dim: _publish_dimension(gold, *dim), dimensions
        )
        keyed_facts = splittable_join(
            facts, gold.read(PROGRAMMES), "id_programa", "left"
        ).select(
            "kind",
            "source_id",
            "amount",
            coalesce("tax_id", unknown_recipient).alias("recipient_key"),
            coalesce("programme_key", unknown_programme).alias("programme_key"),
        )
        run_concurrently(
            spark,
            lambda kind: gold.replace(
                FACTS[kind], keyed_facts.filter(f"kind = '{kind}'").drop("kind")
            ),
            FACTS,
        )
    if (violation := find_broken_references(gold).first()) is not None:
        raise ValueError(
            f"{violation.facts} facts find {violation.matches} rows for key {violation.key} in {violation.dimension}"
        )


def find_broken_references(gold: TableSource) -> DataFrame:
    """Return each `dimension` and `key` that facts reference but that does not match exactly one dimension row."""
    facts = _read_facts(gold)

    def union_keys(dimension: str, key: str) -> DataFrame:
        fact_keys = facts.selectExpr(f"{key} AS key", "true AS is_fact")
        return fact_keys.union(gold.read(dimension).selectExpr(key, "false"))

    return (
        labelled_union(
            {
                dimension: union_keys(dimension, key)
                for dimension, key in SURROGATE_KEYS.items()
            },
            "dimension",
        )
        .groupBy("dimension", "key")
        .agg(
            expr("count_if(is_fact) AS facts"), expr("count_if(NOT is_fact) AS matches")
        )
        .filter("facts > 0 AND matches <> 1")
    )


def read_star(gold: TableSource) -> DataFrame:
    """Read all stored facts joined to both dimensions."""
    df = _read_facts(gold)
    for dimension, key in SURROGATE_KEYS.items():
        df = splittable_join(df, gold.read(dimension), key)
    return df.select(
        "kind",
        "source_id",
        "amount",
        *(name for table in SURROGATE_KEYS for name in gold.columns(table)),
    )


def _build_facts(plans: DataFrame, allocations: DataFrame) -> DataFrame:
    def deduplicate_facts(df: DataFrame, *columns: str) -> DataFrame:
        return deduplicate_rows(df, *columns, "id_programa").toDF(
            "source_id", "amount", "tax_id", "name", "id_programa"
        )

    plan_facts = deduplicate_facts(
        plans, "id_plano_acao", "valor_total", RECIPIENT_COLUMN, "nome_ente_recebedor"
    )
    allocation_facts = deduplicate_facts(
        allocations,
        "id_beneficiario_programa",
        "valor_beneficiario",
        BENEFICIARY_COLUMN,
        "nome_beneficiario",
    ).withColumn("tax_id", restore_tax_id(col("tax_id")).cast("bigint"))
    return labelled_union({"plan": plan_facts, "allocation": allocation_facts}, "kind")


def _build_recipient_dimension(facts: DataFrame) -> DataFrame:
    """Return each tax id with its most frequent name, breaking ties by the lexicographically smallest."""
    name_counts = facts.groupBy(
        "tax_id", expr("nullif(trim(name), '') AS name")
    ).count()
    most_common_name = expr(
        "min(struct(-count AS rank, name)) FILTER (WHERE name IS NOT NULL).name AS recipient_name"
    )
    return name_counts.groupBy("tax_id").agg(most_common_name)


def _publish_dimension(
    gold: TableStore, table: str, df: DataFrame, natural_key: str
) -> Column:
    """Write the rows with a non-null `natural_key` plus the unknown member row, and return the unknown member's key."""
    keyed_df = df.dropna(subset=natural_key).select(
        col(natural_key).alias(SURROGATE_KEYS[table]), "*"
    )
    used_keys = df.filter(col(natural_key) < 0).select(col(natural_key).alias("key"))
    candidate_keys = used_keys.selectExpr("try_subtract(key, 1) AS key").union(
        create_small_dataframe(gold.spark, [[-1]], "key bigint")
    )
    (unknown_key,) = candidate_keys.subtract(used_keys).agg(F.max("key")).first()
    gold.replace(
        table,
        union_all(
            [
                keyed_df,
                create_small_dataframe(
                    gold.spark, [[unknown_key]], f"{SURROGATE_KEYS[table]} bigint"
                ),
            ]
        ),
    )
    return lit(unknown_key)


def _read_facts(gold: TableSource) -> DataFrame:
    return labelled_union(
        {kind: gold.read(table) for kind, table in FACTS.items()}, "kind"
    )

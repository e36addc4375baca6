"""Queries that filter the typed tables to member records and publish them to Gold."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from cadinho.lineage import Lineage, ParentLink, RootFilter
from cadinho.operators.combine import labelled_union, row_counts
from cadinho.operators.integrity import link_types, trace_to_root
from cadinho.operators.narrowing import (
    is_member,
    semi_join_parent,
    filter_members,
    get_parent_keys,
    parse_padded_integer,
)
from cadinho.plans.gold import CascadeFilter, EmptyParentPolicy, build_gold_views
from cadinho.plans.report import (
    TableOutcome,
    TableStatus,
    publish_report,
    raise_on_failure,
)
from cadinho.queries.inputs import (
    ACCOUNTS,
    TYPED_LINEAGE,
    create_warehouse,
    read_with_schema,
    read_tables,
)
from cadinho.session import create_small_dataframe
from cadinho.sources.tables import ParquetFiles
from cadinho.transfers import (
    AUDIT_COLUMN,
    BENEFICIARY_COLUMN,
    LINEAGE,
    MEMBER_TAX_IDS,
    RECIPIENT_COLUMN,
)

# Demonstrates the cascade filter on a wholesale schema: from region down to line items, then up to parts and suppliers.
WHOLESALE_LINEAGE = Lineage(
    roots=(RootFilter("region", "r_name"),),
    links=(
        ParentLink("customer", "c_nationkey", "nation", "n_nationkey"),
        ParentLink("lineitem", "l_orderkey", "orders", "o_orderkey"),
        ParentLink("nation", "n_regionkey", "region", "r_regionkey"),
        ParentLink("orders", "o_custkey", "customer", "c_custkey"),
        ParentLink("part", "p_partkey", "lineitem", "l_partkey"),
        ParentLink("supplier", "s_suppkey", "lineitem", "l_suppkey"),
    ),
)


def plans(
    spark: SparkSession, data_dir: str, endpoint: str = "plano_acao"
) -> DataFrame:
    """Publish the action plans whose recipient is a member."""
    return _run_cascade(
        spark, data_dir, Lineage([RootFilter(endpoint, RECIPIENT_COLUMN)])
    ).gold.read(endpoint)


def beneficiaries(
    spark: SparkSession, data_dir: str, endpoint: str = "programa_beneficiario"
) -> DataFrame:
    """Publish the programme beneficiaries that are members."""
    return _run_cascade(
        spark, data_dir, Lineage([RootFilter(endpoint, BENEFICIARY_COLUMN)])
    ).gold.read(endpoint)


def plan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each table with a foreign key to the plans table, and count its rows per plan."""
    children = [link.table for link in LINEAGE.children("plano_acao")]
    gold = _run_cascade(spark, data_dir, LINEAGE.leading_to(*children)).gold
    plan_ids = labelled_union(
        {
            child: read_with_schema(gold, child, "id_plano_acao bigint")
            for child in children
        }
    )
    return plan_ids.groupBy("table_name", "id_plano_acao").agg(
        count("*").alias("gold_rows")
    )


def programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the programmes that have a member as a beneficiary."""
    return _refresh_and_read_child(spark, data_dir, "programa")


def report_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reviews of the members' management reports."""
    return _refresh_and_read_child(spark, data_dir, "relatorio_gestao_analise")


def report_review_signers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the signers of the members' management report reviews, three levels below the root table."""
    return _refresh_and_read_child(
        spark, data_dir, "relatorio_gestao_analise_responsavel"
    )


def goal_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the actions that belong to the goals of the members' plans."""
    return _refresh_and_read_child(spark, data_dir, "plano_acao_meta_acao")


def cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all Gold tables from both roots and return each table's depth, status, and Silver and Gold row counts."""
    return _compute_tier_counts(
        spark, data_dir, TYPED_LINEAGE, MEMBER_TAX_IDS, EmptyParentPolicy.SKIP
    )


def configured_cascade(
    spark: SparkSession, data_dir: str, region: str = "EUROPE"
) -> DataFrame:
    """Filter the wholesale tables to one region and return each table's depth and row counts before and after."""
    counts = _compute_tier_counts(
        spark, data_dir, WHOLESALE_LINEAGE, [region], EmptyParentPolicy.CLEAR
    )
    return counts.drop("status").withColumnRenamed("silver_rows", "source_rows")


def key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each Gold parent's distinct keys and its children's foreign key name, for filtering other tables."""
    links_by_parent = {link.parent: link for link in TYPED_LINEAGE.links}
    views = build_gold_views(
        ParquetFiles(spark, data_dir),
        LINEAGE.leading_to(*links_by_parent),
        MEMBER_TAX_IDS,
    )
    keys_by_parent = {
        parent: get_parent_keys(views[parent], link)
        .toDF("key_value")
        .withColumn("link_name", lit(link.column))
        for parent, link in links_by_parent.items()
    }
    gold = create_warehouse(spark).gold
    gold.replace("key_sets", labelled_union(keys_by_parent, "parent"))
    return gold.read("key_sets")


def dropped_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions excluded from Gold, with the reason: a null or orphaned foreign key, or a non-member plan."""
    tables = read_tables(
        spark, data_dir, "plano_acao", "plano_acao_meta", "plano_acao_meta_acao"
    )
    root = tables.pop("plano_acao")
    join_path = [(LINEAGE.rule(table), df) for table, df in tables.items()]
    reason_expr = """
        CASE WHEN id_meta_plano_acao IS NULL THEN 'null_link'
             WHEN links_followed = 0 THEN 'no_goal'
             WHEN links_followed = 1 THEN 'no_plan'
             WHEN links_followed = 2 THEN 'not_member' END AS reason"""
    traced = trace_to_root(
        root, is_member(root, RECIPIENT_COLUMN, MEMBER_TAX_IDS), join_path
    )
    return traced.selectExpr(
        "id_acao", "id_meta_plano_acao", "valor_acao", reason_expr
    ).filter("reason IS NOT NULL")


def mixed_key_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members' accounts, parsing their string plan ID into an integer join key.

    The key type mismatch is recorded in the `link_types` report.
    """
    all_plans, accounts = read_tables(spark, data_dir, "plano_acao", ACCOUNTS).values()
    link = LINEAGE.rule("plano_acao_dado_bancario")
    plan_key = parse_padded_integer(col(link.column))
    create_warehouse(spark).reports.replace(
        "link_types", link_types(accounts, all_plans, link, plan_key)
    )
    keyed_accounts = accounts.select(
        plan_key.alias("plan_key"),
        link.column,
        "id_dado_bancario",
        "situacao_conta",
        AUDIT_COLUMN,
    )
    plan_key_link = ParentLink(link.table, "plan_key", link.parent, link.key)
    return semi_join_parent(
        keyed_accounts,
        filter_members(all_plans, RECIPIENT_COLUMN, MEMBER_TAX_IDS),
        plan_key_link,
    )


def _run_cascade(spark: SparkSession, data_dir: str, lineage: Lineage) -> CascadeFilter:
    warehouse = create_warehouse(spark)
    job = CascadeFilter(
        ParquetFiles(spark, data_dir).prefetch(lineage.tables),
        warehouse.gold,
        lineage,
        MEMBER_TAX_IDS,
    )
    outcomes = job.refresh()
    publish_report(warehouse.reports, outcomes)
    raise_on_failure(outcomes)
    return job


def _refresh_and_read_child(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Refresh a table together with its ancestors and siblings, and read it from Gold."""
    link = LINEAGE.rule(table)
    job = _run_cascade(
        spark,
        data_dir,
        LINEAGE.leading_to(
            *(sibling.table for sibling in LINEAGE.children(link.parent))
        ),
    )
    ordered_fields = sorted(
        job.silver.read(table).schema, key=lambda field: field.name != link.column
    )
    return read_with_schema(job.gold, table, StructType(ordered_fields))


def _compute_tier_counts(
    spark: SparkSession,
    data_dir: str,
    lineage: Lineage,
    members: Sequence[str],
    on_empty_parent: EmptyParentPolicy,
) -> DataFrame:
    silver = ParquetFiles(spark, data_dir).prefetch(lineage.tables)
    warehouse = create_warehouse(spark)
    outcomes = CascadeFilter(
        silver, warehouse.gold, lineage, members, on_empty_parent
    ).refresh()
    publish_report(warehouse.reports, outcomes)
    non_failed_tables = (
        outcome.endpoint
        for outcome in outcomes
        if outcome.status is not TableStatus.FAILED
    )
    silver_counts = row_counts(
        {
            table: silver.read(table)
            for table in non_failed_tables
            if silver.exists(table)
        }
    )

    def build_summary_row(outcome: TableOutcome) -> tuple:
        table = outcome.endpoint
        return (
            table,
            lineage.depth(table),
            outcome.status,
            silver_counts.get(table),
            outcome.rows,
        )

    schema = "table_name string, depth int, status string, silver_rows bigint, gold_rows bigint"
    return create_small_dataframe(spark, map(build_summary_row, outcomes), schema)

"""Queries that extend or change the member list used to filter Gold."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cadinho.functions.repairs import state_code
from cadinho.marts import members
from cadinho.operators.combine import labelled_union
from cadinho.plans.gold import CascadeFilter, EmptyParentPolicy, refresh_by_label
from cadinho.plans.membership import apply_member_change
from cadinho.plans.report import raise_on_failure
from cadinho.queries.inputs import ACCOUNTS, TYPED_LINEAGE, create_warehouse, read_table
from cadinho.session import create_small_dataframe
from cadinho.sources.tables import ParquetFiles
from cadinho.transfers import BENEFICIARY_COLUMN, LINEAGE, MEMBER_STATE, MEMBER_TAX_IDS


def member_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold without the last member, then add that member and remove the first.

    Return the added, deleted and unchanged row counts per table.
    """
    silver = ParquetFiles(spark, data_dir)
    gold = create_warehouse(spark).gold
    initial_job = CascadeFilter(
        silver, gold, TYPED_LINEAGE, MEMBER_TAX_IDS[:-1], EmptyParentPolicy.CLEAR
    )
    raise_on_failure(initial_job.refresh())
    changes = apply_member_change(replace(initial_job, members=MEMBER_TAX_IDS[1:]))
    return create_small_dataframe(
        spark,
        changes,
        "table_name string, added_rows long, deleted_rows long, unchanged_rows long",
    )


def by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish plans, history, goals and actions partitioned by state, and count rows per state and table."""
    lineage = LINEAGE.leading_to("plano_acao_historico", "plano_acao_meta_acao")
    gold = create_warehouse(spark).gold
    state = state_code(col("uf_ente_recebedor"))
    raise_on_failure(
        refresh_by_label(
            ParquetFiles(spark, data_dir), gold, lineage, "state_code", state
        )
    )
    tables = gold.read_all(*lineage.tables)
    states = labelled_union(
        {table: df.select("state_code") for table, df in tables.items()}
    )
    return states.groupBy("state_code", "table_name").agg(count("*").alias("gold_rows"))


def state_members(
    spark: SparkSession, data_dir: str, state: str = MEMBER_STATE
) -> DataFrame:
    """Publish the plans and history of all beneficiaries in a state, and count rows per member."""
    silver = ParquetFiles(spark, data_dir)
    gold = create_warehouse(spark).gold
    tax_ids = members.members_of_state(silver.read("programa_beneficiario"), state)
    job = CascadeFilter(
        silver,
        gold,
        LINEAGE.leading_to("plano_acao_historico"),
        tax_ids,
        EmptyParentPolicy.CLEAR,
    )
    raise_on_failure(job.refresh())
    return members.member_activity(
        gold.read("plano_acao"), gold.read("plano_acao_historico")
    )


def missed_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find allocations excluded from Gold because a member's tax ID is punctuated, unpadded, masked or mistyped."""
    malformed = members.malformed_member_tax_ids(
        read_table(spark, data_dir, "programa_beneficiario"),
        BENEFICIARY_COLUMN,
        MEMBER_TAX_IDS,
    )
    allocation_columns = (
        "id_beneficiario_programa",
        "id_programa",
        BENEFICIARY_COLUMN,
        "valor_beneficiario",
    )
    return malformed.select("member", "spelling", *allocation_columns)


def onward_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all entities reachable from the members in the payment graph."""
    return members.downstream_recipients(
        read_table(spark, data_dir, "plano_acao"), MEMBER_TAX_IDS
    )


def shared_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax IDs into connected components by shared bank account.

    A member list that includes one tax ID should include the rest of its group.
    """
    return members.account_groups(read_table(spark, data_dir, ACCOUNTS))

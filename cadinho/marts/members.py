"""Identify candidates for a member list by state, payments, shared bank accounts and name matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    levenshtein,
    like,
    lit,
    translate,
    when,
)

from cadinho.functions.repairs import comparable_name, state_code
from cadinho.functions.shapes import matches
from cadinho.functions.tax_ids import (
    PUNCTUATION,
    is_valid_tax_id,
    pad_tax_id,
    restore_tax_id,
)
from cadinho.operators.fuzzy import fuzzy_match_names
from cadinho.operators.graphs import group_by_shared_values, find_reachable_nodes
from cadinho.operators.skew import splittable_join
from cadinho.session import create_small_dataframe
from cadinho.transfers import BENEFICIARY_COLUMN, PAYER_COLUMN, RECIPIENT_COLUMN

PLAN_ID = "id_plano_acao"
HOLDER_TAX_ID = "cnpj_titular"
ACCOUNT_COLUMNS = ["codigo_banco", "numero_agencia", "numero_conta"]

# A masked tax id with fewer visible digits would match too many entities to identify a member.
MIN_VISIBLE_DIGITS = 6


def members_of_state(beneficiaries: DataFrame, state: str) -> DataFrame:
    """Return the distinct tax ids of a state's beneficiaries, normalised and cast to bigint."""
    in_state = beneficiaries.filter(state_code(col("uf_beneficiario")) == state)
    return (
        in_state.select(
            restore_tax_id(col(BENEFICIARY_COLUMN)).try_cast("bigint").alias("tax_id")
        )
        .dropna()
        .distinct()
    )


def malformed_member_tax_ids(
    df: DataFrame, id_col: str, members: Sequence[str]
) -> DataFrame:
    """Return rows whose tax id is an inexact match for a member's, with that `member` and the match type (`spelling`).

    reformatted: only punctuation or leading zeros differ.
    masked: all digits not masked by `*` match.
    mistyped: one digit differs, and the tax id fails check-digit validation.
    """
    raw_id, member = col(id_col), col("member")
    normalised_id = restore_tax_id(raw_id)
    visible_digits = translate(raw_id, PUNCTUATION + "*", "")
    matches_mask = like(member, translate(raw_id, "*" + PUNCTUATION, "_"))
    match_type = (
        when(normalised_id == member, "reformatted")
        .when(
            matches(visible_digits, f"[0-9]{{{MIN_VISIBLE_DIGITS},}}") & matches_mask,
            "masked",
        )
        .when(
            (levenshtein(normalised_id, member, 1) == 1)
            & ~is_valid_tax_id(normalised_id),
            "mistyped",
        )
    )
    unmatched_ids = df.filter(~raw_id.isin(list(members))).select(id_col).distinct()
    candidates = unmatched_ids.withColumn(
        "member", explode(lit(list(members)))
    ).withColumn("spelling", match_type)
    return splittable_join(
        df, candidates.filter("spelling IS NOT NULL"), id_col
    ).select(*df.columns, "member", "spelling")


def member_activity(plans: DataFrame, history: DataFrame) -> DataFrame:
    """Count plan rows and plan history rows per recipient, keyed by a 14-digit `tax_id`."""
    plan_counts = plans.groupBy(RECIPIENT_COLUMN, PLAN_ID).agg(
        expr("count(*) AS plan_rows")
    )
    history_counts = history.groupBy(PLAN_ID).agg(expr("count(*) AS history_rows"))
    return (
        splittable_join(plan_counts, history_counts, PLAN_ID, "left")
        .groupBy(pad_tax_id(col(RECIPIENT_COLUMN)).alias("tax_id"))
        .agg(
            expr("sum(plan_rows) AS plan_rows"),
            expr("coalesce(sum(history_rows), 0) AS history_rows"),
        )
    )


def downstream_recipients(plans: DataFrame, members: Sequence[str]) -> DataFrame:
    """Return each `tax_id` reachable from a member in the payment graph, with its minimum `hops` and `origin` member."""
    edges = plans.selectExpr(
        f"{PAYER_COLUMN} AS source", f"{RECIPIENT_COLUMN} AS target"
    )
    start_nodes = create_small_dataframe(
        plans.sparkSession, ([int(member)] for member in members), "node bigint"
    )
    return find_reachable_nodes(edges, start_nodes).withColumnRenamed("node", "tax_id")


def account_groups(accounts: DataFrame) -> DataFrame:
    """Group account holders into connected components by shared bank accounts. Incomplete rows are ignored."""
    complete_accounts = accounts.filter(
        " AND ".join(f"{name} <> ''" for name in (HOLDER_TAX_ID, *ACCOUNT_COLUMNS))
    )
    return group_by_shared_values(complete_accounts, HOLDER_TAX_ID, ACCOUNT_COLUMNS)


def proposed_tax_ids(beneficiaries: DataFrame, plans: DataFrame) -> DataFrame:
    """Suggest values for missing or masked beneficiary tax ids by fuzzy-matching recipient names in the same state."""

    def prepare_for_matching(
        df: DataFrame, state_col: str, name_col: str, id_col: str
    ) -> DataFrame:
        normalised = df.select(
            comparable_name(col(state_col)), comparable_name(col(name_col)), id_col
        )
        return normalised.toDF("block", "name", "id")

    unresolved = beneficiaries.filter(
        f"coalesce({BENEFICIARY_COLUMN}, '') = '' OR contains({BENEFICIARY_COLUMN}, '*')"
    )
    name_matches = fuzzy_match_names(
        prepare_for_matching(
            unresolved, "uf_beneficiario", "nome_beneficiario", BENEFICIARY_COLUMN
        ),
        prepare_for_matching(
            plans, "uf_ente_recebedor", "nome_ente_recebedor", RECIPIENT_COLUMN
        ),
    )
    return name_matches.withColumnsRenamed(
        {"block": "state_code", "name": "entity_name", "id": "tax_id"}
    )

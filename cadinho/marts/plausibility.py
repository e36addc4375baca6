"""Plausibility checks for rows that are correctly typed but violate business rules."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cadinho.operators.combine import labelled_union
from cadinho.operators.rules import ValidationRules, find_violations
from cadinho.transfers import LINEAGE, PRIMARY_KEYS, PAYER_COLUMN, RECIPIENT_COLUMN

RULES = {
    "plano_acao": ValidationRules(
        {
            "ends_before_it_starts": "data_fim_vigencia < data_inicio_vigencia",
            "amount_not_positive": "valor_total <= 0",
            "pays_itself": f"{PAYER_COLUMN} = {RECIPIENT_COLUMN}",
        }
    ),
    "plano_acao_meta": ValidationRules(
        {"exceeds_its_plan": "valor_meta > planned"},
        LINEAGE.rule("plano_acao_meta"),
        {"planned": "max(valor_total)"},
    ),
    "plano_acao_meta_acao": ValidationRules(
        {"exceeds_its_goal": "valor_acao > planned"},
        LINEAGE.rule("plano_acao_meta_acao"),
        {"planned": "max(valor_meta)"},
    ),
    "relatorio_gestao": ValidationRules(
        {
            "spent_more_than_planned": "valor_executado > planned",
            "sent_before_the_plan_began": "unix_seconds(data_envio) < unix_date(began_on) * 86400L",
        },
        LINEAGE.rule("relatorio_gestao"),
        {"planned": "max(valor_total)", "began_on": "min(data_inicio_vigencia)"},
    ),
    "relatorio_gestao_analise": ValidationRules(
        {"dated_before_its_report": "data_analise < sent_at"},
        LINEAGE.rule("relatorio_gestao_analise"),
        {"sent_at": "min(data_envio)"},
    ),
}


def implausible_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name`, `rule` and `record_id` for each rule violation.

    If a parent id is duplicated, its child rows are validated against the most permissive parent value.
    """

    def validate_table(table: str, rules: ValidationRules) -> DataFrame:
        violations = find_violations(
            tables[table], rules, tables[rules.link.parent] if rules.link else None
        )
        return violations.select("rule", col(PRIMARY_KEYS[table]).alias("record_id"))

    return labelled_union(
        {table: validate_table(table, rules) for table, rules in RULES.items()}
    )

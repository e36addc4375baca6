"""Data quality rules that validate typed rows on their own or against their parent table."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, when

from cadinho.functions.names import column
from cadinho.lineage import ParentLink
from cadinho.operators.skew import splittable_join


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for one table, written in Spark SQL.

    broken_if: maps each rule name to its violation condition. A null result is not a violation.
    link: the relationship to the parent table, if any rule needs it.
    of_parent: maps each alias used in the conditions to an aggregate over the parent rows with the same join key.
    """

    broken_if: Mapping[str, str]
    link: ParentLink | None = None
    of_parent: Mapping[str, str] = field(default_factory=dict)


def find_violations(
    df: DataFrame, rules: ValidationRules, parent: DataFrame | None = None
) -> DataFrame:
    """Return each row once for every `rule` it violates, evaluating all rules in a single pass.

    The parent is first aggregated to one row per key, so duplicate keys cannot fan out the join.
    """
    enriched = df
    if rules.link:
        aggregates = (
            expr(aggregate).alias(name) for name, aggregate in rules.of_parent.items()
        )
        parent_values = parent.groupBy(
            column(rules.link.key).alias(rules.link.column)
        ).agg(*aggregates)
        enriched = splittable_join(df, parent_values, rules.link.column, "left")
    violations = array(
        *(when(expr(condition), name) for name, condition in rules.broken_if.items())
    )
    return enriched.select(
        explode(violations).alias("rule"), *map(column, df.columns)
    ).filter("rule IS NOT NULL")

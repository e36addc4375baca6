"""Run the Bronze, Silver and Gold tiers in order, from responses to published tables."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from cadinho.lineage import Lineage
from cadinho.plans.bronze import refresh_bronze, refresh_bronze_strictly
from cadinho.plans.gold import MissingKeyPolicy, CascadeFilter, EmptyParentPolicy
from cadinho.plans.report import TableOutcome, publish_report
from cadinho.plans.silver import TypingConfig, refresh_silver
from cadinho.sources.warehouse import Warehouse
from cadinho.transfers import MEMBER_TAX_IDS, SERVICE_LINEAGE


@dataclass(frozen=True)
class MedallionPipeline:
    """Runs a full refresh of the endpoints in `lineage`.

    Tiers exchange data only through stored tables, so each can run independently, and each is idempotent.
    `only` limits a tier to a subset of the endpoints. Reusing a `run_id` rebuilds only the tables that are
    unfinished or whose input has changed. A key missing from every record of a run produces no column;
    by default it is treated as null in every row, so it matches nothing.
    """

    warehouse: Warehouse
    lineage: Lineage = SERVICE_LINEAGE
    members: Sequence[str] = MEMBER_TAX_IDS
    typing: TypingConfig = TypingConfig()
    complete_runs_only: bool = False
    on_empty_parent: EmptyParentPolicy = EmptyParentPolicy.SKIP
    on_absent_key: MissingKeyPolicy = MissingKeyPolicy.CLEAR

    def run(
        self,
        responses: DataFrame,
        only: Collection[str] | None = None,
        run_id: str | None = None,
    ) -> list[TableOutcome]:
        """Refresh all tiers and publish the run report."""
        outcomes = [
            *self.bronze(responses, only, run_id),
            *self.silver(only, run_id),
            *self.gold(only, run_id),
        ]
        publish_report(self.warehouse.reports, outcomes)
        return outcomes

    def bronze(
        self,
        responses: DataFrame,
        only: Collection[str] | None = None,
        run_id: str | None = None,
    ) -> list[TableOutcome]:
        warehouse = self.warehouse
        endpoints = self._endpoints(only)
        if self.complete_runs_only:
            return refresh_bronze_strictly(
                responses, warehouse.bronze, warehouse.reports, endpoints, run_id
            )
        return refresh_bronze(responses, warehouse.bronze, endpoints, run_id)

    def silver(
        self, only: Collection[str] | None = None, run_id: str | None = None
    ) -> list[TableOutcome]:
        key_columns = {
            table: self.lineage.key_columns(table) for table in self.lineage.tables
        }
        typing_config = replace(self.typing, keys={**key_columns, **self.typing.keys})
        return refresh_silver(
            self.warehouse.bronze,
            self.warehouse.silver,
            self._endpoints(only),
            typing_config,
            run_id,
        )

    def gold(
        self, only: Collection[str] | None = None, run_id: str | None = None
    ) -> list[TableOutcome]:
        return self.cascade.refresh(only, run_id)

    @property
    def cascade(self) -> CascadeFilter:
        silver = self.warehouse.silver
        gold = self.warehouse.gold
        return CascadeFilter(
            silver,
            gold,
            self.lineage,
            self.members,
            self.on_empty_parent,
            self.on_absent_key,
        )

    def _endpoints(self, only: Collection[str] | None) -> list[str]:
        return self.lineage.tables if only is None else list(dict.fromkeys(only))

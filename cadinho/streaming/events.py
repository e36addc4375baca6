"""Streaming jobs for status events. Redelivered events are deduplicated, and late events are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from cadinho.functions.calendar import utc_date
from cadinho.operators.narrowing import semi_join_parent
from cadinho.sources.tables import TableStore
from cadinho.streaming.runner import append_batch
from cadinho.transfers import LINEAGE

HISTORY_TABLE = "plano_acao_historico"
DAILY_COUNTS_TABLE = "daily_status_counts"

# The deduplication key. State is keyed by all of these columns, so a plan with many events does not skew one partition.
EVENT_COLUMNS = ("id_plano_acao", "id_historico", "situacao", "data_historico")
EVENT_SCHEMA = "id_plano_acao bigint, id_historico bigint, situacao string, data_historico timestamp"


def feed_member_history(events: DataFrame, gold: TableStore) -> DataStreamWriter:
    """Append deduplicated events to Gold for the plans present in the Gold `plano_acao` table when the job starts."""
    link = LINEAGE.rule(HISTORY_TABLE)
    plans_df = gold.read(link.parent)
    plan_count = gold.row_count(link.parent)
    member_events_df = semi_join_parent(
        events.select(*EVENT_COLUMNS), plans_df, link, parent_rows=plan_count
    ).dropDuplicates()
    return member_events_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: append_batch(gold, HISTORY_TABLE, batch_df, batch_id)
    )


def count_by_day(events: DataFrame, gold: TableStore) -> DataStreamWriter:
    """Maintain event counts per UTC day and status in `daily_status_counts`. Late events count toward their event date."""
    counts_df = (
        events.select(*EVENT_COLUMNS)
        .filter("data_historico IS NOT NULL AND situacao IS NOT NULL")
        .dropDuplicates()
        .groupBy(utc_date("data_historico").alias("event_day"), "situacao")
        .agg(
            expr("count(*) AS event_count"),
            expr("max(data_historico) AS last_event_at"),
        )
    )
    return counts_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: gold.replace(DAILY_COUNTS_TABLE, batch_df)
    )

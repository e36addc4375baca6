"""Temperature sampling with the DataFrame API: flatten the token distribution across sources and sample to match it."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    log,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cadinho.llm.frames import (
    join_lookup,
    scratch,
    unused_column_name,
    text_or_empty,
    word_count,
)
from cadinho.operators.skew import splittable_join

# Each aggregation evaluates all midpoints reachable in seven bisection steps; three passes find the exponent to 5e-7.
_MIDPOINTS = 1 << 7
_SEARCH_PASSES = 3
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixTarget:
    """Target size and source balance of a data mixture.

    `budget` is the size as a multiple of the corpus token count. `entropy` is the entropy of the source weights as a
    fraction of that of uniform weights. `max_epochs` caps the passes over any source and takes priority over `entropy`.
    """

    budget: float = 1.0
    entropy: float = 1.0
    max_epochs: float = math.inf

    def __post_init__(self) -> None:
        if not (0 < self.budget <= self.max_epochs and 0 <= self.entropy <= 1):
            raise ValueError(
                "the budget must be positive and within max_epochs, and the entropy between 0 and 1"
            )


def sample_documents(
    documents: DataFrame, target: MixTarget, seed: int = 0
) -> DataFrame:
    """Return the rows sampled by `mix_sources`, with exactly the columns of `documents`."""
    draw_col = unused_column_name(documents, "draw")
    return mix_sources(documents, target, seed, draw_col).drop(draw_col)


def mix_sources(
    documents: DataFrame, target: MixTarget, seed: int = 0, output_col: str = "draw"
) -> DataFrame:
    """Sample documents, one row per draw, so that each `source` contributes its weighted share of the token budget.

    Each source's documents are hashed into blocks. Every epoch reads the blocks in a new pseudo-random order, and the
    last epoch stops mid-block, at the document boundary closest to the source's budget. `output_col` is a struct of
    `epoch`, the source's `weight`, `exponent` and `progress` (0 to 1). Sorting by `progress` interleaves the blocks
    by weight.

    Tokens are words, and texts with none are never sampled. Null is treated as its own source, and duplicate rows are
    sampled together. A source with n documents has sqrt(n) blocks, so window partitions hold at most about sqrt(n) rows
    even when the sources are skewed.
    """
    source_key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    doc_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    non_blank_docs = documents.filter(text_or_empty().rlike(r"\S"))
    n_blocks_col = unused_column_name(documents, "blocks")
    epoch_col = unused_column_name(documents, "visit")
    with scratch(documents.sparkSession, "mix") as materialize:
        doc_sizes = materialize(
            non_blank_docs.select(
                source_key, doc_hash, word_count(text_or_empty())
            ).toDF("source", "ticket", "tokens")
        )
        source_totals = materialize(
            doc_sizes.groupBy("source").agg(
                expr("sum(tokens) tokens"), expr("ceil(sqrt(count(*))) blocks")
            )
        )
        block_counts = source_totals.select("source", "blocks")
        doc_blocks = splittable_join(doc_sizes, block_counts, "source").withColumn(
            "block", pmod("ticket", "blocks")
        )
        schedule = materialize(
            _build_block_schedule(
                doc_blocks, source_weights(source_totals, target), seed
            )
        )
        with_block_counts = join_lookup(
            non_blank_docs, source_key, block_counts, n_blocks_col, "inner"
        )
        block_key = struct(
            source_key.alias("source"), pmod(doc_hash, col(n_blocks_col)).alias("block")
        )
        with_epochs = join_lookup(
            with_block_counts,
            block_key,
            _build_block_epochs(schedule, doc_blocks),
            epoch_col,
            "inner",
        )
    return (
        with_epochs.withColumn(epoch_col, explode(epoch_col))
        .filter(
            col(f"{epoch_col}.last_ticket").isNull()
            | (doc_hash <= col(f"{epoch_col}.last_ticket"))
        )
        .withColumn(output_col, col(epoch_col).dropFields("last_ticket"))
        .drop(n_blocks_col, epoch_col)
    )


def source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """Add each source's `weight`, its token `budget` and the shared `exponent`. Requires positive `tokens` values.

    Weights are the token shares raised to the exponent, then normalised. The exponent stays 1 if the shares are already
    uniform enough. Sources are aggregated and never collected to the driver, so there can be any number of them.
    """
    total_tokens, n_sources = sources.selectExpr(
        "coalesce(sum(tokens), 1)", "greatest(count(*), 1)"
    ).first()
    shares = sources.withColumn("share", col("tokens") / total_tokens)
    exponent = _bisect_exponent(shares, n_sources, target)
    raw_weight = F.pow("share", lit(exponent))
    weight = raw_weight / (shares.agg(F.sum(raw_weight)).first()[0] or 1.0)
    budget = F.round(weight * (target.budget * total_tokens)).cast("long")
    return shares.withColumns(
        {"weight": weight, "budget": budget, "exponent": lit(exponent)}
    )


def _bisect_exponent(shares: DataFrame, n_sources: int, target: MixTarget) -> float:
    """Find the smallest exponent that keeps entropy and epochs within the target. Both decrease as it increases."""
    raw_weight = F.pow("share", "exponent")
    entropy = log(F.sum(raw_weight)) - col("exponent") * F.sum(
        raw_weight * log("share")
    ) / F.sum(raw_weight)
    epochs = target.budget * F.max(raw_weight / col("share")) / F.sum(raw_weight)
    within_limits = (
        entropy <= target.entropy * math.log(n_sources) + _ROUNDING_TOLERANCE
    ) & (epochs <= target.max_epochs + _ROUNDING_TOLERANCE)
    low, high = 0.0, 1.0
    for _ in range(_SEARCH_PASSES):
        step = (high - low) / _MIDPOINTS
        grid = shares.select(
            "share", explode(sequence(lit(0), lit(_MIDPOINTS - 1))).alias("point")
        )
        feasibility = (
            grid.withColumn("exponent", low + col("point") * step)
            .groupBy("exponent")
            .agg(within_limits)
        )
        high = min(
            (
                exponent
                for exponent, is_feasible in feasibility.collect()
                if is_feasible
            ),
            default=high,
        )
        low = max(high - step, 0.0)
    return high


def _build_block_schedule(
    doc_blocks: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Return each epoch's blocks that start within their source's budget, with the starting token offset in `before`."""
    block_sizes = doc_blocks.groupBy("source", "block").agg(
        F.sum("tokens").alias("size")
    )
    epoch_window = Window.partitionBy("source", "epoch").orderBy(
        xxhash64(lit(seed), "epoch", "block"), "block"
    )
    return (
        splittable_join(block_sizes, weights.filter("budget > 0"), "source")
        .selectExpr("*", "explode(sequence(0, int((budget - 1) div tokens))) AS epoch")
        .withColumn(
            "before", expr("epoch * tokens - size") + F.sum("size").over(epoch_window)
        )
        .filter("before < budget")
    )


def _build_block_epochs(schedule: DataFrame, doc_blocks: DataFrame) -> DataFrame:
    """List the epochs of each (source, block). An entry truncated by the budget has a hash cutoff in `last_ticket`."""
    partial_blocks = schedule.filter("before + size > budget")
    remaining_budgets = partial_blocks.selectExpr(
        "source", "block", "epoch", "budget - before AS room"
    )
    cutoffs = (
        splittable_join(doc_blocks, remaining_budgets, ["source", "block"])
        .groupBy("source", "block", "epoch", "room", "ticket")
        .agg(F.sum("tokens").alias("tokens"))
        .selectExpr(
            "*",
            "sum(tokens) OVER (PARTITION BY source ORDER BY ticket) - tokens / 2 AS middle",
        )
        .filter("middle <= room")
        .groupBy("source", "block", "epoch")
        .agg(F.max("ticket").alias("last_ticket"))
    )
    return (
        schedule.join(cutoffs, ["source", "block", "epoch"], "left")
        .filter("before + size <= budget OR last_ticket IS NOT NULL")
        .groupBy(struct("source", "block"))
        .agg(
            expr(
                "collect_list(struct(epoch, weight, exponent, before / budget AS progress, last_ticket))"
            )
        )
    )

"""Cluster near-duplicate documents using LSH banding of SetSketch registers, verified by exact Jaccard similarity.

All candidate pairs in a bucket are covered without being materialised:

1. Documents with identical shingle sets are deduplicated.
2. Buckets with the same minimum id (the *pivot*) form a candidate group, identified by the `pool` column. Each member
   is compared with the pivot, which connects most duplicate clusters in linear time.
3. If a group still has several components, the members outside the largest are compared with all other members.
   Members with too many unique shingles to match any other are pruned first.

Comparisons run in tiles (pairs of blocks) of bounded size, each of which returns only a spanning forest of its matches.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cadinho.llm.batches import map_chunks, map_texts, struct_array, valid_utf8_text
from cadinho.llm.frames import Materializer, join_lookup, scratch, unused_column_name
from cadinho.llm.set_sketch import (
    REGISTER_DTYPE,
    estimate_jaccard,
    shingle_sets,
    compute_sketches,
)
from cadinho.llm.words import concat_ranges, counts_to_offsets
from cadinho.operators.graphs import connected_components
from cadinho.operators.skew import splittable_join
from cadinho.session import stage

# Skip exact verification only if a pair's estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 6
# Fixed per-document overhead in a tile's workload, measured in shingles.
_DOCUMENT_SHINGLES = 500
# Ratio of the full block size to the minimum block size.
_FINEST_SPLIT = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Documents are linked if the Jaccard similarity of their word shingles is at least `percent`.

    A pair exactly at the threshold shares no band with probability (1 - (percent / 100) ** band_registers) ** bands.
    With the default bands, this false negative rate is 5e-5 at 80 percent and 4e-7 at 85 percent.

    A tile holds two blocks of up to `block_shingles` shingles. This setting affects performance but never the result.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and min(self.shingle_words, self.bands, self.band_registers) > 0
        ):
            raise ValueError(
                "percent must be from 1 to 100, and the sizes of shingles and bands positive"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def lowest_estimate(self) -> float:
        threshold = self.percent / 100
        standard_error = math.sqrt(threshold * (1 - threshold) / self.registers)
        return threshold - _STANDARD_ERRORS * max(standard_error, 1 / self.registers)


def cluster_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the minimum id in its cluster) and `kept`.

    Null text and text with no words have no shingles and match nothing. Rows with the same id count as one document,
    represented by the text with the most shingles. Rows with a null id are omitted, and other columns are ignored.
    Shingles are compared by their 64-bit hashes.
    """
    clusters = _cluster_documents(documents, likeness)
    return clusters.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per cluster, the one with the minimum id. Rows with a null id are all kept."""
    clusters = _cluster_documents(documents, likeness)
    matched_col = unused_column_name(documents, "listed")
    doc_id = col("doc_id").cast("long")
    duplicate_ids = clusters.filter("doc_id <> component_id OR repeats > 1").selectExpr(
        "doc_id", "true"
    )
    unique_id_rows = join_lookup(documents, doc_id, duplicate_ids, matched_col).filter(
        col(matched_col).isNull()
    )
    # Repeated ids are rare, so their separate lookup shuffles no text even if `duplicate_ids` is too big to broadcast.
    canonical_keys = clusters.filter(
        "doc_id = component_id AND repeats > 1"
    ).selectExpr("(doc_id, text_hash)", "true")
    repeated_id_rows = join_lookup(
        documents,
        struct(doc_id, xxhash64("text")),
        canonical_keys,
        matched_col,
        "inner",
    )
    return unique_id_rows.union(repeated_id_rows.dropDuplicates(["doc_id"])).drop(
        matched_col
    )


def _cluster_documents(documents: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    docs_with_id = documents.filter("doc_id IS NOT NULL")
    texts = docs_with_id.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(text) AS text_hash"
    )
    with scratch(documents.sparkSession, "near-duplicates") as materialize:
        sketches = materialize(_compute_sketches(texts, likeness))
        representative = F.min(
            struct("doc_id", "text_hash", "n_shingles", "registers")
        ).alias("first")
        distinct_sketches = materialize(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(representative)
            .select("digest", "first.*")
        )
        roots = _find_components(texts, distinct_sketches, likeness, materialize)
        clusters = distinct_sketches.join(roots, "doc_id", "left").selectExpr(
            "digest", "coalesce(root, doc_id) AS root"
        )
        return stage(
            splittable_join(sketches, clusters, "digest", "left").selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(root, doc_id) AS component_id",
                "text_hash",
                "repeats",
            )
        )


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> pa.StructArray:
        sets = shingle_sets(chunk, likeness.shingle_words)
        return struct_array(
            n_shingles=sets.sizes,
            digest=pa.array(
                map(
                    xxhash.xxh3_128_digest, np.split(sets.elements, sets.offsets[1:-1])
                ),
                pa.binary(),
            ),
            registers=pa.array(
                map(bytes, compute_sketches(sets, likeness.registers)), pa.binary()
            ),
        )

    summary = map_texts(
        sketch_chunk, "n_shingles long, digest binary, registers binary"
    )
    return (
        texts.withColumn("summary", summary)
        .select("doc_id", struct("summary.*", "text_hash").alias("summary"))
        .groupBy("doc_id")
        .agg(F.max("summary").alias("summary"), count("*").alias("repeats"))
        .select("doc_id", "summary.*", "repeats")
    )


def _find_components(
    texts: DataFrame,
    distinct_sketches: DataFrame,
    likeness: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Return (doc_id, root) for each distinct shingle set that shares an LSH bucket with another."""
    members = keep(_candidate_group_members(distinct_sketches, likeness))
    candidate_sketches = distinct_sketches.join(
        members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    join_key = struct("doc_id", "text_hash")
    candidate_texts = join_lookup(
        texts,
        join_key,
        candidate_sketches.select(join_key, lit(True)),
        "wanted",
        "inner",
    )
    deduplicated = candidate_texts.select(
        "doc_id", valid_utf8_text().alias("text")
    ).dropDuplicates(["doc_id"])
    candidates = keep(
        deduplicated.join(
            distinct_sketches.select("doc_id", "n_shingles", "registers"), "doc_id"
        )
    )

    pivot_groups = members.selectExpr(
        "pool", "doc_id", "doc_id AS component", "doc_id = pool AS probe"
    )
    initial_roots = _component_roots(
        _confirmed_links(pivot_groups, candidates, likeness, keep)
    )
    components = keep(
        candidates.join(initial_roots, "doc_id", "left").selectExpr(
            "doc_id", "coalesce(root, doc_id) AS component"
        )
    )
    unresolved = _prune_low_overlap_members(
        keep(_unresolved_groups(members, components)), candidates, likeness
    )
    merged_roots = _component_roots(
        _confirmed_links(unresolved, candidates, likeness, keep)
    )
    return splittable_join(
        components, merged_roots.toDF("component", "root"), "component", "left"
    ).selectExpr("doc_id", "coalesce(root, component) AS root")


def _component_roots(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("doc_id", "root")


def _candidate_group_members(
    distinct_sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return (pool, doc_id) for buckets of two or more. A group is keyed by pivot, with at most one bucket per band."""
    band_bytes = likeness.band_registers * REGISTER_DTYPE.itemsize
    bucket_exprs = (
        f"xxhash64({band}, substr(registers, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(likeness.bands)
    )
    doc_buckets = distinct_sketches.selectExpr(
        "doc_id", f"explode(array({', '.join(bucket_exprs)})) AS bucket"
    )
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        join_lookup(
            doc_buckets, col("bucket"), shared_buckets.drop("size"), "pool", "inner"
        )
        .select("pool", "doc_id")
        .distinct()
    )


def _unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return groups whose non-pivot members span several components, marking members outside the largest as probes."""
    non_pivots = members.filter("doc_id <> pool").join(components, "doc_id")
    unresolved = (
        non_pivots.groupBy("pool", "component")
        .count()
        .groupBy("pool")
        .agg(
            expr("max(struct(count, component)).component AS largest"),
            count("*").alias("components"),
        )
        .filter("components > 1")
    )
    return splittable_join(non_pivots, unresolved, "pool").selectExpr(
        *non_pivots.columns, "component <> largest AS probe"
    )


def _prune_low_overlap_members(
    groups: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with all other members combined to reach the similarity threshold.

    Shared boilerplate puts many dissimilar texts in one bucket. This prunes them in linear time without losing matches.
    """

    def explode_shingles(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(chunk["text"], likeness.shingle_words)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sets.sizes)
        return pa.record_batch(
            {"doc_id": doc_ids, "shingle": sets.elements.view(np.int64)}
        )

    texts = candidates.select("doc_id", "text").join(groups, "doc_id", "left_semi")
    low_overlap_docs = (
        map_chunks(texts, explode_shingles, "doc_id long, shingle long")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
        .join(candidates.select("doc_id", "n_shingles"), "doc_id")
        .filter(f"100 * (n_shingles - own) < {likeness.percent} * n_shingles")
    )
    return groups.join(low_overlap_docs, "doc_id", "left_anti")


def _confirmed_links(
    groups: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
    keep: Materializer,
) -> DataFrame:
    """Compare each probe with every member of its group and return (source, target) edges between components.

    Probes and non-probes are hashed into separate blocks, and a tile pairs a probe block with any block in the group.
    When probes are few, they are cheap to replicate, so the non-probe blocks are made small to spread a large group
    across many tasks.
    """
    weight = expr(f"(n_shingles + {_DOCUMENT_SHINGLES}) AS weight")
    weighted_members = keep(groups.join(candidates.select("doc_id", weight), "doc_id"))
    probe_weight = expr("sum(if(probe, weight, 0))")
    non_probe_weight = expr("sum(if(probe, 0, weight))")
    block_size = lit(likeness.block_shingles)
    block_counts = weighted_members.groupBy("pool").agg(
        expr("count_if(probe) AS probes"),
        ceil(probe_weight / block_size).alias("probe_blocks"),
        ceil(
            non_probe_weight
            / greatest(least(probe_weight, block_size), block_size / _FINEST_SPLIT)
        ).alias("other_blocks"),
    )
    block_id = expr(
        "if(probe, pmod(hash(doc_id), probe_blocks), probe_blocks + pmod(hash(doc_id), other_blocks))"
    )
    tile_assignments = (
        splittable_join(weighted_members, block_counts, "pool")
        .withColumn("block", block_id)
        .withColumn(
            "partner",
            expr("explode(sequence(0, probe_blocks + if(probe, other_blocks, 0) - 1))"),
        )
        .filter("partner <> block OR probes > 1")
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("pool", "low", "high", "block", "doc_id", "component")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile.sort_by("doc_id"), likeness)

    tiles = splittable_join(tile_assignments, candidates, "doc_id").groupBy(
        "pool", "low", "high"
    )
    return tiles.applyInArrow(compare_tile, "source long, target long")


def _find_spanning_edges(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Find a tile's edges by estimated and then exact Jaccard similarity, skipping pairs that are already connected."""
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy().copy()
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE
    ).reshape(len(tile), -1)
    sets = shingle_sets(tile["text"].combine_chunks(), likeness.shingle_words)
    sizes, (shingles, shingle_ids) = sets.sizes, np.unique(
        sets.elements, return_inverse=True
    )
    last_probe_by_shingle = np.full(len(shingles), -1)
    is_pending = blocks == high_block
    edges = []
    for probe in np.flatnonzero(blocks == low_block):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (components != components[probe]))
        estimates = estimate_jaccard(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimates >= likeness.lowest_estimate]
        last_probe_by_shingle[
            shingle_ids[sets.offsets[probe] : sets.offsets[probe + 1]]
        ] = probe
        in_probe = (
            last_probe_by_shingle[
                shingle_ids[concat_ranges(sets.offsets[candidates], sizes[candidates])]
            ]
            == probe
        )
        n_shared = np.diff(
            counts_to_offsets(in_probe)[counts_to_offsets(sizes[candidates])]
        )
        matched_components = np.unique(
            components[
                candidates[
                    100 * n_shared
                    >= likeness.percent * (sizes[probe] + sizes[candidates] - n_shared)
                ]
            ]
        )
        edges += [(components[probe], component) for component in matched_components]
        components[np.isin(components, matched_components)] = components[probe]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["source", "target"]
    )

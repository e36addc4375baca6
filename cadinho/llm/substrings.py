"""Exact substring deduplication: use suffix automata to remove long passages that occur in an earlier document.

The corpus is matched against itself, and streaming all of it through every shard would take quadratic time. Instead,
each word window gets an *anchor* (a minimizer): its smallest n-gram hash. Identical windows have identical anchors, and
all passages with the same anchor go to one shard; text that shares no anchor with another document cannot match and is
skipped. Anchors are only used for partitioning: matching statistics on the actual words determine what is removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from cadinho.llm.batches import (
    iter_chunks,
    collect_top_keys,
    count_keys,
    map_chunks,
    share,
    valid_utf8_text,
)
from cadinho.llm.frames import (
    WORD_PATTERN,
    Materializer,
    join_lookup,
    evaluate_once,
    scratch,
    unused_column_name,
    text_or_empty,
)
from cadinho.llm.suffix_automaton import SuffixAutomaton
from cadinho.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    find_sorted_indices,
    run_starts,
    sliding_reduce,
)
from cadinho.operators.skew import splittable_join

_SPANS_SCHEMA = "doc_id long, variant int, start int, stop int"
_MAX_HOT_ANCHORS = 1 << 20
# A long document's anchors get a new shard key after each block of this many words.
_SHARD_KEY_WORDS = 4096
# A passage's weight is its word count or its byte length divided by this value, whichever is greater.
_WORD_BYTES = 8


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Duplicate spans of `min_words` or more are removed. The other settings affect performance, never the result.

    Each shard holds about `shard_words` of reference text. Automata are broadcast for the `broadcast_shards` busiest
    shards; passages are shuffled for the rest. An anchor that occurs more than `crowd` times is a hot key: its windows
    are partitioned by a hash of the full window instead, which reduces skew and leaves one reference for each.
    """

    min_words: int = 50
    shard_words: int = 1 << 16
    broadcast_shards: int = 8
    crowd: int = 128


def remove_repeated_spans(
    documents: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Add `removed`, the maximal spans (`start`, `stop`) of duplicate words, and `kept_text`, the remaining text.

    A word and its trailing whitespace are removed if it is in a span of `min_words` that also occurs in an input
    document with a smaller id. The first occurrence is therefore kept, as are repeats within one id. Null text is
    treated as empty, and rows with a null id are neither deduplicated nor matched against.
    """
    if config.min_words < 1:
        raise ValueError("min_words must be at least 1")
    doc_id = col("doc_id").cast("long").alias("doc_id")
    variant = F.hash("text").alias("variant")
    texts = documents.select(doc_id, variant, "text").dropna(subset="doc_id")
    with scratch(documents.sparkSession, "substrings") as materialize:
        passages = _find_shared_passages(texts, config, materialize)
        spans = _merge_spans(
            _find_matching_spans(passages, config, materialize), ["doc_id", "variant"]
        )
        doc_spans = spans.groupBy("doc_id", "variant").agg(
            expr("sort_array(collect_list(struct(start, stop))) spans")
        )
        spans_col = unused_column_name(documents, "spans")
        joined = join_lookup(
            documents,
            struct(doc_id, variant),
            doc_spans.selectExpr("(doc_id, variant)", "spans"),
            spans_col,
        )
    kept_text = when(col(spans_col).isNull(), text_or_empty()).otherwise(
        _remove_spans(text_or_empty(), col(spans_col))
    )
    return joined.withColumns(
        {"removed": coalesce(spans_col, array()), "kept_text": kept_text}
    ).drop(spans_col)


def _remove_spans(text: Column, spans: Column) -> Column:
    def get_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(words))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(words, start + 1, stop - start),
            )
        )

    indent = regexp_extract(text, r"^\s*", 0)
    spaced_words = regexp_extract_all(text, lit(r"\S+\s*"), 0)
    return concat_ws("", indent, evaluate_once(spaced_words, get_remaining_words))


def _find_shared_passages(
    texts: DataFrame, config: SubstringDedupConfig, materialize: Materializer
) -> DataFrame:
    """Extract the passages around anchors shared by multiple documents, each with its shard key in `home`.

    A passage is a `reference` if a later document may duplicate it, and a `probe` if it may duplicate an earlier one.
    """
    with scratch(texts.sparkSession, "anchors") as materialize_temp:
        counts = count_keys(
            texts,
            lambda chunk: _compute_anchor_runs(
                chunk, config.min_words, np.empty(0, np.int64)
            )[0],
        )
        hot_anchors, _ = collect_top_keys(
            materialize_temp(counts.filter(col("count") > config.crowd)),
            _MAX_HOT_ANCHORS,
        )
        runs = materialize_temp(
            _extract_anchor_runs(texts, config.min_words, hot_anchors)
        )
        anchor_stats = runs.groupBy("anchor").agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            expr(f"hash(min(doc_id), min(start) div {_SHARD_KEY_WORDS}) AS home"),
        )
        shared_runs = splittable_join(
            runs, anchor_stats.filter("first_id < last_id"), "anchor"
        ).selectExpr(
            *runs.drop("anchor").columns,
            "home",
            "if(anchor & 1 = 1, doc_id = first_id, doc_id < last_id) AS reference",
            "doc_id > first_id AS probe",
        )
        role_flags = (bool_or(role).alias(role) for role in ("reference", "probe"))
        doc_spans = (
            _merge_spans(shared_runs, ["doc_id", "variant", "home"], *role_flags)
            .groupBy(struct("doc_id", "variant"))
            .agg(collect_list(struct("start", "stop", "home", "reference", "probe")))
        )
        joined = join_lookup(
            texts, struct("doc_id", "variant"), doc_spans, "cuts", "inner"
        )

    def add_span_text(words: Column, span: Column) -> Column:
        return span.withField(
            "text",
            concat_ws(
                " ", F.slice(words, span["start"] + 1, span["stop"] - span["start"])
            ),
        )

    words = regexp_extract_all(valid_utf8_text(), lit(WORD_PATTERN), 0)
    passages = evaluate_once(
        words,
        lambda tokens: transform("cuts", lambda span: add_span_text(tokens, span)),
    )
    weight = expr(f"greatest(stop - start, octet_length(text) div {_WORD_BYTES})")
    return materialize(
        joined.select("doc_id", "variant", inline(passages)).withColumn(
            "weight", weight
        )
    )


def _extract_anchor_runs(
    texts: DataFrame, min_words: int, hot_anchors: np.ndarray
) -> DataFrame:
    get_hot_anchors = share(texts.sparkSession, hot_anchors)

    def extract_runs(chunk: pa.RecordBatch) -> pa.RecordBatch:
        anchors, text_indices, starts, stops = _compute_anchor_runs(
            chunk["text"], min_words, get_hot_anchors()
        )
        return _build_span_batch(chunk, text_indices, starts, stops).append_column(
            "anchor", pa.array(anchors)
        )

    return map_chunks(texts, extract_runs, f"{_SPANS_SCHEMA}, anchor long")


def _compute_anchor_runs(
    texts: pa.Array, min_words: int, hot_anchors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the anchor, text index, start and stop of each same-anchor run. Odd anchors are full-window hashes."""
    words = TokenizedTexts.of(texts)
    anchor_words = max(1, min_words * 2 // 5)
    hashes = words.hashes()
    windows = words.window_starts(min_words)
    anchors = sliding_reduce(
        ngram_hashes(hashes, anchor_words), min_words - anchor_words + 1, np.minimum
    )
    anchors = anchors[windows].view(np.int64) & ~1
    if (is_hot := find_sorted_indices(hot_anchors, anchors) >= 0).any():
        anchors[is_hot] = (
            ngram_hashes(hashes, min_words)[windows[is_hot]].view(np.int64) | 1
        )
    text_indices = words.owners()[windows]
    run_offsets = run_starts(anchors, text_indices)
    starts = windows[run_offsets] - words.offsets[text_indices[run_offsets]]
    return (
        anchors[run_offsets],
        text_indices[run_offsets],
        starts,
        starts + np.diff(run_offsets, append=len(windows)) + min_words - 1,
    )


def _find_matching_spans(
    passages: DataFrame, config: SubstringDedupConfig, materialize: Materializer
) -> DataFrame:
    """Match every probe passage against its shard's suffix automaton."""
    reference_weight = (
        passages.selectExpr("sum(if(reference, weight, 0))").first()[0] or 0
    )
    sharded = passages.withColumn(
        "shard", pmod("home", reference_weight // config.shard_words + 1)
    )
    # A few skewed keys can overload a shard, so split its references into `parts` buckets and its probes into `lanes`.
    shard_loads = materialize(
        sharded.groupBy("shard").agg(
            expr(
                f"1 + sum(if(reference, weight, 0)) div {2 * config.shard_words} AS parts"
            ),
            expr(
                f"1 + sum(if(probe, weight, 0)) div {8 * config.shard_words} AS lanes"
            ),
            expr("sum(if(probe, weight, 0)) AS demand"),
        )
    )
    hot_shards = (
        shard_loads.filter("parts = 1")
        .orderBy(desc("demand"), "shard")
        .take(config.broadcast_shards)
    )
    is_hot = col("shard").isin([row.shard for row in hot_shards])
    return _match_with_broadcast(sharded.filter(is_hot), config.min_words).union(
        _match_with_shuffle(
            splittable_join(sharded.filter(~is_hot), shard_loads, "shard"),
            config.min_words,
        )
    )


def _match_with_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    """Build a few automata of bounded size on the executors and broadcast them to avoid shuffling the probes."""

    def build_shard_automaton(references: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": references["shard"][:1],
                "automaton": [cloudpickle.dumps(_build_automaton(references))],
            }
        )

    automata = (
        passages.filter("reference")
        .groupBy("shard")
        .applyInArrow(build_shard_automaton, "shard int, automaton binary")
        .toArrow()
    )
    get_automata = share(
        passages.sparkSession, dict(zip(*automata.to_pydict().values()))
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard"].unique().to_pylist():
                probes = batch.filter(batch["shard"].to_numpy() == shard)
                automaton = cloudpickle.loads(get_automata()[shard])
                yield from (
                    _maximal_spans(automaton, probes[chunk], min_words)
                    for chunk in iter_chunks(probes["text"])
                )

    return (
        passages.filter("probe")
        .sortWithinPartitions("shard")
        .mapInArrow(match_batches, _SPANS_SCHEMA)
    )


def _match_with_shuffle(passages: DataFrame, min_words: int) -> DataFrame:
    """Salt and replicate passages so that each (reference bucket, probe bucket) pair in a shard is matched separately."""
    salt = "xxhash64(doc_id, start)"
    as_reference = f"transform(sequence(0, lanes - 1), lane -> (true AS builds, pmod({salt}, parts) AS part, lane))"
    as_probe = f"transform(sequence(0, parts - 1), part -> (false AS builds, part, pmod({salt}, lanes) AS lane))"
    assignments = f"inline(filter(concat({as_reference}, {as_probe}), seat -> if(seat.builds, reference, probe)))"

    def match_group(group: pa.Table) -> pa.Table:
        rows = pa.concat_batches(group.to_batches())
        is_reference = group["builds"].to_numpy()
        return pa.table(
            _maximal_spans(
                _build_automaton(group.filter(is_reference)),
                rows.filter(~is_reference),
                min_words,
            )
        )

    replicated = passages.selectExpr(
        "shard", "doc_id", "variant", "start", "text", assignments
    )
    return replicated.groupBy("shard", "part", "lane").applyInArrow(
        match_group, _SPANS_SCHEMA
    )


def _build_automaton(references: pa.Table) -> SuffixAutomaton:
    distinct = references.group_by("text", use_threads=False).aggregate(
        [("doc_id", "min")]
    )
    return SuffixAutomaton.of(
        distinct["doc_id_min"].to_pylist(),
        TokenizedTexts.of(distinct["text"].combine_chunks()),
    )


def _maximal_spans(
    automaton: SuffixAutomaton, probes: pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    words = TokenizedTexts.of(probes["text"])
    match_lengths = automaton.matching_statistics(probes["doc_id"].to_pylist(), words)
    text_indices = words.owners()
    match_continues = (np.diff(match_lengths, append=0) > 0) & (
        np.diff(text_indices, append=-1) == 0
    )
    ends = np.flatnonzero((match_lengths >= min_words) & ~match_continues)
    stops = (
        probes["start"].to_numpy()[text_indices[ends]]
        + ends
        - words.offsets[text_indices[ends]]
        + 1
    )
    return _build_span_batch(
        probes, text_indices[ends], stops - match_lengths[ends], stops
    )


def _build_span_batch(
    rows: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.RecordBatch:
    key_columns = {name: rows[name].take(row_indices) for name in ("doc_id", "variant")}
    return pa.record_batch(
        {
            **key_columns,
            "start": starts.astype(np.int32),
            "stop": stops.astype(np.int32),
        }
    )


def _merge_spans(spans: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans per key. Keys include the document, which bounds the window partition size."""
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", col("start") > prev_max_stop)
        .withColumn("island", count_if("apart").over(window))
        .groupBy(*keys, "island")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), *aggregates)
    )

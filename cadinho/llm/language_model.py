"""Score documents with a byte-level context-mixing model and a baseline unigram model with add-one smoothing.

Both models are trained on all training documents. The byte contexts and the vocabulary are unbounded, so the most
frequent entries (the head) are broadcast and the remaining ones (the tail) are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    collect_list,
    explode,
    expr,
    lit,
    md5,
    pmod,
    struct,
    unhex,
    xxhash64,
)

from cadinho.llm.batches import (
    iter_chunks,
    collect_top_keys,
    count_keys,
    map_texts,
    share,
    struct_array,
    valid_utf8_text,
)
from cadinho.llm.context_mixing import (
    BitPredictors,
    ByteNgrams,
    NgramCache,
    Mixer,
    SlotCounts,
    code_lengths,
    context_keys,
    extract_nibbles,
    find_missing_contexts,
    train_mixer,
)
from cadinho.llm.frames import (
    join_lookup,
    scratch,
    unused_column_name,
    text_digest,
    text_or_empty,
)
from cadinho.llm.words import (
    TokenizedTexts,
    find_sorted_indices,
    counts_to_offsets,
    hash_strings,
)
from cadinho.operators.skew import splittable_join
from cadinho.session import stage

BROADCAST_WORDS = 1 << 20
BROADCAST_CONTEXTS = 1 << 19

# Words are never empty, so the hash of the empty string can serve as the end-of-text token.
_END_TOKEN = np.uint64(0)
_NGRAMS_PER_SHARD = 1 << 18
_SCORES_SCHEMA = "score double, bits_per_byte double"
_HEAD_SUMS_SCHEMA = "tokens long, known long, logs double, rest array<long>"


@dataclass(frozen=True)
class ByteModel:
    """Mixer weights, `predictors` for the most frequent contexts, and staged counts for any tail contexts in `rest`."""

    predictors: BitPredictors
    mixer: Mixer
    rest: DataFrame | None = None


def fit_byte_model(
    documents: DataFrame, broadcast_contexts: int = BROADCAST_CONTEXTS
) -> ByteModel:
    """Count byte n-grams, aggregate the counts by context, and train the mixer on all distinct n-grams.

    The n-grams are hashed into shards of bounded size. Each shard is trained online and the weights are averaged, so
    the model does not depend on how the documents are partitioned. With no documents, each bit costs one bit to encode.
    Up to `broadcast_contexts` contexts are held in memory, at 88 bytes each; this limit does not affect the scores.
    """
    with scratch(documents.sparkSession, "byte-model") as materialize:
        ngram_counts = materialize(
            count_keys(documents, lambda texts: ByteNgrams.of(texts).all())
        )
        head, tail = _split_head_and_tail(
            materialize(_context_counts(ngram_counts)), broadcast_contexts
        )
        mixer = _train_averaged_mixer(ngram_counts, head, tail)
        return ByteModel(BitPredictors.of(SlotCounts.of(head)), mixer, tail)


def score_bytes(documents: DataFrame, model: ByteModel) -> DataFrame:
    """Add `score` (the log10 probability of the text) and `bits_per_byte`, both including the end-of-text marker.

    Null text is scored as empty text, which consists of the marker alone. Identical texts get identical scores. There
    is no shuffle if the whole model is broadcast. Otherwise, each text is first joined to its tail context counts.
    """
    get_model = share(documents.sparkSession, replace(model, rest=None))
    scores_col = unused_column_name(documents, "coded")
    tail_col = unused_column_name(documents, "rest")
    # The caches are serialised empty, and each task populates its own copy.
    code_length_cache = NgramCache.for_code_lengths()
    missing_cache = NgramCache.for_missing_contexts()

    def score_texts(
        texts: pa.Array, tail: BitPredictors | None = None
    ) -> pa.StructArray:
        bits = code_lengths(
            texts,
            replace(get_model().predictors, rest=tail),
            get_model().mixer,
            code_length_cache,
        )
        return struct_array(
            score=-bits * math.log10(2),
            bits_per_byte=bits / (pc.binary_length(texts).to_numpy() + 1),
        )

    def score_with_tail(texts: pa.Array, counts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                score_texts(texts[chunk], _predictors_from_joined_counts(counts[chunk]))
                for chunk in iter_chunks(texts)
            ]
        )

    if model.rest is None:
        scores = map_texts(score_texts, _SCORES_SCHEMA)
    else:
        missing = map_texts(
            lambda texts: find_missing_contexts(
                texts, get_model().predictors.lines, missing_cache
            ),
            "array<long>",
        )
        tail_keys = (
            documents.select(text_digest(), missing)
            .toDF("digest", "keys")
            .dropDuplicates(["digest"])
        )
        tail_counts = splittable_join(
            tail_keys.selectExpr("digest", "explode(keys) AS key"), model.rest, "key"
        )
        counts_by_digest = tail_counts.groupBy("digest").agg(
            collect_list(struct("key", "halves"))
        )
        documents = join_lookup(documents, text_digest(), counts_by_digest, tail_col)
        scores = arrow_udf(score_with_tail, _SCORES_SCHEMA).asNondeterministic()(
            valid_utf8_text(), tail_col
        )
    return (
        documents.withColumn(scores_col, scores)
        .withColumns(
            {name: col(f"{scores_col}.{name}") for name in ("score", "bits_per_byte")}
        )
        .drop(scores_col, tail_col)
    )


def count_tokens(documents: DataFrame) -> DataFrame:
    """Count tokens by 64-bit hash `key`. Tokens are ASCII-lowercased words plus one end-of-text token per text."""

    def hash_tokens(texts: pa.Array) -> np.ndarray:
        return np.append(
            TokenizedTexts.of(pc.ascii_lower(texts)).hashes(),
            np.full(len(texts), _END_TOKEN),
        )

    return stage(count_keys(documents, hash_tokens))


def score_tokens(
    documents: DataFrame, counts: DataFrame, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Add `n_tokens`, `n_known`, `train_tokens` and `base_score`, the log10 probability with add-one smoothing.

    Null or empty text has only the end-of-text token. If `counts` is empty, no token is known and every text scores 0.
    """
    total_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    get_head = share(documents.sparkSession, collect_top_keys(counts, broadcast_words))
    digest = unhex(md5(text_or_empty()))
    sums_col = unused_column_name(documents, "sums")
    head_sums = map_texts(
        lambda texts: _head_sums(texts, *get_head()), _HEAD_SUMS_SCHEMA
    )
    with scratch(documents.sparkSession, "token-scores") as materialize:
        partial_sums = documents.select(
            digest.alias("digest"), head_sums.alias("sums")
        ).select("digest", "sums.*")
        deduplicated = materialize(partial_sums.dropDuplicates(["digest"]))
        tail_counts = splittable_join(
            deduplicated.select("digest", explode("rest").alias("key")), counts, "key"
        )
        totals = (
            deduplicated.drop("rest")
            .union(tail_counts.selectExpr("digest", "0", "1", "log10(count + 1)"))
            .groupBy("digest")
            .agg(
                expr(
                    "struct(sum(tokens) AS tokens, sum(known) AS known, sum(logs) AS logs)"
                )
            )
        )
        with_totals = join_lookup(documents, digest, totals, sums_col)
    return with_totals.withColumns(
        {
            "n_tokens": col(f"{sums_col}.tokens"),
            "n_known": col(f"{sums_col}.known"),
            "train_tokens": lit(total_tokens).cast("long"),
            "base_score": col(f"{sums_col}.logs")
            - col(f"{sums_col}.tokens") * math.log10(total_tokens + vocab_size + 1),
        }
    ).drop(sums_col)


def _head_sums(texts: pa.Array, keys: np.ndarray, counts: np.ndarray) -> pa.StructArray:
    """Return each text's token count, number of tokens in `keys`, their log10(count + 1) sum, and unmatched hashes."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = np.append(hash_strings(words.vocabulary), _END_TOKEN).view(np.int64)
    token_ids = np.insert(words.codes, words.offsets[1:], len(hashes) - 1)
    offsets = counts_to_offsets(words.lengths + 1)
    key_indices = find_sorted_indices(keys, hashes)
    log_counts = np.zeros(len(hashes))
    is_missing = (key_indices < 0)[token_ids]
    log_counts[key_indices >= 0] = np.log10(counts[key_indices[key_indices >= 0]] + 1)
    missing_offsets = counts_to_offsets(is_missing)[offsets]
    return struct_array(
        tokens=np.diff(offsets),
        known=np.diff(offsets - missing_offsets),
        logs=np.add.reduceat(log_counts[token_ids], offsets[:-1]),
        rest=pa.ListArray.from_arrays(missing_offsets, hashes[token_ids[is_missing]]),
    )


def _context_counts(ngram_counts: DataFrame) -> DataFrame:
    """Return the total `count` for each context `key` and, in `halves`, how often each of the 16 nibbles follows it."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams = batch["key"].to_numpy().view(np.uint64)
            columns = np.broadcast_arrays(
                context_keys(ngrams),
                extract_nibbles(ngrams),
                batch["count"].to_numpy()[:, None],
            )
            rows = pa.table(
                [values.ravel() for values in columns], ["key", "half", "count"]
            )
            summed = rows.group_by(["key", "half"], use_threads=False).aggregate(
                [("count", "sum")]
            )
            yield from summed.select(["key", "half", "count_sum"]).rename_columns(
                rows.column_names
            ).to_batches()

    nibble_counts = array(
        *(expr(f"float(sum(if(half = {nibble}, count, 0)))") for nibble in range(16))
    )
    by_context = ngram_counts.mapInArrow(
        aggregate_batches, "key long, half long, count long"
    ).groupBy("key")
    return by_context.agg(nibble_counts.alias("halves"), F.sum("count").alias("count"))


def _split_head_and_tail(
    counts: DataFrame, limit: int
) -> tuple[pa.Table, DataFrame | None]:
    """Collect `key` and `halves` for up to `limit` of the most frequent contexts, and stage any remaining contexts."""
    if counts.count() <= limit:
        return counts.drop("count").toArrow(), None
    _, top_counts = collect_top_keys(counts.drop("halves"), limit)
    in_head = col("count") >= int(top_counts.min()) if len(top_counts) else lit(False)
    return counts.filter(in_head).drop("count").toArrow(), stage(
        counts.filter(~in_head).drop("count")
    )


def _predictors_from_joined_counts(counts: pa.ListArray) -> BitPredictors:
    return BitPredictors.of(SlotCounts.of(pa.Table.from_struct_array(counts.flatten())))


def _train_averaged_mixer(
    ngram_counts: DataFrame, head: pa.Table, tail: DataFrame | None
) -> Mixer:
    n_shards = math.ceil(ngram_counts.count() / _NGRAMS_PER_SHARD)
    if not n_shards:
        return Mixer.untrained()
    get_head = share(ngram_counts.sparkSession, head)
    weights_schema = "place long, value double"

    def find_tail_keys(shard: pa.Table) -> pa.Table:
        keys = np.setdiff1d(
            context_keys(shard["key"].to_numpy().view(np.uint64)),
            get_head()["key"].to_numpy(),
        )
        return pa.table(
            {"lane": np.full(len(keys), shard["lane"][0].as_py()), "key": keys}
        )

    def train_shard(shard: pa.Table, *joined_counts: pa.Table) -> pa.Table:
        tail_tables = (
            rows.select(get_head().column_names).cast(get_head().schema)
            for rows in joined_counts
            if len(rows)
        )
        slot_counts = SlotCounts.of(pa.concat_tables([get_head(), *tail_tables]))
        weights = train_mixer(
            shard["key"].to_numpy().view(np.uint64),
            shard["count"].to_numpy(),
            slot_counts,
        ).flat()
        return pa.table({"place": np.arange(len(weights)), "value": weights})

    shards = ngram_counts.withColumn("lane", pmod(xxhash64("key"), n_shards)).groupBy(
        "lane"
    )
    if tail is None:
        shard_weights = shards.applyInArrow(
            lambda shard: train_shard(shard), weights_schema
        )
    else:
        tail_counts = splittable_join(
            stage(shards.applyInArrow(find_tail_keys, "lane long, key long")),
            tail,
            "key",
        )
        shard_weights = shards.cogroup(tail_counts.groupBy("lane")).applyInArrow(
            lambda shard, rows: train_shard(shard, rows), weights_schema
        )
    mean_weights = shard_weights.groupBy("place").agg(avg("value").alias("value"))
    return Mixer.from_flat(mean_weights.toArrow().sort_by("place")["value"].to_numpy())

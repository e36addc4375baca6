"""Queries that run the corpus operators with production settings on full `<table>.parquet` datasets in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, get, lit, regexp_extract_all

from cadinho.llm.decontamination import find_leaks
from cadinho.llm.frames import (
    WORD_PATTERN,
    in_fold,
    text_digest,
    text_or_empty,
    word_count,
)
from cadinho.llm.language_model import (
    count_tokens,
    fit_byte_model,
    score_bytes,
    score_tokens,
)
from cadinho.llm.licenses import scan_licenses
from cadinho.llm.mixing import MixTarget, mix_sources
from cadinho.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from cadinho.llm.quality import (
    MIN_SCORE,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from cadinho.llm.sharding import assign_shards, stored_size
from cadinho.llm.substrings import remove_repeated_spans
from cadinho.llm.url_filter import UrlRule, fit_url_model, classify_urls, match_rules
from cadinho.operators.skew import spread
from cadinho.queries.inputs import read_table

# Holdout splits, used for evaluation and excluded from training: (number of folds, holdout fold).
QUALITY_HOLDOUT = (4, 2)
LANGUAGE_MODEL_HOLDOUT = (7, 2)

SHARDS = 8
MIX = MixTarget(budget=0.8, entropy=0.98, max_epochs=2)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, keeping identical texts in the same shard."""
    documents = read_table(spark, data_dir, "documents")
    manifest = documents.select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        text_digest().alias("digest"),
    )
    return assign_shards(
        manifest, SHARDS, col("size"), col("digest"), ["doc_id"]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a training mix with 80% of the corpus's token count, weighted so that no source dominates."""
    sampled = mix_sources(read_table(spark, data_dir, "documents"), MIX)
    n_tokens = word_count(text_or_empty()).alias("n_tokens")
    return sampled.select("doc_id", "source", n_tokens, "draw.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page. URLs that match a rule are the training data for classifying the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(match_rules(pages, URL_RULES))
    return classify_urls(pages, URL_RULES, model).drop("url")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license notice (null if none) and all of its detected licenses."""
    scanned = scan_licenses(_read_texts(spark, data_dir)).withColumn(
        "best", get("notices", 0)
    )
    return scanned.selectExpr(
        "doc_id",
        "best.license",
        "best.coverage",
        "best.start AS start_word",
        "best.stop AS stop_word",
        "size(notices) AS n_notices",
        "array_join(array_sort(array_distinct(notices.license)), ',') AS licenses",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% similarity of five-word shingles and flag the document kept in each cluster."""
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(percent=85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the best-aligned item and its word span."""
    with_leaks = find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return with_leaks.withColumn("best", get("leaks", 0)).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "size(array_distinct(leaks.item_id)) AS n_items",
        "coalesce(best.score, 0) AS score",
        "best.item_id",
        "best.start AS start_word",
        "best.stop AS stop_word",
    )


def quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the quality rule ensemble on the `labels` table, excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_HOLDOUT))
    return fit_rule_ensemble(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether it meets `MIN_SCORE`."""
    return score_quality(
        _read_texts(spark, data_dir), quality_model(spark, data_dir)
    ).select(
        "doc_id",
        in_fold(*QUALITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return removed word counts and a digest of the words kept."""
    deduplicated = remove_repeated_spans(_read_texts(spark, data_dir)).select(
        "doc_id",
        expr(
            "aggregate(removed, 0L, (words, span) -> words + span.stop - span.start) AS n_removed"
        ),
        regexp_extract_all("kept_text", lit(WORD_PATTERN), 0).alias("kept"),
    )
    return deduplicated.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the context-mixing model and the word-level baseline."""
    documents = _read_texts(spark, data_dir).withColumn(
        "held_out", in_fold(*LANGUAGE_MODEL_HOLDOUT)
    )
    training = documents.filter("NOT held_out")
    # Score bytes first, on the map side, so the join with the word scores does not shuffle the text.
    scored = score_tokens(
        score_bytes(documents, fit_byte_model(training)), count_tokens(training)
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document ids and texts, partitioned across all cores even if the input is a single small file."""
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )

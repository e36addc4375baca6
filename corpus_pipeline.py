"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes (spark, docs_df, sf_dir), processes the previous stage's full output, and is materialized as Parquet.
All stages accept empty tables, pass extra columns through, and treat null text as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from cadinho.llm.decontamination import drop_contaminated
from cadinho.llm.mixing import sample_documents
from cadinho.llm.near_duplicates import drop_near_duplicates
from cadinho.llm.quality import drop_low_quality
from cadinho.llm.queries import MIX, SHARDS, quality_model
from cadinho.llm.sharding import shard_documents
from cadinho.queries.inputs import read_table
from cadinho.session import stage


def filter_quality(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the rule ensemble trained on the labelled documents in `sf_dir`.

    Each row is classified by its text alone, regardless of its ID.
    """
    return drop_low_quality(docs_df, quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates (at least 80% similarity on five-word shingles).

    Each cluster keeps one row with its smallest ID. Rows with no words or a null ID are not clustered.
    """
    return drop_near_duplicates(docs_df)


def decontaminate(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`. Each row is checked by its text alone."""
    return drop_contaminated(docs_df, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, up to the token budget.

    Null counts as a separate source. Documents with no words are never sampled, and duplicate rows are sampled together.
    """
    return sample_documents(docs_df, MIX)


def shard(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, overwriting any columns with those names. Identical texts share a shard."""
    return shard_documents(docs_df, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    docs_df = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs_df = stage(transform(spark, docs_df, sf_dir))
    return docs_df

"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Its result is
materialized to shared storage, so losing an executor only requires recomputing part of one stage.

All stages pass through extra columns, drop rows with a null ``doc_id``, and return an empty DataFrame
for empty input. Texts are processed in full, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tiffin.llm.corpus import read_table
from tiffin.llm.decontamination import decontaminate
from tiffin.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tiffin.llm.mixing import cyclic_weights, mix_documents
from tiffin.llm.quality import filter_quality
from tiffin.llm.queries import (
    MIX_CONFIG,
    SHARD_DIMENSIONS,
    N_SHARDS,
    SOURCE_WEIGHTS,
    corpus_blocklist,
)
from tiffin.llm.scratch import Scratch, store
from tiffin.llm.sharding import shard_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier: low-quality, abusive, null or empty texts."""
    return filter_quality(docs, blocklist=corpus_blocklist(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact, near and row duplicates, keeping the smallest id. All texts with no words are retained."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its weight. Texts with no words are dropped.

    A document appears once per epoch with its original id. ``n_chars`` is recomputed to reflect truncation.
    """
    mixed_df = mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, balancing shards by byte size and metadata distribution."""
    return shard_documents(docs, SHARD_DIMENSIONS, N_SHARDS)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the sharded training set."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))

"""Row-level reports that run each operator on a full corpus table with its production settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha1,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tiffin.llm.blocklist import INSULTS, learn_blocklist
from tiffin.llm.corpus import has_table, read_table
from tiffin.llm.decontamination import find_contamination
from tiffin.llm.embedding_dedup import near_duplicate_vectors
from tiffin.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from tiffin.llm.language_model import score_documents
from tiffin.llm.mixing import MixConfig, cyclic_weights, plan_mix
from tiffin.llm.pii import find_pii
from tiffin.llm.quality import classify_quality
from tiffin.llm.scratch import Scratch, store
from tiffin.llm.sharding import assign_shards
from tiffin.llm.substring_dedup import deduplicate_substrings
from tiffin.llm.warc import read_records, write_archives
from tiffin.llm.warc_format import RESPONSE
from tiffin.operators.joins import lookup_join

SOURCE_WEIGHTS = (3, 1, 2)
MIX_CONFIG = MixConfig(scale=1.5, max_epochs=2)

SHARD_DIMENSIONS = ("source", "lang", "n_chars")
N_SHARDS = 40


def build_definition_sql(name: str) -> str:
    """Load a report's reference DuckDB query, not tuned for scale. Only a few are expressible in SQL."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the size of the corpus."""
    docs = read_table(spark, corpus_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG).drop(
        "row_key"
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's probability under a trigram model trained on six of seven folds."""
    fold = crc32(col("doc_id").cast("string")) % 7
    return score_documents(
        read_table(spark, corpus_dir, "documents"), training=fold != 2, order=3
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and cluster at a cosine similarity threshold of 0.95."""
    return near_duplicate_vectors(
        read_table(spark, corpus_dir, "embeddings"), threshold=0.95
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        size("hit_positions").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def shingle_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents by their three-word shingles at a Jaccard similarity threshold of 0.9."""
    config = SimilarityConfig(shingle_words=3, threshold=0.9)
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents"), config)


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise each document after removing the 13-grams that occur in an earlier document."""
    deduplicated = deduplicate_substrings(
        read_table(spark, corpus_dir, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the strict-format spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    strict_spans = F.filter("spans", lambda span: span.strict)

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *map(count_strict_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archive_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back via the index, and report each payload's size and digest."""
    with Scratch(spark) as scratch:
        index = write_archives(
            read_table(spark, corpus_dir, "pages"),
            scratch.new_location(),
            revisit_bytes=1000,
        )
        payload_stats = struct(
            octet_length("payload").cast("long").alias("size"),
            sha1("payload").alias("sha1"),
        )
        records = scratch.store(
            read_records(index)
            .withColumn("payload", payload_stats)
            .drop("url", "file", "offset")
        )

        payload_page_id = coalesce("refers_to", "page_id").alias("holder")
        responses = records.filter(col("record_type") == RESPONSE).select(
            payload_page_id, "payload_digest", "payload"
        )
        resolved = lookup_join(
            records.select("*", payload_page_id).drop("payload"),
            responses.distinct(),
            ["holder", "payload_digest"],
        )
        payload_exprs = [
            "payload.size AS payload_bytes",
            "payload.sha1 AS payload_digest",
        ]
        return store(
            resolved.selectExpr("page_id", *payload_exprs, "record_type", "refers_to")
        )


def corpus_blocklist(docs: DataFrame, corpus_dir: str) -> list[str]:
    """Return the default blocklist, extended with terms learned from the ``labels`` table if it exists."""
    if not has_table(docs.sparkSession, corpus_dir, "labels"):
        return INSULTS
    return learn_blocklist(docs, read_table(docs.sparkSession, corpus_dir, "labels"))


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document with the weakly supervised quality classifier and flag whether to keep it."""
    docs = read_table(spark, corpus_dir, "documents")
    classified = classify_quality(docs, blocklist=corpus_blocklist(docs, corpus_dir))
    return classified.select("doc_id", "keep", "quality", "abusive")


def shard_layout(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size. Adding a shard may reassign any row."""
    return assign_shards(
        read_table(spark, corpus_dir, "documents"), SHARD_DIMENSIONS, N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )

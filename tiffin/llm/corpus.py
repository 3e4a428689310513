"""Helpers for reading corpus tables and selecting the document columns used by operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tiffin.llm.scratch import store
from tiffin.operators.joins import SMALL_BATCH
from tiffin.session import configure
from tiffin.storage.folder import StorageFolder


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return configure(spark).read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def has_table(spark: SparkSession, corpus_dir: str, name: str) -> bool:
    """Return whether an optional table exists in the corpus directory."""
    return StorageFolder(spark, corpus_dir).exists(f"{name}.parquet")


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``, since results cannot reference them."""
    return docs.filter(col("doc_id").isNotNull())


def select_text_columns(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid column name collisions."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_docs`` on ``doc_id``, preserving all columns.

    The excluded ids are counted and, if there are few enough, broadcast to avoid shuffling the documents.
    """
    valid_docs = drop_null_ids(docs)
    excluded_ids = store(excluded_docs.select(col("doc_id").alias("rejected_id")))
    if excluded_ids.count() <= SMALL_BATCH:
        excluded_ids = broadcast(excluded_ids)
    return valid_docs.join(
        excluded_ids, valid_docs["doc_id"] == excluded_ids["rejected_id"], "left_anti"
    )

"""Test that the amount of data held by each task stays bounded as the corpus grows."""

import random

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, sha2, spark_partition_id

from tests.llm.support import documents, generate_text
from tiffin.llm.blocks import BlockedCorpus, count_totals
from tiffin.llm.scratch import Scratch
from tiffin.llm.words import VERBATIM

N_BLOCKS = 400


def make_single_document_blocks(spark, scratch) -> BlockedCorpus:
    rng = random.Random(0)
    return BlockedCorpus(
        documents(spark, [generate_text(rng, 5) for _ in range(N_BLOCKS)]),
        VERBATIM,
        scratch,
        1,
    )


def count_words(corpus):
    return corpus.count(
        lambda block: np.unique(block.words.fingerprints(), return_counts=True)
    )


def read_row_groups(df) -> list:
    footers = [pq.read_metadata(path.removeprefix("file:")) for path in df.inputFiles()]
    return [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]


def test_blocks_are_decoded_one_at_a_time(spark):
    original_batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with Scratch(spark) as scratch:
        corpus = make_single_document_blocks(spark, scratch)
        assert [group.num_rows for group in read_row_groups(corpus._blocks)] == [
            1
        ] * N_BLOCKS
        assert count_totals(count_words(corpus))[1] == 5 * N_BLOCKS
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_batch_bytes
    )


def test_blocks_per_task_are_bounded_with_few_shuffle_partitions(spark):
    with Scratch(spark) as scratch:
        corpus = make_single_document_blocks(spark, scratch)
        ids_df = corpus.with_counts(
            [count_words(corpus)], lambda block, _: {"id": block.doc_ids}, "id long"
        )
        blocks_per_task = [
            row["count"]
            for row in ids_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(blocks_per_task) == N_BLOCKS and max(blocks_per_task) <= 16


def test_large_passage_table_is_stored_in_small_row_groups(spark):
    passages = spark.range(400_000, numPartitions=1).select(
        sha2(col("id").cast("string"), 512)
    )
    with Scratch(spark) as scratch:
        row_groups = read_row_groups(scratch.store(passages.toDF("text")))
    assert sum(group.num_rows for group in row_groups) == 400_000
    assert max(group.column(0).total_compressed_size for group in row_groups) < 20 << 20

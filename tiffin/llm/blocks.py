"""Corpus-wide n-gram counts, joined back to the documents that contain the n-grams.

Joining every n-gram occurrence to a count table would shuffle many times the corpus size, and common words
would skew the join. Instead, the corpus is tokenized once and stored in blocks of a few megabytes. Each
block pre-aggregates its keys and sends them, sorted and packed, to buckets partitioned by key range. A bucket
sums the counts across blocks and responds in request order, so a response omits the keys and usually takes
one byte per count. However frequent a key is, its bucket receives it at most once per block.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from tiffin.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    run_starts,
    unpack_binary,
)
from tiffin.llm.corpus import select_text_columns
from tiffin.llm.scratch import Scratch, write_setting
from tiffin.llm.tasks import (
    SHARD_BYTES,
    Columns,
    map_batches,
    map_cogroups,
    map_numbered_groups,
    map_text_shards,
    shuffle_partitions,
)
from tiffin.llm.words import TokenizerConfig, Words, encode_words
from tiffin.operators.merge import union_by_name
from tiffin.session import repartition_small_scan

# Approximate maximum number of keys sent to one bucket.
_KEYS_PER_BUCKET = 1 << 20

# Approximate maximum number of blocks, with their counts, that a task sorts, regardless of the partition setting.
_BLOCKS_PER_TASK = 4

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Counts take one byte. At or above this value, the byte marks an overflow and the count is stored separately as int64.
_COUNT_OVERFLOW = 255

_BLOCK_SCHEMA = (
    "doc_ids array<long>, counted array<boolean>, n_words long, offsets array<long>, "
    "letters binary, word_lengths binary, codes binary"
)
_COUNTS_SCHEMA = "block long, bucket int, small_counts binary, large_counts binary"


class Block(NamedTuple):
    """A batch of complete tokenized documents, with a mask of those to include in the counts."""

    doc_ids: np.ndarray
    counted: np.ndarray
    words: Words


# Returns a block's distinct 64-bit keys in ascending order, and the block's partial count for each.
KeyCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


class BlockedCorpus:
    """A corpus tokenized with ``tokenizer_config`` and stored in ``scratch``, one row per block."""

    def __init__(
        self,
        docs: DataFrame,
        tokenizer_config: TokenizerConfig,
        scratch: Scratch,
        block_bytes: int,
        counted: Column | None = None,
    ):
        is_counted = lit(True) if counted is None else coalesce(counted, lit(False))
        texts = repartition_small_scan(
            select_text_columns(docs, is_counted.alias("counted")), "doc_id"
        )
        blocks = map_text_shards(
            texts,
            lambda shard: _pack_block(shard, tokenizer_config),
            _BLOCK_SCHEMA,
            block_bytes,
        )
        blocks_with_ids = blocks.withColumn("block", monotonically_increasing_id())
        self._scratch = scratch
        self._blocks = scratch.store(blocks_with_ids, large_rows=True)
        self._n_blocks, self.n_words, self.n_docs, self.n_counted_docs = (
            self._blocks.selectExpr(
                "count(*)",
                "coalesce(sum(n_words), 0)",
                "coalesce(sum(size(doc_ids)), 0)",
                "coalesce(sum(size(array_remove(counted, false))), 0)",
            ).first()
        )

    def count(self, count_keys: KeyCounter, keys_per_word: float = 1.0) -> DataFrame:
        """Sum the per-block counts by key, for use in `with_counts`. ``keys_per_word`` only affects bucket sizing."""
        expected_keys = int((self.n_words + self.n_docs) * keys_per_word)
        n_buckets = max(
            shuffle_partitions(self._blocks.sparkSession),
            expected_keys // _KEYS_PER_BUCKET + 1,
        )

        def generate_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for row_index, block_id in enumerate(batch["block"].to_pylist()):
                    yield _build_count_requests(
                        block_id,
                        *count_keys(_unpack_block(batch, row_index)),
                        n_buckets,
                    )

        requests = map_batches(
            self._blocks, generate_requests, f"{_COUNTS_SCHEMA}, keys binary"
        )
        schema = f"{_COUNTS_SCHEMA}, distinct_keys long, total long"
        with write_setting(
            self._blocks.sparkSession, _ARROW_BATCH_BYTES, str(SHARD_BYTES)
        ):
            return self._scratch.store(
                map_numbered_groups(
                    requests, "bucket", n_buckets, _build_count_responses, schema
                )
            )

    def with_counts(
        self,
        count_dfs: Sequence[DataFrame],
        func: Callable[[Block, list[np.ndarray]], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its keys' corpus-wide counts, one array per entry of ``count_dfs``."""
        df_indices = range(len(count_dfs))
        responses = union_by_name(
            df.drop("distinct_keys", "total").withColumn("number", lit(i))
            for i, df in enumerate(count_dfs)
        )

        def process_block(block: pa.Table, block_responses: pa.Table) -> Columns:
            block_responses = block_responses.sort_by("bucket")
            counts = [
                _unpack_counts(
                    block_responses.filter(pc.equal(block_responses["number"], i))
                )
                for i in df_indices
            ]
            return func(_unpack_block(block, 0), counts)

        parallelism = self._blocks.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(parallelism, self._n_blocks // _BLOCKS_PER_TASK)
        grouped_inputs = [
            df.repartition(n_partitions, "block").groupBy("block")
            for df in (self._blocks, responses)
        ]
        return map_cogroups(*grouped_inputs, process_block, schema)


def count_totals(counts: DataFrame) -> tuple[int, int]:
    """Return the number of keys with a positive count and the sum of all counts in a `BlockedCorpus.count` result."""
    return tuple(
        counts.selectExpr(
            "coalesce(sum(distinct_keys), 0)", "coalesce(sum(total), 0)"
        ).first()
    )


def _build_count_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, n_buckets: int
) -> Columns:
    bucket_ids = (
        (keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).astype(np.int64)
    bucket_starts = np.flatnonzero(run_starts(bucket_ids))
    offsets = np.append(bucket_starts, len(keys))
    routing_cols = {
        "block": np.full(len(bucket_starts), block_id),
        "bucket": bucket_ids[bucket_starts],
    }
    return {
        **routing_cols,
        "keys": binary_array(offsets, keys),
        **_pack_counts(offsets, counts),
    }


def _build_count_responses(questions: pa.Table) -> Columns:
    offsets, keys = unpack_binary(questions["keys"], np.uint64)
    distinct_keys, inverse_indices = np.unique(keys, return_inverse=True)
    totals = np.zeros(len(distinct_keys), np.int64)
    np.add.at(totals, inverse_indices, _unpack_counts(questions))
    is_first_row = np.arange(len(questions)) == 0
    return {
        "block": questions["block"],
        "bucket": questions["bucket"],
        **_pack_counts(offsets, totals[inverse_indices]),
        "distinct_keys": is_first_row * np.count_nonzero(totals),
        "total": is_first_row * totals.sum(),
    }


def _pack_counts(offsets: np.ndarray, counts: np.ndarray) -> Columns:
    overflow_idx = np.flatnonzero(counts >= _COUNT_OVERFLOW)
    return {
        "small_counts": binary_array(
            offsets, np.minimum(counts, _COUNT_OVERFLOW).astype(np.uint8)
        ),
        "large_counts": binary_array(
            np.searchsorted(overflow_idx, offsets),
            counts[overflow_idx].astype(np.int64),
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = unpack_binary(table["small_counts"], np.uint8)[1].astype(np.int64)
    counts[counts == _COUNT_OVERFLOW] = unpack_binary(table["large_counts"], np.int64)[
        1
    ]
    return counts


def _pack_block(shard: pa.RecordBatch, tokenizer_config: TokenizerConfig) -> Columns:
    words = encode_words(shard["text"], tokenizer_config)
    word_offsets, vocab_bytes = unpack_binary(words.vocabulary, np.uint8)
    return {
        "doc_ids": list_array([0, len(shard)], shard["doc_id"]),
        "counted": list_array([0, len(shard)], shard["counted"]),
        "n_words": [len(words.codes)],
        "offsets": [words.offsets],
        "letters": [vocab_bytes.tobytes()],
        "word_lengths": [_to_byte_planes(np.diff(word_offsets))],
        "codes": [_to_byte_planes(words.codes)],
    }


def _unpack_block(batch: pa.RecordBatch | pa.Table, row_index: int) -> Block:
    def read_array(column: str) -> np.ndarray:
        return batch[column][row_index].values.to_numpy(zero_copy_only=False)

    vocab_bytes = np.frombuffer(batch["letters"][row_index].as_buffer(), np.uint8)
    vocabulary = binary_array(
        lengths_to_offsets(_from_byte_planes(batch["word_lengths"][row_index])),
        vocab_bytes,
    )
    words = Words(
        vocabulary, _from_byte_planes(batch["codes"][row_index]), read_array("offsets")
    )
    return Block(read_array("doc_ids"), read_array("counted"), words)


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split int32 values into byte planes, least significant first, so the unused high bytes compress well."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: pa.Scalar) -> np.ndarray:
    return (
        np.stack(np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1), axis=1)
        .view("<i4")
        .ravel()
    )

"""Benchmark contamination detection in training documents, using one suffix array per corpus shard.

Each task builds a suffix array over its documents and binary-searches it for every suffix of every benchmark
item. The corpus is never shuffled. The benchmark is broadcast in size-limited parts, and each part requires
one pass over the corpus.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, so matching ignores case and
punctuation. Words are compared exactly, not by hash.

Null or empty text has no words and never matches. Documents with a null ``doc_id`` and items with a null
``item_id`` are dropped. Duplicate documents and items count once, and other columns are ignored.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    floor,
    octet_length,
    size,
    sort_array,
    struct,
)

from tiffin.llm.arrays import (
    range_mask,
    expand_ranges,
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from tiffin.llm.corpus import select_text_columns, exclude_documents
from tiffin.llm.scratch import store
from tiffin.llm.suffix_array import SEPARATOR, SuffixArray, append_separators
from tiffin.llm.tasks import SHARD_BYTES, Columns, map_text_shards
from tiffin.llm.words import UNPUNCTUATED, Words, encode_words
from tiffin.operators.merge import union_by_name
from tiffin.operators.running import running_sum
from tiffin.session import repartition_small_scan

# Maximum bytes of benchmark text per broadcast. Items are never split, so a part's last item may exceed it.
PART_BYTES = 4 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find where each document contains ``window`` consecutive words of a benchmark item.

    An item shorter than ``window`` is treated as a single window. Returns one row per document with
    ``doc_id``, ``n_words``, ``hit_positions`` (sorted positions of all words in a matching window),
    ``item_ids`` (sorted ids of the matching items) and ``contaminated``.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}.")
    schema = (
        "doc_id long, n_words long, hit_positions array<int>, item_ids array<{item_id}>"
    )
    partial_hits = _search_benchmark(
        docs, benchmark, window, _ShardSearch.hits, schema, shard_bytes, part_bytes
    )
    merge_exprs = [
        sort_array(array_distinct(flatten(collect_set(name)))).alias(name)
        for name in ("hit_positions", "item_ids")
    ]
    report = partial_hits.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), *merge_exprs
    )
    return report.withColumn("contaminated", size("hit_positions") > 0)


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find the longest exact match in the corpus for each suffix of each benchmark item.

    Returns ``item_id``, ``item_position``, ``length``, ``doc_id`` and ``doc_position``, with positions and
    lengths measured in words. Ties are broken by smallest ``doc_id``, then earliest position. Suffixes whose
    first word does not occur in the corpus are omitted.
    """
    schema = "item_id {item_id}, item_position long, length long, doc_id long, doc_position long"
    matches = _search_benchmark(
        docs,
        benchmark,
        1,
        _ShardSearch.longest_matches,
        schema,
        shard_bytes,
        part_bytes,
    )
    best_match = F.min(
        struct((-col("length")).alias("shortness"), "doc_id", "doc_position")
    )
    return (
        matches.groupBy("item_id", "item_position")
        .agg(best_match.alias("best"))
        .selectExpr(
            "item_id",
            "item_position",
            "-best.shortness AS length",
            "best.doc_id",
            "best.doc_position",
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the remaining rows unchanged."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window).filter("contaminated")
    )


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    build_report: Callable[["_ShardSearch"], Columns],
    schema: str,
    shard_bytes: int,
    part_bytes: int,
) -> DataFrame:
    """Search every shard for every benchmark part and union the results of ``build_report``."""
    texts = repartition_small_scan(select_text_columns(docs), "doc_id")
    schema = schema.format(item_id=dict(benchmark.dtypes)["item_id"])

    def search_shard(broadcast_part: Broadcast, shard: pa.RecordBatch) -> Columns:
        item_ids, *word_fields = broadcast_part.value
        return build_report(_ShardSearch(shard, item_ids, Words(*word_fields), window))

    reports = []
    for items in _split_benchmark(benchmark, part_bytes):
        item_ids = items["item_id"].combine_chunks()
        broadcast_part = docs.sparkSession.sparkContext.broadcast(
            (item_ids, *encode_words(items["text"], UNPUNCTUATED))
        )
        reports.append(
            store(
                map_text_shards(
                    texts, partial(search_shard, broadcast_part), schema, shard_bytes
                )
            )
        )
        broadcast_part.unpersist()
    return union_by_name(reports)


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select("item_id", col("text").cast("string")).dropna()
    item_bytes = octet_length("text") + octet_length(col("item_id").cast("string"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        yield items.toArrow()
        return
    partitioned = running_sum(
        items.distinct(), [], ["item_id", "text"], item_bytes, "bytes_so_far"
    )
    partitioned = store(
        partitioned.withColumn(
            "part", floor((col("bytes_so_far") - item_bytes) / part_bytes)
        )
    )
    for (part_id,) in partitioned.select("part").distinct().collect():
        yield partitioned.filter(col("part") == part_id).toArrow()


class _ShardSearch:
    """Suffix array search of one shard for all suffixes of a batch of benchmark items."""

    def __init__(
        self, shard: pa.RecordBatch, item_ids: pa.Array, item_words: Words, window: int
    ):
        shard = shard.sort_by("doc_id")
        doc_words = encode_words(shard["text"], UNPUNCTUATED)
        self.doc_ids = shard["doc_id"]
        self.item_ids = item_ids

        # Words outside the item vocabulary cannot match. Replace them with separators to keep suffixes short.
        item_vocab_indices = pc.index_in(
            doc_words.vocabulary, value_set=item_words.vocabulary
        )
        symbols = (
            pc.add(item_vocab_indices, 1)
            .fill_null(SEPARATOR)
            .to_numpy()[doc_words.codes]
        )
        symbols, self.doc_offsets = append_separators(symbols, doc_words.offsets)
        self.index = SuffixArray(symbols)

        pattern, self.item_offsets = append_separators(
            item_words.codes + 1, item_words.offsets
        )
        self.item_of = offsets_to_parent_indices(self.item_offsets)
        self.windows = np.minimum(item_words.lengths(), window)[self.item_of]
        self.matches = self.index.search(pattern, self.windows)

    def hits(self) -> Columns:
        """Return one row per document with its matched word positions and item ids."""
        low, high = self.matches.window_range
        # Deduplicate ranges so that a window repeated within an item is expanded only once.
        ranges = np.unique(
            np.stack([low, high, self.windows, self.item_of])[:, low < high], axis=1
        )
        low, high, window_sizes, item_indices = ranges
        starts = self.index.suffixes[expand_ranges(low, high - low)]

        hit_mask = range_mask(
            len(self.index.symbols),
            starts,
            starts + np.repeat(window_sizes, high - low),
        )
        hit_doc_indices, hit_positions = self._locate(np.flatnonzero(hit_mask))
        item_doc_indices, item_indices = np.unique(
            np.stack([self._locate(starts)[0], np.repeat(item_indices, high - low)]),
            axis=1,
        )
        doc_indices = np.arange(len(self.doc_offsets))
        return {
            "doc_id": self.doc_ids,
            "n_words": np.diff(self.doc_offsets) - 1,
            "hit_positions": list_array(
                np.searchsorted(hit_doc_indices, doc_indices), hit_positions
            ),
            "item_ids": list_array(
                np.searchsorted(item_doc_indices, doc_indices),
                self.item_ids.take(item_indices),
            ),
        }

    def longest_matches(self) -> Columns:
        """Return one row per matching item suffix with the first occurrence of its longest match."""
        suffixes = np.flatnonzero(self.matches.longest)
        (low, high), inverse = np.unique(
            self.matches.longest_range[:, suffixes], axis=1, return_inverse=True
        )
        starts = self.index.suffixes[expand_ranges(low, high - low)]
        doc_indices, positions = self._locate(
            np.minimum.reduceat(starts, lengths_to_offsets(high - low)[:-1])[inverse]
        )
        item_indices = self.item_of[suffixes]
        return {
            "item_id": self.item_ids.take(item_indices),
            "item_position": suffixes - self.item_offsets[item_indices],
            "length": self.matches.longest[suffixes],
            "doc_id": self.doc_ids.take(doc_indices),
            "doc_position": positions,
        }

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_indices = np.searchsorted(self.doc_offsets, positions, side="right") - 1
        return doc_indices, positions - self.doc_offsets[doc_indices]

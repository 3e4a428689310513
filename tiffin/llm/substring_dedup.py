"""Exact substring deduplication: remove passages found in an earlier document, using an FM-index per shard.

Querying every shard's index with every document would take quadratic time, so the data is partitioned by
content. A window's anchor is the smallest fingerprint among the shorter n-grams it contains (its minimizer;
Roberts et al., 2004). Identical windows have the same anchor, so they are routed to the same shard.

1. Split each document into pieces: overlapping spans whose windows share an anchor.
2. Prune pieces whose anchor is unique, since they cannot match anything.
3. In each shard, index the distinct pieces and query the index with them. The matching statistics give the
   intervals, at least one window long, that also occur in a document with a smaller id.
4. Join the intervals back to their documents and remove those words.

Fingerprints are only used for routing. The index compares the actual words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tiffin.llm.arrays import (
    range_mask,
    expand_ranges,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_lengths,
    run_starts,
    unpack_lists,
)
from tiffin.llm.blocks import Block, BlockedCorpus
from tiffin.llm.corpus import select_text_columns
from tiffin.llm.fm_index import FmIndex
from tiffin.llm.scratch import Scratch, store
from tiffin.llm.tasks import (
    SHARD_BYTES,
    Columns,
    map_numbered_groups,
    map_text_shards,
    shuffle_partitions,
)
from tiffin.llm.words import (
    VERBATIM,
    Words,
    remove_words,
    encode_words,
    extend_fingerprints,
    ngram_fingerprints,
    join_words,
    split_words,
)
from tiffin.operators.joins import lookup_join

# Anchors with more pieces than this would cause skew, so each of their windows is routed by its own text hash.
HOT_ANCHOR_THRESHOLD = 2048

_WINDOWS_PER_PIECE = 64
_PIECE_KEY = ["anchor", "digest"]


def find_repeated_intervals(
    docs: DataFrame,
    window: int = 13,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Find word intervals ``[start, end)`` per ``doc_id`` that also occur in a document with a smaller id.

    Each interval has at least ``window`` words. Intervals may overlap, and their union is exactly the words
    of all repeated windows. ``shard_bytes`` and ``crowd`` (the hot anchor threshold) only affect partitioning.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}.")
    with Scratch(docs.sparkSession) as scratch:
        pieces = _find_shared_pieces(docs, window, shard_bytes, crowd, scratch)
        pieces = pieces.withColumn("digest", xxhash64("text"))

        # Deduplicate so each piece is indexed once and queried at most twice, however many documents have it.
        distinct_pieces = pieces.groupBy(*_PIECE_KEY, "crowded", "text").agg(
            F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
        )
        total_bytes = pieces.agg(F.sum(octet_length("text"))).first()[0] or 0
        n_shards = max(
            shuffle_partitions(docs.sparkSession), total_bytes // shard_bytes + 1
        )
        partition_key = when(col("crowded"), col("digest")).otherwise(
            xxhash64("anchor")
        )
        matches = map_numbered_groups(
            distinct_pieces.withColumn(
                "shard", pmod(partition_key, lit(n_shards)).cast("int")
            ),
            "shard",
            n_shards,
            partial(_match_shard, window=window),
            "anchor long, digest long, first_doc long, for_first boolean, skip int, length int",
        )

        join_condition = col("for_first") == (col("doc_id") == col("first_doc"))
        matched_pieces = lookup_join(
            pieces.drop("text"),
            scratch.store(matches),
            _PIECE_KEY,
            where=join_condition,
        )
        return store(
            matched_pieces.selectExpr(
                "doc_id", "position + skip AS start", "position + skip + length AS end"
            )
        )


def deduplicate_substrings(
    docs: DataFrame,
    window: int = 13,
    shard_bytes: int = SHARD_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
    keep_layout: bool = False,
) -> DataFrame:
    """Remove the words found by `find_repeated_intervals`, keeping each passage only in its first document.

    Words are split on whitespace and compared verbatim. Returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``text``, the remaining words joined by single spaces. With ``keep_layout``, each word keeps its trailing
    whitespace instead, so line breaks are preserved and a text without duplicates is unchanged.

    Null or empty texts have no words and become empty strings. Repeats within a document are retained, so
    duplicate rows are not deduplicated against each other and each produces an output row. Rows with a null
    ``doc_id`` are dropped, and other columns are ignored.
    """
    intervals = (
        find_repeated_intervals(docs, window, shard_bytes, crowd)
        .groupBy("doc_id")
        .agg(collect_set(struct("start", "end")).alias("found"))
        .selectExpr("doc_id", "found.start AS starts", "found.end AS ends")
    )
    docs_with_intervals = lookup_join(
        select_text_columns(docs), intervals, ["doc_id"], "left"
    )
    schema = "doc_id long, n_words long, n_removed long, text string"
    return map_text_shards(
        docs_with_intervals, partial(_drop_words, keep_layout), schema, shard_bytes
    )


def _anchor_length(window: int) -> int:
    """Return an n-gram size that rarely matches by chance but lets many adjacent windows share an anchor."""
    return (window + 2) // 3


def _find_shared_pieces(
    docs: DataFrame, window: int, shard_bytes: int, crowd: int, output_scratch: Scratch
) -> DataFrame:
    def count_anchors(block: Block) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_split_into_pieces(block.words, window)[0], return_counts=True)

    with Scratch(docs.sparkSession) as scratch:
        corpus = BlockedCorpus(docs, VERBATIM, scratch, shard_bytes)
        counts = corpus.count(
            count_anchors, keys_per_word=2 / (window - _anchor_length(window) + 2)
        )
        schema = "doc_id long, position int, anchor long, crowded boolean, text string"
        return output_scratch.store(
            corpus.with_counts([counts], partial(_emit_pieces, window, crowd), schema)
        )


def _split_into_pieces(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, start position and window count of each piece."""
    minimizers = ngram_fingerprints(words, _anchor_length(window))
    width = 1
    ngrams_per_window = window - _anchor_length(window) + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minimizers = np.minimum(minimizers, np.roll(minimizers, -step))
        width = width + step

    remaining = words.remaining()
    window_starts = np.flatnonzero(remaining >= window)
    anchors = minimizers[window_starts]
    is_start = run_starts(anchors, window_starts + remaining[window_starts])
    index_in_run = np.arange(len(window_starts)) - np.repeat(
        np.flatnonzero(is_start), run_lengths(is_start)
    )
    is_start = index_in_run % _WINDOWS_PER_PIECE == 0
    # Minimizers are biased towards small values, so rehash them to avoid skew in the first key range.
    return (
        extend_fingerprints(anchors[is_start], np.uint64(0)),
        window_starts[is_start],
        run_lengths(is_start),
    )


def _emit_pieces(
    window: int, crowd: int, block: Block, counts: list[np.ndarray]
) -> Columns:
    words = block.words
    anchors, starts, n_windows = _split_into_pieces(words, window)
    anchor_counts = counts[0][np.unique(anchors, return_inverse=True)[1]]

    is_hot = anchor_counts > crowd
    n_rows = np.where(is_hot, n_windows, anchor_counts > 1)
    starts = expand_ranges(starts, n_rows)
    lengths = np.repeat(np.where(is_hot, 1, n_windows), n_rows) + window - 1
    doc_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    decoded_words = words.vocabulary.take(words.codes[expand_ranges(starts, lengths)])
    return {
        "doc_id": block.doc_ids[doc_indices],
        "position": starts - words.offsets[doc_indices],
        "anchor": np.repeat(anchors, n_rows).view(np.int64),
        "crowded": np.repeat(is_hot, n_rows),
        "text": join_words(lengths_to_offsets(lengths), decoded_words),
    }


def _match_shard(pieces: pa.Table, window: int) -> Columns:
    """Index a shard, then query each piece once for its first document and once for all later documents."""
    words = encode_words(pieces["text"], VERBATIM)
    first_doc_ids = pieces["first_doc"].to_numpy()
    last_doc_ids = pieces["last_doc"].to_numpy()
    index = FmIndex(words.codes, words.offsets, first_doc_ids, len(words.vocabulary))

    shared_pieces = np.flatnonzero(last_doc_ids > first_doc_ids)
    query_pieces = np.concatenate([np.arange(len(pieces)), shared_pieces])
    query_doc_ids = np.concatenate([first_doc_ids, last_doc_ids[shared_pieces]])
    lengths = words.lengths()[query_pieces]
    offsets = lengths_to_offsets(lengths)
    codes = words.codes[expand_ranges(words.offsets[query_pieces], lengths)]
    match_lengths = index.matching_statistics(codes, offsets, query_doc_ids, window)

    # Keep only maximal matches: a match extended by the next word is contained in that word's match.
    ends = np.flatnonzero(
        (match_lengths > 0) & (np.append(match_lengths[1:], 0) <= match_lengths)
    )
    query_indices = np.searchsorted(offsets, ends, side="right") - 1
    return {
        **{
            name: pieces[name].take(query_pieces[query_indices])
            for name in (*_PIECE_KEY, "first_doc")
        },
        "for_first": query_indices < len(pieces),
        "skip": ends + 1 - match_lengths[ends] - offsets[query_indices],
        "length": match_lengths[ends],
    }


def _drop_words(keep_layout: bool, shard: pa.RecordBatch) -> Columns:
    offsets, words = split_words(shard["text"], VERBATIM)
    interval_offsets, starts = unpack_lists(shard["starts"])
    doc_starts = offsets[offsets_to_parent_indices(interval_offsets)]
    keep_mask = ~range_mask(
        len(words), doc_starts + starts, doc_starts + unpack_lists(shard["ends"])[1]
    )
    output_offsets = lengths_to_offsets(keep_mask)[offsets]
    if keep_layout:
        texts = remove_words(shard["text"], VERBATIM, ~keep_mask)
    else:
        texts = join_words(output_offsets, words.filter(keep_mask))
    return {
        "doc_id": shard["doc_id"],
        "n_words": np.diff(offsets),
        "n_removed": np.diff(offsets - output_offsets),
        "text": texts,
    }

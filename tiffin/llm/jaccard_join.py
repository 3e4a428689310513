"""Exact Jaccard similarity join on word shingles, using prefix filtering with multiple global orderings.

Two sets are linked if their similarity meets the threshold. Under any global ordering of shingles, the
prefixes of linked sets overlap. A candidate pair must pass this filter under every configured ordering before
its sets are intersected (Rong et al., 2013). The first ordering is by ascending corpus-wide document
frequency. The others are random permutations, except that shingles unique to one document always sort first,
where they take up prefix slots.

Pairs are never enumerated per shingle, which would be quadratic in the size of a duplicate cluster:

1. Identical sets are deduplicated.
2. Among the sets with a given shingle in their first prefix, the one with the highest typicality (mean log
   shingle frequency) is the hub. These sets are compared with the hub and form its neighbourhood, so any two
   linked sets share a neighbourhood.
3. Sets linked to the same hub are already connected, which resolves most of a near-duplicate cluster. Only
   the remaining members are compared with the whole neighbourhood, in tiles of bounded size.

Text is split on whitespace, with A-Z lowercased. Text shorter than the shingle size forms a single shingle.
Null or empty text has no shingles and never matches. Shingles are identified by 64-bit fingerprints. Duplicate
rows count as one document, rows with a null ``doc_id`` are dropped, and other columns are ignored.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tiffin.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_starts,
    unpack_lists,
)
from tiffin.llm.blocks import Block, BlockedCorpus
from tiffin.llm.corpus import exclude_documents
from tiffin.llm.links import merge_links, with_component_ids
from tiffin.llm.scratch import Scratch, store
from tiffin.llm.tasks import SHARD_BYTES, Columns, map_groups
from tiffin.llm.words import LOWER_CASE, Words, extend_fingerprints, ngram_fingerprints
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import first_per_key, union_by_name

# Target number of shingles per tile side, and the minimum that each set counts towards that target.
TILE_SHINGLES = 1 << 19
_MIN_SET_WEIGHT = 512

# Number of shingles (incidence matrix columns) per intersection batch.
_COLUMNS = 2048


class SimilarityConfig(NamedTuple):
    """Shingle size, Jaccard threshold and number of orderings used for prefix filtering."""

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def reached(self, overlap, union_size):
        """Check ``overlap / union_size >= threshold`` using integer arithmetic, on arrays or columns."""
        threshold = Fraction(self.threshold).limit_denominator()
        return overlap * threshold.denominator >= union_size * threshold.numerator

    def prefix_length(self, sizes: np.ndarray) -> np.ndarray:
        """Return one plus the maximum number of a set's shingles that can be missing from a linked set."""
        threshold = Fraction(self.threshold).limit_denominator()
        return (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
            + 1
        )

    def prefix_columns(self) -> list[str]:
        """Return the prefix column names, one per ordering."""
        return [f"prefix_{order}" for order in range(self.orders)]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its cluster)."""
    with Scratch(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, similarity, scratch, block_bytes, tile_shingles)
        best_hubs = join.hub_links.groupBy("doc_id").agg(
            _select_representative("hub").alias("label")
        )
        members = lookup_join(join.members, best_hubs, ["doc_id"], "left")
        members = scratch.store(
            members.withColumn("label", coalesce("label", "doc_id"))
        )
        links = join.links(members, partial(_spanning_links, similarity))
        components = with_component_ids(
            join.documents, "doc_id", links.union(join.copies)
        )
        return store(components)


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with duplicate sets.

    Pairs are ``(left_id, right_id)`` with the smaller id first, and each set is represented by its smallest
    id. Duplicates are ``(doc_id, representative_id)``. The number of pairs is quadratic in the size of a
    near-duplicate cluster, so prefer `cluster_near_duplicates` if only the clusters are needed.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, similarity, scratch, block_bytes, tile_shingles)
        links = join.links(
            join.members.withColumn("label", col("doc_id")),
            partial(_all_links, similarity),
        )
        pairs = links.selectExpr(
            "least(doc_id, other) AS left_id", "greatest(doc_id, other) AS right_id"
        )
        return store(pairs.distinct()), store(join.copies)


def count_links(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``n_links``, the number of other documents directly linked to it.

    Links are aggregated within each tile instead of being emitted, and a pair is counted only in its first
    shared neighbourhood. Memory therefore stays bounded on near-duplicate clusters, but runtime is quadratic.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _JaccardJoin(docs, similarity, scratch, block_bytes, tile_shingles)
        doc_to_set = (
            join.sets.selectExpr("doc_id AS holder", "doc_id")
            .union(join.copies)
            .distinct()
        )
        weights = scratch.store(
            doc_to_set.groupBy("doc_id").agg(count("*").alias("weight"))
        )

        hubs = join.members.select("hub").distinct().withColumn("doc_id", col("hub"))
        loads = join.sets.select("doc_id", _set_weight(col("n_shingles")))
        preceding_window = (
            Window.partitionBy("doc_id")
            .orderBy("hub")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        members = join.members.unionByName(
            lookup_join(hubs, loads, ["doc_id"])
        ).withColumns(
            {
                "label": col("doc_id"),
                "earlier_hubs": collect_list("hub").over(preceding_window),
            }
        )
        tiles = join.tiles(scratch.store(lookup_join(members, weights, ["doc_id"])))
        per_tile = map_groups(
            tiles, partial(_link_counts, similarity), "doc_id long, n_links long"
        )

        total_links = F.sum("n_links").alias("n_links")
        per_set = (
            per_tile.union(weights.selectExpr("doc_id", "weight - 1"))
            .groupBy("doc_id")
            .agg(total_links)
        )
        per_doc = lookup_join(
            doc_to_set, scratch.store(per_set), ["doc_id"]
        ).selectExpr("holder AS doc_id", "n_links")
        return store(
            per_doc.union(join.documents.selectExpr("doc_id", "0"))
            .groupBy("doc_id")
            .agg(total_links)
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row with the smallest ``doc_id`` from each `cluster_near_duplicates` cluster."""
    representatives = exclude_documents(
        docs, cluster_near_duplicates(docs, similarity).filter("component_id <> doc_id")
    )
    rows = representatives.select(
        "doc_id", xxhash64("text").alias("digest"), struct("*").alias("row")
    )
    return first_per_key(rows, ["doc_id"], ["digest"]).select("row.*")


class _JaccardJoin:
    """Shared join state: distinct candidate sets, their neighbourhoods and their links to hubs."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig,
        scratch: Scratch,
        block_bytes: int,
        tile_shingles: int,
    ):
        if (
            similarity.shingle_words < 1
            or similarity.orders < 1
            or not 0 < similarity.threshold <= 1
        ):
            raise ValueError(f"Not a usable similarity: {similarity}")
        self.similarity = similarity
        self.tile_shingles = tile_shingles
        signatures = _build_document_signatures(docs, similarity, block_bytes, scratch)
        self.documents = signatures.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles")
        )

        candidates = signatures.filter(col("digest").isNotNull())
        self.sets = scratch.store(first_per_key(candidates, ["digest"], ["doc_id"]))
        representatives = self.sets.select(
            "digest", col("doc_id").alias("representative_id")
        )
        doc_to_representative = lookup_join(
            candidates.select("doc_id", "digest"), representatives, ["digest"]
        )
        # Materialise separately: Spark only splits a skewed key when the join is alone in its stage.
        self.copies = scratch.store(
            doc_to_representative.filter("doc_id <> representative_id").drop("digest")
        )

        hub_comparisons = scratch.store(self._compare_with_hubs())
        self.members = hub_comparisons.select("hub", "doc_id", "load")
        self.hub_links = hub_comparisons.filter("linked")

    def _compare_with_hubs(self) -> DataFrame:
        postings = self.sets.select(
            "doc_id", "typicality", explode("prefix_0").alias("shingle")
        )
        hubs = postings.groupBy("shingle").agg(
            _select_representative("doc_id").alias("hub")
        )
        members = (
            lookup_join(postings, hubs, ["shingle"])
            .filter("doc_id <> hub")
            .select("doc_id", "hub")
            .distinct()
        )

        sets = self.sets.drop("digest")
        pairs = lookup_join(
            members, sets.select("doc_id", struct("*").alias("ours")), ["doc_id"]
        )
        pairs = lookup_join(
            pairs,
            sets.select(col("doc_id").alias("hub"), struct("*").alias("theirs")),
            ["hub"],
        )
        return pairs.select(
            "hub",
            "doc_id",
            "theirs.typicality",
            _set_weight(col("ours.n_shingles")),
            self._linked(col("ours"), col("theirs")).alias("linked"),
        )

    def _linked(self, left: Column, right: Column) -> Column:
        """Check whether two sets match, applying the length and prefix filters before intersecting them."""
        sizes = left["n_shingles"], right["n_shingles"]
        is_candidate = self.similarity.reached(least(*sizes), greatest(*sizes))
        for prefix in self.similarity.prefix_columns():
            is_candidate &= arrays_overlap(left[prefix], right[prefix])
        overlap = size(array_intersect(left["shingles"], right["shingles"])).cast(
            "long"
        )
        union_size = sizes[0] + sizes[1] - overlap
        return when(
            is_candidate, self.similarity.reached(overlap, union_size)
        ).otherwise(False)

    def links(self, members: DataFrame, compare_tile) -> DataFrame:
        """Return the hub links plus the links between neighbourhood members with a different ``label``."""
        tile_links = map_groups(
            self.tiles(members), compare_tile, "doc_id long, other long"
        )
        return union_by_name(
            [self.hub_links.select("doc_id", col("hub").alias("other")), tile_links]
        )

    def tiles(self, members: DataFrame) -> GroupedData:
        """Group members and their shingle sets into tiles of bounded size.

        Each pair of a hub's members with different labels is compared in exactly one tile. Members with the
        neighbourhood's dominant label form its core, and the rest form its fringe. Both are hash-partitioned
        into chunks. A tile pairs a fringe chunk with any chunk, so the core is never compared with itself.
        """
        load_by_label = members.groupBy("hub", "label").agg(F.sum("load").alias("load"))
        core_load = F.max("load")
        chunk_layout = (
            load_by_label.groupBy("hub")
            .agg(
                max_by("label", struct("load", "label")).alias("core"),
                ceil((F.sum("load") - core_load) / self.tile_shingles).alias(
                    "fringe_chunks"
                ),
                ceil(core_load / self.tile_shingles).alias("core_chunks"),
            )
            .filter("fringe_chunks > 0")
        )
        chunked_members = lookup_join(members, chunk_layout, ["hub"]).selectExpr(
            *members.drop("load").columns,
            "if(label = core, fringe_chunks + pmod(xxhash64(doc_id), core_chunks),"
            " pmod(xxhash64(doc_id), fringe_chunks)) AS chunk",
            "fringe_chunks + if(label = core, 0, core_chunks) AS n_partners",
        )
        tiled_members = (
            lookup_join(
                chunked_members, self.sets.drop("digest", "typicality"), ["doc_id"]
            )
            .withColumn("partner", explode(sequence(lit(0), col("n_partners") - 1)))
            .withColumns(
                {"low": least("chunk", "partner"), "high": greatest("chunk", "partner")}
            )
        )
        return tiled_members.groupBy("hub", "low", "high")


def _set_weight(n_shingles: Column) -> Column:
    """Return a set's contribution to the tile size."""
    return greatest(n_shingles, lit(_MIN_SET_WEIGHT)).alias("load")


def _select_representative(id_column: str) -> Column:
    """Select the set with the highest typicality, breaking ties by id so that retries are deterministic."""
    return max_by(id_column, struct("typicality", id_column))


def _build_document_signatures(
    docs: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
    output_scratch: Scratch,
) -> DataFrame:
    def count_doc_frequencies(block: Block) -> tuple[np.ndarray, np.ndarray]:
        fingerprints, _, shingle_indices = _shingle_sets(
            block.words, similarity.shingle_words
        )
        return fingerprints, np.bincount(shingle_indices, minlength=len(fingerprints))

    array_fields = ", ".join(
        f"{name} array<long>" for name in ("shingles", *similarity.prefix_columns())
    )
    schema = f"doc_id long, n_shingles long, digest binary, typicality double, {array_fields}"
    with Scratch(docs.sparkSession) as scratch:
        corpus = BlockedCorpus(docs, LOWER_CASE, scratch, block_bytes)
        doc_freqs = corpus.count(count_doc_frequencies)
        return output_scratch.store(
            corpus.with_counts(
                [doc_freqs], partial(_build_block_signatures, similarity), schema
            )
        )


def _shingle_sets(
    words: Words, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingles and its sorted, distinct (document index, shingle index) pairs."""
    is_start = words.remaining() >= shingle_words
    is_start[words.offsets[:-1][words.lengths() > 0]] = True
    fingerprints, shingle_indices = np.unique(
        ngram_fingerprints(words, shingle_words)[is_start], return_inverse=True
    )
    packed_pairs = np.sort(
        offsets_to_parent_indices(words.offsets)[is_start] << 32 | shingle_indices
    )
    packed_pairs = packed_pairs[run_starts(packed_pairs)]
    return fingerprints, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def _build_block_signatures(
    similarity: SimilarityConfig, block: Block, counts: list[np.ndarray]
) -> Columns:
    """Compute each document's set size and, for candidates, its shared shingles and prefix per ordering."""
    fingerprints, doc_indices, shingle_indices = _shingle_sets(
        block.words, similarity.shingle_words
    )
    n_docs = len(block.doc_ids)
    doc_freqs = counts[0][shingle_indices]
    offsets = np.searchsorted(doc_indices, np.arange(n_docs + 1))
    sizes = np.diff(offsets)
    singleton_counts = np.bincount(doc_indices[doc_freqs == 1], minlength=n_docs)
    prefix_lengths = np.maximum(
        similarity.prefix_length(sizes) - singleton_counts, 0
    ) * (sizes > 0)
    digests = [
        (
            xxhash.xxh3_128_digest(fingerprints[shingle_indices[start:end]])
            if prefix_length
            else None
        )
        for start, end, prefix_length in zip(offsets[:-1], offsets[1:], prefix_lengths)
    ]

    shared = (prefix_lengths[doc_indices] > 0) & (doc_freqs > 1)
    doc_indices = doc_indices[shared]
    shingles = fingerprints[shingle_indices[shared]]
    doc_freqs = doc_freqs[shared]
    offsets = np.searchsorted(doc_indices, np.arange(n_docs + 1))
    in_prefix = (
        np.arange(len(doc_indices)) - offsets[doc_indices] < prefix_lengths[doc_indices]
    )
    signatures = {
        "doc_id": block.doc_ids,
        "n_shingles": sizes,
        "digest": digests,
        "typicality": np.bincount(doc_indices, np.log(doc_freqs), n_docs)
        / np.maximum(sizes, 1),
        "shingles": list_array(offsets, shingles.view(np.int64)),
    }
    sort_keys, permuted = doc_freqs, shingles
    for name in similarity.prefix_columns():
        # The sort is stable and each document's shingles are ascending, so ties break consistently.
        prefixes = shingles[np.lexsort((sort_keys, doc_indices))[in_prefix]]
        signatures[name] = list_array(
            lengths_to_offsets(prefix_lengths), prefixes.view(np.int64)
        )
        sort_keys = permuted = extend_fingerprints(permuted, np.uint64(1))
    return signatures


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    (left_offsets, left_values), (right_offsets, right_values) = unpack_lists(
        left
    ), unpack_lists(right)
    unique_values, inverse = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    left_index, right_index = np.split(inverse, [len(left_values)])
    in_left, in_right = (
        np.bincount(side, minlength=len(unique_values)) > 0
        for side in (left_index, right_index)
    )
    in_both = in_left & in_right
    value_to_column = np.where(in_both, np.cumsum(in_both) - 1, -1)
    n_columns = np.count_nonzero(in_both)

    def build_incidence_matrix(
        offsets: np.ndarray, columns: np.ndarray, start: int
    ) -> np.ndarray:
        entries = np.flatnonzero((columns >= start) & (columns < start + _COLUMNS))
        matrix = np.zeros(
            (len(offsets) - 1, min(_COLUMNS, n_columns - start)), np.float32
        )
        matrix[
            np.searchsorted(offsets, entries, side="right") - 1,
            columns[entries] - start,
        ] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    left_columns = value_to_column[left_index]
    right_columns = value_to_column[right_index]
    for start in range(0, n_columns, _COLUMNS):
        left_matrix = build_incidence_matrix(left_offsets, left_columns, start)
        right_matrix = build_incidence_matrix(right_offsets, right_columns, start)
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _find_linked_rows(
    similarity: SimilarityConfig, tile: pa.Table, disjoint: str | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's linked row pairs, excluding any whose lists in the ``disjoint`` column overlap.

    Each filter runs only on the rows that passed the previous filters.
    """
    chunks, labels, sizes = (
        tile[name].to_numpy() for name in ("chunk", "label", "n_shingles")
    )
    left, right = (
        np.flatnonzero(chunks == tile[side][0].as_py()) for side in ("low", "high")
    )
    is_candidate = labels[left, None] != labels[right]
    is_candidate &= similarity.reached(
        *(ufunc.outer(sizes[left], sizes[right]) for ufunc in (np.minimum, np.maximum))
    )
    if disjoint:
        is_candidate &= (
            _intersection_sizes(tile[disjoint].take(left), tile[disjoint].take(right))
            == 0
        )
    for name in (*similarity.prefix_columns(), "shingles"):
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        if not rows.any():
            break
        left, right, is_candidate = (
            left[rows],
            right[columns],
            is_candidate[rows][:, columns],
        )
        overlaps = _intersection_sizes(tile[name].take(left), tile[name].take(right))
        if name == "shingles":
            is_candidate &= similarity.reached(
                overlaps, sizes[left, None] + sizes[right] - overlaps
            )
        else:
            is_candidate &= overlaps > 0
    rows, columns = np.nonzero(is_candidate)
    return left[rows], right[columns]


def _all_links(similarity: SimilarityConfig, tile: pa.Table) -> Columns:
    left, right = _find_linked_rows(similarity, tile)
    return {"doc_id": tile["doc_id"].take(left), "other": tile["doc_id"].take(right)}


def _link_counts(similarity: SimilarityConfig, tile: pa.Table) -> Columns:
    chunks = tile["chunk"].to_numpy()
    weights = tile["weight"].to_numpy()
    left, right = _find_linked_rows(similarity, tile, disjoint="earlier_hubs")
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, left, weights[right])
    # Avoid double counting: a chunk compared with itself already yields each pair in both directions.
    np.add.at(n_links, right, weights[left] * (chunks[left] != chunks[right]))
    linked_rows = np.flatnonzero(n_links)
    return {"doc_id": tile["doc_id"].take(linked_rows), "n_links": n_links[linked_rows]}


def _spanning_links(similarity: SimilarityConfig, tile: pa.Table) -> Columns:
    rows = np.arange(len(tile))
    roots = merge_links(rows, *_find_linked_rows(similarity, tile))
    non_root_rows = rows[roots != rows]
    return {
        "doc_id": tile["doc_id"].take(non_root_rows),
        "other": tile["doc_id"].take(roots[non_root_rows]),
    }

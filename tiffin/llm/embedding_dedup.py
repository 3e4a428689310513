"""Exact near-duplicate detection for embeddings, using tiled comparison in principal component order.

Unit vectors are rotated to concentrate their norm in the leading dimensions. Each tile accumulates dot
products a few dimensions at a time. The remaining dimensions contribute at most the product of the two suffix
norms, so a pair is pruned as soon as its upper bound falls below the threshold. The remaining candidates are
verified on the original vectors in double precision.

Similar vectors are close in every dimension, so vectors are bucketed into a grid over the leading components.
Each cell is split into tiles, and only tiles in the same or adjacent cells are compared. The more variance
these components explain, the fewer comparisons are needed. With no dominant direction, the cost is quadratic
in the number of distinct vectors.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tiffin.llm.arrays import unpack_lists
from tiffin.llm.links import merge_links, with_component_ids
from tiffin.llm.scratch import Scratch, store
from tiffin.llm.tasks import Columns, map_batches, map_groups
from tiffin.operators.joins import lookup_join

# Target number of scalar values per tile, and the number of vectors compared against another tile per batch.
TILE_VALUES = 1 << 19
_STRIP_SIZE = 128

_GRID_COMPONENTS = 2
_STEPS = 4

# Well above floating-point rounding error, so the bounds never prune a true match.
_TOLERANCE = 1e-9


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, tile_values: int = TILE_VALUES
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and return one row per ``vec_id``.

    The result has ``n_links`` (the number of other vectors directly linked), ``component_id`` (the smallest
    id in the connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    An ``embedding`` that is null, empty, all zeros, or contains a null or non-finite value never matches.
    Vectors of different dimensions never match each other. Duplicate rows count once, rows with a null
    ``vec_id`` are dropped, and other columns are ignored.
    """
    if not -1 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above -1 and at most 1, not {threshold}."
        )
    embedding_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast(embedding_type)
    )
    vectors = vectors.filter(col("vec_id").isNotNull())
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_vectors = vectors.filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )

    with Scratch(embeddings.sparkSession) as scratch:
        # Deduplicate identical vectors before comparing, using the smallest id as the representative.
        valid_vectors = scratch.store(valid_vectors.distinct())
        distinct_vectors = scratch.store(
            valid_vectors.groupBy("embedding").agg(
                F.min("vec_id").alias("first_id"), count("*").alias("copies")
            )
        )
        tile_results = scratch.store(
            _compare_tile_pairs(distinct_vectors, threshold, tile_values, scratch)
        )
        members = scratch.store(
            lookup_join(valid_vectors, distinct_vectors, ["embedding"]).drop(
                "embedding"
            )
        )

        neighbour_counts = tile_results.groupBy("first_id").agg(
            F.sum("n_links").alias("others")
        )
        link_counts = lookup_join(members, neighbour_counts, ["first_id"], "left")
        link_counts = link_counts.selectExpr(
            "vec_id", "copies - 1 + coalesce(others, 0) AS n_links"
        )
        link_counts = link_counts.union(vectors.select("vec_id", lit(0))).groupBy(
            "vec_id"
        )
        links = tile_results.select("first_id", "root").union(
            members.select("vec_id", "first_id")
        )
        components = with_component_ids(
            link_counts.agg(F.sum("n_links").alias("n_links")), "vec_id", links
        )
        return store(
            components.withColumn("kept", col("vec_id") == col("component_id"))
        )


def _compare_tile_pairs(
    vectors: DataFrame, threshold: float, tile_values: int, scratch: Scratch
) -> DataFrame:
    """Return ``n_links`` and the local component ``root`` for each linked vector in each tile pair."""
    vectors = vectors.withColumn("length", size("embedding"))
    axes = _principal_axes(vectors)
    max_distance = math.sqrt(2 - 2 * (threshold - _TOLERANCE))
    schema = f"{vectors.schema.toDDL()}, cell array<long>"
    bucketed_vectors = scratch.store(
        map_batches(vectors, partial(_locate, axes, max_distance), schema)
    )

    cells = bucketed_vectors.groupBy("length", "cell").agg(
        ceil(F.sum("length") / tile_values).alias("n_tiles")
    )
    cells = scratch.store(cells)
    tile_key = struct(
        "length", "cell", pmod(xxhash64("first_id"), "n_tiles").alias("number")
    )
    tiles = (
        lookup_join(bucketed_vectors, cells, ["length", "cell"])
        .groupBy(tile_key.alias("tile"))
        .agg(collect_list(struct("first_id", "copies", "embedding")).alias("members"))
        .selectExpr(
            "tile",
            "members.first_id",
            "members.copies",
            "flatten(members.embedding) AS embedding",
        )
    )
    pair_key = to_json(sort_array(array("tile", "other")))
    paired_tiles = (
        _neighbouring_tiles(cells)
        .join(tiles, "tile")
        .withColumn("pair", pair_key)
        .drop("tile", "other")
    )
    compare_pair = partial(_compare_tiles, axes, threshold)
    return map_groups(
        paired_tiles.groupBy("pair"),
        compare_pair,
        "first_id long, n_links long, root long",
    )


def _neighbouring_tiles(cells: DataFrame) -> DataFrame:
    """Pair each ``tile`` with every tile (``other``) in the same or an adjacent cell, including itself."""
    tiles = cells.selectExpr(
        "length", "cell", "explode(sequence(0, n_tiles - 1)) AS number"
    )
    cell_offsets = lit(
        [list(offset) for offset in product((-1, 0, 1), repeat=_GRID_COMPONENTS)]
    )
    neighbour_cells = tiles.select(
        struct("*").alias("tile"), explode(cell_offsets).alias("step")
    ).selectExpr(
        "tile",
        "tile.length",
        "zip_with(tile.cell, step, (place, move) -> place + move) AS cell",
    )
    other_tiles = tiles.select("length", "cell", struct("*").alias("other"))
    return neighbour_cells.join(other_tiles, ["length", "cell"]).select("tile", "other")


def _principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Compute the uncentred PCA rotation for the unit vectors of the most common dimension.

    Vectors of other dimensions are not rotated, which only loosens the pruning bounds.
    """
    most_common = (
        vectors.groupBy("length").count().orderBy(desc("count"), "length").first()
    )
    if most_common is None:
        return {}
    dim = most_common["length"]

    def compute_second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _normalise_rows(_to_scaled_matrix(batch["embedding"], dim))
            moments += unit_vectors.T @ unit_vectors
        yield {"entry": np.arange(dim * dim), "moment": moments.ravel()}

    partials = map_batches(
        vectors.filter(col("length") == dim),
        compute_second_moments,
        "entry long, moment double",
    )
    totals = (
        partials.groupBy("entry")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("entry")
    )
    return {
        dim: np.linalg.eigh(totals["moment"].to_numpy().reshape(dim, dim))[1][
            :, ::-1
        ].copy()
    }


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, scaling each losslessly by a power of two to keep its squared norm in range."""
    matrix = unpack_lists(embeddings)[1].astype(np.float64).reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(matrix: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    unit_vectors = _normalise_rows(matrix)
    return (
        unit_vectors @ axes[matrix.shape[1]]
        if matrix.shape[1] in axes
        else unit_vectors
    )


def _locate(
    axes: dict[int, np.ndarray], reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign each vector a grid cell of width ``reach``, the maximum distance between linked unit vectors."""
    for batch in batches:
        for dim in pc.unique(batch["length"]).to_pylist():
            rows = batch.filter(pc.equal(batch["length"], dim))
            cells = np.zeros((len(rows), _GRID_COMPONENTS), np.int64)
            rotated = _project_onto_axes(
                _to_scaled_matrix(rows["embedding"], dim), axes
            )
            cells[:, :dim] = rotated[:, :_GRID_COMPONENTS] // reach
            yield {**dict(zip(rows.column_names, rows.columns)), "cell": cells.tolist()}


class _Tile:
    """A tile of vectors, preprocessed for incremental dot product comparison."""

    def __init__(self, row: pa.Table, axes: dict[int, np.ndarray]):
        self.ids, self.copies = (
            unpack_lists(row[name])[1] for name in ("first_id", "copies")
        )
        self.vectors = _to_scaled_matrix(
            row["embedding"], len(row["embedding"][0]) // len(self.ids)
        )
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        rotated = _project_onto_axes(self.vectors, axes)
        step_ends = np.unique(
            np.ceil(np.arange(1, _STEPS + 1) * rotated.shape[1] / _STEPS).astype(int)
        )
        # Append the suffix norm to each step's dimensions so that one matrix product gives the upper bound.
        self.steps = [
            np.column_stack(
                [rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1)]
            )
            for start, end in zip([0, *step_ends], step_ends)
        ]

    def links(
        self, rows: np.ndarray, other: "_Tile", other_start: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return matching index pairs between ``rows`` and the rows of ``other`` from ``other_start`` on."""
        columns = np.arange(other_start, len(other.ids))
        partial_dots = None
        for left_step, right_step in zip(self.steps, other.steps):
            upper_bound = left_step[rows] @ right_step[columns].T
            if partial_dots is not None:
                upper_bound += partial_dots
            is_candidate = upper_bound >= threshold - _TOLERANCE
            left = np.flatnonzero(is_candidate.any(axis=1))
            right = np.flatnonzero(is_candidate.any(axis=0))
            rows, columns = rows[left], columns[right]
            if not len(rows):
                return rows, columns
            partial_dots = upper_bound[np.ix_(left, right)] - np.outer(
                left_step[rows, -1], right_step[columns, -1]
            )
        norms = np.sqrt(np.outer(self.squares[rows], other.squares[columns]))
        left, right = np.nonzero(
            self.vectors[rows] @ other.vectors[columns].T / norms >= threshold
        )
        return rows[left], columns[right]


def _compare_tiles(
    axes: dict[int, np.ndarray], threshold: float, pair: pa.Table
) -> Columns:
    """Compare two tiles, or one with itself, aggregating links per vector instead of emitting every pair."""
    tiles = [_Tile(pair.slice(row, 1), axes) for row in range(len(pair))]
    left_tile, right_tile = tiles[0], tiles[-1]
    ids = np.concatenate([tile.ids for tile in tiles])
    copy_counts = np.concatenate([tile.copies for tile in tiles])
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, len(left_tile.ids), _STRIP_SIZE):
        batch_rows = np.arange(start, min(start + _STRIP_SIZE, len(left_tile.ids)))
        left, right = left_tile.links(
            batch_rows, right_tile, start if left_tile is right_tile else 0, threshold
        )
        right = right + len(ids) - len(right_tile.ids)
        left, right = left[left < right], right[left < right]
        np.add.at(n_links, left, copy_counts[right])
        np.add.at(n_links, right, copy_counts[left])
        roots = merge_links(roots, left, right)
    has_links = n_links > 0
    return {
        "first_id": ids[has_links],
        "n_links": n_links[has_links],
        "root": ids[roots[has_links]],
    }

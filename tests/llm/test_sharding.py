"""Tests that shards are balanced by byte size and range-partitioned on the metadata columns."""

import math
import random
import zlib
from collections import defaultdict
from itertools import product

import pyarrow.parquet as pq

from tests.llm.support import (
    DOCUMENTS,
    add_conflicting_columns_and_null_ids,
    documents,
    make_edge_case_texts,
    generate_text,
)
from tests.support import make_df
from tiffin.llm.sharding import assign_shards, shard_documents, write_shards


def group_by_shard(df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def test_shard_sizes_are_balanced_on_skewed_input(spark):
    rng = random.Random(5)
    texts = [generate_text(rng, rng.randrange(1, 60)) for _ in range(1500)]
    rows = [
        (text, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]))
        for text in texts + texts[:500]
    ]
    rows += [("é" * 90, "en", "a")] * 1000
    docs = make_df(
        spark,
        DOCUMENTS,
        [(doc_id, *row, len(row[0])) for doc_id, row in enumerate(rows)],
    )
    shards = group_by_shard(
        assign_shards(docs.repartition(5), ["source", "lang", "n_chars"], shards=11)
    )

    sizes = [sum(row.size for row in shards[shard]) for shard in range(11)]
    assert sum(sizes) == sum(len(text.encode()) + 16 for text, _, _ in rows)
    assert max(abs(size / (sum(sizes) / 11) - 1) for size in sizes) < 0.02
    shard_by_doc_id = {
        row.doc_id: shard for shard, shard_rows in shards.items() for row in shard_rows
    }
    assert all(
        shard_by_doc_id[doc_id] == shard_by_doc_id[doc_id + 1500]
        for doc_id in range(500)
    )
    assert (
        group_by_shard(
            assign_shards(docs.repartition(2), ["source", "lang", "n_chars"], shards=11)
        )
        == shards
    )


def test_splits_widest_dimension_until_shards_reach_target_size(spark):
    grid = [
        (8 * x + y, f"{x}{y}xy", x, 1000.0 * y, 7)
        for x, y in product(range(8), repeat=2)
    ]
    docs = make_df(
        spark, "doc_id long, text string, x int, y double, constant int", grid
    )
    shards = group_by_shard(
        shard_documents(docs, ["constant", "x", "y"], target_bytes=4 * 20)
    )
    assert len(shards) == 16
    assert all(
        len({(row.x // 2, row.y // 2000) for row in shard_rows}) == 1
        for shard_rows in shards.values()
    )


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    texts = make_edge_case_texts()
    edge_case_rows = zip(
        range(len(texts)), texts, [None, math.nan, math.inf, -math.inf, 0.0, 1.0, 1.0]
    )
    docs = make_df(spark, "doc_id long, text string, rating double", edge_case_rows)
    shards = group_by_shard(
        assign_shards(
            add_conflicting_columns_and_null_ids(docs.union(docs)),
            ["rating", "size"],
            shards=3,
        )
    )
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data))
        for doc_id, data in enumerate(encoded)
    ]
    assert sorted(
        row[:3] for shard_rows in shards.values() for row in shard_rows
    ) == sorted(expected * 2)


def test_writes_one_file_per_shard_in_slot_order(spark, tmp_path):
    docs = documents(spark, [f"text {i:02}" for i in range(30)])
    write_shards(
        shard_documents(
            add_conflicting_columns_and_null_ids(docs.union(docs)), ["source"], shards=2
        ),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == [
        list(range(30))
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, []), ["source"], shards=2).isEmpty()

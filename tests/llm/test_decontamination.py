"""Test suffix-array contamination search against a brute-force sliding-window scan."""

import random
import re

import pytest

from tests.llm.support import (
    collect_by_id,
    add_conflicting_columns_and_null_ids,
    documents,
    lowercase_ascii,
    make_edge_case_texts,
    generate_text,
    sliding_windows,
)
from tests.support import make_df, values
from tiffin.llm.decontamination import (
    decontaminate,
    find_contamination,
    longest_matches,
)


def items(spark, texts):
    return make_df(spark, "item_id long, text string", enumerate(texts))


def unpunctuated(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def brute_force_contamination(
    text: str | None, item_texts: list[str | None], window: int
) -> tuple:
    words = unpunctuated(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(unpunctuated, item_texts)):
        width = min(window, len(item_words))
        item_ngrams = set(sliding_windows(item_words, width)) if item_words else set()
        for start, ngram in enumerate(sliding_windows(words, width)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    ("shard_bytes", "part_bytes"), [(1 << 20, 1 << 20), (500, 150)]
)
def test_contamination_matches_brute_force_regardless_of_partitioning(
    spark, shard_bytes, part_bytes
):
    rng = random.Random(2)
    item_texts = [
        *[generate_text(rng, 12, 4) for _ in range(8)],
        "ONE!",
        "w0 " * 30,
        "äb",
        "ÄB cD e",
        None,
        "",
        "?!",
    ]
    texts = [
        *[generate_text(rng, rng.randrange(60), 5) for _ in range(80)],
        "W0, w0; " * 40,
        *make_edge_case_texts(),
    ]
    docs = documents(spark, texts)
    benchmark = add_conflicting_columns_and_null_ids(
        items(spark, item_texts), "item_id"
    )
    actual = collect_by_id(
        find_contamination(
            add_conflicting_columns_and_null_ids(docs.union(docs)),
            benchmark.union(benchmark),
            5,
            shard_bytes,
            part_bytes,
        )
    )
    assert {doc_id: row[1:] for doc_id, row in actual.items()} == {
        doc_id: brute_force_contamination(text, item_texts, 5)
        for doc_id, text in enumerate(texts)
    }
    assert 10 < sum(row.contaminated for row in actual.values()) < 70


def test_finds_longest_match_per_suffix_across_shards(spark):
    docs = documents(spark, {7: "x a b c y", 5: "b c d b c d", 9: "c d", 3: None})
    matches_df = longest_matches(docs, items(spark, ["A b c d e"]), shard_bytes=1)
    assert sorted(map(tuple, matches_df.collect())) == [
        (0, 0, 3, 7, 1),
        (0, 1, 3, 5, 0),
        (0, 2, 2, 5, 1),
        (0, 3, 1, 5, 2),
    ]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_windows_do_not_span_documents_and_clean_rows_are_preserved(
    spark, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("tiffin.llm.corpus.SMALL_BATCH", broadcast_ids)
    docs = add_conflicting_columns_and_null_ids(
        documents(spark, ["q a b", "c d", "z a-b c. d"]).coalesce(1)
    )
    clean_df = decontaminate(docs, items(spark, ["a b c d"]))
    assert clean_df.columns == docs.columns and values(clean_df, "doc_id") == [0, 1]


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(documents(spark, []), items(spark, ["a"])).isEmpty()
    assert values(
        find_contamination(documents(spark, ["a b"]), items(spark, [])),
        "n_words",
        "contaminated",
    ) == [(2, False)]
    assert longest_matches(documents(spark, ["a b"]), items(spark, [])).isEmpty()

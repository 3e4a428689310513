"""Test executor-side algorithms and data structures against naive reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    brute_force_components,
    lowercase_ascii,
    split_on_whitespace,
)
from tiffin.llm.arrays import lengths_to_offsets
from tiffin.llm.fm_index import FmIndex, WaveletTree
from tiffin.llm.links import merge_links
from tiffin.llm.suffix_array import SEPARATOR, sort_suffixes
from tiffin.llm.tasks import split_text_shards
from tiffin.llm.words import LOWER_CASE, count_words, join_words, split_words

many_examples = settings(max_examples=150, deadline=None, database=None)
encoded_texts_strategy = st.lists(
    st.tuples(st.integers(-2, 4), st.lists(st.integers(0, 2), max_size=30)),
    min_size=1,
    max_size=8,
)


def flatten_texts(texts):
    codes = np.array([code for _, text in texts for code in text], np.int64)
    return (
        codes,
        lengths_to_offsets(np.array([len(text) for _, text in texts])),
        np.array([doc_id for doc_id, _ in texts]),
    )


@many_examples
@given(st.lists(st.none() | st.text("aB é\n\t \x0b😀")), st.integers(0, 2))
def test_tokenization_matches_regex_reference(texts, offset):
    column = pa.array(texts, pa.string())[offset:]
    expected = [split_on_whitespace(lowercase_ascii(text)) for text in texts[offset:]]
    assert join_words(*split_words(column, LOWER_CASE)).to_pylist() == list(
        map(" ".join, expected)
    )
    assert list(count_words(column, LOWER_CASE)) == list(map(len, expected))


def test_sharding_does_not_split_or_drop_texts():
    texts = ["ab", None, "c" * 50, "", "de", "fgh"]
    shards = [
        shard["text"].to_pylist()
        for shard in split_text_shards([pa.record_batch({"text": texts})], 10)
    ]
    assert shards == [texts[:3], texts[3:]]


@many_examples
@given(st.lists(st.integers(0, 3), max_size=120))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, SEPARATOR]
    sort_keys = [
        (symbol, position if symbol == SEPARATOR else 0)
        for position, symbol in enumerate(symbols)
    ]
    assert list(sort_suffixes(np.array(symbols))) == sorted(
        range(len(symbols)), key=lambda start: sort_keys[start:]
    )


@many_examples
@given(st.lists(st.integers(0, 9), max_size=200), st.integers(0, 9))
def test_wavelet_tree_counts_occurrences_and_finds_smaller_values(values, value):
    tree = WaveletTree(np.array(values, np.int64), 9)
    ends = np.arange(len(values) + 1)
    positions = tree.descend(np.full(len(ends), value), ends)
    assert list(positions - positions[0]) == [values[:end].count(value) for end in ends]
    has_smaller = tree.any_below(np.full(len(ends), value), np.stack([ends // 2, ends]))
    assert list(has_smaller) == [
        any(other < value for other in values[end // 2 : end]) for end in ends
    ]


@many_examples
@given(encoded_texts_strategy, encoded_texts_strategy, st.integers(1, 5))
def test_matching_statistics_count_only_earlier_documents(
    indexed_texts, query_texts, threshold
):
    expected = []
    for query_id, text in query_texts:
        earlier_texts = [
            bytes(codes) for doc_id, codes in indexed_texts if doc_id < query_id
        ]
        for end in range(1, len(text) + 1):
            match_lengths = [
                n
                for n in range(threshold, end + 1)
                if any(
                    bytes(text[end - n : end]) in earlier_text
                    for earlier_text in earlier_texts
                )
            ]
            expected.append(max(match_lengths, default=0))
    index = FmIndex(*flatten_texts(indexed_texts), vocabulary_size=3)
    assert (
        list(index.matching_statistics(*flatten_texts(query_texts), threshold))
        == expected
    )


@many_examples
@given(st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=30))
def test_merging_links_in_batches_yields_connected_components(links):
    roots = np.arange(25)
    for batch in np.array_split(np.array(links, np.int64).reshape(-1, 2), 3):
        roots = merge_links(roots, *batch.T)
    assert dict(enumerate(roots)) == brute_force_components(range(25), links)

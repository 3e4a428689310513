"""Test that source mixing meets word budgets exactly, regardless of partitioning."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    DOCUMENTS,
    collect_by_id,
    add_conflicting_columns_and_null_ids,
    documents,
    make_edge_case_texts,
    generate_text,
    split_on_whitespace,
)
from tests.support import make_df, values
from tiffin.llm.mixing import MixConfig, cyclic_weights, mix_documents, plan_mix

SOURCE_SIZES = {"big": 6000, "mid": 3000, "small": 900, None: 100}


def corpus(spark):
    rng, rows = random.Random(4), []
    for source, remaining_words in SOURCE_SIZES.items():
        while remaining_words:
            size = min(remaining_words, rng.randrange(60))
            rows.append(
                (
                    len(rows),
                    generate_text(rng, size).replace(" ", "\n ", 2),
                    "en",
                    source,
                    0,
                )
            )
            remaining_words -= size
    return make_df(spark, DOCUMENTS, rows)


def make_weights_df(spark, weights):
    return make_df(spark, "source string, weight double", weights.items())


def test_weights_cycle_over_sources_by_code_point_with_null_last(spark):
    docs = make_df(
        spark,
        "source string",
        [(source,) for source in ["😀", None, "b", "￮", "B", "", "b"]],
    )
    expected = {"": 3, "B": 1, "b": 2, "￮": 3, "😀": 1, None: 2}
    assert dict(cyclic_weights(docs, (3, 1, 2)).collect()) == expected


def test_redistributes_excess_from_capped_sources_and_meets_budgets(spark):
    docs = corpus(spark)
    weights = make_weights_df(spark, {"big": 1, "mid": 3, "small": 2, None: 6})
    plan = collect_by_id(
        plan_mix(docs.repartition(5), weights, MixConfig(scale=0.9, max_epochs=2))
    )
    # The null source is capped immediately; "small" reaches its cap only after the first redistribution.
    expected = {"big": 1750, "mid": 5250, "small": 1800, None: 200}
    for source, target in expected.items():
        rows = [row for row in plan.values() if row.source == source]
        assert all(
            row.target == pytest.approx(target)
            and row.source_size == SOURCE_SIZES[source]
            for row in rows
        )
        assert sum(row.taken for row in rows) == target
        assert sum(row.taken % row.size > 0 for row in rows if row.size) <= 1
        epochs = target // SOURCE_SIZES[source]
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 2) * row.size
            for row in rows
        )
    assert (
        collect_by_id(plan_mix(docs.repartition(2), weights, MixConfig(0.9, 2))) == plan
    )
    reseeded_plan = collect_by_id(plan_mix(docs, weights, MixConfig(0.9, 2, seed=1)))
    assert any(reseeded_plan[doc_id].taken != row.taken for doc_id, row in plan.items())


def test_mixed_word_counts_match_budgets(spark):
    docs = add_conflicting_columns_and_null_ids(corpus(spark))
    mixed_df = mix_documents(
        docs,
        make_weights_df(spark, {"big": 1, "small": 1, "mid": None, "absent": 5}),
        MixConfig(scale=0.4),
    )
    assert mixed_df.columns == docs.columns
    originals = collect_by_id(corpus(spark))
    word_counts = Counter()
    for row in mixed_df.collect():
        assert originals[row.doc_id].text.startswith(row.text)
        word_counts[row.source] += len(split_on_whitespace(row.text))
    assert word_counts == {"big": 2000, "small": 2000}


def test_handles_edge_cases_and_duplicate_rows_when_all_sources_are_capped(spark):
    docs = documents(spark, make_edge_case_texts())
    plan = plan_mix(
        add_conflicting_columns_and_null_ids(docs.union(docs)),
        cyclic_weights(docs, (3, 1, 2)),
        MixConfig(scale=9, max_epochs=2),
    )
    sizes = [len(split_on_whitespace(text)) for text in make_edge_case_texts()]
    assert values(plan, "doc_id", "size", "taken") == sorted(
        [(doc_id, size, 2 * size) for doc_id, size in enumerate(sizes)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert mix_documents(docs, cyclic_weights(docs, (1,))).isEmpty()

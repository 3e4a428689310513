"""Test each corpus pipeline stage using known cases injected into a sample corpus."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS,
    add_conflicting_columns_and_null_ids,
    documents,
    apply_random_edits,
    make_edge_case_texts,
    split_on_whitespace,
)
from tests.support import make_df
from tiffin.llm.corpus import read_table
from tiffin.llm.scratch import store


def run_stages(spark, docs, corpus_dir) -> dict[str, list]:
    stage_outputs, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, corpus_dir))
        stage_outputs[name] = docs.collect()
    return stage_outputs


def test_drops_injected_cases_at_expected_stage_and_keeps_clean_documents(
    spark, medium_feeds
):
    labels = read_table(spark, medium_feeds, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    clean_df = read_table(spark, medium_feeds, "documents").join(
        labels, "doc_id", "left_semi"
    )
    sentences = sorted(
        {
            sentence
            for row in clean_df.filter("lang = 'en'").collect()
            for sentence in row.text.split(". ")
            if len(sentence) < 45
        }
    )
    rng = random.Random(9)
    texts = {doc_id: ". ".join(rng.sample(sentences, 40)) for doc_id in range(120)}
    benchmark_text = read_table(spark, medium_feeds, "benchmark").first().text
    # The low-quality texts and near-duplicate edits are synthetic.
    texts |= {200 + i: texts[i].upper().replace(" ", "!! ") for i in range(10)}
    texts |= {
        300: texts[0],
        301: apply_random_edits(rng, texts[1], 1),
        400: f"{texts.pop(119)} {benchmark_text.upper()}",
        500: None,
        501: "",
    }
    stage_outputs = run_stages(spark, documents(spark, texts), medium_feeds)

    ids = {
        name: sorted(row.doc_id for row in rows) for name, rows in stage_outputs.items()
    }
    assert ids["quality"] == [*range(119), 300, 301, 400]
    assert ids["near_duplicates"] == [*range(119), 400]
    assert ids["decontamination"] == list(range(119))
    n_words_before, n_words_after = (
        sum(len(split_on_whitespace(row.text)) for row in stage_outputs[name])
        for name in ("decontamination", "mixing")
    )
    assert (
        n_words_after == pytest.approx(1.5 * n_words_before, abs=2)
        and max(Counter(ids["mixing"]).values()) == 2
    )
    assert all(row.n_chars == len(row.text) for row in stage_outputs["mixing"])
    assert sorted(row[:5] for row in stage_outputs["sharding"]) == sorted(
        map(tuple, stage_outputs["mixing"])
    )
    assert {row.shard for row in stage_outputs["sharding"]} == set(range(40))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, small_feeds, name, stage
):
    docs = documents(spark, make_edge_case_texts()).union(
        make_df(spark, DOCUMENTS, [(9, "It is as it was.", None, None, None)])
    )
    docs = add_conflicting_columns_and_null_ids(docs.union(docs))
    result_df = stage(spark, docs, small_feeds)
    assert set(result_df.columns) == set(docs.columns)
    assert all(
        row.doc_id is not None and row.row == "clutter" for row in result_df.collect()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "item_id long, text string", []).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    shards = corpus_pipeline.run(spark, str(tmp_path))
    assert shards.isEmpty() and shards.columns[-2:] == ["shard", "slot"]

"""Weighted mixing of sources with exact word budgets.

Each document gets a pseudorandom hash key. A range sort orders each source by that key, and a distributed
prefix sum gives each document's word offset within its source. The source is repeated for as many full
epochs as its budget allows, then truncated at the budget, mid-document if necessary. A source of any size is
distributed across many tasks.

Words are whitespace-delimited, and null or empty text has none. A null source is treated as its own source.
Duplicate rows are separate documents, and rows with a null ``doc_id`` are dropped. The mix depends only on
the rows and the seed, not on partitioning.
"""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from tiffin.llm.corpus import drop_null_ids, select_text_columns
from tiffin.llm.scratch import Scratch, store
from tiffin.llm.tasks import Columns, map_text_shards
from tiffin.llm.words import VERBATIM, count_words
from tiffin.operators.joins import lookup_join
from tiffin.operators.merge import first_per_key
from tiffin.operators.running import running_sum


class MixConfig(NamedTuple):
    """Mix settings: output size as a multiple of the corpus, maximum epochs per source, and shuffle seed."""

    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern`` in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = running_sum(sources, [], [asc_nulls_last("source")], lit(1), "rank")
    weight = get(
        lit([float(weight) for weight in pattern]),
        ((col("rank") - 1) % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many words to sample from each row, given one ``weight`` per ``source``.

    The word budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the source
    size, and the excess is redistributed to the others by weight. Sources without a positive weight get 0.

    The output columns are ``doc_id``, the row's ``size`` in words, its source's ``source_size`` and ``target``,
    the words ``taken`` across all epochs, ``source``, and ``row_key``, which distinguishes rows sharing an id.
    """
    if config.scale < 0 or config.max_epochs <= 0:
        raise ValueError(f"Not a usable recipe: {config}")
    keyed = select_text_columns(
        docs, col("source").cast("string"), _row_key(config).alias("row_key")
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.store(
            map_text_shards(
                keyed,
                _count_shard_words,
                "doc_id long, source string, row_key long, size long",
            )
        )
        doc_sizes = doc_sizes.withColumn("origin", _source_join_key())
        targets = scratch.store(
            _compute_source_targets(doc_sizes, weights, config, scratch)
        )
        running_totals = running_sum(
            doc_sizes, ["origin"], ["row_key", "doc_id"], col("size"), "words_so_far"
        )

        budget = least(F.round("target"), floor("cap")).cast("long")
        source_size = greatest("source_size", lit(1))
        full_epochs = call_function("div", budget, source_size)
        remainder = budget % source_size
        last_epoch_words = least(
            "size", greatest(lit(0), remainder - col("words_so_far") + col("size"))
        )
        sampled_words = (full_epochs * col("size") + last_epoch_words).alias("taken")
        plan = lookup_join(running_totals, targets, ["origin"])
        return store(
            plan.select(
                "doc_id",
                "size",
                "source_size",
                "target",
                sampled_words,
                "source",
                "row_key",
            )
        )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the rows sampled by `plan_mix`, with all their columns, once per epoch they appear in.

    In each source, the row that exhausts the budget has its ``text`` truncated after the last sampled word.
    Rows with the same id, source and text are treated as duplicates, and one supplies the columns for all.
    """
    plan = (
        plan_mix(docs, weights, config)
        .filter("taken > 0")
        .select("doc_id", "row_key", "size", "taken")
    )
    keyed = drop_null_ids(docs).select(
        "doc_id", _row_key(config).alias("row_key"), struct("*").alias("row")
    )
    sampled = plan.join(
        first_per_key(keyed, ["doc_id", "row_key"], ["doc_id"]), ["doc_id", "row_key"]
    )
    exploded = sampled.withColumn(
        "earlier", explode(sequence(lit(0), col("taken") - 1, "size"))
    )
    remaining_words = col("taken") - col("earlier")
    text = when(remaining_words >= col("size"), col("row.text")).otherwise(
        _truncate_to_words(col("row.text"), remaining_words)
    )
    return exploded.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _row_key(config: MixConfig) -> Column:
    return xxhash64(lit(config.seed), "doc_id", "source", "text")


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _count_shard_words(shard: pa.RecordBatch) -> Columns:
    passthrough_columns = {
        name: shard[name] for name in ("doc_id", "source", "row_key")
    }
    return {**passthrough_columns, "size": count_words(shard["text"], VERBATIM)}


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig, scratch: Scratch
) -> DataFrame:
    """Compute source targets by water-filling: scale all weights up until the excess is redistributed."""
    weights = weights.groupBy(_source_join_key().alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = scratch.store(
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "origin", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("cap", col("source_size") * float(config.max_epochs))
    )
    multiplier = 0.0
    while True:
        is_capped = col("weight") * multiplier > col("cap")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        if not uncapped_weight:
            break
        next_multiplier = (
            config.scale * total_size - config.max_epochs * capped_size
        ) / float(uncapped_weight)
        if next_multiplier <= multiplier:
            break
        multiplier = next_multiplier
    return sources.withColumn("target", least("cap", col("weight") * multiplier))


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    """Truncate the text to its first ``n_words`` words, preserving the original whitespace."""
    words_with_leading_space = regexp_extract_all(
        text, lit(r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]*+"), 0
    )
    return array_join(F.slice(words_with_leading_space, 1, n_words.cast("int")), "")

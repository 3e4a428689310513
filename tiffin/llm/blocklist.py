"""Toxicity blocklist for the quality classifier: common English insults plus terms learned from labels.

A term is a word, or a prefix followed by ``*``. Text is split into words on whitespace, with A-Z lowercased and
leading and trailing `PUNCTUATION` stripped.
"""

import string
from collections.abc import Collection
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    btrim,
    col,
    concat,
    count,
    explode,
    expr,
    left,
    lit,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
)

from tiffin.llm.corpus import drop_null_ids, select_text_columns
from tiffin.llm.weak_labels import in_hash_sample
from tiffin.session import repartition_small_scan

# Common English insults.
INSULTS = """
    asshole bastard bitch clown cretin degenerate disgusting dumb dumbass idiot idiotic idiots imbecile jerk
    loser losers lowlife moron moronic morons pathetic scum scumbag stupid trash vermin worthless
""".split()

PUNCTUATION = ".,;:!?'\"()-"

_WILDCARD = "*"
_STEM_LENGTHS = range(4, 9)

# Thresholds for a learned term: minimum share of toxic occurrences, and maximum p-value of its toxic document count.
_LEAST_PRECISION, _GREATEST_CHANCE = 0.9, 1e-4


def learn_blocklist(
    docs: DataFrame, labels: DataFrame, sample_size: int = 10_000
) -> list[str]:
    """Return `INSULTS` plus the terms, in any language, that distinguish toxic from non-toxic documents.

    ``labels`` has the columns ``doc_id`` and ``toxic``. Terms are learned from the full text of a hash-based
    sample of at most ``sample_size`` labelled documents. Toxic occurrences are deduplicated by their two
    neighbouring words, so that copies of one toxic document do not get its harmless words blocklisted.

    A document with conflicting labels is treated as toxic. Null labels, null or empty texts and extra columns
    are ignored. No terms are learned unless both classes are present.
    """
    sampled_labels = broadcast(_sample_labels(labels, sample_size))
    examples = select_text_columns(docs).join(sampled_labels, "doc_id")
    toxic_rate = examples.agg(avg(col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return list(INSULTS)
    is_precise = col("toxic_uses") >= _LEAST_PRECISION * col("uses")
    is_significant = F.pow(toxic_rate, "toxic_texts") <= _GREATEST_CHANCE
    learned = (
        _count_terms(repartition_small_scan(examples, "doc_id"))
        .filter(is_precise & is_significant)
        .select("term")
    )
    return sorted({*INSULTS, *learned.toArrow()["term"].to_pylist()})


def matches(words: pa.Array, terms: Collection[str]) -> np.ndarray:
    """Return a mask of the words that match one of ``terms``, exactly or by wildcard prefix."""
    prefixes = sorted(
        (term[:-1] for term in terms if term.endswith(_WILDCARD)), key=len
    )
    is_match = pc.is_in(words, pa.array(list(terms), words.type))
    for length, prefix_group in groupby(prefixes, len):
        word_prefixes = pc.utf8_slice_codeunits(words, 0, length)
        is_match = pc.or_(
            is_match, pc.is_in(word_prefixes, pa.array(list(prefix_group), words.type))
        )
    return is_match.to_numpy(zero_copy_only=False)


def _sample_labels(labels: DataFrame, sample_size: int) -> DataFrame:
    valid_labels = (
        drop_null_ids(labels)
        .select(col("doc_id").cast("long"), col("toxic").cast("boolean"))
        .dropna()
    )
    sample_key = xxhash64(lit("blocklist"), "doc_id")
    sample = valid_labels.filter(
        in_hash_sample(sample_key, sample_size, lit(valid_labels.count()))
    )
    doc_labels = sample.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return doc_labels.orderBy(sample_key, "doc_id").limit(sample_size)


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count ``uses`` and ``toxic_uses`` per ``term``, with a lower bound on its toxic documents, ``toxic_texts``."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = examples.withColumn(
        "words", regexp_extract_all(lowercased, lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    word_contexts = tokenized.selectExpr(
        "doc_id",
        "toxic",
        "inline(arrays_zip(array_prepend(words, ''), words, slice(words, 2, size(words))))"
        " AS (before, word, after)",
    )
    word_counts = word_contexts.groupBy(
        btrim("word", lit(PUNCTUATION)).alias("word"),
        "toxic",
        when(col("toxic"), xxhash64("before", "after")),
    ).agg(count("*").alias("repeats"), F.min("doc_id").alias("doc_id"))

    word = col("word")
    prefix_terms = [
        when(F.length(word) >= length, concat(left(word, lit(length)), lit(_WILDCARD)))
        for length in _STEM_LENGTHS
    ]
    exact_term = when((word != "") & ~word.endswith(_WILDCARD), word)
    terms = word_counts.withColumn(
        "term", explode(array(exact_term, *prefix_terms))
    ).filter("term IS NOT NULL")
    # Hash each toxic document into a 64-bit bitmap to approximate the distinct count without a second shuffle.
    return terms.groupBy("term").agg(
        expr("sum(if(toxic, 1, repeats)) AS uses"),
        expr("count_if(toxic) AS toxic_uses"),
        expr(
            "bit_count(bit_or(shiftleft(bigint(toxic), int(pmod(xxhash64(doc_id), 64))))) AS toxic_texts"
        ),
    )

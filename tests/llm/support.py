"""Small synthetic corpora and pure Python reference implementations of shared operator logic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = """
    block bucket counted component_id contaminated digest hub identity keep label length origin payload
    quality rejected_id root row row_id row_key score shard size slot spans start taken text_hash weight
""".split()


def generate_text(rng: random.Random, n_words: int, vocabulary_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty and blank texts, Unicode whitespace and casing cases, a huge word and a very long text."""
    long_text = generate_text(random.Random(0), 30_000)
    return [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "ÄB Cd e \x1c \x00 😀 İ",
        "x" * 200_000,
        long_text,
    ]


def documents(
    spark: SparkSession, texts: Iterable[str | None] | dict[int, str | None]
) -> DataFrame:
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", text and len(text) or None)
        for doc_id, text in id_text_pairs
    ]
    return make_df(spark, DOCUMENTS, rows).repartition(3)


def add_conflicting_columns_and_null_ids(
    df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Append a copy of each row with a null id, and add columns whose names conflict with the operators' own."""
    null_id_df = df.withColumn(id_column, lit(None).cast("long"))
    return df.union(null_id_df).withColumns(
        {name: lit("clutter") for name in CONFLICTING_COLUMNS}
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def brute_force_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

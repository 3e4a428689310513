"""Test strict PII spans against reference regexes, and model-predicted spans against injected PII.

All names, addresses, numbers and credentials in this module are synthetic.
"""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    add_conflicting_columns_and_null_ids,
    documents,
    make_edge_case_texts,
)
from tests.support import values
from tiffin.llm.pii import find_pii, redact, train_pii_model
from tiffin.llm.pii_labellers import find_spans


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


def brute_force_strict_spans(text: str) -> list[tuple]:
    formats = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 8 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def generate_pii_sentence(rng: random.Random) -> tuple[str, list[tuple]]:
    """Generate a sentence and its expected PII span, if any."""

    def generate_digits(count: int) -> str:
        return "".join(rng.choices("1234567", k=count))

    short_card = next(
        number
        for payload in [f"37{generate_digits(12)}"]
        for check_digit in range(10)
        if passes_luhn(number := f"{payload}{check_digit}")
    )
    prefix, value, kind = rng.choice(
        [
            (
                "please call ",
                f"({generate_digits(3)}) {generate_digits(3)}-{generate_digits(4)}",
                "phone",
            ),
            ("write to ", f"kim{generate_digits(2)} [at] gmail [dot] com", "email"),
            ("paid by card ", short_card, "card"),
            (
                "the ssn is ",
                f"{generate_digits(3)}-{generate_digits(2)}-{generate_digits(4)}",
                "national_id",
            ),
            ("set password=", f"abcdefg{generate_digits(9)}", "secret"),
            ("ask Dr. ", rng.choice(["Quill", "Marrow Tusk"]), "name"),
            (
                rng.choice(["frag Frau ", "avec Monsieur ", "con la Señora "]),
                "Quillé",
                "name",
            ),
            (
                "set token=",
                f"ab{generate_digits(14)}cdef{generate_digits(4)}gh",
                "secret",
            ),
            (f"card {generate_digits(6)} ", short_card, "card"),
            ("we met ", f"{rng.choice(['Alice', 'Jürgen'])} Finch", "name"),
            ("it came from ", f"10.{generate_digits(1)}.{generate_digits(2)}.9", "ip"),
            ("see invoice ", f"9{generate_digits(12)}", None),
            ("runs version ", f"10.0.{generate_digits(5)}.{generate_digits(3)}", None),
            ("a gain of ", f"+{generate_digits(1)}.{generate_digits(2)}", None),
            ("set password=", "changeme", None),
            ("at the ", "John Finch Museum", None),
            ("buy a ", "SuperMark Tool or iPaul Player", None),
        ]
    )
    prefix = f"{rng.choice(['😀 so', 'Then', 'Später'])} {prefix}"
    return f"{prefix}{value} today", (
        [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é٣01",
                "a@b.c",
                "1.2",
                ".3",
                "256",
                "4111",
                "4111111111111111",
                "+49 30",
            ]
        )
    )
)
def test_strict_spans_match_reference_regexes(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in find_spans(text) if span.strict
    ] == brute_force_strict_spans(text)


def test_adjacent_card_numbers_yield_separate_candidate_spans():
    for card in ("4111111111111111", "4111 1111 1111 1111"):
        width = len(card)
        expected = [
            ("card", 0, width, False),
            ("card", width + 1, 2 * width + 1, False),
        ]
        assert find_spans(f"{card} {card}") == expected


def test_detects_secret_containing_long_digit_sequence():
    assert find_spans("token=ab12345678901234cd") == [("secret", 6, 24, False)]


def test_scans_repetitive_input_in_linear_time():
    fragments = ("a", "1", "1.", "a@", "+1", "(", "Anna ", "a.", "key=", "AKIA", "1 ")
    assert (
        len(find_spans(" [at] @ ".join(fragment * 100_000 for fragment in fragments)))
        < 100_000
    )


def test_detects_held_out_spans_without_false_positives(spark):
    rng = random.Random(8)
    model = train_pii_model(
        documents(spark, [generate_pii_sentence(rng)[0] for _ in range(1500)]),
        examples_per_pattern=50,
    )
    texts, expected = zip(*[generate_pii_sentence(rng) for _ in range(400)])
    actual = collect_by_id(find_pii(documents(spark, texts), model))
    assert [
        [span[:3] for span in actual[doc_id].spans] for doc_id in range(400)
    ] == list(expected)


def test_redaction_merges_overlapping_spans_into_one_tag(spark):
    docs = documents(
        spark, ["é kim@10.0.0.1, +1 (212) 555-0100.", "nothing here", None, ""]
    )
    assert dict(redact(add_conflicting_columns_and_null_ids(docs)).collect()) == {
        0: "é [EMAIL], [PHONE].",
        1: "nothing here",
        2: None,
        3: "",
    }


def test_edge_case_and_duplicate_rows_each_produce_one_output_row(spark):
    docs = documents(
        spark, [*make_edge_case_texts(), "x " * 100_000 + "kim@example.org"]
    )
    span_starts_df = find_pii(
        add_conflicting_columns_and_null_ids(docs.union(docs))
    ).selectExpr("doc_id", "spans.start AS starts")
    assert values(span_starts_df, "doc_id", "starts") == sorted(
        [*[(doc_id, []) for doc_id in range(7)], (7, [200_000])] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert find_pii(documents(spark, [])).isEmpty()

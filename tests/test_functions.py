"""Test column expressions against hand-calculated values. Malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.support import parse_ts, make_df
from tiffin.functions import calendar, json, money, parsing
from tiffin.functions.tariff import TariffBand, mean_rating_band, delivery_reward


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input (a single value or a tuple) to its expected output."""

    def assert_expression(schema: str, expression, cases: dict) -> None:
        rows = [
            (index, *(inputs if isinstance(inputs, tuple) else [inputs]))
            for index, inputs in enumerate(cases)
        ]
        actual = dict(
            make_df(spark, f"number int, {schema}", rows)
            .select("number", expression)
            .collect()
        )
        assert {inputs: actual[index] for index, inputs in enumerate(cases)} == cases

    return assert_expression


def test_time_text_accepts_only_valid_complete_timestamps(check):
    valid_inputs = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00.5",
        "2500-01-01 00:00:00.000001",
    ]
    invalid_inputs = [
        None,
        "",
        "2024",
        "2023-02-29 10:00:00",
        "2024-01-05T10:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "2024-01-05 10:00:00.",
        "2024-01-05 10:00:00.1234567",
        "2024-01-05 10:00:00\n",
        " 2024-01-05 10:00:00",
        "0000-01-01 00:00:00",
    ]
    cases = {text: parse_ts(text) for text in valid_inputs} | dict.fromkeys(
        invalid_inputs
    )
    check("text string", parsing.time_text(col("text")), cases)


def test_integer_accepts_only_32_bit_whole_numbers(check):
    cases = {" +4 ": 4, "007": 7, "-2147483648": -(2**31)} | dict.fromkeys(
        ["2147483648", "4.0", "4e0", "\t4", "٤", ""]
    )
    check("text string", parsing.integer(col("text")), cases)


def test_numerals_round_half_away_from_zero(check):
    cases = {
        "1.0000005": Decimal("1.000001"),
        "-1.0000005": Decimal("-1.000001"),
        " 1.5E2 ": Decimal(150),
        "99999999.9999994": Decimal("99999999.999999"),
        "1e-99999999": Decimal(0),
        "0e50": Decimal(0),
    } | dict.fromkeys(
        ["99999999.9999995", "1e99999999", "1,5", "NaN", "1d", "٤", "1\n", "."]
    )
    check("text string", parsing.numeral(col("text")), cases)


def test_line_total_uses_unrounded_price_and_rounds_twice(check):
    cases = {
        (1, "1.0049996"): Decimal("1.01"),
        (1000, "0.0014"): Decimal("1.40"),
        (-2, "3.335"): Decimal("-6.67"),
        (0, "1e20"): Decimal(0),
    } | dict.fromkeys([(2, "50000000"), (0, "n/a"), (None, "1")])
    check(
        "quantity int, price string",
        money.line_total(col("quantity"), col("price")),
        cases,
    )


TARIFF_CASES = [
    ("3", "1999.99", "100", "100"),
    ("3", "2000", "150", "100"),
    ("3", "2000.20", "100.01", "100.01"),
    ("4", "2000", "150", "150"),
    ("4", "3000", "210", "210"),
    ("4.5", "2000", "175", "175"),
    ("4.5", "2187.50", "200", "175"),
    ("4.8", "3000", "240", "240"),
    ("4.9", "2000", "200", "200"),
    ("5", "3000", "300", "300"),
    ("3", None, "200", "200"),
    (None, "9000", "200", "200"),
]


@pytest.mark.parametrize("inclusive", [False, True])
def test_share_equal_to_floor_falls_through_only_in_strict_tariff(check, inclusive):
    decimal_cases = [[text and Decimal(text) for text in case] for case in TARIFF_CASES]
    cases = {
        (rate, amount): non_strict if inclusive else strict
        for rate, amount, strict, non_strict in decimal_cases
    }
    check(
        "rate decimal(14,6), amount decimal(14,6)",
        delivery_reward(col("rate"), col("amount"), inclusive=inclusive),
        cases,
    )


def test_delivery_reward_accepts_custom_tariff(check):
    flat_tariff = [TariffBand(below=None, share=Decimal("0.5"), floor=Decimal(10))]
    check(
        "rate int, amount int",
        delivery_reward(col("rate"), col("amount"), flat_tariff),
        {(1, 100): 50, (5, 4): 10},
    )


def test_mean_rating_band_is_exact_at_boundaries(check):
    cases = {(399, 100): 1, (4, 1): 2, (9, 2): 3, (489, 100): 3, (49, 10): 4}
    check("points int, count int", mean_rating_band(col("points"), col("count")), cases)


def test_truncation_is_unaffected_by_dst_transition(check):
    dst_gap_ts = parse_ts("2024-03-10 02:30:59.999999")
    pre_epoch_ts = parse_ts("1969-12-31 23:59:59.5")
    truncated = {ts: ts.replace(microsecond=0) for ts in (dst_gap_ts, pre_epoch_ts)}
    check(
        "ts timestamp_ntz",
        calendar.truncate_to_second(col("ts")),
        truncated | {None: None},
    )
    check(
        "ts timestamp_ntz",
        calendar.truncate_to_hour(col("ts")),
        {dst_gap_ts: parse_ts("2024-03-10 02:00")},
    )
    check(
        "ts timestamp_ntz",
        calendar.calendar_parts(col("ts"))["time"],
        {truncated[dst_gap_ts]: "02:30:59.000000"},
    )


def test_settlement_cutoff_is_inclusive(check):
    cases = {
        parse_ts("2023-12-01"): parse_ts("2023-12-10 08:30"),
        parse_ts("2023-12-10 08:30"): parse_ts("2023-12-10 08:30"),
        parse_ts("2023-12-10 08:30:01"): parse_ts("2024-01-10 08:30"),
    }
    check("ts timestamp_ntz", calendar.next_settlement(col("ts")), cases)
    check(
        "ts timestamp_ntz",
        calendar.month_start(col("ts")),
        {parse_ts("2024-02-29 23:59"): date(2024, 2, 1)},
    )


def test_previous_month_crosses_year_boundary():
    assert calendar.previous_month(parse_ts("2024-01-31 08:30")) == (
        datetime(2023, 12, 1),
        datetime(2024, 1, 1),
    )


INVALID_JSON_TEXTS = [
    None,
    "",
    '{"a":1',
    '{"a":1} x',
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    '{"a":1}]',
    '{"a":1}]}',
    '{"a":1}],"b":[',
    '{"a":1,}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
]


@pytest.mark.parametrize(
    "field_a",
    [
        lambda: json.json_text(json.parse_variant("text"), "$.a"),
        lambda: json.parse_strictly("text", "struct<a: string>")["a"],
        lambda: json.parse_string_fields("text", "struct<a: string>")["a"],
    ],
)
def test_json_parsers_reject_malformed_input_and_keep_last_duplicate_key(
    check, field_a
):
    cases = {
        ' {"a":1}\n': "1",
        '{"a":1,"a":2}': "2",
        '{"a":1,"a":null}': None,
        '{"A":1}': None,
    }
    check("text string", field_a(), cases | dict.fromkeys(INVALID_JSON_TEXTS))


def test_schema_mismatch_nulls_only_the_affected_value(check):
    cases = {
        '{"list":[{"n":2.0},5,null,{"n":"x"},{"n":7}]}': ["2.0", None, None, "x", "7"],
        '{"list":[{"n":2.0}]}': ["2.0"],
        '{"list":5,"list":[{"n":1}]}': ["1"],
        '{"list":[{"n":1}],"list":5}': None,
        '{"list":{"n":1}}': None,
        '{"list":"[]"}': None,
    }
    check(
        "text string",
        json.parse_string_fields("text", "struct<list: array<struct<n: string>>>")[
            "list"
        ]["n"],
        cases,
    )


def test_json_kinds(check):
    cases = {
        '"1"': "string",
        "1e400": "number",
        "true": "boolean",
        "null": "null",
        "[]": "array",
        "{}": "object",
    }
    check("text string", json.json_kind(json.parse_variant("text")), cases)

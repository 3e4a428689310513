"""Test operators against brute-force results, using skewed inputs where a hot key spans partitions."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import parse_ts, make_df, values
from tiffin.functions.calendar import OPEN_END
from tiffin.operators import ids, merge, running, versions
from tiffin.operators.brackets import with_bracket
from tiffin.operators.components import connected_components
from tiffin.operators.itemsets import find_frequent_itemsets
from tiffin.operators.joins import lookup_join
from tiffin.operators.quantiles import exact_percentiles


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def groups(chance):
    """Return ordered values by key, including a hot key, a null key and some null values."""
    sizes = {"hot": 300, None: 40, **{f"k{i}": chance.randint(1, 4) for i in range(60)}}
    return {
        key: [chance.choice([None, *range(-9, 9)]) for _ in range(size)]
        for key, size in sizes.items()
    }


@pytest.fixture
def grouped(wide_spark, groups, chance):
    rows = [
        (key, step, value)
        for key, series in groups.items()
        for step, value in enumerate(series)
    ]
    chance.shuffle(rows)
    return make_df(wide_spark, "key string, step int, value int", rows)


def collect_by_key(df):
    values_by_key = defaultdict(list)
    for key, _, value in values(df, "key", "step", "result"):
        values_by_key[key].append(value)
    return values_by_key


def aggregate_non_null(agg_func, series):
    non_null = [value for value in series if value is not None]
    return agg_func(non_null) if non_null else None


@pytest.mark.parametrize(
    ("operator", "expected_at"),
    [
        (
            running.running_sum,
            lambda series, step: aggregate_non_null(sum, series[: step + 1]),
        ),
        (
            running.earlier_max,
            lambda series, step: aggregate_non_null(max, series[:step]),
        ),
        (
            running.later_min,
            lambda series, step: aggregate_non_null(min, series[step + 1 :]),
        ),
    ],
)
def test_running_aggregates_span_partitions(grouped, groups, operator, expected_at):
    expected = {
        key: [expected_at(series, step) for step in range(len(series))]
        for key, series in groups.items()
    }
    assert (
        collect_by_key(operator(grouped, ["key"], ["step"], col("value"), "result"))
        == expected
    )


def test_running_sum_without_grouping_keys(wide_spark):
    result = running.running_sum(wide_spark.range(500), [], ["id"], col("id"), "total")
    assert values(result, "total") == list(accumulate(range(500)))


def test_exact_percentiles(grouped, groups):
    sorted_by_key = {
        key: sorted(value for value in series if value is not None)
        for key, series in groups.items()
    }
    expected = {
        key: (s[(len(s) + 1) // 2 - 1], s[(9 * len(s) + 9) // 10 - 1])
        for key, s in sorted_by_key.items()
        if s
    }
    result = exact_percentiles(
        grouped.filter("value IS NOT NULL"),
        ["key"],
        "value",
        "step",
        {"median": 50, "tail": 90},
    )
    assert {key: (median, p90) for key, median, p90 in result.collect()} == expected


def test_first_and_last_per_key_sort_nulls_last(spark):
    df = make_df(
        spark,
        "key string, rank int",
        [("a", None), ("a", 2), ("a", 1), ("a", 1), ("b", None)],
    )
    assert values(merge.first_per_key(df, ["key"], ["rank"])) == [("a", 1), ("b", None)]
    assert values(merge.last_per_key(df, ["key"], ["rank"])) == [("a", 2), ("b", None)]


def test_upsert_returns_only_changes_and_overwrites_with_null(spark):
    existing_df = make_df(
        spark,
        "id long, key string, ts int, name string",
        [(1, "a", 5, "x"), (2, "b", 5, "y"), (3, "c", 5, None)],
    )
    batch_df = make_df(
        spark,
        "key string, ts int, name string",
        [("a", 6, None), ("b", 5, "z"), ("c", 5, None), ("d", 1, "n")],
    )
    assert values(
        merge.upsert(existing_df, batch_df, ["key"], newer="ts"), "key", "name", "id"
    ) == [
        ("a", None, 1),
        ("d", "n", None),
    ]
    assert values(merge.upsert(existing_df, batch_df, ["key"]), "key") == [
        "a",
        "b",
        "d",
    ]
    assert values(merge.insert_if_absent(existing_df, batch_df, ["key"]), "key") == [
        "d"
    ]


def test_merge_aggregates_returns_only_affected_keys(spark):
    existing_df = make_df(spark, "key string, total long", [("a", 10), ("b", 20)])
    batch_df = make_df(spark, "key string, total long", [("a", 1), ("a", 2), ("c", 3)])
    assert values(
        merge.merge_aggregates(existing_df, batch_df, ["key"], [F.sum("total")])
    ) == [("a", 13), ("c", 3)]


def test_lookup_join_matches_int_and_long_keys_but_not_nulls(spark):
    df = make_df(spark, "key int", [(1,), (2,), (None,)])
    lookup_df = make_df(
        spark, "key long, name string", [(1, "one"), (None, "none"), (2**40, "large")]
    )
    assert values(lookup_join(df, lookup_df, ["key"], "left")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]


def test_surrogate_ids_do_not_depend_on_partitioning(spark, wide_spark):
    def assign_ids(session, num_partitions):
        keys_df = session.range(20_000, numPartitions=num_partitions).toDF("key")
        return dict(ids.assign_surrogate_ids(keys_df, ["key"], after=100).collect())

    first = assign_ids(spark, 1)
    second = assign_ids(wide_spark, 7)
    assert first == second
    assert len(set(first.values())) == 20_000 and min(first.values()) > 100


def test_id_assignment_preserves_existing_ids(spark):
    df = make_df(spark, "key string, id long", [("a", 3), ("b", None), ("c", None)])
    for result in (
        ids.assign_row_ids(df, after=9),
        ids.assign_surrogate_ids(df, ["key"], after=9),
    ):
        (_, existing_id), (_, second_id), (_, third_id) = values(result)
        assert (
            existing_id == 3 and second_id != third_id and min(second_id, third_id) > 9
        )


def test_consecutive_ids_follow_code_point_order_without_gaps(wide_spark, chance):
    keys = sorted({str(chance.random()) for _ in range(500)} | {"", "～", "\U0001f35c"})
    df = make_df(
        wide_spark, "key string", [(key,) for key in chance.sample(keys, len(keys))]
    )
    assert values(
        ids.assign_consecutive_ids(df.orderBy("key"), after=10), "id", "key"
    ) == list(enumerate(keys, start=11))


def test_late_version_splits_interval_without_rewriting_unchanged_rows(spark):
    january, february, march, april = (
        parse_ts(f"2024-0{month}-01") for month in "1234"
    )
    history = [
        ("p", january, march, 1),
        ("p", march, april, 1),
        ("p", april, OPEN_END, 1),
        ("q", january, OPEN_END, 1),
    ]
    existing_df = make_df(
        spark,
        "key string, active_from timestamp_ntz, active_to timestamp_ntz, source int",
        history,
    )
    batch_df = make_df(
        spark,
        "key string, active_from timestamp_ntz, source int",
        [("p", february, 2), ("p", march, 1), ("p", april, 0)],
    )
    changes_df = versions.append_versions(existing_df, batch_df, "key", ["source"])
    assert values(changes_df, "active_from", "active_to", "source") == [
        (january, february, 1),
        (february, march, 2),
        (april, OPEN_END, 0),
    ]


@pytest.mark.parametrize("page_size", [3, 8, 1000])
def test_point_in_time_join_matches_only_the_active_version(
    wide_spark, chance, page_size
):
    days = [parse_ts("2024-01-01") + timedelta(days=day) for day in range(120)]
    far_future = [OPEN_END, parse_ts("2200-01-01"), parse_ts("2500-01-01")]
    starts = {
        "hot": days[5::2],
        "few": days[30::40],
        "one": days[60:61],
        "far": [days[9], far_future[2]],
        "only far": far_future[1:2],
    }
    rows = [
        (
            row_id,
            chance.choice([*starts, "unknown", None]),
            chance.choice([*days, *far_future * 9, None]),
        )
        for row_id in range(600)
    ]

    def find_version_start(key, ts):
        if key not in starts or ts is None or ts >= max(OPEN_END, starts[key][-1]):
            return None
        return max(
            (start for start in starts[key] if start <= ts), default=starts[key][0]
        )

    fact_df = make_df(wide_spark, "number int, key string, ts timestamp_ntz", rows)
    dim_rows = [(key, start, str(start)) for key in starts for start in starts[key]]
    dim_df = make_df(
        wide_spark, "key string, active_from timestamp_ntz, label string", dim_rows
    )
    expected = [(row_id, find_version_start(key, ts)) for row_id, key, ts in rows]
    joined_df = versions.join_versions(fact_df, dim_df, "key", "ts", page_size)
    assert values(joined_df, "number", "active_from", "label") == [
        (row_id, start, start and str(start)) for row_id, start in expected
    ]
    assert values(
        versions.filter_covered_by_versions(fact_df, dim_df, "key", "ts"), "number"
    ) == [row_id for row_id, start in expected if start]


@pytest.mark.parametrize("short_ladder", [0, 100])
@pytest.mark.parametrize("steps", [[], [10, 10, None, 25, 40]])
def test_with_bracket_finds_lower_and_upper_bounds(wide_spark, steps, short_ladder):
    thresholds = [step for step in steps if step is not None]
    expected = [
        (
            value,
            max((t for t in thresholds if t <= value), default=None),
            min((t for t in thresholds if t > value), default=None),
        )
        for value in sorted([*range(50), *[25] * 50])
    ]
    df = make_df(wide_spark, "value int", [row[:1] for row in expected])
    thresholds_df = make_df(wide_spark, "step int", [(step,) for step in steps])
    assert values(with_bracket(df, "value", thresholds_df, short_ladder)) == expected


def test_connected_components_on_path_star_and_random_graphs(spark, chance):
    path = chance.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((399, node) for node in range(200, 400)), (5, 5)]
    edges += [
        (chance.randrange(400, 600), chance.randrange(400, 600)) for _ in range(130)
    ]
    component = {node: {node} for node in range(600)}
    for left, right in edges:
        merged = component[left] | component[right]
        component.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in component.items()
        if node != min(members)
    ]
    assert (
        values(connected_components(make_df(spark, "left int, right int", edges)))
        == expected
    )


def test_frequent_itemsets_apply_min_support_per_group(spark, chance):
    baskets = [
        ("large", chance.choices([*"abcdefgh", None], k=chance.randint(0, 7)))
        for _ in range(200)
    ]
    baskets += [("small", list("abcde"))] * 3 + [
        ("small", None),
        ("small", [str(item) for item in range(300)]),
    ]
    basket_counts = Counter(group for group, _ in baskets)
    support_counts = Counter(
        (group, itemset)
        for group, items in baskets[:-1]
        for size in (2, 3, 4)
        for itemset in combinations(sorted(set(items or []) - {None}), size)
    )
    expected = [
        (group, list(itemset), count, basket_counts[group])
        for (group, itemset), count in support_counts.items()
        if count >= max(3, basket_counts[group] / 50)
    ]
    result = find_frequent_itemsets(
        make_df(spark, "shop string, items array<string>", baskets),
        "shop",
        3,
        Decimal("0.02"),
        4,
    )
    assert values(result, "shop", "items", "support", "baskets") == sorted(expected)

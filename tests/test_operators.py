"""Test the generic operators against brute-force results, with and without hot-key splitting."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from chartloom import configure
from chartloom.operators.graphs import ancestors, connected_components
from chartloom.operators.groups import exact_quantiles, paginate
from chartloom.operators.joins import (
    MAX_BROADCAST_ROWS,
    range_lookup_join,
    broadcast_if_few,
    lookup_join,
)
from chartloom.operators.ordered import (
    Last,
    Max,
    Min,
    SplitWindow,
    Sum,
    with_row_number,
    running,
    top_per_key,
)
from chartloom.operators.spatial import with_nearby_sites
from chartloom.operators.temporal import (
    as_of_join,
    count_recent,
    trim_overlapping_intervals,
    join_intervals,
)
from tests.support.tables import NOW, assert_same_rows, create_dataframe, collect_rows

EVENTS_SCHEMA = "id int, key string, time timestamp, value int"


@pytest.fixture(params=["spark", "splitting_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def events(seed: int, count: int) -> list[tuple]:
    choice = random.Random(seed).choice
    keys = ["hot", "hot", "hot", None, "a", "b"]
    return [
        (
            event_id,
            choice(keys),
            NOW + timedelta(choice(range(12))),
            choice([None, -2, 1, 5]),
        )
        for event_id in range(count)
    ]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_running_aggregates(session):
    rows = events(1, 150)
    result_df = running(
        create_dataframe(session, EVENTS_SCHEMA, rows),
        ["key"],
        ["time", "id"],
        total=Sum("value"),
        low=Min("value"),
        high=Max("value", before=True),
        previous=Last("value", before=True),
    )
    expected = []
    for event_id, key, time, value in rows:
        preceding_values = [
            row[3]
            for row in sorted(rows, key=lambda row: row[2])
            if row[1] == key and (row[2], row[0]) < (time, event_id)
        ]
        exclusive_frame, inclusive_frame = (
            [x for x in values if x is not None]
            for values in (preceding_values, [*preceding_values, value])
        )
        expected.append(
            {
                "id": event_id,
                "total": sum(inclusive_frame),
                "low": min(inclusive_frame, default=None),
                "high": max(exclusive_frame, default=None),
                "previous": exclusive_frame[-1] if exclusive_frame else None,
            }
        )
    assert_same_rows(result_df.drop("key", "time", "value"), expected)


@pytest.mark.parametrize("count", [0, 1, 90])
def test_global_row_numbers_follow_byte_order(session, count):
    names = [
        f"{random.Random(number).choice(['a', 'B', 'é', '\\', "'", '"', '${x}'])}{number}"
        for number in range(count)
    ]
    result_df = with_row_number(
        create_dataframe(session, "name string", zip(names)), [], ["name"], "number"
    )
    assert_same_rows(
        result_df,
        [
            {"name": name, "number": number}
            for number, name in enumerate(sorted(names), 1)
        ],
    )


def test_hot_key_is_split_into_small_window_partitions(spark):
    df = spark.range(600_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 5000) AS key")
    window = SplitWindow.fit(df, ["key"], ["id"])
    slice_sizes_df = window.with_slices(df).groupBy("key", "_slice").count()
    assert slice_sizes_df.selectExpr("max(count)").first()[0] < 30_000
    assert (
        window.running(df, n=Sum("1")).where("key = -1 AND n != id / 3 + 1").isEmpty()
    )
    assert SplitWindow.fit(df.where("key >= 0"), ["key"], ["id"]).is_hot is None
    assert (
        SplitWindow.fit(df, ["key"], ["greatest(id, 400000)"]).has_large_ties
        and not window.has_large_ties
    )


def test_top_per_key_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id DESC"], 2
    )
    assert sorted(row.id for row in top_df.collect()) == [96, 97, 98, 99]
    assert "Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join(session, strict, forward):
    probes, facts = events(2, 60), events(3, 90) * 2
    tables = (
        create_dataframe(session, EVENTS_SCHEMA, probes),
        create_dataframe(session, EVENTS_SCHEMA, facts),
    )
    result_df = as_of_join(
        *tables,
        ["key"],
        "time",
        "time",
        strict=strict,
        forward=forward,
        total=Sum("value"),
        last=Max("id"),
    )
    expected = []
    for event_id, key, time, _ in probes:
        facts_for_key = [fact for fact in facts if key is not None and fact[1] == key]
        matched_facts = [
            fact
            for fact in facts_for_key
            if (not strict if fact[2] == time else (fact[2] > time) == forward)
        ]
        expected.append(
            {
                "id": event_id,
                "total": sum(fact[3] or 0 for fact in matched_facts),
                "last": max((fact[0] for fact in matched_facts), default=None),
            }
        )
    assert_same_rows(result_df.select("id", "total", "last"), expected)


def test_count_recent_uses_inclusive_window_bounds(session):
    probes, facts = events(4, 40), events(5, 90)
    tables = (
        create_dataframe(session, EVENTS_SCHEMA, probes),
        create_dataframe(session, EVENTS_SCHEMA, facts),
    )
    result_df = count_recent(
        *tables, ["key"], "time", "time", week=("true", 7), fives=("value = 5", 2)
    )

    def get_values_in_window(key, time, days):
        return [
            fact[3]
            for fact in facts
            if key is not None
            and fact[1] == key
            and time - timedelta(days) <= fact[2] <= time
        ]

    expected = [
        {
            "id": event_id,
            "week": len(get_values_in_window(key, time, 7)),
            "fives": get_values_in_window(key, time, 2).count(5),
        }
        for event_id, key, time, _ in probes
    ]
    assert_same_rows(result_df.select("id", "week", "fives"), expected)


def test_trimming_assigns_overlaps_to_the_earliest_interval(session):
    randrange = random.Random(6).randrange
    intervals = [
        (interval_id, "hot", start := randrange(200), start + randrange(-2, 12))
        for interval_id in range(60)
    ]
    spans_df = trim_overlapping_intervals(
        create_dataframe(
            session, "id int, key string, start long, stop long", intervals
        ),
        ["key"],
        "start",
        "stop",
        "id",
    )
    interval_id_by_time = {}
    for interval_id, _, start, stop in sorted(
        intervals, key=lambda interval: interval[2]
    ):
        interval_id_by_time = (
            dict.fromkeys(range(start, stop), interval_id) | interval_id_by_time
        )
    assert sorted(
        (time, span.id)
        for span in spans_df.collect()
        for time in range(span.span_start, span.span_stop)
    ) == sorted(interval_id_by_time.items())


def test_interval_join_handles_all_interval_lengths(spark):
    choice = random.Random(7).choice
    boundaries = [
        sign * 10**power + offset
        for sign in (-1, 1)
        for power in range(3, 17)
        for offset in (0, 1)
    ]
    spans = [
        (span_id, choice("ab"), choice(boundaries), choice([*boundaries, 2**62]))
        for span_id in range(300)
    ]
    points = [(key, boundary) for key in "ab" for boundary in boundaries]
    tables = (
        create_dataframe(spark, "key string, time long", points),
        create_dataframe(
            spark, "id int, key string, span_start long, span_stop long", spans
        ),
    )
    expected = [
        {"id": span_id, "time": time}
        for span_id, key, start, stop in spans
        for point_key, time in points
        if key == point_key and start <= time < stop
    ]
    assert_same_rows(
        join_intervals(*tables, ["key"], "time").select("id", "time"), expected
    )


def test_lookup_join_against_aggregate_uses_aqe_skew_join(spark):
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = session.range(0, 300_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS value", "IF(id % 3 = 0, -1, id % 5000) AS key"
    )
    totals_df = lookup_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    ).selectExpr("count(count)", "max(value)")
    assert totals_df.collect()[0][0] == 300_000
    assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize(
    ("count", "join"),
    [(MAX_BROADCAST_ROWS, "Broadcast"), (MAX_BROADCAST_ROWS + 1, "SortMerge")],
)
def test_broadcasts_only_tables_within_row_limit(spark, count, join):
    large_df = spark.range(10_000_000)
    assert join in get_executed_plan(
        lookup_join(
            large_df,
            broadcast_if_few(large_df.where(f"id < {count}")),
            ["id"],
            "left_anti",
        )
    )


def test_range_lookup_join_uses_defaults_for_unmatched_rows(spark):
    people_df = create_dataframe(
        spark,
        "gender string, age int",
        [("F", 17), ("F", 18), ("F", 66), ("M", 17), (None, None)],
    )
    lookup_df = create_dataframe(
        spark,
        "gender string, youngest int, oldest int, chance double",
        [("F", 0, 17, 0.1), ("F", 18, 65, 0.2)],
    )
    result_df = range_lookup_join(
        people_df,
        lookup_df,
        ["gender"],
        {"age": ("youngest", "oldest")},
        {"chance": 0.9},
    )
    assert sorted((row.chance, row.matched) for row in result_df.collect()) == [
        (0.1, True),
        (0.2, True),
        *[(0.9, False)] * 3,
    ]


def test_exact_quantiles(session):
    randrange = random.Random(8).randrange
    groups = {
        "hot": [float(randrange(40)) for _ in range(120)],
        "pair": [1.0, 4.0],
        "single": [3.0],
    }
    df = create_dataframe(
        session,
        "key string, value double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = [
        {
            "key": key,
            "median": np.quantile(values, 0.5),
            "high": np.quantile(values, 0.9),
        }
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", median=0.5, high=0.9), expected
    )


def test_paginate_bounds_page_size_and_preserves_all_items(spark):
    pages = collect_rows(
        paginate(
            spark.range(3001).selectExpr("id", "id = 0 AS key"), ["key"], "id", 100
        )
    )
    assert sorted(item for page in pages for item in page["items"]) == list(range(3001))
    assert max(len(page["items"]) for page in pages) < 150
    assert {(page["total"], page["pages"]) for page in pages} == {(1, 1), (3000, 30)}


@pytest.mark.parametrize("links_per_task", [8, 1000])
def test_connected_components_are_merged_across_tasks(spark, links_per_task):
    chain = random.Random(9).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((50, leaf) for leaf in range(20)),
        (70, 71),
        (71, 72),
        (72, 70),
        (71, 70),
        (80, 80),
    ]
    expected = (
        dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys([*range(1, 20), 50], 0)
        | {71: 70, 72: 70}
    )
    components_df = connected_components(
        create_dataframe(spark, "a int, b int", edges), links_per_task
    )
    assert sorted(components_df.collect()) == sorted(expected.items())


@pytest.mark.parametrize("seed", range(2))
def test_connected_components_match_brute_force_on_random_graphs_with_a_hub(
    spark, seed
):
    rng = random.Random(seed)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    edges += [(999, leaf) for leaf in range(390, 520)] * 2 + [(None, 3)]
    rng.shuffle(edges)
    components = []
    for edge in (set(edge) for edge in edges if None not in edge):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [component for component in components if not component & edge] + [
            merged
        ]
    expected = [
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    ]
    assert sorted(
        connected_components(
            create_dataframe(spark, "a int, b int", edges), 60
        ).collect()
    ) == sorted(expected)


def test_connected_components_ignores_self_loops(spark):
    assert (
        connected_components(
            create_dataframe(spark, "a int, b int", [(1, 1)])
        ).collect()
        == []
    )


def test_ancestors_traverses_chains_and_cycles_without_duplicates(spark):
    parents = {node: node + 1 for node in range(20)} | {
        20: 17,
        30: 30,
        40: None,
        41: 99,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor is not None and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents.get(ancestor)
    assert sorted(
        ancestors(
            create_dataframe(spark, "node int, parent int", parents.items())
        ).collect()
    ) == sorted(expected)


def test_nearby_sites_returns_few_candidates_including_the_nearest(spark):
    uniform = random.Random(10).uniform
    sites, query_points = (
        [
            (point_id, "all", uniform(-extent, extent), uniform(-extent, extent))
            for point_id in range(600)
        ]
        for extent in (3, 5)
    )
    tables = (
        create_dataframe(spark, "id int, pool string, lat double, lon double", rows)
        for rows in (query_points, sites)
    )
    results = collect_rows(
        with_nearby_sites(*tables, (0.125, 0.25, 0.5, 1.0, 2.0, 4.0), whole_ring=False)
    )
    assert np.mean([len(point["nearby"]) for point in results]) < 10
    for point in results:
        nearest = min(
            sites, key=lambda site: math.dist(site[2:], (point["lat"], point["lon"]))
        )
        assert nearest[0] in [site["id"] for site in point["nearby"]]


@pytest.mark.parametrize(
    "wide",
    ["repeat('x', 1000000 + int(id))", "array(binary(repeat('x', 1000000 + int(id))))"],
)
def test_wide_rows_over_size_limit_are_not_broadcast(spark, wide):
    large_df, small_df = (
        spark.range(count).selectExpr("id", f"{wide} AS `odd name`")
        for count in (100, 3)
    )
    assert (
        broadcast_if_few(large_df) is large_df
        and broadcast_if_few(small_df) is not small_df
    )

"""Test that routing co-locates equal keys and that shuffle batching stays efficient at any corpus size."""

from collections import Counter

import numpy as np
import pytest

from chartloom.llm import parcels
from chartloom.llm.arrays import splitmix64
from chartloom.llm.parcels import Routes
from tests.support.task_log import logged_tasks

TERABYTE = 10**12


def count_routed_values(routes, df, map_batch, column_types):
    def count_values(value, **_):
        return dict(zip(("value", "copies"), np.unique(value, return_counts=True)))

    return routes.gather(
        routes.send(df, map_batch, column_types),
        count_values,
        "value bigint, copies bigint",
    )


@pytest.mark.parametrize(
    "routes", [Routes(4, 4, 1), Routes(90, 4, 1), Routes(90, 7, 31)], ids=str
)
def test_each_key_is_aggregated_exactly_once(crowded_spark, routes):
    def square_ids(batch):
        values = batch["id"].to_numpy() ** 2 % 211
        return {"key": values, "value": values}

    df = crowded_spark.range(900, numPartitions=5).selectExpr("id", "'' AS text")
    actual = count_routed_values(routes, df, square_ids, {"value": "bigint"}).collect()
    assert sorted(actual) == sorted(
        Counter(number**2 % 211 for number in range(900)).items()
    )


@pytest.mark.parametrize(
    "n_bytes", [0, 10**9, TERABYTE, 100 * TERABYTE, 1000 * TERABYTE]
)
def test_fan_out_and_bytes_per_task_stay_bounded(n_bytes):
    routes = Routes.for_bytes(n_bytes, least_tasks=200)
    assert max(routes.n_groups, routes.width) <= parcels.MAX_FAN_OUT
    assert (
        200 <= routes.n_tasks <= max(2_000, n_bytes / 2**28)
        and n_bytes / routes.n_tasks < 2**29
    )


def test_terabyte_scale_routing_adds_little_shuffle_overhead(spark, tmp_path):
    def generate_hashes(batch):
        values = splitmix64(
            (batch["id"].to_numpy()[:, None] * 7 + np.arange(7)).ravel()
        )
        return {"key": values, "value": values, "origin": splitmix64(values)}

    def measure_shuffle_bytes(n_bytes):
        routes = Routes.for_bytes(n_bytes, least_tasks=4)
        df = spark.range(400_000, numPartitions=1).selectExpr("id", "'' AS text")
        routed_df = routes.send(
            df, generate_hashes, {"value": "bigint", "origin": "bigint"}
        )
        with logged_tasks(spark, tmp_path / str(n_bytes)) as log:
            routed_df.repartition(4, "route").write.format("noop").mode("append").save()
        return log.shuffled_bytes

    assert measure_shuffle_bytes(TERABYTE) < 1.25 * measure_shuffle_bytes(10**9)

"""Tests for the generic operators against brute-force results on small, random inputs."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from hailmark.operators import lookup, transport
from hailmark.operators.apportion import apportion
from hailmark.operators.conjugate_gradients import solve_normal_equations
from hailmark.operators.correlation import compute_corr_and_slope
from hailmark.operators.fingerprints import fingerprint
from hailmark.operators.histograms import exact_percentiles
from hailmark.operators.kmeans import weighted_kmeans
from hailmark.operators.pagerank import pagerank
from hailmark.operators.periods import with_offset_values
from hailmark.operators.ranking import with_rank, with_distributed_rank
from hailmark.operators.running import compute_slice_boundaries, running_totals
from hailmark.operators.shortest_paths import shortest_paths
from hailmark.operators.transport import solve_min_cost_transport
from hailmark.runtime import SizeLimitError
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def frame(spark):
    def create_df(column_names, rows):
        return spark.createDataFrame(
            pa.table(dict(zip(column_names.split(), zip(*rows))))
        )

    return create_df


def test_previous_value_is_null_for_period_gaps_and_null_keys(frame):
    rows = [
        ("a", 1, 3),
        ("a", 2, 5),
        ("a", 4, 7),
        ("a", None, 1),
        (None, 1, 2),
        (None, 2, 2),
    ]
    lagged_df = with_offset_values(
        frame("key n value", rows), ["key"], col("n"), -1, {"prev": "value"}
    )
    assert collect_sorted_rows(lagged_df.filter("prev IS NOT NULL")) == [("a", 2, 5, 3)]


def test_rank_and_distributed_rank_produce_same_dense_ranks(frame):
    counts_df = frame("month trips", [(1, 5), (1, 5), (1, 3), (2, 3)])
    assert collect_sorted_rows(with_rank(counts_df, "month")) == [
        (1, 3, 2),
        (1, 5, 1),
        (1, 5, 1),
        (2, 3, 1),
    ]
    distributed_rank_df = with_distributed_rank(counts_df, "month")
    assert_same_rows(
        distributed_rank_df.drop("period_total"), with_rank(counts_df, "month")
    )
    assert set(
        collect_sorted_rows(distributed_rank_df.select("month", "period_total"))
    ) == {(1, 13), (2, 3)}


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize(
    "cuts", [None, [], [9, 9.5, 40], [0, 0, 17, 17, 30], list(range(60)) * 2]
)
def test_running_totals_are_independent_of_slice_boundaries(frame, cuts, inclusive):
    rng, keys = random.Random(1), [1, 1, 2, None]
    rows = [
        (rng.choice(keys), rng.randrange(60), rng.randint(-5, 9)) for _ in range(300)
    ]
    result_df = running_totals(
        frame("key at n", rows).withColumn("rows", lit(1)),
        ["key"],
        "at",
        {"n": F.sum},
        measures={"rows": F.sum},
        inclusive=inclusive,
        cuts=cuts,
    )

    def compute_expected_total(key, position):
        preceding = [n for k, pos, n in rows if k == key and pos < position + inclusive]
        return sum(preceding) if preceding else None

    actual = Counter(row[:3] for row in result_df.collect() for _ in range(row.rows))
    assert actual == Counter(
        (key, position, compute_expected_total(key, position))
        for key, position, _ in rows
    )


def test_slice_boundaries_split_event_bursts(spark):
    position = when(col("id") < 10**5, 5 * 10**12 + col("id")).otherwise(
        col("id") * 10**8
    )
    events_df = spark.range(300_000).select(position.alias("at"))
    slice_ids = np.searchsorted(
        compute_slice_boundaries(events_df, "at", 30), events_df.toArrow()["at"]
    )
    assert np.bincount(slice_ids).max() <= 15_000


def test_events_at_hot_timestamp_are_aggregated_before_window(spark):
    events_df = spark.range(300_000).selectExpr(
        "0 AS key", "greatest(id, 99999) AS at", "1L AS n"
    )
    hot_timestamp_df = running_totals(events_df, ["key"], "at", {"n": F.sum}).filter(
        "at = 99999"
    )
    assert collect_sorted_rows(hot_timestamp_df) == [(0, 99_999, 100_000)]


def test_dense_events_are_aggregated_to_one_row_per_key_and_timestamp(spark):
    events_df = spark.range(60_000).selectExpr(
        "id % 2 AS key", "id div 20 AS at", "1L AS n"
    )
    totals_df = running_totals(events_df, ["key"], "at", {"n": F.sum})
    assert collect_sorted_rows(totals_df) == [
        (key, pos, 10 * (pos + 1)) for key in (0, 1) for pos in range(3000)
    ]


def test_global_running_total_distinguishes_positions_beyond_double_precision(frame):
    positions = [-(2**63), -1, 0, *range(2**63 - 5, 2**63)]
    events_df = frame("at n", [(pos, 1) for pos in positions])
    totals_df = running_totals(events_df, [], "at", {"n": F.sum})
    assert collect_sorted_rows(totals_df) == [
        (pos, total) for total, pos in enumerate(positions, 1)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_broadcast_and_salted_lookups_match_plain_join(
    spark, frame, monkeypatch, max_bytes, how
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_bytes)
    monkeypatch.setattr(lookup, "HOT_KEY_ONE_IN", 20)
    df = spark.range(300).selectExpr(
        "id", "nullif(if(id % 3 = 0, 7, id % 50), 1) AS key"
    )
    lookup_df = frame(
        "key name",
        [(7, "hot"), (8, None), (10, "cold"), (99, "unused"), (None, "none")],
    )
    lookup_df = lookup_df.withColumn("key", col("key").cast("int"))
    result_df = lookup.look_up(
        df.withColumnRenamed("id", "odd.name"), lookup_df, ["key"], how
    )
    assert result_df.columns[:2] == ["odd.name", "key"]
    result_df = result_df.withColumnRenamed("odd.name", "id")
    assert_same_rows(
        result_df, df.join(lookup_df, "key", how).select(result_df.columns)
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, settings, monkeypatch, hot
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=64).selectExpr(
        f"if(id % 3 = 0, {hot}, -id) AS key"
    )
    result_df = lookup.look_up(
        skewed_df, spark.range(1000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_sizes = [
        row["count"]
        for row in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 18_000


def test_join_key_pruning_pushes_down_small_key_sets_and_skips_large_ones(
    spark, frame, tmp_path, monkeypatch
):
    spark.range(10).write.parquet(f"{tmp_path}/ids")
    source_df = spark.read.parquet(f"{tmp_path}/ids")
    keys_df = frame("id", [(3,), (3,), (5,)])
    assert "In(id, [3,5])" in get_physical_plan(
        lookup.prune_by_join_key(source_df, keys_df, "id")
    )
    monkeypatch.setattr(lookup, "MAX_PUSHED_VALUES", 1)
    assert lookup.prune_by_join_key(source_df, keys_df, "id").count() == 10


def test_solves_singular_normal_equations_with_multiple_right_hand_sides(frame):
    rng = np.random.default_rng(9)
    design = rng.integers(0, 3, (30, 4)) * [1, 10, 1000, 1]
    design = np.column_stack([design, design[:, 0] + design[:, 1]]).astype(float)
    gram = design.T @ design
    rhs = design.T @ np.column_stack([rng.random(30), np.zeros(30)])
    gram_df = frame(
        "row column value", [(*index, value) for index, value in np.ndenumerate(gram)]
    )
    solution_df = solve_normal_equations(
        gram_df, frame("row right_side", enumerate(rhs.tolist())), 2
    )
    solution = np.array([row.solution for row in solution_df.orderBy("row").collect()])
    assert gram @ solution == pytest.approx(rhs)


def test_exact_percentiles_use_nearest_rank(frame):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.randint(-3, 20) for _ in range(size))
        for size in (1, 2, 10, 101)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result_df = exact_percentiles(
        frame("key value", rows), ["key"], "value", {"a": 50, "b": 90}
    )
    assert collect_sorted_rows(result_df) == [
        (n, n, *(values[math.ceil(Fraction(pct * n, 100)) - 1] for pct in (50, 90)))
        for n, values in groups.items()
    ]


def test_apportion_uses_largest_remainder_and_breaks_ties_by_lowest_id(frame):
    weights_df = frame(
        "slot zone weight", [(1, 3, 1), (1, 2, 1), (1, 1, 1), (2, 1, 1), (2, 2, 99)]
    )
    allocations_df = apportion(
        weights_df, ["slot"], "zone", "weight", 10, "units"
    ).drop("weight")
    assert collect_sorted_rows(allocations_df) == [
        (1, 1, 4),
        (1, 2, 3),
        (1, 3, 3),
        (2, 1, 0),
        (2, 2, 10),
    ]


def test_correlation_is_null_for_constant_column(frame):
    rows = [("line", 1.0, 5.0), ("line", 2.0, 3.0), ("one", 1.0, 1.0)]
    rows += [("flat", 1.0, 0.1 + 0.2 + 0.3), ("flat", 2.0, 0.3 + 0.2 + 0.1)]
    correlation_df = compute_corr_and_slope(frame("key x y", rows), ["key"], "x", "y")
    assert collect_sorted_rows(correlation_df) == [
        ("flat", 2, None, None),
        ("line", 2, -1, -2),
        ("one", 1, None, None),
    ]


def test_fingerprint_equality_matches_grouping_semantics(frame):
    strings = [None, "", "a", "ab", "b"]
    numbers = [None, 0.0, -0.0, 1.0, math.nan, -math.nan]
    df = frame("a b x y", list(itertools.product(strings, strings, numbers, numbers)))
    distinct_count = df.distinct().count()
    assert distinct_count == 5 * 5 * 4 * 4
    assert df.select(fingerprint(df.columns)).distinct().count() == distinct_count
    assert df.select("*", *fingerprint(df.columns)).distinct().count() == distinct_count


def random_edges(seed, node_id_limit, num_edges, max_weight):
    rng = random.Random(seed)
    pairs = rng.sample(
        list(itertools.product(range(-2, node_id_limit), repeat=2)), num_edges
    )
    return {pair: rng.randint(1, max_weight) for pair in pairs} | {(0, 2**40): 1}


@pytest.mark.parametrize("max_edges_per_task", [0, 1000])
def test_pagerank_matches_stationary_distribution(frame, max_edges_per_task):
    graphs = {"dense": random_edges(3, 8, 70, 9), "loop": {(5, 5): 2}}
    rows = [
        (name, *pair, edges[pair]) for name, edges in graphs.items() for pair in edges
    ]
    edges_df = frame("graph source target weight", rows)
    ranks_df = pagerank(
        edges_df, "graph", tolerance=1e-7, max_edges_per_task=max_edges_per_task
    )
    rank_rows = ranks_df.collect()
    for name, graph in graphs.items():
        scores = {row.node: row.score for row in rank_rows if row.graph == name}
        assert scores == pytest.approx(
            brute_force.stationary_distribution(graph), abs=1e-6
        )


@pytest.mark.parametrize("max_broadcast_edges", [0, 1000])
def test_shortest_paths_prefer_fewer_hops_at_equal_cost(frame, max_broadcast_edges):
    graph = random_edges(4, 14, 40, 3)
    edges_df = frame(
        "source target cost", [(*pair, cost) for pair, cost in graph.items()]
    )
    paths = collect_sorted_rows(shortest_paths(edges_df, max_broadcast_edges))
    actual = {(source, target): (cost, hops) for source, target, cost, hops in paths}
    assert actual == brute_force.all_shortest_paths(graph)


@pytest.mark.parametrize("lanes_per_node", [1, 1000])
def test_transport_finds_min_cost_max_flow(frame, lanes_per_node):
    rng = random.Random(5)
    expected, rows = {}, []
    for problem_id in range(60):
        supply, demand = ([rng.randint(1, 3) for _ in range(3)] for _ in range(2))
        pairs = rng.sample(
            list(itertools.product(range(3), repeat=2)), rng.randint(1, 8)
        )
        costs = {pair: rng.randint(1, 9) for pair in pairs}
        expected[problem_id] = brute_force.optimal_transport(costs, supply, demand)
        rows += [
            (problem_id, s, t, cost, supply[s], demand[t])
            for (s, t), cost in costs.items()
        ]
    lanes_df = frame("problem source target cost supply demand", rows)
    flows_by_problem = solve_min_cost_transport(
        lanes_df, "problem", lanes_per_node
    ).groupBy("problem")
    totals_df = flows_by_problem.agg(F.sum("units"), F.sum(col("units") * col("cost")))
    assert {
        problem_id: (units, cost) for problem_id, units, cost in totals_df.collect()
    } == expected


def test_transport_column_generation_matches_full_solve(frame, monkeypatch):
    rng = random.Random(8)
    sources, targets = (
        [((rng.random(), rng.random()), rng.randint(1, 30)) for _ in range(40)]
        for _ in range(2)
    )
    rows = [
        (
            0,
            source,
            target,
            round(1000 * math.dist(source_xy, target_xy)),
            supply,
            demand,
        )
        for source, (source_xy, supply) in enumerate(sources)
        for target, (target_xy, demand) in enumerate(targets)
    ]
    lanes_df = frame("problem source target cost supply demand", rows)
    full_solve_df, column_generation_df = (
        solve_min_cost_transport(lanes_df, "problem", limit).selectExpr(
            "sum(units)", "sum(units * cost)"
        )
        for limit in (len(rows), 1)
    )
    assert column_generation_df.collect() == full_solve_df.collect()
    monkeypatch.setattr(transport, "MAX_LANES_PER_TASK", 100)
    with pytest.raises(SizeLimitError, match="more than 100 lanes"):
        solve_min_cost_transport(lanes_df, "problem")


@pytest.mark.parametrize("different", [1, 3, 4, 5])
def test_kmeans_avoids_empty_clusters_with_skewed_weights(frame, different):
    rows = [
        (key, [float(min(key, different - 1)), 0.0], 10**9 if key else 1)
        for key in range(40)
    ]
    result_df = weighted_kmeans(
        frame("key point weight", rows), "key", "point", "weight", 4
    )
    clusters = [row.cluster for row in result_df.orderBy("key").collect()]
    assert list(dict.fromkeys(clusters)) == list(range(min(different, 4)))

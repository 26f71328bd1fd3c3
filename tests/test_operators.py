"""Tests that the skew-aware operators match their plain equivalents and distribute hot keys evenly."""

import math
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from rallynest.operators import joins
from rallynest.operators.filters import filter_with_fallback
from rallynest.operators.joins import skew_aware_join, with_salt
from rallynest.operators.profiling import compute_column_counts, profile_columns
from rallynest.operators.quantiles import exact_quantile, value_counts
from rallynest.operators.ranking import add_row_numbers, sort_rows, top_k
from tests.compare import (
    assert_same_rows,
    largest_partition_fraction,
    physical_plan,
    collect_rows,
)


def make_skewed_facts(session):
    """Build a fact table in which a third of the rows are duplicates with key 7 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return session.range(9_000, numPartitions=24).selectExpr(key_expr, "'same' AS fact")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(uncoalesced, how):
    facts_df = make_skewed_facts(uncoalesced)
    dim_df = uncoalesced.range(400).selectExpr(
        "int(nullif(id % 300, 0)) AS key", "id AS detail"
    )
    joined_df = skew_aware_join(facts_df, dim_df, ["key"], how)
    expected_df = facts_df.join(dim_df, ["key"], how)
    assert joined_df.dtypes == expected_df.dtypes
    assert_same_rows(joined_df, expected_df)


def test_skew_aware_join_distributes_hot_and_null_keys(uncoalesced):
    facts_df = make_skewed_facts(uncoalesced)
    dim_df = uncoalesced.range(500).selectExpr("id AS key")
    assert largest_partition_fraction(facts_df.join(dim_df, "key", "left")) > 0.33
    assert (
        largest_partition_fraction(skew_aware_join(facts_df, dim_df, ["key"], "left"))
        < 0.2
    )


def test_skew_aware_join_distributes_salted_duplicates_from_single_partition(
    uncoalesced,
):
    facts_df = make_skewed_facts(uncoalesced).coalesce(1)
    dim_df = uncoalesced.range(500).selectExpr("id AS key")
    joined_df = skew_aware_join(with_salt(facts_df), dim_df, ["key"], "left").select(
        "key", "fact"
    )
    assert largest_partition_fraction(joined_df) < 0.2
    assert_same_rows(joined_df, facts_df)


def test_skew_aware_hash_join_scales_partitions_with_input_and_avoids_sort(
    at_scale, monkeypatch
):
    monkeypatch.setattr(joins, "STORED_BYTES_PER_TASK", 8 * 500)
    dim_df = at_scale.range(1_000).toDF("key")
    for num_rows in (6_000, 12_000):
        df = skew_aware_join(
            at_scale.range(num_rows).selectExpr("id % 1000 AS key"),
            dim_df,
            ["key"],
            "left",
            hashed=True,
        )
        assert "Sort" not in physical_plan(df)
        assert df.rdd.getNumPartitions() == num_rows // 500 and df.count() == num_rows


def test_skew_aware_join_broadcasts_small_table_without_scanning_facts(spark):
    joined_df = skew_aware_join(
        spark.range(10**12).selectExpr("id % 9 AS key"),
        spark.range(9).toDF("key"),
        ["key"],
    )
    assert "BroadcastHashJoin" in physical_plan(
        joined_df
    ) and "hashpartitioning" not in physical_plan(joined_df)


def test_top_k_breaks_ties_and_limits_groups_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr(
        "id", "nullif(id % 2, 0) AS side", "id DIV 40 AS score"
    )
    order = [desc("score"), "id"]
    assert collect_rows(top_k(df, order, 2).select("place", "id")) == [(1, 80), (2, 81)]
    top_df = top_k(df, order, 2, per=["side"]).select("side", "place", "id")
    assert "Partial" in physical_plan(top_df).split("Exchange")[1]
    assert_same_rows(top_df, [(None, 1, 80), (None, 2, 82), (1, 1, 81), (1, 2, 83)])


def test_row_numbers_are_consecutive_across_partitions(uncoalesced):
    df = uncoalesced.range(5_000, numPartitions=7).selectExpr(
        "id", "if(id % 3 = 0, id % 50, 0) AS wins"
    )
    sorted_rows = sorted(collect_rows(df), key=lambda row: (-row[1], row[0]))
    expected = [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert_same_rows(add_row_numbers(df, [desc("wins"), "id"]), expected)


def test_sort_rows_splits_duplicates_across_partitions(uncoalesced):
    sorted_df = sort_rows(make_skewed_facts(uncoalesced), ["key"])
    partitions = sorted_df.rdd.glom().collect()
    keys = [
        -1 if row.key is None else row.key
        for partition in partitions
        for row in partition
    ]
    assert keys == sorted(keys) and len(keys) == 9_000
    assert max(map(len, partitions)) < 9_000 * 0.15


def test_filter_with_fallback_keeps_all_rows_of_groups_without_matches(spark):
    df = spark.createDataFrame(
        [(1, True), (1, False), (1, None), (2, False), (2, None)],
        "event int, wanted boolean",
    )
    predicate = col("wanted")
    assert_same_rows(filter_with_fallback(df, predicate), [(1, True)])
    assert_same_rows(
        filter_with_fallback(df.filter("event = 2"), predicate), [(2, False), (2, None)]
    )
    assert_same_rows(
        filter_with_fallback(df, predicate, per=["event"]),
        [(1, True), (2, False), (2, None)],
    )


@pytest.mark.parametrize("share", [0.07, 0.5, 0.95, 1.0])
def test_exact_quantile_matches_sort_based_reference(at_scale, share):
    rng = Random(3)
    groups = {
        "crowded": [100 + rng.random() * 1e-10 for _ in range(900)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-320, 308) for _ in range(300)
        ],
        "signs": [-1.0, -0.0, 0.0, 0.0, 5e-324, -5e-324, 1.0],
        "hundred": [float(value) for value in range(100)],
        None: [4.0],
    }
    rows = [(name, value) for name, group in groups.items() for value in [*group, None]]
    df = at_scale.createDataFrame([*rows, ("blank", None)], "name string, x double")
    quantiles_df = exact_quantile(value_counts(df, col("x"), ["name"]), share, ["name"])
    ranks = {
        name: math.ceil(Fraction(str(share)) * len(group))
        for name, group in groups.items()
    }
    assert dict(quantiles_df.collect()) == {
        name: sorted(group)[ranks[name] - 1] for name, group in groups.items()
    }


def test_exact_quantile_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="share"):
        exact_quantile(value_counts(spark.range(1), col("id")), 95)


def test_profile_orders_numbers_by_value_and_text_by_code_point(spark):
    df = spark.createDataFrame(
        [(9, "9"), (10, "10"), (None, "$90")], "`a.b` int, text string"
    )
    assert_same_rows(
        profile_columns(df),
        [("a.b", 2, 9.5, 0.5**0.5, "9", "10"), ("text", 3, 9.5, 0.5**0.5, "$90", "9")],
    )


def test_column_counts_report_values_and_code_points(spark):
    df = spark.createDataFrame(
        [(1, "é😀", None), (1, "é😀", None), (None, "", None)],
        "n int, a string, b string",
    )
    assert collect_rows(compute_column_counts(df)) == [
        ("n", 3, 2, 1, None),
        ("a", 3, 3, 2, 4),
        ("b", 3, 0, 0, 0),
    ]
    assert collect_rows(compute_column_counts(df.limit(0))) == [
        ("n", 0, 0, 0, None),
        ("a", 0, 0, 0, 0),
        ("b", 0, 0, 0, 0),
    ]

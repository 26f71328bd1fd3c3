"""Tests for ingesting, cleaning and merging listings. The malformed records are synthetic."""

import logging

import pytest

from rallynest.listings import cleaning, ingest, queries, sql, statistics
from rallynest.listings.snapshot import Snapshot
from rallynest.sources.schemas import LISTINGS
from rallynest.sources.store import StoredTable
from rallynest.sources.tables import read_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    collect_rows,
)


def test_ingest_loads_csv_directory_and_quarantines_malformed_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        'id,name,price\n1,"Loft, top",$80\n2,"Split\ntitle",$90\n\n3,Den,\n'
    )
    (tmp_path / "in/b.csv").write_bytes(
        b"price,neighbourhood_group,id\r\n70,Uplands,4\r\n"
    )
    ingest.ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    listings_df = read_table(spark, tmp_path / "out", LISTINGS)
    assert listings_df.dtypes == list(LISTINGS.types.items())
    assert_same_rows(
        listings_df.select("id", "name", "price", "neighbourhood_group"),
        [
            (1, "Loft, top", "$80", None),
            (3, "Den", None, None),
            (4, None, "70", "Uplands"),
        ],
    )
    quarantine_df = StoredTable(spark, f"{tmp_path}/out/quarantine").read()
    assert_same_rows(
        quarantine_df.selectExpr("right(file_name, 5)", "line_no", "line"),
        [("a.csv", 3, '2,"Split'), ("a.csv", 4, 'title",$90')],
    )


def test_single_nonconforming_value_widens_inferred_type(spark, awkward_data):
    inferred = dict(
        queries.csv_types(spark, awkward_data)
        .select("column_name", "inferred_type")
        .collect()
    )
    expected = {
        "small": "int",
        "large": "bigint",
        "huge": "double",
        "decimal": "double",
        "day": "date",
    }
    expected |= dict.fromkeys(
        ["padded", "bad_day", "mixed", "blank", "unused"], "string"
    )
    assert expected.items() <= inferred.items()


def test_cutoff_includes_free_listings_and_excludes_missing_categories(spark):
    categories = {"neighbourhood": "Harbour", "room_type": "Entire home"}
    priced_rows = [
        {"id": price, "price": f"${price}", **categories} for price in range(-1, 19)
    ]
    raw_df = spark.createDataFrame(
        [*priced_rows, {"id": 99, "price": "5000"}, {"id": 98, **categories}],
        LISTINGS.ddl,
    )
    assert collect_rows(cleaning.build_cutoff_report(raw_df)) == [(20, 17.0, 17)]
    assert sorted(
        row.listing_id for row in cleaning.clean_snapshot(raw_df).collect()
    ) == list(range(1, 18))


def test_cleaning_allows_missing_district_and_logs_retained_count(
    spark, small_data, caplog
):
    without_district = {
        "listings": read_table(spark, small_data, LISTINGS).drop("neighbourhood_group")
    }
    with caplog.at_level(logging.INFO, "rallynest"):
        clean_df = queries.clean_listings(spark, without_district)
    assert_matches_sql(clean_df, sql.CLEAN_LISTINGS, small_data)
    assert f"keeps {clean_df.count()} listings" in caplog.text


def test_union_of_quarantined_and_valid_listings_equals_input(
    spark, awkward_data, tmp_path
):
    raw_df = read_table(spark, awkward_data, LISTINGS)
    queries.drop_reasons(spark, awkward_data, str(tmp_path))
    quarantine_df = StoredTable(spark, str(tmp_path)).read()
    valid_df = raw_df.join(
        cleaning.clean_snapshot(raw_df).selectExpr("listing_id AS id"), "id"
    )
    assert_same_rows(quarantine_df.drop("reason").unionByName(valid_df), raw_df)
    assert quarantine_df.select("reason").distinct().count() == 5


def test_snapshot_merge_is_idempotent(spark, awkward_data, tmp_path):
    queries.merged_snapshot(spark, awkward_data, str(tmp_path))
    assert_matches_sql(
        queries.merged_snapshot(spark, awkward_data, str(tmp_path)),
        sql.MERGED_SNAPSHOT,
        awkward_data,
    )


def test_successive_merges_upsert_into_stored_snapshot(spark, tmp_path):
    def make_listings(*rows):
        return spark.createDataFrame(list(rows), "id bigint, price string")

    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.create(make_listings((1, "10"), (2, "20")))
    snapshot.merge(make_listings((3, "30"), (4, "40")))
    snapshot.merge(make_listings((2, "ignored")).drop("price"))
    merged_df = snapshot.merge(make_listings((3, "35")))
    assert_same_rows(
        merged_df,
        [
            (1, "10", "kept"),
            (2, None, "updated"),
            (3, "35", "updated"),
            (4, "40", "inserted"),
        ],
    )


def test_approximate_cutoffs_limit_sketch_count_regardless_of_input_partitions(spark):
    columns = [
        "'Uplands' AS neighbourhood",
        "'Loft' AS room_type",
        "concat('$', id + 1) AS price",
    ]
    df = statistics.approximate_cutoffs(
        spark.range(20_000, numPartitions=50).selectExpr(*columns), most_sketches=3
    )
    assert "Coalesce 3" in physical_plan(df).split("partial_percentile_approx")[1]
    assert [row[1:] for row in collect_rows(df)] == [
        (20_000, pytest.approx(19_000, abs=10))
    ] * 2

"""Compare every query that has an exact result with its reference SQL on sample, edge-case and empty tables."""

import pytest

from rallynest.finals import queries as finals
from rallynest.finals import sql as finals_sql
from rallynest.listings import queries as listings
from rallynest.listings import sql as listings_sql
from rallynest.plans import queries as jobs
from rallynest.plans import sql as jobs_sql
from rallynest.pricing import queries as pricing
from rallynest.pricing import sql as pricing_sql
from rallynest.streaming import queries as streams
from rallynest.streaming import sql as streams_sql
from rallynest.tour import queries as tour
from rallynest.tour import sql as tour_sql
from tests.compare import assert_matches_sql, physical_plan, collect_rows, run_sql

REFERENCE_SQL = {
    finals.all_matches: finals_sql.ALL_MATCHES,
    finals.match_descriptions: finals_sql.MATCH_DESCRIPTIONS,
    finals.group_standings: finals_sql.GROUP_STANDINGS,
    finals.stage_winners: finals_sql.STAGE_WINNERS,
    finals.total_points: finals_sql.TOTAL_POINTS,
    finals.champion: finals_sql.CHAMPION,
    finals.country_standings: finals_sql.COUNTRY_STANDINGS,
    finals.repeat_pairings: finals_sql.REPEAT_PAIRINGS,
    finals.head_to_head: finals_sql.HEAD_TO_HEAD,
    finals.win_loss_sets: finals_sql.WIN_LOSS_SETS,
    finals.strongest_players: finals_sql.STRONGEST_PLAYERS,
    finals.event_champions: finals_sql.EVENT_CHAMPIONS,
    finals.event_strongest: finals_sql.EVENT_STRONGEST,
    finals.event_qualifiers: finals_sql.EVENT_QUALIFIERS,
    finals.components: finals_sql.CIRCUIT_COMPONENTS,
    tour.prepared_players: tour_sql.PREPARED_PLAYERS,
    tour.prepared_tournaments: tour_sql.PREPARED_TOURNAMENTS,
    tour.matches_by_id: tour_sql.MATCHES_BY_ID,
    tour.matches_by_season: tour_sql.MATCHES_BY_SEASON,
    tour.graph_size: tour_sql.GRAPH_SIZE,
    tour.edge_validation: tour_sql.EDGE_VALIDATION,
    tour.join_audit: tour_sql.JOIN_AUDIT,
    tour.season_tournaments: tour_sql.SEASON_TOURNAMENTS,
    tour.tournament_results: tour_sql.TOURNAMENT_RESULTS,
    tour.title_audit: tour_sql.TITLE_AUDIT,
    tour.results_archive: tour_sql.RESULTS_ARCHIVE,
    tour.tournament_rounds: tour_sql.TOURNAMENT_ROUNDS,
    tour.group_stage_subgraph: tour_sql.GROUP_STAGE_SUBGRAPH,
    tour.group_detection: tour_sql.GROUP_DETECTION,
    tour.group_qualifiers: tour_sql.GROUP_QUALIFIERS,
    tour.edition_group_stages: tour_sql.EDITION_GROUP_STAGES,
    tour.edition_qualifiers: tour_sql.EDITION_QUALIFIERS,
    tour.major_tournaments: tour_sql.MAJOR_TOURNAMENTS,
    tour.major_subgraph: tour_sql.MAJOR_SUBGRAPH,
    tour.major_top_wins: tour_sql.MAJOR_TOP_WINS,
    tour.major_top_pagerank: tour_sql.MAJOR_TOP_PAGERANK,
    tour.season_major_top_wins: tour_sql.SEASON_MAJOR_TOP_WINS,
    tour.season_major_top_pagerank: tour_sql.SEASON_MAJOR_TOP_PAGERANK,
    tour.surface_leaders: tour_sql.SURFACE_LEADERS,
    tour.win_ranking: tour_sql.WIN_RANKING,
    tour.player_turnover: tour_sql.PLAYER_TURNOVER,
    tour.components: tour_sql.TOUR_COMPONENTS,
    tour.components_by_load: tour_sql.COMPONENTS_BY_LOAD,
    tour.ranking_backtest: tour_sql.RANKING_BACKTEST,
    listings.csv_ingest: listings_sql.CSV_INGEST,
    listings.csv_types: listings_sql.CSV_TYPES,
    listings.column_profile: listings_sql.COLUMN_PROFILE,
    listings.cast_audit: listings_sql.CAST_AUDIT,
    listings.price_cutoff: listings_sql.PRICE_CUTOFF,
    listings.clean_listings: listings_sql.CLEAN_LISTINGS,
    listings.drop_reasons: listings_sql.DROP_REASONS,
    listings.neighbourhood_prices: listings_sql.NEIGHBOURHOOD_PRICES,
    listings.merged_snapshot: listings_sql.MERGED_SNAPSHOT,
    pricing.category_index: pricing_sql.CATEGORY_INDEX,
    pricing.imputed_features: pricing_sql.IMPUTED_FEATURES,
    pricing.one_hot_features: pricing_sql.ONE_HOT_FEATURES,
    pricing.feature_scales: pricing_sql.FEATURE_SCALES,
    pricing.scaled_feature_vectors: pricing_sql.SCALED_FEATURE_VECTORS,
    pricing.baseline_errors: pricing_sql.BASELINE_ERRORS,
    streams.standings: streams_sql.STANDINGS,
    streams.rematches: streams_sql.REMATCHES,
    streams.named_edges: streams_sql.NAMED_EDGES,
    streams.daily_counts: streams_sql.DAILY_COUNTS,
    streams.current_results: streams_sql.CURRENT_RESULTS,
    streams.clean_updates: streams_sql.CLEAN_UPDATES,
    jobs.finals_analysis: jobs_sql.PLAYER_SUMMARY,
    jobs.tour_analysis: jobs_sql.GRAPH_SUMMARY,
    jobs.tour_analysis_by_season: jobs_sql.GRAPH_SUMMARY_BY_SEASON,
}


def query_name(query):
    return f"{query.__module__.split('.')[1]}.{query.__name__}"


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=query_name)
def test_query_matches_reference_sql_without_cartesian_or_nested_loop_joins(
    query, scenario
):
    spark, data_dir = scenario
    result = query(spark, data_dir)
    plan = physical_plan(result)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert_matches_sql(result, REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [finals.total_points, finals.group_standings, tour.group_detection],
    ids=query_name,
)
def test_sorted_reports_match_reference_row_order(query, spark, awkward_data):
    _, expected = run_sql(REFERENCE_SQL[query], awkward_data)
    assert collect_rows(query(spark, awkward_data)) == expected


def test_tournament_results_are_in_reverse_round_order_with_nulls_first(
    spark, awkward_data
):
    _, expected = run_sql(tour_sql.TOURNAMENT_RESULTS, awkward_data)
    actual = tour.tournament_results(spark, awkward_data).collect()
    assert [row.round_order for row in actual] == [
        round_order for _, _, round_order, *_ in expected
    ]


def test_player_pagerank_matches_exact_solution_within_tolerance(scenario):
    spark, data_dir = scenario
    expected_dtypes, exact = run_sql(tour_sql.EXACT_PLAYER_PAGERANK, data_dir)
    result = tour.player_pagerank(spark, data_dir)
    assert result.dtypes == expected_dtypes
    assert {row[:2]: row[2] for row in result.collect()} == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.001
    )


def test_approximate_player_counts_are_exact_at_low_cardinality(scenario):
    spark, data_dir = scenario
    assert_matches_sql(
        tour.season_graph_sizes(spark, data_dir),
        tour_sql.EXACT_SEASON_GRAPH_SIZES,
        data_dir,
    )


def test_approximate_price_cutoffs_are_within_rank_error_bounds(scenario):
    spark, data_dir = scenario
    _, bounds = run_sql(listings_sql.PRICE_CUTOFF_BOUNDS, data_dir)
    estimates = {
        row.neighbourhood: row
        for row in listings.approximate_price_cutoffs(spark, data_dir).collect()
    }
    assert len(estimates) == len(bounds)
    for neighbourhood, price_count, lower_bound, upper_bound in bounds:
        assert estimates[neighbourhood].prices == price_count
        assert lower_bound <= estimates[neighbourhood].price_cutoff <= upper_bound

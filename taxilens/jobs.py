"""Runnable jobs: each takes a SparkSession and the folder holding the stored
tables, reads what it needs and returns the lazy result DataFrame with the
report's default parameters. These are the library's entry points for
schedulers and notebooks; the plan functions they call take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens import tables
from taxilens.plans import (
    approx,
    calendar,
    cleaning,
    companies,
    feeds,
    fleet,
    fuel,
    graphs,
    history,
    models,
    publish,
    quality,
    reports,
    routes,
)
from taxilens.sources import catalog, feed, price_sheets
from taxilens.storage import fresh_dir


def trips_per_year(spark: SparkSession, root: str) -> DataFrame:
    return reports.trips_per_year(tables.trips(spark, root))


def trips_per_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.trips_per_month(tables.trips(spark, root))


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.hourly_profile(tables.trips(spark, root))


def top_routes_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_routes_by_hour(tables.trips(spark, root))


def fuel_cost_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.fuel_cost_impact(tables.trips(spark, root), tables.fuel_prices(spark, root))


def dropoffs_by_pickup(spark: SparkSession, root: str) -> DataFrame:
    return reports.dropoffs_by_pickup(tables.trips(spark, root))


def cost_by_departure(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_by_departure(tables.trips(spark, root))


def cost_by_departure_no_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.cost_by_departure_no_weekday(tables.trips(spark, root))


def top_companies_by_pickup(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_companies_by_pickup(tables.trips(spark, root))


def expected_cost_by_slot(spark: SparkSession, root: str) -> DataFrame:
    return reports.expected_cost_by_slot(tables.trips(spark, root))


def trips_per_year_month(spark: SparkSession, root: str) -> DataFrame:
    return calendar.trips_per_year_month(tables.trips(spark, root))


def weekday_hour_counts(spark: SparkSession, root: str) -> DataFrame:
    return calendar.weekday_hour_counts(tables.trips(spark, root))


def year_over_year_trip_growth(spark: SparkSession, root: str) -> DataFrame:
    return calendar.year_over_year_trip_growth(tables.trips(spark, root))


def trip_calendar_labels(spark: SparkSession, root: str) -> DataFrame:
    return calendar.trip_calendar_labels(tables.trips(spark, root))


def top_pickup_regions(spark: SparkSession, root: str) -> DataFrame:
    return routes.top_pickup_regions(tables.trips(spark, root))


def top_routes_overall(spark: SparkSession, root: str) -> DataFrame:
    return routes.top_routes_overall(tables.trips(spark, root))


def distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    return routes.distinct_routes(tables.trips(spark, root))


def community_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return routes.community_flow_matrix(tables.trips(spark, root))


def company_share_at_pickup(spark: SparkSession, root: str) -> DataFrame:
    return routes.company_share_at_pickup(tables.trips(spark, root))


def busiest_slots_per_region(spark: SparkSession, root: str) -> DataFrame:
    return routes.busiest_slots_per_region(tables.trips(spark, root))


def route_edge_weights(spark: SparkSession, root: str) -> DataFrame:
    return routes.route_edge_weights(tables.trips(spark, root))


def payment_mix_by_company(spark: SparkSession, root: str) -> DataFrame:
    return companies.payment_mix_by_company(tables.trips(spark, root))


def revenue_by_company_year(spark: SparkSession, root: str) -> DataFrame:
    return companies.revenue_by_company_year(tables.trips(spark, root))


def tip_rate_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    return companies.tip_rate_by_payment_type(tables.trips(spark, root))


def distinct_taxis_per_company_month(spark: SparkSession, root: str) -> DataFrame:
    return companies.distinct_taxis_per_company_month(tables.trips(spark, root))


def company_market_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return companies.company_market_share_by_year(tables.trips(spark, root))


def company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return companies.company_name_variants(tables.trips(spark, root))


def taxi_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return fleet.taxi_daily_activity(tables.trips(spark, root))


def taxi_shift_sessions(spark: SparkSession, root: str) -> DataFrame:
    return fleet.taxi_shift_sessions(tables.trips(spark, root))


def taxi_trip_gaps(spark: SparkSession, root: str) -> DataFrame:
    return fleet.taxi_trip_gaps(tables.trips(spark, root))


def revenue_per_taxi_month(spark: SparkSession, root: str) -> DataFrame:
    return fleet.revenue_per_taxi_month(tables.trips(spark, root))


def average_speed_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return fleet.average_speed_by_hour(tables.trips(spark, root))


def trip_duration_percentiles_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return fleet.trip_duration_percentiles_by_hour(tables.trips(spark, root))


def trip_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.trip_column_profile(tables.trips(spark, root))


def fare_component_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.fare_component_mismatch(tables.trips(spark, root))


def implausible_trips(spark: SparkSession, root: str) -> DataFrame:
    return quality.implausible_trips(tables.trips(spark, root))


def withheld_location_rates(spark: SparkSession, root: str) -> DataFrame:
    return quality.withheld_location_rates(tables.trips(spark, root))


def trip_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.trip_distinct_rows(tables.trips(spark, root))


def conflicting_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_trip_ids(tables.trips(spark, root))


def fuel_price_unpivot(spark: SparkSession, root: str) -> DataFrame:
    return fuel.fuel_price_unpivot(tables.fuel_prices(spark, root))


def trips_with_fuel_price(spark: SparkSession, root: str) -> DataFrame:
    return fuel.trips_with_fuel_price(tables.trips(spark, root), tables.fuel_prices(spark, root))


def trip_months_without_price(spark: SparkSession, root: str) -> DataFrame:
    return fuel.trip_months_without_price(tables.trips(spark, root), tables.fuel_prices(spark, root))


def fuel_price_yearly_stats(spark: SparkSession, root: str) -> DataFrame:
    return fuel.fuel_price_yearly_stats(tables.fuel_prices(spark, root))


def ingest_price_sheets(spark: SparkSession, root: str) -> DataFrame:
    return price_sheets.store_price_sheets(tables.price_sheet_lines(spark, root), fresh_dir(spark, "price-sheets"))


def price_sheet_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return price_sheets.price_sheet_validation_summary(tables.price_sheet_lines(spark, root))


def infer_price_sheet_tables(spark: SparkSession, root: str) -> DataFrame:
    lines, out = tables.price_sheet_lines(spark, root), fresh_dir(spark, "sheet-tables")
    return price_sheets.infer_price_sheet_tables(lines, out).drop("path")


def price_spread_by_month(spark: SparkSession, root: str) -> DataFrame:
    sheets = price_sheets.ingest_price_sheets(tables.price_sheet_lines(spark, root))
    return fuel.price_spread_by_month(sheets, tables.fuel_prices(spark, root))


def fuel_price_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return fuel.fuel_price_month_over_month(tables.fuel_prices(spark, root))


def fuel_cost_impact_by_month(spark: SparkSession, root: str) -> DataFrame:
    return fuel.fuel_cost_impact_by_month(tables.trips(spark, root), tables.fuel_prices(spark, root))


def fuel_cost_impact_by_company(spark: SparkSession, root: str) -> DataFrame:
    return fuel.fuel_cost_impact_by_company(tables.trips(spark, root), tables.fuel_prices(spark, root))


def _feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return feed.parse_feed(tables.feed_lines(spark, root))


def ingest_trip_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.ingest_trip_feed(spark, tables.feed_lines(spark, root))


def quarantine_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return feed.quarantine_feed(tables.feed_lines(spark, root))


def feed_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_validation_summary(tables.feed_lines(spark, root))


def late_feed_trips(spark: SparkSession, root: str) -> DataFrame:
    return feeds.late_feed_trips(_feed_rows(spark, root))


def feed_lag_buckets(spark: SparkSession, root: str) -> DataFrame:
    return feeds.feed_lag_buckets(_feed_rows(spark, root))


def duplicate_feed_trips(spark: SparkSession, root: str) -> DataFrame:
    return feeds.duplicate_feed_trips(_feed_rows(spark, root))


def approx_distinct_taxis_per_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_taxis_per_month(tables.trips(spark, root))


def approx_trip_total_quantiles_by_company(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_trip_total_quantiles_by_company(tables.trips(spark, root))


def approx_heavy_routes(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_routes(tables.trips(spark, root))


def approx_distinct_routes_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_routes_per_hour(tables.trips(spark, root))


def trip_sample_by_year(spark: SparkSession, root: str) -> DataFrame:
    return approx.trip_sample_by_year(tables.trips(spark, root))


def region_components(spark: SparkSession, root: str) -> DataFrame:
    return graphs.region_components(spark, tables.trips(spark, root))


def region_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graphs.region_pagerank(spark, tables.trips(spark, root))


def expected_shift_income(spark: SparkSession, root: str) -> DataFrame:
    return graphs.expected_shift_income(spark, tables.trips(spark, root))


def hop_distance_from_region(spark: SparkSession, root: str) -> DataFrame:
    return graphs.hop_distance_from_region(spark, tables.trips(spark, root))


def region_reach_counts(spark: SparkSession, root: str) -> DataFrame:
    return graphs.region_reach_counts(spark, tables.trips(spark, root))


def fare_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    return models.fare_linear_fit(tables.trips(spark, root))


def fare_outliers_by_route(spark: SparkSession, root: str) -> DataFrame:
    return models.fare_outliers_by_route(tables.trips(spark, root))


def fare_prediction_model(spark: SparkSession, root: str) -> DataFrame:
    return models.fare_prediction_model(tables.trips(spark, root))


def tip_likelihood_model(spark: SparkSession, root: str) -> DataFrame:
    return models.tip_likelihood_model(tables.trips(spark, root))


def demand_forecast_by_region_hour(spark: SparkSession, root: str) -> DataFrame:
    return models.demand_forecast_by_region_hour(tables.trips(spark, root))


def pickup_centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    return models.pickup_centroid_clusters(tables.trips(spark, root))


def run_all_reports(spark: SparkSession, root: str) -> DataFrame:
    return publish.run_all_reports(spark, tables.trips(spark, root), tables.fuel_prices(spark, root))


def report_sql_views(spark: SparkSession, root: str) -> DataFrame:
    paths = (tables.table_path(root, name) for name in (tables.TRIPS, tables.FUEL_PRICES))
    return publish.report_sql_views(spark, *paths)


def merge_feed_into_trips(spark: SparkSession, root: str) -> DataFrame:
    """The trip table after upserting the parsed feed (without storing it)."""
    return feeds.merge_feed(tables.trips(spark, root), _feed_rows(spark, root))


def write_trips_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Writes the trip table partitioned by start year and month into a new
    folder under the shared folder, and reads it back."""
    path = fresh_dir(spark, "trips-by-month")
    catalog.write_trips_partitioned(tables.trips(spark, root), path)
    return catalog.read_trips_partitioned(spark, path)


def hourly_revenue_per_mile(spark: SparkSession, root: str) -> DataFrame:
    return fleet.hourly_revenue_per_mile(tables.trips(spark, root))


def fuel_cost_impact_by_pickup_region(spark: SparkSession, root: str) -> DataFrame:
    return fuel.fuel_cost_impact_by_pickup_region(tables.trips(spark, root), tables.fuel_prices(spark, root))


def trip_total_histogram(spark: SparkSession, root: str) -> DataFrame:
    return quality.trip_total_histogram(tables.trips(spark, root))


def trip_version_history(spark: SparkSession, root: str) -> DataFrame:
    return history.trip_version_history(feed.parse_feed(tables.feed_lines(spark, root)))


def revenue_restatement_history(spark: SparkSession, root: str) -> DataFrame:
    return history.revenue_restatement_history(tables.trips(spark, root), feed.parse_feed(tables.feed_lines(spark, root)))


def build_clean_trip_table(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.build_clean_trip_table(tables.trips(spark, root), fresh_dir(spark, "clean-trips"))


def net_earnings_by_slot(spark: SparkSession, root: str) -> DataFrame:
    return fuel.net_earnings_by_slot(tables.trips(spark, root), tables.fuel_prices(spark, root))


def double_booked_taxis(spark: SparkSession, root: str) -> DataFrame:
    return fleet.double_booked_taxis(tables.trips(spark, root))

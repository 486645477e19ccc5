"""The ten trip reports as Spark SQL over catalog tables.

A permanent view keeps its text and is planned anew by each query, so it always
shows the tables as they are, in this session and in later ones. Each text gives
the rows of the report function of the same name.
"""

from __future__ import annotations

from taxilens.schema import MONTH_COLUMNS


def _quotient(num: str, den: str) -> str:
    """num / den as a double, rounded half up once to two decimals; NULL for a zero or NULL divisor."""
    whole = f"((200 * abs({num}) + abs({den})) div nullif(2 * abs({den}), 0))"
    return f"(IF(({num} < 0) <> ({den} < 0), -1, 1) * {whole} / 100)"


def _mean(column: str) -> str:
    return _quotient(f"sum({column})", f"count({column})")


def _money(value: str) -> str:
    return f"format_number({value}, 2)"


def _hour_label(hour: str, sep: str = " ") -> str:
    clock = f"lpad(CAST(({hour} + 11) % 12 + 1 AS STRING), 2, '0')"
    return f"concat({clock}, '{sep}', IF({hour} IS NULL, NULL, IF({hour} < 12, 'AM', 'PM')))"


def report_view_texts(trips: str, fuel_prices: str) -> dict[str, str]:
    """The SELECT statement of each report over the named trip and price tables."""
    profile = f"count(*) AS trips, {_mean('trip_miles')} AS miles, {_mean('trip_total')} AS total"
    profile_text = f"trips, {_money('miles')} AS avg_trip_miles, {_money('total')} AS avg_trip_total"
    cost = f"{_mean('trip_total')} AS avg_total_trip_cost"
    slot = _hour_label("hour(start_ts)", "_")
    return {
        "trips_per_year": f"SELECT year(start_ts) AS year, count(*) AS trips FROM {trips} GROUP BY year(start_ts)",
        "hourly_profile": f"""
            SELECT {_hour_label('h')} AS time_slot, {profile_text}
            FROM (SELECT hour(start_ts) AS h, {profile} FROM {trips}
                  WHERE start_ts IS NOT NULL GROUP BY hour(start_ts))""",
        "top_routes_by_hour": f"""
            SELECT concat_ws(' ', {_hour_label('h')}, pickup_region, dropoff_region) AS pickup_location, {profile_text}
            FROM (SELECT *, row_number() OVER (PARTITION BY h ORDER BY trips DESC, pickup_region, dropoff_region) AS place
                  FROM (SELECT hour(start_ts) AS h, pickup_region, dropoff_region, {profile} FROM {trips}
                        WHERE pickup_region <> '' AND dropoff_region <> ''
                        GROUP BY hour(start_ts), pickup_region, dropoff_region))
            WHERE place <= 5""",
        "fuel_cost_impact": f"""
            WITH prices AS (
              SELECT CAST(year AS INT) AS year, place + 1 AS month, CAST(price AS DECIMAL(9,3)) AS price
              FROM {fuel_prices} LATERAL VIEW posexplode(array({', '.join(MONTH_COLUMNS)})) months AS place, price)
            SELECT p.year,
                   {_quotient('(100 * sum(trip_miles * price))', '(26.3 * sum(trip_total))')} AS gas_cost_pct_of_total,
                   {_quotient('sum(price)', 'count(*)')} AS avg_gas_price_per_gallon,
                   {_quotient('sum(trip_total)', 'sum(trip_miles)')} AS dollars_per_mile
            FROM {trips} t JOIN prices p ON p.year = year(t.start_ts) AND p.month = month(t.start_ts)
            GROUP BY p.year ORDER BY p.year""",
        "trips_per_month": f"""
            SELECT lpad(CAST(m AS STRING), 2, '0') AS month_number, total_trips
            FROM (SELECT month(start_ts) AS m, count(*) AS total_trips FROM {trips} GROUP BY month(start_ts))""",
        "dropoffs_by_pickup": f"""
            SELECT pickup_region AS pickup_region_ID, sort_array(collect_list(dropoff_region)) AS list_of_dropoff_region_ID
            FROM (SELECT DISTINCT pickup_region, dropoff_region FROM {trips}
                  WHERE pickup_region <> '' AND dropoff_region <> '')
            GROUP BY pickup_region""",
        "cost_by_departure": f"""
            SELECT concat(pickup_region, '_', weekday(start_ts), '_', {slot}) AS pickup, avg_total_trip_cost
            FROM (SELECT pickup_region, start_ts, {cost} FROM {trips}
                  WHERE pickup_region <> '' GROUP BY pickup_region, start_ts)""",
        "cost_by_departure_no_weekday": f"""
            SELECT concat(pickup_region, '_', {slot}) AS pickup, avg_total_trip_cost
            FROM (SELECT pickup_region, start_ts, {cost} FROM {trips}
                  WHERE pickup_region <> '' GROUP BY pickup_region, start_ts)""",
        "top_companies_by_pickup": f"""
            SELECT pickup_region AS pickupregionid, company, ntrips
            FROM (SELECT *, row_number() OVER (PARTITION BY pickup_region ORDER BY ntrips DESC, company) AS place
                  FROM (SELECT *, sum(ntrips) OVER (PARTITION BY pickup_region) AS region_total
                        FROM (SELECT pickup_region, company, count(*) AS ntrips FROM {trips}
                              WHERE pickup_region <> '' AND company <> '' GROUP BY pickup_region, company))
                  WHERE region_total >= 5000)
            WHERE place <= 3 ORDER BY region_total DESC, pickup_region, place""",
        "expected_cost_by_slot": f"""
            SELECT concat(pickup_region, '_', d, '_', {_hour_label('h', '_')}) AS pickup, avg_total_trip_cost
            FROM (SELECT pickup_region, weekday(start_ts) AS d, hour(start_ts) AS h, {cost} FROM {trips}
                  WHERE pickup_region <> '' AND start_ts IS NOT NULL
                  GROUP BY pickup_region, weekday(start_ts), hour(start_ts))""",
    }

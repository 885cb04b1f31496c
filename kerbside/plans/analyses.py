"""Detailed analyses of demand, routes, wait times and earnings."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import comparison, demand, earnings, routes, waits
from kerbside.analytics.enrichment import enrich_trips, with_pickup_seconds
from kerbside.functions.calendar import format_date_column
from kerbside.plans.common import ENRICHED_CTE_SQL, read_enriched, read_trips_and_zones


def monthly_business_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per business, with the month-over-month trip volume ratio."""
    return demand.monthly_business_trend(read_enriched(spark, data_dir))


MONTHLY_BUSINESS_TREND_SQL = f"""{ENRICHED_CTE_SQL},
months AS (
  SELECT business, year_month, count(*) AS trip_count, sum(rideshare_profit) AS profit_sum,
         sum(driver_total_pay) AS driver_pay_sum, min(year(moment) * 12 + month) AS number
  FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT m.* EXCLUDE (number), m.trip_count / b.trip_count AS trips_vs_previous
FROM months m
LEFT JOIN months b ON b.business IS NOT DISTINCT FROM m.business AND b.number = m.number - 1"""


def zone_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's pickup share and rank per zone and month."""
    return demand.zone_market_share(read_enriched(spark, data_dir))


ZONE_MARKET_SHARE_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_location, year_month, business, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER market AS trip_share,
       (rank() OVER (market ORDER BY count(*) DESC))::INTEGER AS standing
FROM enriched WHERE date IS NOT NULL GROUP BY 1, 2, 3
WINDOW market AS (PARTITION BY pickup_location, year_month)"""


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean wait per pickup location for all 168 hours of the week."""
    trips, zones = read_trips_and_zones(spark, data_dir)
    return demand.hourly_demand_profile(enrich_trips(with_pickup_seconds(trips), zones))


HOURLY_DEMAND_PROFILE_SQL = f"""{ENRICHED_CTE_SQL},
slots AS (SELECT pickup_location AS location, unnest(range(168))::INTEGER AS slot
          FROM enriched WHERE date IS NOT NULL GROUP BY 1)
SELECT location AS pickup_location, slot // 24 + 1 AS weekday, slot % 24 AS hour_of_day,
       count(moment) AS trip_count, avg(request_to_pickup) AS average_wait
FROM slots LEFT JOIN enriched
  ON location = pickup_location AND slot = (isodow(moment) - 1) * 24 + hour(moment)
GROUP BY location, slot"""


def daily_net_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily net inflow (drop-offs minus pickups) per location."""
    return format_date_column(demand.daily_net_inflow(read_enriched(spark, data_dir)))


DAILY_NET_INFLOW_SQL = f"""{ENRICHED_CTE_SQL},
leaving(location_id, date, pickups) AS (
  SELECT pickup_location, date, count(*) FROM enriched GROUP BY 1, 2),
arriving(location_id, date, dropoffs) AS (
  SELECT dropoff_location, date, count(*) FROM enriched GROUP BY 1, 2)
SELECT *, dropoffs - pickups AS net_inflow FROM leaving JOIN arriving USING (location_id, date)"""


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with volume, distance, wait time, pay and profit."""
    return routes.route_summary(read_enriched(spark, data_dir))


ROUTE_SUMMARY_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_location, dropoff_location, count(*) AS trip_count,
       avg(trip_length) AS average_trip_length, avg(request_to_pickup) AS average_wait,
       avg(driver_total_pay) AS average_driver_total_pay, sum(rideshare_profit) AS profit_sum,
       average_driver_total_pay / nullif(average_trip_length, 0) AS earning_per_mile
FROM enriched GROUP BY 1, 2"""


def route_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the directional imbalance in trip counts per route and time of day."""
    return routes.route_imbalance(read_enriched(spark, data_dir))


ROUTE_IMBALANCE_SQL = f"""{ENRICHED_CTE_SQL}
SELECT least(pickup_location, dropoff_location) AS location_a,
       greatest(pickup_location, dropoff_location) AS location_b, time_of_day,
       count(*) FILTER (pickup_location < dropoff_location) AS a_to_b,
       count(*) - a_to_b AS b_to_a, (a_to_b - b_to_a) / count(*) AS imbalance
FROM enriched WHERE pickup_location <> dropoff_location GROUP BY 1, 2, 3"""


def route_pay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with driver pay above twice or below half the route median."""
    return format_date_column(routes.route_pay_outliers(read_enriched(spark, data_dir)))


ROUTE_PAY_OUTLIERS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_location, dropoff_location, date, business, driver_total_pay,
       median(driver_total_pay::DOUBLE) OVER route AS route_median
FROM enriched WHERE isfinite(driver_total_pay)
WINDOW route AS (PARTITION BY pickup_location, dropoff_location)
QUALIFY count(*) OVER route >= 3 AND route_median > 0
        AND (driver_total_pay > 2 * route_median OR driver_total_pay < route_median / 2)"""


def rolling_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and seven-day rolling mean wait time per pickup location."""
    return format_date_column(waits.rolling_wait_time(read_enriched(spark, data_dir)))


ROLLING_WAIT_TIME_SQL = f"""{ENRICHED_CTE_SQL},
spans AS (
  SELECT *, avg(request_to_pickup) OVER (
    PARTITION BY pickup_location ORDER BY moment::DATE RANGE INTERVAL 6 DAYS PRECEDING) AS week
  FROM enriched WHERE date IS NOT NULL AND isfinite(request_to_pickup))
SELECT pickup_location, date, count(*) AS wait_count, avg(request_to_pickup) AS day_wait,
       any_value(week) AS week_wait
FROM spans GROUP BY 1, 2"""


def disrupted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a borough's wait times significantly exceeded its prior 28-day baseline."""
    return format_date_column(waits.disrupted_days(read_enriched(spark, data_dir)))


DISRUPTED_DAYS_SQL = f"""{ENRICHED_CTE_SQL},
waits AS (
  SELECT pickup_borough, date, moment::DATE AS day, ln(request_to_pickup::DOUBLE) AS level
  FROM enriched WHERE date IS NOT NULL AND request_to_pickup > 0 AND isfinite(request_to_pickup)),
compared AS (
  SELECT DISTINCT ON (pickup_borough, date) pickup_borough, date,
         count(*) OVER today AS wait_count, exp(avg(level) OVER today) AS typical_wait,
         exp(avg(level) OVER earlier) AS usual_wait,
         sqrt(var_pop(level) OVER earlier * (1 / wait_count + 1 / count(*) OVER earlier)) AS error
  FROM waits
  WINDOW today AS (PARTITION BY pickup_borough, day),
         earlier AS (PARTITION BY pickup_borough ORDER BY day
                     RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT * EXCLUDE (error) FROM compared
WHERE typical_wait >= 1.25 * usual_wait AND ln(typical_wait / usual_wait) >= 4 * error"""


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 wait times per pickup borough and time of day."""
    return waits.wait_time_percentiles(read_enriched(spark, data_dir))


WAIT_TIME_PERCENTILES_SQL = f"""{ENRICHED_CTE_SQL},
placed AS (
  SELECT *, count(*) OVER peers AS size,
         100 * count(*) OVER (peers ORDER BY request_to_pickup) AS reached
  FROM enriched WHERE isfinite(request_to_pickup)
  WINDOW peers AS (PARTITION BY pickup_borough, time_of_day))
SELECT pickup_borough, time_of_day, count(*) AS wait_count,
       min(request_to_pickup) FILTER (reached >= 50 * size) AS p50,
       min(request_to_pickup) FILTER (reached >= 90 * size) AS p90,
       min(request_to_pickup) FILTER (reached >= 99 * size) AS p99
FROM placed GROUP BY 1, 2"""


def daily_pay_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily driver pay per pickup location, pivoted by time of day."""
    return format_date_column(
        earnings.daily_pay_by_period(read_enriched(spark, data_dir))
    )


DAILY_PAY_BY_PERIOD_SQL = f"""{ENRICHED_CTE_SQL}
SELECT * FROM enriched PIVOT (
  sum(driver_total_pay) FOR time_of_day IN ('morning', 'afternoon', 'evening', 'night')
  GROUP BY pickup_location, date)"""


def earning_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pay per mile and the share of loss-making trips per business and distance band."""
    return earnings.earning_by_distance_band(read_enriched(spark, data_dir))


EARNING_BY_DISTANCE_BAND_SQL = f"""{ENRICHED_CTE_SQL}
SELECT business,
       list_max(list_filter([0, 1, 2, 5, 10, 20], lambda low: low <= trip_length)) AS from_miles,
       count(*) AS trip_count, avg(driver_total_pay) / avg(trip_length) AS earning_per_mile,
       avg((rideshare_profit < 0)::INTEGER) AS loss_share
FROM enriched
WHERE trip_length > 0 AND isfinite(trip_length) AND isfinite(driver_total_pay)
      AND isfinite(rideshare_profit)
GROUP BY 1, 2"""


def business_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Uber and Lyft wait times, pay and profit, matched on route and time of day."""
    return comparison.compare_businesses_like_for_like(read_enriched(spark, data_dir))


BUSINESS_LIKE_FOR_LIKE_SQL = f"""{ENRICHED_CTE_SQL},
cells AS (
  SELECT pickup_borough, measure, count(*) AS trips,
         sum(count(*)) OVER (PARTITION BY pickup_borough, measure) AS all_trips,
         avg(value) FILTER (business = 'Uber') AS uber,
         avg(value) FILTER (business = 'Lyft') AS lyft
  FROM enriched UNPIVOT (
    value FOR measure IN (request_to_pickup, driver_total_pay, rideshare_profit))
  WHERE business IN ('Uber', 'Lyft') AND isfinite(value)
  GROUP BY pickup_borough, measure, pickup_location, dropoff_location, time_of_day)
SELECT pickup_borough, measure, count(*) AS matched_cells, sum(trips)::BIGINT AS matched_trips,
       sum(trips) / any_value(all_trips) AS matched_share,
       sum(trips * uber) / sum(trips) AS uber_mean, sum(trips * lyft) / sum(trips) AS lyft_mean
FROM cells WHERE uber + lyft IS NOT NULL GROUP BY 1, 2"""

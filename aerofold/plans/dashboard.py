"""Dashboard and report queries over the upserted flight table of a data folder.

Each one builds the current table (flights_base upserted with the feed's
accepted events) and runs one aggregate over it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofold.functions.timeutil import utc_date

from aerofold.operators import history, ingest, metrics
from aerofold.plans import sqltext
from aerofold.plans.state import upserted_table
from aerofold.sources import catalog

# The six-hour range of event time shown by the delay trend.
TREND_START = "2026-04-14T18:00:00+00:00"
TREND_END = "2026-04-15T00:00:00+00:00"
# First day of the daily state history.
HISTORY_FIRST_DAY = "2026-03-08"


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline figures in one row, from one table state."""
    return metrics.kpi_summary(upserted_table(spark, data_dir))


def total_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpi(upserted_table(spark, data_dir), "total_flights")


def delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpi(upserted_table(spark, data_dir), "delayed_flights")


def cancelled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpi(upserted_table(spark, data_dir), "cancelled_flights")


def on_time_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpi(upserted_table(spark, data_dir), "on_time_flights")


def on_time_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpi(upserted_table(spark, data_dir), "on_time_pct")


def avg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.kpi(upserted_table(spark, data_dir), "avg_delay")


def stored_table_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six headline figures of flights_base as stored, before the feed."""
    return metrics.kpi_summary(catalog.base_table(spark, data_dir))


def avg_delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_delay_by(upserted_table(spark, data_dir), "airline")


def avg_delay_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_delay_by(upserted_table(spark, data_dir), "airport")


def avg_delay_by_airport_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_delay_by(upserted_table(spark, data_dir), "airport", limit=10)


def top_delayed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_delay_by(upserted_table(spark, data_dir), "airport", with_count=True, limit=10)


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_distribution(upserted_table(spark, data_dir))


def delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.delay_trend(upserted_table(spark, data_dir), TREND_START, TREND_END)


def recent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recent_flights(upserted_table(spark, data_dir))


def newest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.newest_flights(upserted_table(spark, data_dir))


def on_time_pct_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.on_time_pct_by_airline(upserted_table(spark, data_dir))


def avg_delay_by_airline_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.avg_delay_by_airline_airport(upserted_table(spark, data_dir))


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.route_delay_summary(upserted_table(spark, data_dir))


def daily_kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_kpi_series(upserted_table(spark, data_dir))


def daily_delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.daily_delay_by_airline(upserted_table(spark, data_dir))


def delay_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay and delayed share of flown flights per weather condition."""
    return metrics.delay_by_weather(upserted_table(spark, data_dir))


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flown flights and mean delay per airport and scheduled departure hour."""
    return metrics.hourly_delay_profile(upserted_table(spark, data_dir))


def ingest_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed freshness per ingest day over accepted events."""
    return metrics.ingest_lag_by_day(ingest.accepted_events(catalog.messages(spark, data_dir)))


def daily_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts of the stored table at the end of each feed day."""
    msgs = catalog.messages(spark, data_dir)
    last_day = msgs.agg(utc_date(F.max("ingested_at")).alias("d")).first()["d"]
    first_day = dt.date.fromisoformat(HISTORY_FIRST_DAY)
    return history.daily_category_counts(catalog.base_table(spark, data_dir),
                                         ingest.accepted_events(msgs), first_day, last_day or first_day)


# Reference SQL (DuckDB, tables registered as views under their names).
_ON_TIME_X100 = "100 * count(*) FILTER (WHERE delay_category = 'ON_TIME')"
_DELAYED_X100 = "100 * count(*) FILTER (WHERE delay_category IN ('MINOR_DELAY', 'MODERATE_DELAY', 'MAJOR_DELAY'))"
KPI_SUMMARY_SQL = sqltext.with_table(sqltext.kpi_select("upserted"))
TOTAL_FLIGHTS_SQL = sqltext.with_table("SELECT CAST(count(*) AS BIGINT) AS total_flights FROM upserted")
DELAYED_FLIGHTS_SQL = sqltext.with_table(
    "SELECT CAST(count(*) FILTER (WHERE delay_category IN ('MINOR_DELAY', 'MODERATE_DELAY', 'MAJOR_DELAY')) "
    "AS BIGINT) AS delayed_flights FROM upserted")
CANCELLED_FLIGHTS_SQL = sqltext.with_table(
    "SELECT CAST(count(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS cancelled_flights FROM upserted")
ON_TIME_FLIGHTS_SQL = sqltext.with_table(
    "SELECT CAST(count(*) FILTER (WHERE delay_category = 'ON_TIME') AS BIGINT) AS on_time_flights FROM upserted")
ON_TIME_PCT_SQL = sqltext.with_table(
    f"SELECT {sqltext.round1(_ON_TIME_X100, 'count(*)')} AS on_time_pct FROM upserted")
AVG_DELAY_SQL = sqltext.with_table(f"SELECT {sqltext.flown_avg1()} AS avg_delay FROM upserted")
STORED_TABLE_KPIS_SQL = sqltext.kpi_select("flights_base")


def _avg_by(key: str, count: bool = False, limit: int | None = None) -> str:
    flights = ", CAST(count(*) AS BIGINT) AS flights" if count else ""
    tail = f" LIMIT {limit}" if limit else ""
    rounded = sqltext.round1("sum(delay_minutes)", "count(*)")
    return sqltext.with_table(
        f"SELECT {key}, {rounded} AS avg_delay{flights} FROM upserted WHERE status <> 'CANCELLED' "
        f"GROUP BY {key} ORDER BY avg_delay DESC, {key}{tail}")


AVG_DELAY_BY_AIRLINE_SQL = _avg_by("airline")
AVG_DELAY_BY_AIRPORT_SQL = _avg_by("airport")
AVG_DELAY_BY_AIRPORT_TOP10_SQL = _avg_by("airport", limit=10)
TOP_DELAYED_AIRPORTS_SQL = _avg_by("airport", count=True, limit=10)
CATEGORY_DISTRIBUTION_SQL = sqltext.with_table(
    "SELECT delay_category, CAST(count(*) AS BIGINT) AS flights FROM upserted GROUP BY delay_category "
    "ORDER BY flights DESC, delay_category")
DELAY_TREND_SQL = sqltext.with_table(
    "SELECT date_trunc('minute', event_timestamp) AS time, avg(delay_minutes) AS avg_delay FROM upserted "
    "WHERE status <> 'CANCELLED' AND event_timestamp BETWEEN TIMESTAMPTZ '2026-04-14 18:00:00+00' "
    "AND TIMESTAMPTZ '2026-04-15 00:00:00+00' GROUP BY 1 ORDER BY 1")
RECENT_FLIGHTS_SQL = sqltext.with_table(
    "SELECT flight_number, airline, origin, destination, status, delay_minutes, delay_category, event_timestamp "
    "FROM upserted ORDER BY event_timestamp DESC, flight_id LIMIT 15")
NEWEST_FLIGHTS_SQL = sqltext.with_table(
    "SELECT flight_id, status, delay_category FROM upserted ORDER BY created_at DESC, flight_id LIMIT 5")
ON_TIME_PCT_BY_AIRLINE_SQL = sqltext.with_table(
    "SELECT airline, CAST(count(*) AS BIGINT) AS flights, "
    f"{sqltext.round1(_ON_TIME_X100, 'count(*)')} AS on_time_pct FROM upserted GROUP BY airline")
AVG_DELAY_BY_AIRLINE_AIRPORT_SQL = sqltext.with_table(
    f"SELECT airline, airport, CAST(count(*) AS BIGINT) AS flights, "
    f"{sqltext.round1('sum(delay_minutes)', 'count(*)')} AS avg_delay FROM upserted "
    "WHERE status <> 'CANCELLED' GROUP BY airline, airport")
ROUTE_DELAY_SUMMARY_SQL = sqltext.with_table(
    "SELECT origin, destination, CAST(count(*) AS BIGINT) AS flights, "
    "CAST(count(*) FILTER (WHERE status = 'CANCELLED') AS BIGINT) AS cancelled, "
    f"{sqltext.flown_avg1()} AS avg_delay FROM upserted GROUP BY origin, destination")
DAILY_KPI_SERIES_SQL = sqltext.with_table(
    sqltext.kpi_select("(SELECT *, CAST(timezone('UTC', event_timestamp) AS DATE) AS day FROM upserted)", "day"))
DAILY_DELAY_BY_AIRLINE_SQL = sqltext.with_table(
    "SELECT CAST(timezone('UTC', scheduled_departure) AS DATE) AS day, airline, CAST(count(*) AS BIGINT) AS flights, "
    f"{sqltext.round1('sum(delay_minutes)', 'count(*)')} AS avg_delay FROM upserted "
    "WHERE status <> 'CANCELLED' AND scheduled_departure IS NOT NULL GROUP BY 1, 2")
DAILY_STATE_HISTORY_SQL = sqltext.with_feed(
    "SELECT day, cat AS delay_category, CAST(count(*) AS BIGINT) AS flights FROM ("
    "SELECT d.day, f.flight_id, arg_max(f.cat, f.ord) AS cat FROM "
    "(SELECT CAST(x AS DATE) AS day FROM range(DATE '2026-03-08', CAST(CAST(timezone('UTC', "
    "(SELECT max(ingested_at) FROM flight_messages)) AS DATE) + 1 AS TIMESTAMP), INTERVAL 1 DAY) t(x)) d "
    "JOIN (SELECT flight_id, CAST(-9223372036854775808 AS BIGINT) AS ord, delay_category AS cat, "
    "CAST(NULL AS TIMESTAMPTZ) AS ingested_at FROM flights_base "
    "UNION ALL SELECT flight_id, seq, delay_category, ingested_at FROM accepted) f "
    "ON f.ingested_at IS NULL OR f.ingested_at < timezone('UTC', CAST(d.day + 1 AS TIMESTAMP)) "
    "GROUP BY d.day, f.flight_id) GROUP BY day, cat ORDER BY day, cat")
DELAY_BY_WEATHER_SQL = sqltext.with_table(
    "SELECT weather_condition, CAST(count(*) AS BIGINT) AS flights, "
    f"{sqltext.round1('sum(delay_minutes)', 'count(*)')} AS avg_delay, "
    f"{sqltext.round1(_DELAYED_X100, 'count(*)')} AS delayed_pct FROM upserted "
    "WHERE status <> 'CANCELLED' GROUP BY weather_condition ORDER BY avg_delay DESC, weather_condition NULLS FIRST")
INGEST_LAG_BY_DAY_SQL = sqltext.with_feed(
    "SELECT day, CAST(count(*) AS BIGINT) AS events, "
    "CAST(count(*) FILTER (WHERE lag_us > 3600000000) AS BIGINT) AS late_events, "
    f"max(lag_min) AS max_lag_minutes, {sqltext.round1('sum(lag_min)', 'count(*)')} AS avg_lag_minutes FROM ("
    "SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, epoch_us(ingested_at) - epoch_us(\"timestamp\") AS lag_us, "
    "CAST(floor((epoch_us(ingested_at) - epoch_us(\"timestamp\")) / 60000000) AS BIGINT) AS lag_min FROM accepted) "
    "GROUP BY day ORDER BY day")

RECENT_FLIGHTS_SQL = sqltext.naive_utc(RECENT_FLIGHTS_SQL, ["event_timestamp"])
DELAY_TREND_SQL = sqltext.naive_utc(DELAY_TREND_SQL, ["time"])
HOURLY_DELAY_PROFILE_SQL = sqltext.with_table(
    "SELECT airport, CAST(hour(timezone('UTC', scheduled_departure)) AS INTEGER) AS hour, "
    f"CAST(count(*) AS BIGINT) AS flights, {sqltext.round1('sum(delay_minutes)', 'count(*)')} AS avg_delay "
    "FROM upserted WHERE status <> 'CANCELLED' AND scheduled_departure IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2")

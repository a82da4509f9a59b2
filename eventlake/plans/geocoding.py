"""Reverse-geocoding jobs over the quake feed and the gazetteer (``places``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.loads.address_cache import Lookup, add_addresses
from eventlake.operators.geocode import position_addresses, reverse_geocode
from eventlake.operators.versions import newest_events
from eventlake.plans.sql_parts import NEWEST_EVENTS, utc_trunc
from eventlake.schemas import QUAKE_ADDRESS_SCHEMA, QUAKE_COLUMNS, QUAKE_SCHEMA
from eventlake.session import new_run_folder
from eventlake.sinks.files import append_table, land_batches
from eventlake.sinks.store import TableStore
from eventlake.sources.csv import read_typed_csv
from eventlake.sources.tables import places, quake_events

MAX_KM = 50.0


def position_address_lookup(spark: SparkSession, root: str, max_km: float = MAX_KM) -> DataFrame:
    """Nearest place within ``max_km`` and its address for each distinct quake position."""
    return position_addresses(quake_events(spark, root), places(spark, root), "latitude", "longitude", max_km)


def haversine_sql(lat1, lon1, lat2, lon2):
    return (
        f"2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


def _nearest_sql(source: str) -> str:
    d = haversine_sql("CAST(p.latitude AS DOUBLE)", "CAST(p.longitude AS DOUBLE)", "g.lat", "g.lon")
    return f"""pos AS (SELECT DISTINCT latitude, longitude FROM {source} WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
cand AS (SELECT p.latitude, p.longitude, g.place_id, {d} AS d
         FROM pos p, places g
         WHERE p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180),
best AS (SELECT latitude, longitude, arg_min(place_id, (d, place_id)) AS place_id, min(d) AS distance_km
         FROM cand WHERE d <= 50 GROUP BY 1, 2),
addr AS (SELECT pos.latitude, pos.longitude, best.place_id, best.distance_km,
           coalesce(g.city, '') AS city, coalesce(g.state, '') AS state, coalesce(g.country, '') AS country,
           coalesce(g.country_code, '') AS country_code, coalesce(g.postcode, '') AS zipcode
         FROM pos LEFT JOIN best USING (latitude, longitude) LEFT JOIN places g USING (place_id))"""


# Brute-force nearest place: every distinct position against every place.
NEAREST_PLACE_PER_POSITION_SQL = f"WITH {_nearest_sql('quake_events')}\nSELECT * FROM addr"


def quake_summary_by_country(spark: SparkSession, root: str, max_km: float = MAX_KM) -> DataFrame:
    """Per country and UTC month: distinct events, greatest and mean magnitude.

    The country comes from the newest version's position; '' groups the
    events with no place in range.
    """
    events = newest_events(quake_events(spark, root), ["time", "latitude", "longitude", "mag"])
    located = reverse_geocode(events, places(spark, root), "latitude", "longitude", max_km)
    return located.groupBy("country", F.date_trunc("month", F.col("time")).alias("month")).agg(
        F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"), F.avg("mag").alias("avg_mag")
    )


EVENTS_PER_COUNTRY_MONTH_SQL = f"""WITH {NEWEST_EVENTS}, {_nearest_sql('newest')}
SELECT coalesce(a.country, '') AS country, {utc_trunc('month', 'n.time')} AS month, count(*) AS events,
       max(n.mag) AS max_mag, avg(n.mag) AS avg_mag
FROM newest n LEFT JOIN addr a ON n.latitude = a.latitude AND n.longitude = a.longitude
GROUP BY 1, 2"""


def geocode_load(spark: SparkSession, input_path: str, output_table: str, gazetteer: DataFrame, max_km: float = MAX_KM) -> None:
    """Standalone load: read landed quake CSV with the fixed schema, add the five
    address fields from the coordinates and append the 27-column rows to
    ``output_table``.  Each distinct position is looked up once.
    """
    rows = read_typed_csv(spark, input_path, QUAKE_SCHEMA).select(*QUAKE_COLUMNS)
    widened = reverse_geocode(rows, gazetteer, "latitude", "longitude", max_km)
    append_table(widened.select(*QUAKE_ADDRESS_SCHEMA.fieldNames()), output_table)


def quake_geocode_load(spark: SparkSession, root: str, max_km: float = MAX_KM) -> DataFrame:
    """Land the quake feed as CSV, run the geocoding load into a new table, read it back."""
    run = new_run_folder(spark, "quake_geocode_load")
    landed = f"{run}/landing"
    land_batches(quake_events(spark, root), landed, QUAKE_COLUMNS)
    output = f"{run}/quake_addresses"
    geocode_load(spark, landed, output, places(spark, root), max_km)
    return spark.read.schema(QUAKE_ADDRESS_SCHEMA).parquet(output)


ROWS_WITH_ADDRESS_SQL = f"""WITH {_nearest_sql('quake_events')}
SELECT {', '.join('q.' + c for c in QUAKE_COLUMNS)}, coalesce(a.city, '') AS city, coalesce(a.state, '') AS state,
       coalesce(a.country, '') AS country, coalesce(a.country_code, '') AS country_code, coalesce(a.zipcode, '') AS zipcode
FROM quake_events q LEFT JOIN addr a ON q.latitude = a.latitude AND q.longitude = a.longitude"""


def quake_address_cache(
    spark: SparkSession, root: str, lookup: Lookup | None = None, output: str = "quake_addresses",
    store_root: str | None = None, max_km: float = MAX_KM,
) -> DataFrame:
    """Add addresses to all landed quake files, asking the lookup about each position once; returns a report per file.

    The default lookup finds the nearest place within ``max_km``.  Give
    ``store_root`` to keep answers and widened rows between runs.
    """
    def nearest(positions: DataFrame) -> DataFrame:
        return position_addresses(positions, places(spark, root), "latitude", "longitude", max_km)

    store = TableStore(spark, store_root or new_run_folder(spark, "quake_address_cache"))
    rows = quake_events(spark, root).select(*QUAKE_COLUMNS, "batch_id", "landed_at")
    return add_addresses(store, rows, lookup or nearest, output)


POSITIONS_PER_FILE_SQL = f"""WITH {_nearest_sql('quake_events')},
held AS (SELECT DISTINCT batch_id, landed_at, latitude, longitude FROM quake_events),
ranked AS (SELECT *, latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS valid,
                  row_number() OVER (PARTITION BY latitude, longitude ORDER BY landed_at, batch_id) AS nth FROM held)
SELECT r.batch_id, count(*) FILTER (valid) AS positions, count(*) FILTER (valid AND nth = 1) AS asked,
       count(a.place_id) AS placed
FROM ranked r LEFT JOIN addr a ON r.latitude = a.latitude AND r.longitude = a.longitude GROUP BY 1"""

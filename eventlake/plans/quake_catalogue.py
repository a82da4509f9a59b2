"""Reading the earthquake catalogue: what happened near a place, and how complete it is."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.geo import haversine_km, unit_vector, valid_position
from eventlake.functions.text import city_from_place, strip_unicode
from eventlake.operators.geocode import cell_of, cells_near, chord_of
from eventlake.operators.versions import newest_events
from eventlake.plans.geocoding import haversine_sql
from eventlake.plans.sql_parts import CITY, NEWEST_EVENTS
from eventlake.sources.tables import places, quake_events


def _is_earthquake() -> Column:
    return F.lower(strip_unicode(F.col("type"))) == "earthquake"


IS_EARTHQUAKE_SQL = "lower(regexp_replace(type, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) = 'earthquake'"


def quakes_near_places(spark: SparkSession, root: str, max_km: float = 100.0, min_mag: float = 4.5) -> DataFrame:
    """Per place of the gazetteer, the strong earthquakes within ``max_km`` and the strongest of them."""
    events = newest_events(quake_events(spark, root), ["time", "latitude", "longitude", "mag", "type"])
    strong = events.where((F.col("mag") >= min_mag) & _is_earthquake() & valid_position(F.col("latitude"), F.col("longitude")))
    # Greatest magnitude first, then the latest, then the least id.
    order = F.struct((-F.col("mag")).alias("m"), (-F.unix_micros("time")).alias("t"), "id", "mag", "time")
    # A position where many events happened is one row from here on.
    spots = strong.groupBy("latitude", "longitude").agg(F.count("*").alias("events"), F.min(order).alias("first"))
    reach = chord_of(max_km)
    side, axes = 2 * reach, ["_x", "_y", "_z"]
    for axis, v in zip(axes, unit_vector(F.col("latitude"), F.col("longitude"))):
        spots = spots.withColumn(axis, F.explode(cells_near(v, reach, side)))
    gazetteer = places(spark, root).select("place_id", "lat", "lon")
    at = gazetteer.where(valid_position(F.col("lat"), F.col("lon")))
    at = at.withColumns({axis: cell_of(v, side) for axis, v in zip(axes, unit_vector(F.col("lat"), F.col("lon")))})
    near = at.join(spots, axes).where(haversine_km(F.col("lat"), F.col("lon"), F.col("latitude"), F.col("longitude")) <= max_km)
    found = near.groupBy("place_id").agg(F.sum("events").alias("quakes"), F.min("first").alias("first"))
    return gazetteer.select("place_id").join(found, "place_id", "left").select(
        "place_id", F.coalesce("quakes", F.lit(0).cast("long")).alias("quakes"), F.col("first.id").alias("strongest_id"),
        F.col("first.mag").alias("strongest_mag"), F.col("first.time").alias("strongest_time"),
    )


STRONG_EVENTS_PER_PLACE_SQL = f"""WITH {NEWEST_EVENTS},
s AS (SELECT * FROM newest WHERE mag >= 4.5 AND {IS_EARTHQUAKE_SQL} AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
n AS (SELECT p.place_id, s.id, s.mag, s.time FROM places p, s
      WHERE p.lat BETWEEN -90 AND 90 AND p.lon BETWEEN -180 AND 180
        AND {haversine_sql('p.lat', 'p.lon', 's.latitude::DOUBLE', 's.longitude::DOUBLE')} <= 100),
b AS (SELECT *, count(*) OVER (PARTITION BY place_id) AS quakes FROM n
      QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY mag DESC, time DESC, id) = 1)
SELECT p.place_id, coalesce(quakes, 0) AS quakes, id AS strongest_id, mag AS strongest_mag, time AS strongest_time
FROM places p LEFT JOIN b USING (place_id)"""


def quake_magnitude_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per region the b-value of its earthquakes, and the magnitude from which its catalogue is complete.

    The catalogue counts as complete from its most frequent magnitude on; the
    b-value is the maximum-likelihood one for magnitudes rounded to a tenth.
    """
    events = newest_events(quake_events(spark, root), ["place", "mag", "type"]).where(F.col("mag").isNotNull() & _is_earthquake())
    rounded = F.round(F.col("mag").cast("double"), 1)
    counts = events.groupBy(city_from_place(F.col("place")).alias("city"), rounded.alias("m")).agg(F.count("*").alias("n"))
    # A city has at most some hundred different magnitudes.
    bins = counts.groupBy("city").agg(F.sum("n").alias("events"), F.max(F.struct("n", "m")).alias("top"), F.collect_list(F.struct("m", "n")).alias("bins"))
    bins = bins.withColumn("completeness", F.col("top.m")).withColumn("bins", F.filter("bins", lambda b: b["m"] >= F.col("top.m")))
    complete = F.aggregate("bins", F.lit(0).cast("long"), lambda total, b: total + b["n"])
    above = F.aggregate("bins", F.lit(0.0), lambda total, b: total + (b["m"] - F.col("completeness")) * b["n"])
    sums = bins.withColumns({"complete_events": complete, "above": above})
    b_value = F.lit(math.log10(math.e)) / (F.col("above") / F.col("complete_events") + 0.05)
    return sums.withColumn("b_value", b_value).select(
        "city", "events", "completeness", "complete_events", "b_value",
        (F.log10("complete_events") + F.col("b_value") * F.col("completeness")).alias("a_value"),
    )


FREQUENCY_BY_MAGNITUDE_SQL = f"""WITH {NEWEST_EVENTS},
e AS (SELECT {CITY} AS city, round(mag::DOUBLE, 1) AS m FROM newest WHERE mag IS NOT NULL AND {IS_EARTHQUAKE_SQL}),
c AS (SELECT city, m AS completeness FROM e GROUP BY city, m
      QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, m DESC) = 1),
f AS (SELECT e.city, count(*) AS events, any_value(completeness) AS completeness, count(*) FILTER (m >= completeness) AS complete_events,
             log10(exp(1)) / (avg(m) FILTER (m >= completeness) - any_value(completeness) + 0.05) AS b_value
      FROM e JOIN c ON e.city IS NOT DISTINCT FROM c.city GROUP BY e.city)
SELECT *, log10(complete_events) + b_value * completeness AS a_value FROM f"""

"""Column lists and Spark schemas of the two feeds and the tables built from them."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of the earthquake feed, in file order, with their types.
QUAKE_FIELDS = [
    ("time", T.TimestampType()),
    ("latitude", T.FloatType()),
    ("longitude", T.FloatType()),
    ("depth", T.FloatType()),
    ("mag", T.FloatType()),
    ("magType", T.StringType()),
    ("nst", T.FloatType()),
    ("gap", T.FloatType()),
    ("dmin", T.FloatType()),
    ("rms", T.FloatType()),
    ("net", T.StringType()),
    ("id", T.StringType()),
    ("updated", T.TimestampType()),
    ("place", T.StringType()),
    ("type", T.StringType()),
    ("horizontalError", T.FloatType()),
    ("depthError", T.FloatType()),
    ("magError", T.FloatType()),
    ("magNst", T.FloatType()),
    ("status", T.StringType()),
    ("locationSource", T.StringType()),
    ("magSource", T.StringType()),
]

# The 28 documented columns of the crime-report feed, in file order, with their types.
CRIME_FIELDS = [
    ("dr_no", T.StringType()),
    ("date_rptd", T.TimestampType()),
    ("date_occ", T.TimestampType()),
    ("time_occ", T.IntegerType()),
    ("area", T.StringType()),
    ("area_name", T.StringType()),
    ("rpt_dist_no", T.StringType()),
    ("part_1_2", T.StringType()),
    ("crm_cd", T.IntegerType()),
    ("crm_cd_desc", T.StringType()),
    ("mocodes", T.StringType()),
    ("vict_age", T.IntegerType()),
    ("vict_sex", T.StringType()),
    ("vict_descent", T.StringType()),
    ("premis_cd", T.StringType()),
    ("premis_desc", T.StringType()),
    ("weapon_used_cd", T.StringType()),
    ("weapon_desc", T.StringType()),
    ("status", T.StringType()),
    ("status_desc", T.StringType()),
    ("crm_cd_1", T.IntegerType()),
    ("crm_cd_2", T.IntegerType()),
    ("crm_cd_3", T.IntegerType()),
    ("crm_cd_4", T.IntegerType()),
    ("location", T.StringType()),
    ("cross_street", T.StringType()),
    ("lat", T.FloatType()),
    ("lon", T.FloatType()),
]

# Address fields added by reverse geocoding; the gazetteer calls the last one postcode.
ADDRESS_FIELDS = ["city", "state", "country", "country_code", "zipcode"]

QUAKE_COLUMNS = [name for name, _ in QUAKE_FIELDS]
CRIME_COLUMNS = [name for name, _ in CRIME_FIELDS]

# Landing columns added to every landed row.
LANDING_FIELDS = [("batch_id", T.LongType()), ("landed_at", T.TimestampType())]


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


QUAKE_SCHEMA = struct_of(QUAKE_FIELDS)
CRIME_SCHEMA = struct_of(CRIME_FIELDS)

QUAKE_CITY_SCHEMA = struct_of(QUAKE_FIELDS + [("city", T.StringType())])
QUAKE_ADDRESS_SCHEMA = struct_of(QUAKE_FIELDS + [(n, T.StringType()) for n in ADDRESS_FIELDS])

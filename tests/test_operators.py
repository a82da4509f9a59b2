import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.operators import aggregates as agg
from eventlake.operators.filters import apply_retention, filter_time, last_24_hours, latest_day
from eventlake.operators.lookup import enrich_with
from eventlake.operators.projection import conform, derive_city, preview
from eventlake.schemas import QUAKE_SCHEMA
from eventlake.sources.catalog import query_table, register_tables

T0 = dt.datetime(2024, 1, 20, 12, 0, 0)


def test_time_bounds(spark):
    rows = [(T0,), (T0 - dt.timedelta(hours=24),), (T0 - dt.timedelta(hours=23, minutes=59),), (T0 + dt.timedelta(seconds=1),)]
    df = spark.createDataFrame(rows, "t timestamp")
    assert last_24_hours(df, "t", as_of=T0).count() == 2
    assert last_24_hours(df, "t").count() == 3
    assert filter_time(df, "t", start=T0, end=T0 + dt.timedelta(seconds=1)).count() == 1
    assert latest_day(df, "t").count() == 2
    assert latest_day(df, "t", day="2024-01-19").count() == 2


def test_retention_window(spark):
    as_of = dt.datetime(2024, 3, 1)
    rows = [(as_of - dt.timedelta(days=29),), (as_of - dt.timedelta(days=30),), (as_of,)]
    df = spark.createDataFrame(rows, "landed_at timestamp")
    assert apply_retention(df, "landed_at", as_of).count() == 2


def test_summary_edge_rows(spark):
    rows = [
        (dt.datetime(2023, 12, 31, 23, 59, 59), "5 km N of Milltown, Norland", 10.0, 2.0),
        (dt.datetime(2024, 1, 1), "Pier 4, Old Town, Norland ", 4.0, None),
        (dt.datetime(2024, 1, 1, 12), "Quay,\tNorland", -1.0, 3.0),
        (dt.datetime(2024, 1, 1, 13), " Open Sea ", None, None),
        (dt.datetime(2024, 1, 1, 14), "Ridge,", 2.0, 1.0),
        (None, None, 8.0, 5.0),
    ]
    df = derive_city(spark.createDataFrame(rows, "time timestamp, place string, depth float, mag float"))
    got = {(r["_day"], r["city"]): r for r in agg.daily_summary(df, "time", "city").collect()}
    assert len(got) == 5
    norland = got[(dt.datetime(2024, 1, 1), "Norland")]
    assert norland["earthquakes_total_count"] == 2 and norland["avg_depth"] == 1.5 and norland["max_mag"] == 3.0
    assert got[(dt.datetime(2024, 1, 1), " Open Sea ")]["max_depth"] is None
    assert got[(None, None)]["earthquakes_total_count"] == 1


def test_victims_and_grid(spark):
    df = spark.createDataFrame([("M",), ("F",), ("X",), ("",), (None,)], "vict_sex string")
    shares = {r["vict_sex"]: r["share"] for r in agg.victims_by_sex(df).collect()}
    assert shares == {"M": 0.2, "F": 0.2, "X": 0.2, "unknown": 0.4}
    cells = agg.heat_grid(spark.createDataFrame([(34.0, -0.01)], "lat float, lon float"), "lat", "lon", 0.0625).collect()
    assert cells[0]["cell_lon"] == -1


def test_conform_preview_and_sql(spark, sf0001):
    df = spark.createDataFrame([("x", "1.5")], "id string, mag string")
    out = conform(df, QUAKE_SCHEMA)
    assert out.columns == QUAKE_SCHEMA.fieldNames() and out.first()["mag"] == 1.5
    register_tables(spark, sf0001)
    n = query_table(spark, "SELECT count(*) AS n FROM quake_events").first()["n"]
    first = preview(query_table(spark, "SELECT * FROM quake_events"), 5, ["id", "updated", "batch_id"]).collect()
    assert n > 0 and len(first) == 5 and [r["id"] for r in first] == sorted(r["id"] for r in first)
    assert agg.count_by_area(spark.createDataFrame([("01", "A")], "area string, area_name string"), ["area", "area_name"]).count() == 1
    assert agg.recent_by_city(derive_city(spark.createDataFrame([(T0, "a, B")], "time timestamp, place string")), "time").first()["events"] == 1


def test_components_on_chain_and_islands(spark):
    from eventlake.operators.components import component_minimum

    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(0, 60)]
    star = [("s5", "s1"), ("s2", "s5"), ("s3", "s5"), ("s4", "s3")]
    loop = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "a")]
    edges = spark.createDataFrame(chain[::-1] + star + loop, "src string, dst string")
    got = {r["node"]: r["component"] for r in component_minimum(edges).collect()}
    assert {got[f"n{i:03d}"] for i in range(61)} == {"n000"}
    assert {got[x] for x in ("s1", "s2", "s3", "s4", "s5")} == {"s1"}
    assert {got[x] for x in ("a", "b", "c")} == {"a"}
    assert len(got) == 61 + 5 + 3


def test_lookup_leaves_rows_of_a_common_key_spread(spark):
    # Tables too large for the planner to send around by itself.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    rows = spark.range(0, 4000, 1, 4).select("id", F.when(F.col("id") % 100 > 0, "common").alias("kind"))
    fields = T.StructType([T.StructField("size", T.LongType())])
    try:
        wide = enrich_with(rows, ["kind"], lambda keys: keys.assign(size=keys["kind"].str.len().fillna(0).astype("int64")), fields)
        tasks = wide.groupBy(F.spark_partition_id().alias("task"), "kind", "size").count().collect()
    finally:
        spark.conf.set(threshold, before)
    assert sorted((r["kind"] or "", r["size"], r["count"]) for r in tasks) == [("", 0, 10)] * 4 + [("common", 6, 990)] * 4

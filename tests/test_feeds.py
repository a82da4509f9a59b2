import os

from pyspark.sql import functions as F

from eventlake.plans import feeds
from eventlake.sources import feed_text


def lines_df(spark, files):
    """files: {batch_id: (feed, [lines])} -> (lines, batches)."""
    rows, batches = [], []
    for bid, (feed, lines) in files.items():
        batches.append((bid, feed))
        rows += [(bid, i + 1, text) for i, text in enumerate(lines)]
    return (
        spark.createDataFrame(rows, "batch_id bigint, line_no int, line string"),
        spark.createDataFrame(batches, "batch_id bigint, feed string"),
    )


QUAKE_HEADER = "time,latitude,longitude,depth,mag,magType,nst,gap,dmin,rms,net,id,updated,place,type,horizontalError,depthError,magError,magNst,status,locationSource,magSource"
CRIME_HEADER = "DR NO,DATE RPTD,DATE OCC,TIME OCC,AREA,AREA NAME,RPT DIST NO,PART 1 2,CRM CD,CRM CD DESC,MOCODES,VICT AGE,VICT SEX,VICT DESCENT,PREMIS CD,PREMIS DESC,WEAPON USED CD,WEAPON DESC,STATUS,STATUS DESC,CRM CD 1,CRM CD 2,CRM CD 3,CRM CD 4,LOCATION,CROSS STREET,LAT,LON"
QUAKE_LINE = '2023-03-24T15:15:43.203Z,37.3242,-119.5375,26.46,0.13,ml,16,255,0.1951,0.440,cv,cv008000001,2023-03-24T15:20:23.881Z,"128 km E of ""Fizan"", Calvara",earthquake,0.21,1.07,,,automatic,cv,cv'
CRIME_LINE = '2413008000498,03/04/2024 12:00:00 AM,03/04/2024 12:00:00 AM,1304,01,Ironworks,1354,1,510,TRESPASS,0344 1822,8,M,X,101,STREET,,,UN,"Unfounded, other",510.0,998.0,,,12800 E HELZANMO   PL,,37.5668,-112.6580'


def test_header_check(spark):
    lines, batches = lines_df(spark, {
        1: ("quake", ["﻿" + QUAKE_HEADER.upper() + "\r", QUAKE_LINE]),
        2: ("quake", [QUAKE_LINE]),
        3: ("crime", [CRIME_HEADER.lower().replace("dr no", " Dr-No "), CRIME_LINE]),
        4: ("quake", [CRIME_HEADER, CRIME_LINE]),
        5: ("crime", [QUAKE_HEADER, QUAKE_LINE]),
    })
    got = {r["batch_id"]: r["header_ok"] for r in feed_text.header_check(lines, batches).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False}


def test_quake_text_parse(spark):
    lines, batches = lines_df(spark, {
        1: ("quake", [QUAKE_HEADER, QUAKE_LINE, "", QUAKE_LINE.replace("37.3242", "abc") + "\r",
                      QUAKE_LINE.rsplit(",", 2)[0], QUAKE_LINE + ",extra"]),
    })
    rows = feed_text.read_feed_text(lines, batches, "quake").orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [2, 4, 5, 6]
    assert rows[0]["place"] == '128 km E of "Fizan", Calvara'
    assert rows[0]["latitude"] == float.fromhex(float(__import__("numpy").float32(37.3242)).hex())
    assert rows[1]["latitude"] is None and rows[1]["magSource"] == "cv"
    assert rows[2]["status"] == "automatic" and rows[2]["locationSource"] is None
    assert rows[3]["magSource"] == "cv"
    assert str(rows[0]["time"]) == "2023-03-24 15:15:43.203000"
    bad = {r["line_no"]: r["reason"] for r in feed_text.malformed_lines(lines, batches).collect()}
    assert bad == {4: "bad_value", 5: "too_few_fields", 6: "too_many_fields"}


def test_numbers_times_and_headers_are_read_strictly(spark):
    texts = ["1.5", "-2", ".5", "1.0E-4", " 3 ", "2d", "1.5f", "NaN", "Infinity", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(feed_text.parse_float(F.col("t"))).collect()]
    assert got[:3] == [1.5, -2.0, 0.5] and abs(got[3] - 1e-4) < 1e-9 and got[4] == 3.0 and got[5:] == [None] * 6
    times = ["2023-03-24T15:15Z", "2023-03-24T15:15:43Z", "2023-03-24T15:15:43.203+01:00", "2023-03-24"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string")
    got = [str(r[0]) for r in df.orderBy("i").select(feed_text.parse_quake_time(F.col("t"))).collect()]
    assert got == ["2023-03-24 15:15:00", "2023-03-24 15:15:43", "2023-03-24 14:15:43.203000", "None"]
    header = spark.createDataFrame([("\t" + ",".join(feed_text.QUAKE_NAMES) + "\t",)], "line string")
    assert header.select(feed_text.quake_header_ok(F.col("line"))).first()[0]


def test_crime_text_parse(spark):
    lines, batches = lines_df(spark, {3: ("crime", [CRIME_HEADER, CRIME_LINE, CRIME_LINE.replace("1304", "13.5")])})
    rows = feed_text.read_feed_text(lines, batches, "crime").orderBy("line_no").collect()
    r = rows[0]
    assert r["area"] == "01" and r["crm_cd_1"] == 510 and r["crm_cd_2"] == 998 and r["time_occ"] == 1304
    assert r["status_desc"] == "Unfounded, other" and r["location"] == "12800 E HELZANMO   PL"
    assert str(r["occurred_at"]) == "2024-03-04 13:04:00"
    assert rows[1]["time_occ"] is None
    bad = {x["line_no"]: x["reason"] for x in feed_text.malformed_lines(lines, batches).collect()}
    assert bad == {3: "bad_value"}


def test_jobs_run_on_tables(spark, data_root):
    for size in ("sf0.01", "odd"):
        root = os.path.join(data_root, size)
        checked = feeds.feed_header_check(spark, root)
        assert checked.count() == spark.read.parquet(f"{root}/feed_lines.parquet").select("batch_id").distinct().count()
        quakes = feeds.quake_feed_parse(spark, root)
        crimes = feeds.crime_typed_read(spark, root)
        assert quakes.count() > 0 and crimes.count() > 0
        assert crimes.where(F.col("occurred_at").isNull() & F.col("date_occ").isNotNull()).count() == 0
        feeds.feed_malformed_lines(spark, root).count()
        inferred = feeds.feed_schema_inference(spark, root)
        assert "latitude" in inferred.columns and dict(inferred.dtypes)["latitude"] in ("double", "string")


def test_header_check_matches_sql(spark, data_root):
    from tests.compare import assert_same_rows, duck_result

    for size in ("sf0.01", "sf0.1", "odd"):
        root = os.path.join(data_root, size)
        assert_same_rows(feeds.feed_header_check(spark, root), duck_result(root, feeds.HEADER_VERDICT_SQL))

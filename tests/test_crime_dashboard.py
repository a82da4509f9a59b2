import os

import pytest

from eventlake.plans import crime_dashboard as cd
from tests.compare import assert_same_rows, duck_result

CASES = [
    (cd.crime_trend_daily, cd.REPORTS_PER_DAY_SQL),
    (cd.crime_trend_monthly, cd.REPORTS_PER_MONTH_SQL),
    (cd.crime_trend_yearly, cd.REPORTS_PER_YEAR_SQL),
    (cd.crime_count_by_area, cd.REPORTS_PER_AREA_SQL),
    (cd.crime_status_by_area, cd.STATUS_SHARE_PER_AREA_SQL),
    (cd.crime_daily_area_summary, cd.DAY_AREA_REPORTS_AND_CODES_SQL),
    (cd.crime_top_types_by_area, cd.TOP_CODES_PER_AREA_SQL),
    (cd.crime_reporting_delay, cd.REPORTING_DELAY_PER_AREA_SQL),
    (cd.invalid_positions_by_area, cd.POSITION_DEFECTS_PER_AREA_SQL),
    (cd.victims_by_sex, cd.VICTIM_SEX_SHARE_SQL),
    (cd.victim_age_bands, cd.VICTIM_SEX_AGE_BANDS_SQL),
    (cd.mocode_counts, cd.REPORTS_PER_MOCODE_SQL),
    (cd.crime_map_points, cd.REPORTS_PER_AREA_POSITION_SQL),
    (cd.crime_heat_grid, cd.REPORTS_PER_CELL_SQL),
    (cd.crime_last24h_hourly, cd.HOURLY_REPORTS_LAST_24H_SQL),
    (cd.crime_last24h_by_area, cd.REPORTS_PER_AREA_LAST_24H_SQL),
    (cd.crime_latest_day, cd.REPORTS_OF_LATEST_DAY_SQL),
    (cd.crime_time_area_filter, cd.REPORTS_IN_TIME_AND_AREAS_SQL),
    (cd.dashboard_filtered_trend, cd.DAILY_REPORTS_IN_TIME_AND_AREAS_SQL),
    (cd.dashboard_filtered_by_area, cd.REPORTS_PER_AREA_IN_TIME_SQL),
    (cd.dashboard_filtered_victims, cd.VICTIM_SEX_SHARE_IN_TIME_AND_AREAS_SQL),
    (cd.dashboard_filtered_heat, cd.CELLS_IN_TIME_AND_AREAS_SQL),
    (cd.crime_occurred_at, cd.EVENT_TIME_PER_ROW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, size):
    root = os.path.join(data_root, size)
    assert_same_rows(job(spark, root), duck_result(root, sql))


def test_occurred_at_edge_cases(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from eventlake.functions.time import occurred_at

    day = dt.datetime(2024, 1, 2)
    rows = [(day, 5), (day, 2359), (day, 1275), (day, 2400), (day, None), (None, 100)]
    df = spark.createDataFrame(rows, "date_occ timestamp, time_occ int")
    got = [r[0] for r in df.select(occurred_at(F.col("date_occ"), F.col("time_occ"))).collect()]
    assert got == [day.replace(minute=5), day.replace(hour=23, minute=59), day, day, day, None]

import datetime as dt
import os

import pytest

from eventlake.loads.feeds import Warehouse
from eventlake.plans import crime_monitoring as cm
from eventlake.plans import dashboard_store as ds
from eventlake.plans import quake_questions as qq
from tests.compare import assert_same_rows, duck_result

CASES = [
    (cm.crime_premises_by_area, cm.REPORTS_PER_AREA_AND_PREMISES_SQL),
    (cm.crime_area_spikes, cm.DAYS_ABOVE_FOUR_WEEKS_SQL),
    (qq.quake_monthly_change, qq.EVENTS_PER_CITY_AGAINST_LAST_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, size):
    root = os.path.join(data_root, size)
    assert_same_rows(job(spark, root), duck_result(root, sql))


def test_panels_from_the_stored_table(spark, sf001):
    assert_same_rows(ds.crime_dashboard_from_store(spark, sf001), duck_result(sf001, ds.PANELS_IN_TIME_AND_AREAS_SQL))


def test_time_control_prunes_stored_days(spark, scratch):
    rows = [(str(day), dt.datetime(2024, 1, day), "01", dt.date(2024, 1, day)) for day in (1, 2, 3)]
    events = spark.createDataFrame(rows, "dr_no string, occurred_at timestamp, area string, event_date date")
    events.write.partitionBy("event_date").parquet(Warehouse(scratch).events)
    chosen = ds.stored_reports(spark, Warehouse(scratch), "2024-01-02 00:00:00", "2024-01-03 00:00:00")
    assert [r.dr_no for r in chosen.collect()] == ["2"]
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_only_counts_above_three_deviations_are_spikes(spark):
    first = dt.date(2024, 1, 1)
    days = [first + dt.timedelta(d) for d in range(30) for _ in range(2 if d % 2 else 4)]
    busy = [first + dt.timedelta(28)] * 2  # with 4 that day: mean 3, deviation 1, so 6 is no spike and 7 is one
    for more, found in ((busy, []), (busy + busy[:1], [(busy[0], 7)])):
        reports = spark.createDataFrame([("01", day) for day in days + more], "area string, day date")
        assert [(r.day, r.reports) for r in cm.spikes(reports).collect()] == found

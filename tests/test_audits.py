import os

import pytest

from eventlake.plans import audits as au
from tests.compare import assert_same_rows, duck_result

CASES = [
    (au.crime_quality_checks, au.BROKEN_RULES_PER_RECORD_SQL),
    (au.area_code_name_conflicts, au.AREA_NAME_CONFLICTS_SQL),
    (au.duplicate_records_report, au.REPEATED_KEYS_SQL),
    (au.late_rows_by_batch, au.LATE_ROWS_PER_FILE_SQL),
    (au.batch_new_keys, au.NEW_KEYS_PER_FILE_SQL),
    (au.landing_retention, au.FILES_IN_RETENTION_SQL),
    (au.rewritten_landing_files, au.REWRITTEN_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, size):
    root = os.path.join(data_root, size)
    assert_same_rows(job(spark, root), duck_result(root, sql))


def test_quality_rules_on_built_rows(spark):
    from eventlake.plans.audits import broken_rules
    from eventlake.schemas import CRIME_SCHEMA

    base = {c.name: None for c in CRIME_SCHEMA.fields}
    import datetime as dt

    day = dt.datetime(2024, 1, 2)
    rows = [
        dict(base, dr_no="a", time_occ=1200, date_occ=day, date_rptd=day, vict_age=30, lat=34.0, lon=-118.0, vict_sex="M"),
        dict(base, dr_no="b", time_occ=1275, date_occ=day, date_rptd=day - dt.timedelta(days=1), vict_age=121,
             lat=0.0, lon=0.0, vict_sex=" H "),
        dict(base, dr_no="c", time_occ=None, date_occ=day, date_rptd=day, vict_age=None, lat=None, lon=1.0, vict_sex=" "),
    ]
    df = spark.createDataFrame(rows, CRIME_SCHEMA)
    got = {r["dr_no"]: r["rules"] for r in broken_rules(df).collect()}
    assert got["a"] == []
    assert got["b"] == ["time_occ_invalid", "reported_before_occurred", "age_out_of_range", "position_missing", "sex_code_unknown"]
    assert got["c"] == ["time_occ_invalid", "position_missing"]

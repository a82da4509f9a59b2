import pytest

from eventlake.plans import streams as st
from tests.compare import assert_same_rows, duck_result

CASES = [
    (st.quake_stream_ingest, st.SUMMARY_OF_FIRST_LANDINGS_SQL),
    (st.crime_stream_ingest, st.AREA_SUMMARY_OF_FIRST_LANDINGS_SQL),
    (st.crime_stream_hourly_counts, st.HOURLY_FIRST_LANDED_REPORTS_SQL),
    (st.quake_stream_watermarked_counts, st.HOURLY_RECORDS_WITHIN_LATENESS_SQL),
    (st.quake_stream_alerts, st.FIRST_STRONG_LANDINGS_SQL),
    (st.quake_stream_revision_changes, st.MAGNITUDE_REVISIONS_SQL),
    (st.quake_stream_last24h_by_city, st.CITY_COUNTS_LAST_24H_OF_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_result(sf001, sql))

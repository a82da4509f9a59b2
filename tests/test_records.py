"""Jobs on the quality of crime records and on the earthquake catalogue against SQL."""

import os

import pytest

from eventlake.plans import crime_records as cr
from eventlake.plans import geocoding as gc
from eventlake.plans import quake_catalogue as qc
from tests.compare import assert_same_rows, duck_result

CASES = [
    (cr.crime_count_nowcast, cr.GROWTH_BY_AGE_SQL),
    (cr.crime_code_drift, cr.VALUE_MIX_BY_MONTH_SQL),
    (cr.crime_position_repair, cr.COMMONEST_POSITION_PER_ADDRESS_SQL),
    (qc.quakes_near_places, qc.STRONG_EVENTS_PER_PLACE_SQL),
    (qc.quake_magnitude_frequency, qc.FREQUENCY_BY_MAGNITUDE_SQL),
    (gc.quake_address_cache, gc.POSITIONS_PER_FILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, size):
    root = os.path.join(data_root, size)
    assert_same_rows(job(spark, root), duck_result(root, sql))

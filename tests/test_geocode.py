import os

import pytest
from eventlake.plans import geocoding as gc
from tests.compare import assert_same_rows, duck_result


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_lookup_equals_brute_force(spark, data_root, size):
    root = os.path.join(data_root, size)
    assert_same_rows(gc.position_address_lookup(spark, root), duck_result(root, gc.NEAREST_PLACE_PER_POSITION_SQL))


@pytest.mark.parametrize("size", ["sf0.01"])
def test_country_summary(spark, data_root, size):
    root = os.path.join(data_root, size)
    assert_same_rows(gc.quake_summary_by_country(spark, root), duck_result(root, gc.EVENTS_PER_COUNTRY_MONTH_SQL))


def test_geocode_load_keeps_rows(spark, sf001):
    assert_same_rows(gc.quake_geocode_load(spark, sf001), duck_result(sf001, gc.ROWS_WITH_ADDRESS_SQL))

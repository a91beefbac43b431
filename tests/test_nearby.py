"""Nearest stores with other price areas: reference SQL, and stores made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricedocs.operators.nearby import nearest_other_price_area
from pricedocs.operators.nearby_sql import NEAREST_OTHER_PRICE_AREA_SQL
from pricedocs.plans import price_area as plans
from tests.conftest import assert_same_rows, duck_for

FLAGS = "dw_current_version_ind boolean, dw_logical_delete_ind boolean"


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_matches_reference_sql(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    found = plans.nearest_other_price_area(spark, base)
    rounded = found.withColumn("distance_km", F.round("distance_km", 6))
    assert_same_rows(rounded, duck_for(base), f"SELECT * REPLACE (round(km, 6) AS km) FROM ({NEAREST_OTHER_PRICE_AREA_SQL})")


def test_date_line_pole_ties_and_shared_places(spark):
    stores = {  # id: (price area codes of section 100, coordinates of its addresses)
        1: (["07"], [(10.0, 179.99)]), 2: (["8"], [(10.0, -179.99)]),  # across the date line
        3: (["07"], [(89.99, 0.0)]), 4: (["8"], [(89.99, 180.0)]),  # across the pole
        5: (["1"], [(40.0, -100.0)]), 6: (["1"], [(40.0, -100.0)]), 8: (["2"], [(40.01, -100.0)]),
        7: (["2"], [(40.01, -100.0)]), 9: (["1", "2"], [(40.0, -100.0)]),  # shares an area with all around
        10: (["5"], [(0.0, 0.0), (None, 3.0), (91.0, 3.0)]), 11: (["6"], [(0.0, 0.0)]),
        12: (["3"], [(50.0, 5.0), (60.0, 5.0)]), 13: (["4"], [(50.04, 5.0), (60.01, 5.0)]),
    }
    frames = (
        spark.createDataFrame([(i, "MESA", True, False) for i in stores] * 2, f"facility_integration_id long, rog_id string, {FLAGS}"),
        spark.createDataFrame([(i, "100", code, True, False) for i, (codes, _) in stores.items() for code in codes],
                              f"facility_integration_id long, section_cd string, price_area_cd string, {FLAGS}"),
        spark.createDataFrame([(i, lat, lon, True, False) for i, (_, points) in stores.items() for lat, lon in points],
                              f"facility_integration_id long, latitude_dgr double, longitude_dgr double, {FLAGS}"))
    found = {r.facility_integration_id: (r.neighbour_id, round(r.distance_km, 2))
             for r in nearest_other_price_area(*frames).collect()}
    assert found == {1: (2, 2.19), 2: (1, 2.19), 3: (4, 2.22), 4: (3, 2.22), 5: (7, 1.11), 6: (7, 1.11),
                     7: (5, 1.11), 8: (5, 1.11), 12: (13, 1.11), 13: (12, 1.11)}

"""Classification rules on small made-up rows."""

import pytest
from tidewater.plans.protection import coverage_anomalies


def test_anomaly_reasons(spark):
    cols = ("source string, fid bigint, piece int, wdpaid bigint, name string, iso3 string, "
            "ecoregion string, mpa_share double, zone_share double")
    cov = spark.createDataFrame([("points", 1, 0, 1, "a", "QZZ", "E1", 2.0, 0.5),
                                 ("points", 2, 0, 2, "b", "QZZ", "E1", 0.5, 2.0),
                                 ("points", 3, 0, 3, "c", "QZZ", "E1", 2.0, 2.0),
                                 ("points", 4, 0, 4, "d", "QZZ", "E1", 0.5, 0.5),
                                 ("points", 5, 0, 5, "e", "QZZ", "E1", 1.0, None)], cols)
    got = {r["fid"]: r["reason"] for r in coverage_anomalies(cov, None).collect()}
    assert got == {1: "mpa", 2: "zone", 3: "both"}

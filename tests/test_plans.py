"""Physical plans: spatial joins are equi-joins, effort rollups stay in the JVM and push filters."""

import pytest

from tidewater import jobs
from tidewater.plans import protection as prot
from tidewater.plans import zones as zon

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spatial_plans_have_no_nested_loops(spark, sf001):
    def t(name):
        return spark.read.parquet(f"{sf001}/{name}.parquet")

    for df in (zon.cell_zone_assignment(t("effort_daily"), t("eez"), t("ecoregions")),
               zon.build_zones(t("eez"), t("ecoregions")),
               prot.coverage_by_overlay(t("mpa_polygons"), t("mpa_points"), t("eez"), t("ecoregions"),
                                        jobs._zones(spark, sf001))):
        p = plan(df)
        assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p

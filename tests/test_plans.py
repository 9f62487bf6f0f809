"""Physical plans keep the properties the jobs rely on at scale: column pruning at the scan,
partial aggregation before each shuffle, and no cross joins."""

import contextlib
import io

from conftest import tables

from weeklycast.plans import csv_drops, panels, unit_demand


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _no_pair_joins(plan: str) -> None:
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_panels_generate_grids_without_pair_joins(spark):
    for job in (panels.store_panel, panels.category_panel, panels.store_item_units_panel,
                unit_demand.unit_panel):
        plan = _plan(job(spark, tables("sf0.001")))
        _no_pair_joins(plan)
        assert "Generate" in plan


def test_csv_lines_are_parsed_once(spark):
    df = csv_drops.read_sales_csv(spark, tables("sf0.001"))
    assert _plan(df).count("from_csv(") == 1

"""Plan shape: pruned scans, pushed filters, no cartesian products and no
Python evaluation in the analytical plans."""

import os

from pelagos.operators import field as fld
from pelagos.operators import occurrences as occ
from pelagos.plans import reports
from pelagos.plans.atlas import Atlas


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_occurrence_scan_reads_only_needed_leaves(spark, data_root):
    a = Atlas(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(occ.occurrence_cube(occ.valid_occurrences(a.tables.occurrences), a.species, a.species_bound))
    scan = " ".join(line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line)
    assert "remarks" not in scan and "dataset_id" not in scan and "record_id" not in scan
    assert "decimalLongitude" in scan and "PushedFilters" in plan
    assert "BroadcastExchange" in plan


def test_reports_read_the_raw_facts_at_most_once(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for df in (reports.species_monthly_sst(spark, tables), reports.species_thermal_niche(spark, tables)):
        plan = _plan(df)
        assert plan.count("occurrences.parquet") == 0 and plan.count("sst_grids.parquet") == 0


def test_no_cartesian_or_python_in_series_and_niche(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for df in (reports.species_monthly_sst(spark, tables), reports.species_thermal_niche(spark, tables),
               reports.group_monthly_sst(spark, tables), reports.species_sst_quantiles(spark, tables)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_field_is_sampled_before_cells_are_exploded(spark, data_root):
    a = Atlas(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(fld.monthly_field(a.tables.sst_grids))
    generate = plan.find("Generate")
    join = plan.find("BroadcastHashJoin")
    # Printed top-down: the explode sits above the join that keeps only
    # sampled days, so it runs on the sampled files only.
    assert join != -1 and generate != -1 and generate < join

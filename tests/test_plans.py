"""Plan shape: jobs stay inside the JVM (no Python UDF), never form a
Cartesian product, and push filters and column pruning into the scans."""

import re

import pytest

from haulpath.plans import freight_jobs, shipment_jobs

JOBS = [
    shipment_jobs.shipment_master, shipment_jobs.top_lanes, shipment_jobs.spot_usage,
    shipment_jobs.tracking_milestones, shipment_jobs.carrier_transit_quantiles,
    freight_jobs.lane_week_fact, freight_jobs.mix_waterfall, freight_jobs.cost_waterfall,
    freight_jobs.lane_map_features, freight_jobs.sto_ledger, freight_jobs.lh_ledger,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_and_no_cartesian_product(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns_with_pushed_filter(spark, data_dir):
    plan = _plan(shipment_jobs.responsible_carrier(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(carrier_type), EqualTo(carrier_type,Responsible)]" in plan
    plan = _plan(shipment_jobs.count_with_order(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<master_bol_id:bigint,reference_type:string,reference_info:string>" in plan


def test_weekly_spend_reads_only_the_columns_it_uses(spark, data_dir):
    plan = _plan(freight_jobs.lane_week_spend(spark, f"{data_dir}/sf0.001"))
    assert "ship_week" in plan and "pro_number" not in plan and "invoice_weight" not in plan


def test_wide_view_reads_stops_once(spark, data_dir):
    plan = _plan(shipment_jobs.shipment_master(spark, f"{data_dir}/sf0.001"))
    assert len(re.findall(r"FileScan parquet .*addresses\.parquet", plan)) == 1

"""Approximate results checked against exact brute-force answers."""

from pyspark.sql import functions as F


def _near_rank(ordered, q, value):
    """Whether a rank of `value` is within a hundredth of all from q, or the nearest there is."""
    n = len(ordered)
    off = {k + 1: abs(k + 1 - q * n) for k in range(n)}
    return min(off[k + 1] for k in range(n) if ordered[k] == value) <= max(0.01 * n, min(off.values())) + 1e-9


def test_lane_distinct_bols_on_the_sample_tables(spark, data_dir):
    from haulpath.plans import freight_jobs
    from haulpath.plans.sql.freight_sql import RESOLVE_LANE_SQL
    from tests.oracle_compare import duckdb_rows

    base = f"{data_dir}/odd"
    _, rows = duckdb_rows(
        f"WITH r AS ({RESOLVE_LANE_SQL}) SELECT ship_lane, count(DISTINCT bol), count(*) FROM r GROUP BY ship_lane", base
    )
    exact = {lane: (n, c) for lane, n, c in rows}
    got = {r.ship_lane: (r.bols, r.charges) for r in freight_jobs.lane_distinct_bols_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for lane, (n, c) in exact.items():
        est, charges = got[lane]
        assert charges == c
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def test_transit_quantiles_on_the_sample_tables(spark, data_dir):
    from collections import defaultdict

    from haulpath.plans import shipment_jobs

    base = f"{data_dir}/sf0.001"
    transit = {r.master_bol_id: r.transit_hours for r in shipment_jobs.transit_times(spark, base).collect()}
    carriers = {(r.master_bol_id, r.carrier_id) for r in shipment_jobs.responsible_carrier(spark, base).collect()}
    values = defaultdict(list)
    for bol, carrier in carriers:
        if bol in transit:
            values[carrier].append(transit[bol])
    got = {r.carrier_id: r for r in shipment_jobs.carrier_transit_quantiles(spark, base).collect()}
    assert set(got) == set(values)
    for carrier, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[carrier].shipments == n
        for q, v in ((0.5, got[carrier].p50_hours), (0.9, got[carrier].p90_hours)):
            assert _near_rank(vals, q, v)

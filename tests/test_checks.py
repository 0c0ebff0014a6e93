from tests.jobs import job
from tests.oracle_compare import same_rows, spark_rows
from tests.rows import table


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    base = f"{data_dir}/odd"
    names = ["shipment_master_per_bol", "cost_waterfall", "reference_pivot"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {n: spark_rows(job(n)(spark, base))[1] for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for n in names:
        assert same_rows(results["1"][n], results["13"][n]), n

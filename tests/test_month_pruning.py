"""Month jobs read a landed, month-partitioned delivery table with partition
pruning and give the same results as on the raw export table."""

import pytest
from pyspark.sql import functions as F

from table_compare import rows_of_spark
from waybill.operators.conform import prune_months
from waybill.plans import complaints as cp
from waybill.plans import deliveries as dl
from waybill.plans import sla
from waybill.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf01, tmp_path_factory):
    raw = read_table(spark, sf01, "deliveries")
    path = str(tmp_path_factory.mktemp("landed") / "deliveries")
    (raw.withColumn("due_month", F.date_format("due_date", "yyyy-MM"))
     .write.partitionBy("due_month").parquet(path))
    others = {name: read_table(spark, sf01, name) for name in ("base_registry", "complaints_log")}
    return raw, spark.read.parquet(path), others


def _partition_filters(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "PartitionFilters: [" in line
            and "due_month" in line.split("PartitionFilters: [", 1)[1].split("]", 1)[0]]


# (job, whether its final plan still holds the table scan: a job that
# checkpoints an aggregate reads the checkpoint there instead)
JOBS = [
    (lambda d, o: sla.month_base_sla(d, "2024-05", with_prior=True), True),
    (lambda d, o: sla.month_base_sla(d, "2024-05"), True),
    (lambda d, o: sla.sla_grid(d, "2024-05"), True),
    (lambda d, o: sla.removed_shift_rows(d, "2024-05").drop("due_month"), True),
    (lambda d, o: dl.delivery_slice(d, "2024-03-01", "2024-04-01").drop("due_month"), True),
    (lambda d, o: sla.period_over_period(d, "2024-06-01", "2024-07-01"), True),
    (lambda d, o: sla.same_day_status(d, o["base_registry"], "2024-06-28"), True),
    (lambda d, o: cp.complaint_rate(o["complaints_log"], d, "2024-04-01", "2024-07-01"), True),
    (lambda d, o: sla.below_target(d, "2024-05"), False),
]


@pytest.mark.parametrize("job,scan_in_plan", JOBS)
def test_landed_table_is_pruned_and_gives_the_same_rows(tables, job, scan_in_plan):
    raw, landed, others = tables
    out = job(landed, others)
    if scan_in_plan:
        assert _partition_filters(out)
    assert rows_of_spark(out) == rows_of_spark(job(raw, others))


def test_prune_months_passes_other_tables_through(spark):
    df = spark.range(3)
    assert prune_months(df, "2024-05-01", "2024-05-31") is df

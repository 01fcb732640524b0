"""Physical plans: no Python UDFs or pairings of all rows, broadcast dimension
joins, one scan of the fact table, date filters pushed to the typed table."""

import contextlib
import inspect
import io

import pytest

from blotter import jobs
from blotter.operators import reports
from blotter.plans import normalize
from fixtures import bag

BATCH_JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                    if fn.__module__ == jobs.__name__ and "folder" in inspect.signature(fn).parameters)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_evolution_report_scans_the_fact_table_once_and_broadcasts(spark, data_dir):
    plan = plan_of(jobs.monthly_share(spark, f"{data_dir}/sf0.001"))
    assert plan.count("crime.parquet]") == 1
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name, table", [
    ("top_crimes", "crime"), ("top_crimes_compat", "crime"), ("dangling_crime_keys", "crime"),
    ("unresolved_document_labels", "day_documents")])
def test_each_table_is_scanned_once(spark, data_dir, name, table):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count(f"/{table}.parquet]") == 1


def test_daily_report_is_sorted_on_request(spark, data_dir):
    read = {name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
            for name in ("crime", "crime_description", "jurisdiction")}
    ordered = reports.daily_report(*read.values(), jobs.REPORT_DAY)
    assert bag(ordered) == bag(jobs.daily_report(spark, f"{data_dir}/sf0.001"))
    boroughs = [row.borough or "" for row in ordered.collect()]
    assert boroughs == sorted(boroughs)
    assert "Exchange rangepartitioning" not in plan_of(jobs.daily_report(spark, f"{data_dir}/sf0.001"))


def test_reports_read_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.daily_stats(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<date:string>" in plan


def test_typed_table_gets_date_filters_pushed(spark, data_dir, scratch):
    crime = spark.read.parquet(f"{data_dir}/sf0.001/crime.parquet")
    normalize.write_typed_crimes(crime, f"{scratch}/typed", f"{scratch}/quarantine", partitions=2)
    typed = spark.read.parquet(f"{scratch}/typed")
    descriptions = spark.read.parquet(f"{data_dir}/sf0.001/crime_description.parquet")
    plan = plan_of(reports.monthly_share(typed, descriptions))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2012-01-01), LessThan(date,2013-01-01)" in plan
    assert bag(reports.monthly_share(typed, descriptions)) == bag(reports.monthly_share(crime, descriptions))


def test_dimension_over_the_bound_is_not_broadcast(spark, data_dir):
    from blotter.operators.dimensions import broadcast_small

    crime = spark.read.parquet(f"{data_dir}/sf0.001/crime.parquet")
    dim = spark.read.parquet(f"{data_dir}/sf0.001/crime_description.parquet").withColumnRenamed(
        "id", "crime_description_id")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = crime.join(broadcast_small(dim, max_rows=1000), "crime_description_id")
        large = crime.join(broadcast_small(dim, max_rows=10), "crime_description_id")
        assert "BroadcastHashJoin" in plan_of(small)
        assert "BroadcastHashJoin" not in plan_of(large)
        assert bag(small) == bag(large)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)

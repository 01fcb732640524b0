"""Jobs that store rows or files, run as the command line runs them."""

import collections

import pytest

from blotter import jobs
from blotter.sources.documents import read_day_document_files
from blotter.sources.tables import as_stored_crimes, read_table


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", [jobs.import_days, jobs.import_days_positional, jobs.insert_crimes])
def test_loading_jobs_store_what_they_return(spark, data_dir, scratch, job):
    for _ in range(2):  # repeated under its name, a load is stored once
        out = job(spark, f"{data_dir}/sf0.001", target=scratch, load="monday")
    if "reject_reason" in out.columns:
        out = out.where("reject_reason IS NULL")
    stored = bag(read_table(spark, scratch, "crime"))
    assert stored and stored == bag(as_stored_crimes(out))


def test_normalized_table_is_stored(spark, data_dir, scratch):
    out = jobs.normalize_crime_table(spark, f"{data_dir}/odd", target=scratch)
    undated = read_table(spark, scratch, "undated_crime").count()
    assert out.count() + undated == read_table(spark, f"{data_dir}/odd", "crime").count()
    assert out.columns[0] == "date" and "year" not in out.columns


def test_exported_files_hold_the_documents(spark, data_dir, scratch):
    out = jobs.export_days(spark, f"{data_dir}/sf0.001", target=f"file://{scratch}/days")
    files = {r.path.split("/")[-1]: r.content for r in read_day_document_files(spark, f"{scratch}/days").collect()}
    assert files and files == {r.file_name: r.xml for r in out.collect()}

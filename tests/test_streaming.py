"""Streaming loads: stop after part of the input, restart, and end with the batch result."""

import os

import pyarrow.parquet as pq
import pytest
from crosscheck import duckdb_rows, normalized

from recordsmith.plans import applications, grades
from recordsmith.sources.documents import COLLECTIONS
from recordsmith.streaming import loads


def _split(source, name, folder, parts):
    """Write table `name` as `parts` files, returning their paths (not yet visible)."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet.pending")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _publish(path):
    os.rename(path, path[: -len(".pending")])


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.fixture()
def landing(scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    return folder


def test_grade_stream_survives_restarts(spark, data_root, landing, scratch_dir):
    source = os.path.join(data_root, "sf0.01")
    pending = _split(source, "grade_docs", landing, 3)
    target, checkpoint = os.path.join(scratch_dir, "grades"), os.path.join(scratch_dir, "cp")
    for i, path in enumerate(pending):
        _publish(path)
        loads.stream_grade_documents(spark, landing, target=target, checkpoint=checkpoint,
                                     max_files_per_trigger=1)
        if i == 1:
            # A rerun with nothing new must not add rows.
            loads.stream_grade_documents(spark, landing, target=target, checkpoint=checkpoint)
    got = spark.read.parquet(target)
    want = grades.warehouse_rows(spark.read.parquet(os.path.join(source, "grade_docs.parquet")))
    assert _rows(got) == _rows(want)


def test_applicant_stream_keeps_each_line_once(spark, data_root, landing, scratch_dir):
    source = os.path.join(data_root, "odd")
    pending = _split(source, "applicant_export_a", landing, 2) + _split(source, "applicant_export_b", landing, 2)
    target, checkpoint = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "cp")
    for path in pending:
        _publish(path)
        loads.stream_applicant_lines(spark, landing, target=target, checkpoint=checkpoint)
    got = spark.read.parquet(target)
    want = applications.dedupe_applicant_lines(spark, source)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_daily_counts_survive_restarts(spark, data_root, landing, scratch_dir):
    source = os.path.join(data_root, "sf0.01")
    pending = []
    for name in ("bootcamp_docs", "student_docs", "grade_docs", "education_docs"):
        pending += _split(source, name, landing, 2)
    target, checkpoint = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "cp")
    for path in pending:
        _publish(path)
        got = loads.stream_daily_document_counts(spark, landing, target=target, checkpoint=checkpoint)
    _, want = duckdb_rows(source, loads.DAILY_DOCUMENT_COUNTS_SQL)
    assert normalized(tuple(r) for r in got.collect()) == normalized(want)


def test_continuous_start_picks_up_new_files(spark, data_root, landing, scratch_dir):
    source = os.path.join(data_root, "sf0.01")
    pending = _split(source, "grade_docs", landing, 2)
    _publish(pending[0])
    target, checkpoint = os.path.join(scratch_dir, "grades"), os.path.join(scratch_dir, "cp")
    query = loads.start_continuous(loads.grade_document_writer, spark, landing, interval="1 second",
                                   target=target, checkpoint=checkpoint)
    try:
        query.processAllAvailable()
        _publish(pending[1])
        query.processAllAvailable()
    finally:
        query.stop()
    want = grades.warehouse_rows(spark.read.parquet(os.path.join(source, "grade_docs.parquet")))
    assert _rows(spark.read.parquet(target)) == _rows(want)


@pytest.mark.parametrize("job,batch", [
    (loads.stream_grade_documents, lambda spark, d: grades.warehouse_rows(spark.read.parquet(os.path.join(d, "grade_docs.parquet")))),
    (loads.stream_applicant_lines, applications.dedupe_applicant_lines),
    (loads.stream_daily_document_counts, None),
])
def test_tables_stored_as_folders_beside_others(spark, data_root, landing, scratch_dir, job, batch):
    """Each table is a folder of part files, and a table whose name begins alike is not read."""
    source = os.path.join(data_root, "sf0.001")
    where = {"target": os.path.join(scratch_dir, "table"), "checkpoint": os.path.join(scratch_dir, "cp")}
    assert job(spark, landing, **where).count() == 0
    for name in [*COLLECTIONS, "applicant_export_a", "applicant_export_b"]:
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        table.repartition(2).write.parquet(os.path.join(landing, f"{name}.parquet"))
        table.write.parquet(os.path.join(landing, f"{name}_old.parquet"))
    job(spark, landing, **where)
    got = job(spark, landing, **where)
    if batch:
        want = batch(spark, source)
        assert _rows(got.select(*want.columns)) == _rows(want)
    else:
        assert _rows(got) == normalized(duckdb_rows(source, loads.DAILY_DOCUMENT_COUNTS_SQL)[1])

"""The command line runs a job and saves its result."""

import os

from recordsmith.__main__ import available_jobs, main


def test_cli_lists_jobs_and_runs_one(spark, data_root, scratch_dir):
    jobs = available_jobs()
    assert {"load_applications", "clean_education_labels", "stream_grade_documents"} <= set(jobs)
    assert "with_clean_course" not in jobs and "grade_document_writer" not in jobs
    out = os.path.join(scratch_dir, "labels")
    assert main(["clean_education_labels", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["_id", "status", "curso", "instituicao", "areaFormacao"]

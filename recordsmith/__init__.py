"""recordsmith: Spark jobs that turn raw student, grade, education, bootcamp and
applicant records into clean, typed, analysis-ready tables.

Subpackages:
    functions  Column -> Column cleaners (text, values, dates) and the rule tables
    sources    document collections, applicant exports and CSV readers
    sinks      full-refresh, append, merge and CSV-export writers
    operators  DataFrame -> DataFrame steps (alignment, dedupe, latest version,
               connected components, similarity search, profiles)
    plans      the jobs: one function of (spark, tables_dir) per job
    streaming  incremental versions of the loads with Structured Streaming
"""

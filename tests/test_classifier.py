"""The study-area model learns a real course -> area signal (held-out accuracy)."""

import random

from pyspark.sql import functions as F

from recordsmith.plans import classifier


def test_held_out_accuracy(spark):
    # Course names and areas made up for the test, with noise words and 5% wrong labels.
    rng = random.Random(7)
    areas = {
        "Tecnologia": ["ciência da computação", "sistemas de informação", "análise e desenvolvimento de sistemas"],
        "Saúde": ["enfermagem", "biomedicina", "fisioterapia", "farmácia"],
        "Negócios": ["administração", "ciências contábeis", "marketing", "economia"],
        "Humanas": ["pedagogia", "história", "psicologia", "direito"],
    }
    noise = ["", " bacharelado", " licenciatura", " ead", " noturno"]
    rows = []
    for i in range(2000):
        area = rng.choice(sorted(areas))
        course = rng.choice(areas[area]) + rng.choice(noise)
        if rng.random() < 0.05:
            area = rng.choice(sorted(areas))
        rows.append((i, course.title(), area))
    df = spark.createDataFrame(rows, f"id int, {classifier.COURSE} string, {classifier.AREA} string")
    train, test = df.where("id % 5 <> 0"), df.where("id % 5 = 0")
    model = classifier.fit_course_area_model(train)
    scored = classifier.predict_area(model, test.withColumn(classifier.AREA, F.lit(None).cast("string")))
    truth = {r.id: r[classifier.AREA] for r in test.collect()}
    predicted = {r.id: r[classifier.PREDICTED] for r in scored.collect()}
    accuracy = sum(predicted[i] == truth[i] for i in truth) / len(truth)
    majority = max(sum(1 for a in truth.values() if a == x) for x in areas) / len(truth)
    assert len(predicted) == len(truth)
    assert accuracy > 0.85 > majority


def test_job_keeps_every_line(spark, data_root):
    import os
    tables = os.path.join(data_root, "sf0.01")
    out = classifier.course_area_classifier(spark, tables)
    lines = spark.read.parquet(os.path.join(tables, "applicant_export_a.parquet")).count() + \
        spark.read.parquet(os.path.join(tables, "applicant_export_b.parquet")).count()
    assert out.count() == lines
    assert out.where(F.col("area").isNull() & (F.col(classifier.COURSE) != "Não Informado")).count() == 0


def test_no_line_gives_an_area(spark, data_root, scratch_dir):
    import os
    for export in ("applicant_export_a", "applicant_export_b"):
        lines = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{export}.parquet"))
        lines.withColumn("area_de_formacao", F.lit("undefined")).write.parquet(os.path.join(scratch_dir, f"{export}.parquet"))
    out = classifier.course_area_classifier(spark, scratch_dir)
    assert out.count() > 0 and out.where("area IS NOT NULL").count() == 0


def test_grade_outliers_match_pandas(spark, data_root):
    import os

    from recordsmith.plans import education, grades, reports

    for folder in ("sf0.01", "odd"):
        tables = os.path.join(data_root, folder)
        latest = grades.warehouse_rows(
            education.latest_documents(spark.read.parquet(os.path.join(tables, "grade_docs.parquet")), "IdNotas"))
        frame = latest.select("IdNotas", "professorNome", "nota").toPandas()
        frame = frame[frame.nota.between(0, 10) & frame.professorNome.notna()]
        stats = frame.groupby("professorNome").nota.agg(["count", "mean", "std"]).reset_index()
        stats = stats[(stats["count"] >= 3) & (stats["std"] > 0)]
        merged = frame.merge(stats, on="professorNome")
        merged["z"] = (merged.nota - merged["mean"]) / merged["std"]
        want = sorted(merged[merged.z.abs() > 3].IdNotas)
        got = sorted(r.IdNotas for r in reports.grade_outliers_by_teacher(spark, tables).collect())
        assert got == want

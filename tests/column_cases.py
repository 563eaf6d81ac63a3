"""Column functions applied to single values."""


def column_values(spark, values, fn, dtype="string"):
    """Apply a Column function to each value and return the results in order."""
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(df["v"])).collect()]

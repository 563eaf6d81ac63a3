"""Table-level operators: DataFrame -> DataFrame steps of the load jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.functions.values import nullify


def add_null_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add (or overwrite) text columns that are null on every row."""
    return df.withColumns({n: F.lit(None).cast("string") for n in names})


def drop_by_position(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Drop columns by position, whatever their names."""
    names = [df.columns[i] for i in positions]
    return df.drop(*names)


def drop_if_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns; absent names are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; names not in the mapping pass through, absent keys are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns and k != v}
    return df.withColumnsRenamed(present) if present else df


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pick columns by name in the given order; a missing one is an error."""
    return df.select(*names)


def map_columns(df: DataFrame, names: Sequence[str], fn: Callable[[Column], Column]) -> DataFrame:
    """Apply one Column cleaner to several columns in a single projection."""
    return df.withColumns({n: fn(F.col(n)) for n in names})


def union_aligned(*frames: DataFrame) -> DataFrame:
    """Bag union matched by column name; the first input's order wins and columns
    missing from an input are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def drop_exact_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one copy of each distinct row (nulls compare equal).

    A hash aggregate with map-side partial aggregation: every repeated row is collapsed
    inside its input partition before the shuffle.
    """
    return df.dropDuplicates(list(subset)) if subset else df.dropDuplicates()


def row_digest(names: Sequence[str]) -> Column:
    """SHA-256 of a row's columns `names`: equal exactly when every column is equal, with null
    equal to null and distinct from empty text."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in names])), 256)


def nullify_all(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Null out missing-value markers (CSV null tokens, `undefined`) in every text
    column except `exclude`."""
    names = [f.name for f in df.schema.fields
             if f.dataType.simpleString() == "string" and f.name not in exclude]
    return map_columns(df, names, nullify)


def conform(df: DataFrame, ddl: str, by: str = "name", on_error: str = "fail") -> DataFrame:
    """Cast text columns to a declared `name TYPE, ...` schema in one projection.

    `by="name"` binds columns by name, `by="position"` by position. `on_error="fail"`
    uses ANSI casts, so one bad value fails the job; `on_error="null"` turns values that
    do not convert into null.
    """
    from recordsmith.functions.rules import field_names, field_types

    names = field_names(ddl)
    kinds = field_types(ddl)
    if by == "position":
        df = df.toDF(*names)
    cols = []
    for n in names:
        c = F.col(n)
        cast = c.try_cast(kinds[n]) if on_error == "null" else c.cast(kinds[n])
        cols.append(cast.alias(n))
    return df.select(*cols)

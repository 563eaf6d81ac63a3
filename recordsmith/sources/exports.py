"""Applicant exports: CSV exports of a selection process, every column text.

Each export has a throwaway row-number column (`linha`) followed by the Portuguese
headers; the second export lacks the mother's-name column. Lines are identified by
their export label and `linha`.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordsmith.functions.rules import APPLICANT_HEADERS
from recordsmith.sources.documents import table_path

ROW_NUMBER = "linha"
EXPORT = "export"

# The two exports of the selection process and the label each line carries.
EXPORTS = [("a", "applicant_export_a"), ("b", "applicant_export_b")]
# The day on which each line (`<export>:<linha>`) was exported.
EXPORT_DAYS = "applicant_export_days"


def read_csv(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | str | None = None,
             multi_line: bool = True) -> DataFrame:
    """Read CSV exports with a header row as text.

    Quoted fields may hold commas, doubled quotes and line breaks. Without a schema
    every column is read as STRING (no type inference, so `012` keeps its zero).
    `multi_line=True` is needed for quoted line breaks but makes each file one split;
    pass False for large files known to be single-line.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", multi_line).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def snake_case_header(header: str) -> str:
    """`Está empregado?` -> `esta_empregado`: accents removed, lower case, runs of
    other characters as one underscore."""
    plain = unicodedata.normalize("NFKD", header).encode("ascii", "ignore").decode("ascii")
    return re.sub(r"[^a-z0-9]+", "_", plain.lower()).strip("_")


def read_export_csv(spark: SparkSession, path: str, rename: dict[str, str] | None = None,
                    multi_line: bool = True) -> DataFrame:
    """One applicant export as written by the selection system: a CSV with a header,
    whose first column is a row number whatever its header says. The first column
    becomes `linha`; the other headers become snake case, then pass through `rename`
    (for exports whose headers differ from the declared ones). Every value is text."""
    frame = read_csv(spark, path, multi_line=multi_line)
    names = [ROW_NUMBER] + [snake_case_header(c) for c in frame.columns[1:]]
    frame = frame.toDF(*names)
    if rename:
        frame = frame.withColumnsRenamed({k: v for k, v in rename.items() if k in frame.columns})
    return frame


def align_exports(frames: Sequence[tuple[str, DataFrame]], headers: Sequence[str] = APPLICANT_HEADERS,
                  keep_row_number: bool = True, keep_unknown: bool = False) -> DataFrame:
    """Stack exports by header name into the declared column order.

    Each input is (label, frame). A header missing from an export is null for its lines.
    Headers that are not declared are dropped, or with `keep_unknown` come last. With `keep_row_number` the result
    starts with `export` and `linha`; otherwise only the headers remain.
    """
    stacked = None
    for label, frame in frames:
        present = set(frame.columns)
        cols = [F.lit(label).alias(EXPORT), F.col(ROW_NUMBER).cast("string").alias(ROW_NUMBER)]
        cols += [F.col(h) if h in present else F.lit(None).cast("string").alias(h) for h in headers]
        if keep_unknown:
            cols += [F.col(f"`{c}`") for c in frame.columns if c not in headers and c not in (EXPORT, ROW_NUMBER)]
        part = frame.select(*cols)
        stacked = part if stacked is None else stacked.unionByName(part, allowMissingColumns=keep_unknown)
    if not keep_row_number:
        stacked = stacked.drop(EXPORT, ROW_NUMBER)
    return stacked


def read_applicant_lines(spark: SparkSession, tables_dir: str, keep_row_number: bool = True,
                         keep_unknown: bool = False) -> DataFrame:
    """Both applicant exports stacked: `export`, `linha` and the 46 headers."""
    frames = [(label, spark.read.parquet(table_path(tables_dir, name))) for label, name in EXPORTS]
    return align_exports(frames, keep_row_number=keep_row_number, keep_unknown=keep_unknown)

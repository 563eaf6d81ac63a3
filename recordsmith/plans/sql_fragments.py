"""Building blocks for the DuckDB cross-check SQL that states what some jobs return.

The cross-check SQL runs over the same tables registered as views under their names.
It is written independently of the Spark code (different engine, different regular
expression library) and serves as a cross-check of the jobs' results.
"""

from __future__ import annotations

from recordsmith.functions.rules import (
    APPLICANT_HEADERS,
    CSV_NULL_TOKENS,
    MOJIBAKE_RULES,
    NOT_INFORMED,
    UNDEFINED_MARKER,
)


def quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


_TOKENS = ", ".join(quote(t) for t in CSV_NULL_TOKENS)

# Unicode white space as RE2 can express it: ASCII controls 9-13, the separators
# 0x1C-0x1F, NEL and every space separator.
WHITE = r"[\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}\p{Z}]"
CASED = r"\p{Ll}\p{Lu}\p{Lt}"


def missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}, {quote(UNDEFINED_MARKER)}))"


def present(x: str) -> str:
    return f"(CASE WHEN NOT {missing(x)} THEN {x} END)"


def null_token(x: str) -> str:
    return f"(CASE WHEN {x} NOT IN ({_TOKENS}) THEN {x} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WHITE}+|{WHITE}+$', '', 'g')"


def title(x: str) -> str:
    runs = f"regexp_extract_all(lower({x}), '[{CASED}]+|[^{CASED}]+')"
    first = "CASE WHEN s[1] = 'ß' THEN 'Ss' ELSE upper(s[1]) END"
    return f"array_to_string(list_transform({runs}, lambda s: {first} || s[2:]), '')"


def sentence(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} = '' THEN '' ELSE upper({x}[1]) || lower({x}[2:]) END)"


def mojibake(x: str) -> str:
    out = x
    for bad, good in MOJIBAKE_RULES:
        out = f"replace({out}, {quote(bad)}, {quote(good)})"
    return out


def json_text(doc: str, field: str) -> str:
    return f"json_extract_string({doc}, '$.\"{field}\"')"


def json_kind(doc: str, field: str) -> str:
    return f"json_type({doc}, '$.\"{field}\"')"


def applicant_lines_cte() -> str:
    """`lines(export, linha, 46 headers)`: both exports stacked by header name."""
    a = ", ".join(APPLICANT_HEADERS)
    b = ", ".join("NULL AS nome_da_mae" if h == "nome_da_mae" else h for h in APPLICANT_HEADERS)
    return (f"lines AS (SELECT 'a' AS export, linha, {a} FROM applicant_export_a "
            f"UNION ALL SELECT 'b' AS export, linha, {b} FROM applicant_export_b)")


def real_date(y: str, m: str, d: str) -> str:
    """DATE of year, month, day when it is a calendar day, else NULL."""
    text = f"printf('%04d-%02d-%02d', {y}, {m}, {d})"
    return f"CAST(try_strptime({text}, '%Y-%m-%d') AS DATE)"


def json_kind_name(kind: str) -> str:
    """DuckDB's JSON type name mapped to `string`, `number`, `boolean`, `null`,
    `array` or `object`."""
    return (f"(CASE WHEN {kind} IS NULL THEN NULL WHEN {kind} = 'VARCHAR' THEN 'string' "
            f"WHEN {kind} = 'BOOLEAN' THEN 'boolean' WHEN {kind} = 'NULL' THEN 'null' "
            f"WHEN {kind} = 'ARRAY' THEN 'array' WHEN {kind} = 'OBJECT' THEN 'object' ELSE 'number' END)")


def lenient_timestamp(x: str) -> str:
    """Whole-text `yyyy-MM-dd[(T| )HH:mm:ss[.f]]`, else `M/d/yyyy`, else `d/M/yyyy`."""
    return (f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN try_strptime({x}, '%Y-%m-%d') "
            f"WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?$') "
            f"THEN try_strptime({x}[1:10] || ' ' || {x}[12:19], '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN coalesce(try_strptime({x}, '%m/%d/%Y'), try_strptime({x}, '%d/%m/%Y')) END)")


def day_first_date(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
            f"THEN CAST(try_strptime({x}, '%d/%m/%Y') AS DATE) END)")


def whole_number(x: str) -> str:
    d = f"TRY_CAST({x} AS DECIMAL(38, 9))"
    return (f"(CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"AND {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)")


def plain_decimal(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN TRY_CAST({x} AS DOUBLE) END)"


def grade(text: str, kind: str) -> str:
    """`nota`: a JSON number's value, or a plain decimal text."""
    return (f"(CASE WHEN {json_kind_name(kind)} = 'number' THEN TRY_CAST({text} AS DOUBLE) "
            f"WHEN {kind} = 'VARCHAR' THEN {plain_decimal(text)} END)")


def latest(table: str, key_field: str) -> str:
    """Rows of `table` holding the newest document (greatest `_id`) of each non-null
    `key_field`."""
    key = json_text("doc", key_field)
    return (f"(SELECT * FROM {table} WHERE {key} IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY _id DESC) = 1)")


def clean_label(x: str) -> str:
    return f"coalesce({title(mojibake(x))}, {quote(NOT_INFORMED)})"

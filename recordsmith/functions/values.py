"""Missing-value handling and whole-value mapping, as Column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordsmith.functions.rules import CSV_NULL_TOKENS, UNDEFINED_MARKER


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_null_token(c: Column | str, tokens: Sequence[str] = CSV_NULL_TOKENS) -> Column:
    """True when the whole cell equals one of the CSV null tokens (case-sensitive)."""
    return _col(c).isin(list(tokens))


def is_missing(c: Column | str, tokens: Sequence[str] = CSV_NULL_TOKENS,
               markers: Iterable[str] = (UNDEFINED_MARKER,)) -> Column:
    """True for null, a CSV null token or an explicit missing-value marker.

    Never null itself, so it can be summed or used as a filter directly.
    """
    c = _col(c)
    return c.isNull() | c.isin(list(tokens) + list(markers))


def null_tokens(c: Column | str, tokens: Sequence[str] = CSV_NULL_TOKENS) -> Column:
    """Null out cells that equal a CSV null token exactly; ` NA ` stays."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def nullify(c: Column | str, tokens: Sequence[str] = CSV_NULL_TOKENS,
            markers: Iterable[str] = (UNDEFINED_MARKER,)) -> Column:
    """Null out missing cells: null tokens and markers such as `undefined` (whole
    cell, case-sensitive); every other value is unchanged."""
    c = _col(c)
    return F.when(~is_missing(c, tokens, markers), c)


def fill_missing(c: Column | str, label: str) -> Column:
    """Replace null with `label`; empty text is not filled."""
    return F.coalesce(_col(c), F.lit(label))


def keep_allowed(c: Column | str, allowed: Sequence[str]) -> Column:
    """Keep values in `allowed`; anything else becomes null."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c)


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Whole-value substitution; values not in `mapping` pass through."""
    c = _col(c)
    if not mapping:
        return c
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def plain_decimal(c: Column | str, exponent: bool = False) -> Column:
    """The DOUBLE a plain decimal text denotes (`.` separator, optional sign, no digit
    grouping, optionally an exponent), else null. `7,5`, `NaN` and `dez` give null."""
    c = _col(c)
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)" + (r"([eE][+-]?[0-9]+)?" if exponent else "") + r"\z"
    return F.when(c.rlike(pattern), c.try_cast("double"))


def whole_number(c: Column | str) -> Column:
    """The BIGINT a numeric text denotes when it is a whole number (`2`, `2.0`,
    `-3`, `2e1`), else null (`1.5`, `dois`, `n/a`, out of range)."""
    c = _col(c)
    plain = c.rlike(r"^[+-]?([0-9]+\.?0*|\.0+)\z")
    scaled = c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+\z")
    dec = c.try_cast("decimal(38,18)")
    exact = scaled & (dec == F.floor(dec)) & (dec.cast("double") == c.try_cast("double"))
    return F.when(plain, c.try_cast("decimal(38,0)").try_cast("bigint")).when(exact, dec.try_cast("bigint"))


def boolean_text(c: Column | str) -> Column:
    """The BOOLEAN of `true/false/t/f/yes/no/y/n/1/0`, ignoring case and surrounding
    spaces, else null."""
    c = _col(c)
    key = F.lower(F.trim(c))
    return (F.when(key.isin("true", "t", "yes", "y", "1"), F.lit(True))
            .when(key.isin("false", "f", "no", "n", "0"), F.lit(False)))

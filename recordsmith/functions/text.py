"""Text cleaners: every function maps a Column to a Column and stays a native Spark
expression (no Python UDF), so it runs inside whole-stage code generation.

Null in gives null out unless a function says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordsmith.functions.rules import (
    COUNTRY_ALIASES,
    COURSE_ABBREVIATIONS,
    COURSE_TERMS,
    MOJIBAKE_RULES,
    NOT_INFORMED_COUNTRY,
)
from recordsmith.functions.values import recode

# Letters that have case (lower, upper or title case). Title case starts a new word
# after any character outside this class: a space, digit, apostrophe or hyphen.
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_CASE_RUNS = f"([{_CASED}]+|[^{_CASED}]+)"

# Unicode white space plus the four ASCII separators (0x1C-0x1F) that Python's
# str.strip() also removes.
_SPACE = r"[\s\x{1C}-\x{1F}]"
_EDGE_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"

# Word characters for whole-word matching: Unicode letters, digits and underscore.
_WORD = r"[\p{L}\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Marks word starts for `initcap`; a noncharacter that text does not carry.
_MARK = "\uffff"


def title_case(c: Column | str) -> Column:
    """Lower-case, then capitalise every letter that starts the text or follows a
    character without case. White space is kept, so `" centro "` gives `" Centro "`
    and `"d'ávila são-joão 3m"` gives `"D'Ávila São-João 3M"`.

    `initcap` alone starts words only after spaces, which is the rule for text of
    letters and spaces. Otherwise, inserting a marker and a space after every character
    without case, applying `initcap` and removing the markers gives the per-character
    rule with native, generated code only. The rare value
    that already holds the marker character takes an exact slower path: split into
    runs of cased and uncased characters, `initcap` each run, join.
    """
    c = _col(c)
    lowered = F.lower(c)
    marked = F.regexp_replace(lowered, f"([^{_CASED}])", "$1" + _MARK + " ")
    fast = F.replace(F.initcap(marked), F.lit(_MARK + " "), F.lit(""))
    runs = F.regexp_extract_all(lowered, F.lit(_CASE_RUNS), 1)
    exact = F.array_join(F.transform(runs, lambda run: F.initcap(run)), "")
    # Most names hold only letters and spaces; there `initcap` is already the rule.
    only_words = lowered.rlike(f"^[{_CASED} ]*$")
    return (F.when(only_words, F.initcap(lowered))
            .when(F.instr(c, _MARK) > 0, exact)
            .otherwise(fast))


def strip_space(c: Column | str) -> Column:
    """Remove all Unicode white space at both ends (`trim` removes only spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_key(c: Column | str) -> Column:
    """Strip Unicode white space at both ends and lower-case."""
    return F.lower(strip_space(c))


def upper_case(c: Column | str) -> Column:
    """Full Unicode upper case; nothing trimmed."""
    return F.upper(_col(c))


def sentence_case(c: Column | str) -> Column:
    """First character upper (title) case, all others lower case."""
    c = _col(c)
    return F.concat(F.initcap(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def strip_chars(c: Column | str, chars: str = ".-") -> Column:
    """Delete every occurrence of each character in `chars`; others stay."""
    return F.translate(_col(c), chars, "")


def digits_only(c: Column | str) -> Column:
    """Keep only the ASCII digits 0-9."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def zero_pad(c: Column | str, width: int = 8) -> Column:
    """Restore leading zeros of a whole number written as text.

    Accepts digits with an optional sign and an optional fraction of zeros
    (`1310100`, `1310100.0`, `01310100`), ignoring surrounding white space, and
    left-pads the integer with zeros to `width` characters (a minus sign counts, as
    with `str.zfill`). Longer numbers are kept whole. Anything else gives null.
    """
    text = strip_space(c)
    valid = text.rlike(r"^[+-]?[0-9]+(\.0*)?\z")
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    digits = F.regexp_replace(F.regexp_extract(text, r"^[+-]?([0-9]+)", 1), r"^0+(?=[0-9])", "")
    negative = (sign == "-") & (digits != "0")

    def pad(d: Column, n: int) -> Column:
        return F.when(F.length(d) < n, F.lpad(d, n, "0")).otherwise(d)

    padded = F.when(negative, F.concat(F.lit("-"), pad(digits, width - 1))).otherwise(
        pad(digits, width)
    )
    return F.when(valid, padded)


def repair_mojibake(c: Column | str, rules: Sequence[tuple[str, str]] = MOJIBAKE_RULES) -> Column:
    """Apply ordered, case-sensitive literal substring repairs; each rule sees the
    output of the previous one. Values holding no first character of any pattern are
    passed through without running the chain.
    """
    c = _col(c)
    out = c
    for bad, good in rules:
        out = F.replace(out, F.lit(bad), F.lit(good))
    leads = "".join(sorted({bad[0] for bad, _ in rules}))
    return F.when(F.translate(c, leads, "") == c, c).otherwise(out)


def repair_mojibake_array(c: Column | str, depth: int = 1,
                          rules: Sequence[tuple[str, str]] = MOJIBAKE_RULES) -> Column:
    """Repair every string of a typed array column, `depth` levels deep."""
    def level(x: Column, d: int) -> Column:
        if d == 0:
            return repair_mojibake(x, rules)
        return F.transform(x, lambda e: level(e, d - 1))

    return level(_col(c), depth)


def repair_mojibake_json(c: Column | str, rules: Sequence[tuple[str, str]] = MOJIBAKE_RULES) -> Column:
    """Repair every text element of compact JSON text at any nesting depth.

    No repair pattern or result contains a character with meaning in JSON (quotes,
    backslash, brackets, commas, colons) and no pattern can straddle two elements, so
    rewriting the JSON text is the same as rewriting each string inside it, and the
    structure, nulls and non-text elements stay exactly as they were.
    """
    return repair_mojibake(c, rules)


def _java_regex_quote(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def _java_replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def whole_word_pattern(key: str) -> str:
    """Case-insensitive pattern for `key` bounded like a regex word boundary `\\b`.

    A key that starts (ends) with a word character must not touch another word
    character on that side; a key that starts (ends) with a non-word character must
    touch one, exactly as `\\b` demands.
    """
    def is_word(ch: str) -> bool:
        return ch.isalnum() or ch == "_"

    before = f"(?<!{_WORD})" if is_word(key[0]) else f"(?<={_WORD})"
    after = f"(?!{_WORD})" if is_word(key[-1]) else f"(?={_WORD})"
    return before + _java_regex_quote(key) + after


def replace_words(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Replace whole-word, case-insensitive occurrences of each key in order; each rule
    sees the previous rule's output.

    The chain runs only for values in which at least one key matches. That guard is
    exact: if no key matches the input, the first rule changes nothing, so the second
    sees the same input, and so on.
    """
    c = _col(c)
    out = c
    for key, value in rules:
        out = F.regexp_replace(out, "(?iu)" + whole_word_pattern(key), _java_replacement(value))
    any_key = "(?iu)" + "|".join(f"(?:{whole_word_pattern(k)})" for k, _ in rules)
    return F.when(c.rlike(any_key), out).otherwise(c)


def replace_course_terms(c: Column | str) -> Column:
    """Spelling fixes of course names (the first pass)."""
    return replace_words(c, COURSE_TERMS)


def expand_course_abbreviations(c: Column | str) -> Column:
    """Abbreviation expansion of course names (the second pass)."""
    return replace_words(c, COURSE_ABBREVIATIONS)


def is_email_like(c: Column | str) -> Column:
    """Text with an `@`, at least one character on each side and no white space."""
    return _col(c).rlike(r"(?U)^\S+@\S+$")


def clean_country(c: Column | str) -> Column:
    """Trim and lower-case; Brazil variants become `brasil`, e-mail-shaped values the
    not-informed label; then sentence case. Null stays null."""
    key = normalize_key(c)
    recoded = F.when(is_email_like(key), F.lit(NOT_INFORMED_COUNTRY)).otherwise(
        recode(key, dict(COUNTRY_ALIASES)))
    return sentence_case(recoded)

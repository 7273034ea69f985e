"""String expressions: null tokens, scrubbing, whitespace, splitting, title case."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Answers that mean "no answer" when they are the whole value.
NULL_TOKENS = ["", "N/A", "NA", "n/a", "NULL", "null", "NaN", "nan", "None"]

# Whitespace as a Python ``str.strip()`` sees it: Unicode White_Space plus the
# four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"
_TRIM_RE = rf"(?U)^{_WS}+|{_WS}+$"


def null_tokens(c: Column) -> Column:
    """Null when the value is exactly one of the no-answer tokens."""
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def trim_ws(c: Column) -> Column:
    """Trim leading and trailing whitespace of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(c, _TRIM_RE, "")


def scrub(c: Column) -> Column:
    """Delete every non-ASCII character, then trim whitespace."""
    return trim_ws(F.regexp_replace(c, r"[^\x00-\x7F]", ""))


def clean_answer(c: Column) -> Column:
    """Null the no-answer tokens, scrub everything else."""
    return scrub(null_tokens(c))


def norm_key(c: Column) -> Column:
    """Lower-case and trim: the key used to compare product names."""
    return trim_ws(F.lower(c))


def strip_punct(c: Column, keep: str = "") -> Column:
    """Delete everything that is not a word character, whitespace or in ``keep``."""
    return F.regexp_replace(c, rf"[^\w\s{keep}]", "")


def split_words(c: Column) -> Column:
    """Split on runs of whitespace, dropping empty pieces (``str.split()``)."""
    return F.filter(F.split(trim_ws(c), rf"(?U){_WS}+"), lambda w: w != F.lit(""))


def split_outside_parens(c: Column) -> Column:
    """Split a multi-choice answer on commas that are not inside parentheses."""
    return F.split(c, r",(?![^()]*\))")


def leading_words(c: Column, sep: str, n: int = 2, lower: bool = True) -> Column:
    """The first ``n`` words of the (lower-cased) text before the first ``sep``."""
    text = F.lower(c) if lower else c
    return F.slice(split_words(F.substring_index(text, sep, 1)), 1, n)


def title_case(c: Column) -> Column:
    """Upper-case a letter that follows a non-letter (or starts the text), lower-case the rest."""
    chars = F.split(c, "")

    def is_letter(ch: Column) -> Column:
        return ch.rlike(r"^\p{L}$")

    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(
        F.transform(chars, lambda ch, i: F.when(
            (i == 0) | ~is_letter(F.get(chars, i - 1)), F.upper(ch)).otherwise(F.lower(ch))),
        ""))


def contains_any(c: Column, needles: list[str]) -> Column:
    """True when the text contains any of the literal needles."""
    out = F.lit(False)
    for n in needles:
        out = out | c.contains(n)
    return out

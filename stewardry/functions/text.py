"""Column expressions for text cleaning and case-insensitive grouping.

All of these are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions import presets


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing space characters; tabs and inner spaces stay."""
    return F.trim(col_of(c))


def fold_key(c: str | Column) -> Column:
    """Grouping key under which 'IT', 'it ' and 'It' are one value.

    Lower-cases and removes trailing spaces only, so a leading space or a tab still
    distinguishes two values. NULL stays NULL.
    """
    return F.lower(F.rtrim(col_of(c)))


def contains_any(c: str | Column, words: Sequence[str]) -> Column:
    """True when the lower-cased text contains any of the words as a substring."""
    low = F.lower(col_of(c))
    cond = F.lit(False)
    for w in words:
        cond = cond | low.contains(w.lower())
    return cond


def _alternation(tokens: Sequence[str]) -> str:
    return "|".join(re.escape(t) for t in tokens)


def honorific_pattern(tokens: Sequence[str] = presets.HONORIFICS) -> str:
    """Anchored pattern for one leading honorific with literal dots, optional '.', then whitespace."""
    return rf"^(?:{_alternation(tokens)})\.?\s+"


def stacked_honorific_pattern(tokens: Sequence[str] = presets.HONORIFICS) -> str:
    """Pattern for a run of leading honorifics, each as in :func:`honorific_pattern`."""
    return rf"^(?:(?:{_alternation(tokens)})\.?\s+)+"


def suffix_pattern(
    dotted: Sequence[str] = presets.DOTTED_SUFFIXES,
    plain: Sequence[str] = presets.PLAIN_SUFFIXES,
) -> str:
    """Pattern for one whitespace-preceded trailing suffix with literal dots."""
    return rf"\s+(?:(?:{_alternation(dotted)})\.?|(?:{_alternation(plain)}))$"


def strip_honorific(c: str | Column, strict: bool = True) -> Column:
    """Remove one leading honorific.

    ``strict`` trims first and treats dots literally. ``strict=False`` applies the original
    pattern as written to the untrimmed value and trims afterwards.
    """
    if strict:
        return F.trim(F.regexp_replace(F.trim(col_of(c)), honorific_pattern(), ""))
    return F.trim(F.regexp_replace(col_of(c), presets.HONORIFIC_PATTERN_AS_WRITTEN, ""))


def strip_suffix(c: str | Column, strict: bool = True) -> Column:
    """Remove one trailing degree or generational suffix (see :func:`strip_honorific`)."""
    if strict:
        return F.trim(F.regexp_replace(F.trim(col_of(c)), suffix_pattern(), ""))
    return F.trim(F.regexp_replace(col_of(c), presets.SUFFIX_PATTERN_AS_WRITTEN, ""))


def strip_all_honorifics(c: str | Column) -> tuple[Column, Column]:
    """Fixed point of :func:`strip_honorific` in one expression.

    Returns ``(name, passes)``: the name once no leading honorific is left, and how many strict
    passes changed it. One pass consumes an honorific with all whitespace after it and leaves a
    trimmed value, so repeating passes equals removing the whole leading run at once; each
    honorific in the run is one changing pass, and a padded name without any still changes
    once, by its trim.
    """
    raw = col_of(c)
    trimmed = F.trim(raw)
    run = F.regexp_extract(trimmed, stacked_honorific_pattern(), 0)
    name = F.trim(F.regexp_replace(trimmed, stacked_honorific_pattern(), ""))
    honorifics = F.regexp_count(run, F.lit(honorific_pattern().replace("^", "", 1)))
    passes = (
        F.when(raw.isNull(), F.lit(0))
        .when(honorifics > 0, honorifics)
        .when(trimmed != raw, F.lit(1))
        .otherwise(F.lit(0))
    )
    return name, passes.cast("int")

"""Column expressions that clean and classify customer fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from walletscope.functions import vocab


def canonical_spelling(col: Column, spellings: list[str]) -> Column:
    """Trim ``col``; if it equals one of ``spellings`` ignoring case, take that spelling.

    Unrecognised values keep their trimmed text; NULL stays NULL.  The lookup
    is a CASE expression over a fixed list, so it stays inside whole-stage
    codegen with no join.
    """
    trimmed = F.trim(col)
    key = F.lower(trimmed)
    out = None
    for s in spellings:
        cond = key == F.lit(s.lower())
        out = F.when(cond, F.lit(s)) if out is None else out.when(cond, F.lit(s))
    return trimmed if out is None else out.otherwise(trimmed)


def known_spelling(col: Column, spellings: list[str]) -> Column:
    """Like :func:`canonical_spelling` but unrecognised values become NULL."""
    key = F.lower(F.trim(col))
    out = None
    for s in spellings:
        cond = key == F.lit(s.lower())
        out = F.when(cond, F.lit(s)) if out is None else out.when(cond, F.lit(s))
    return F.lit(None).cast("string") if out is None else out


def income_class(income: Column, bins=vocab.INCOME_CLASS_BINS) -> Column:
    """Right-closed income bins; NULL income or income outside all bins gives NULL."""
    out = None
    for lo, hi, label in bins:
        cond = (income > F.lit(lo)) & (income <= F.lit(hi))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def clip(col: Column, lo, hi) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` alone would turn it into a bound)."""
    return F.when(col.isNull(), col).otherwise(F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def is_decimal_text(col: Column) -> Column:
    """True when trimmed text is a decimal number: optional sign, fraction, exponent."""
    return F.trim(col).rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def parse_number(col: Column) -> Column:
    """Trimmed text parsed as a double when it is a decimal number, else NULL."""
    t = F.trim(col)
    return F.when(is_decimal_text(t), t.try_cast("double"))

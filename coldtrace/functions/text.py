"""Text helpers as native Column expressions.

Every helper here compiles to a JVM-side expression, so it stays inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property, in code-point order.
UNICODE_WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITE_SPACE))


def space_trim(c: str | Column) -> Column:
    """Remove only U+0020 at both ends, as SQL's btrim does by default."""
    return F.btrim(_col(c))


def is_blank(c: str | Column) -> Column:
    """True when NULL or empty after the Unicode trim."""
    return F.coalesce(utrim(c) == F.lit(""), F.lit(True))


def non_blank(c: str | Column) -> Column:
    """True when not NULL and not empty after the Unicode trim."""
    return F.coalesce(utrim(c) != F.lit(""), F.lit(False))


def blank_to_null(c: str | Column) -> Column:
    """The stored value, or NULL when it is empty after trimming."""
    c = _col(c)
    return F.when(non_blank(c), c)


def null_to_empty(c: str | Column) -> Column:
    """Text with NULL shown as ''."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def literal_contains(text: Column, query: str) -> Column:
    """Case-insensitive literal substring test; '%' and '_' are plain text."""
    return F.instr(F.upper(text), query.upper()) > 0


def joined_sorted(values: Column, sep: str = ", ") -> Column:
    """Join an array of strings sorted by code point (UTF-8 byte order)."""
    return F.array_join(F.array_sort(values), sep)

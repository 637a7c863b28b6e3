"""Column expressions for text rules. All are Spark built-ins, so they run in
generated code and never leave the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Carriage returns, tabs and non-breaking spaces stay, as the source
    system's TRIM leaves them.
    """
    return F.trim(col(c))


def norm_key(c) -> Column:
    """Join form of a text key: case folded and trailing spaces dropped.

    The source compares text ignoring case and trailing spaces; leading
    spaces still count. NULL stays NULL and so never matches.
    """
    return F.upper(F.rtrim(col(c)))


def decode(c, mapping: dict[str, str], default: str | None, *,
           fold: str = "upper", passthrough: bool = False) -> Column:
    """Map a code to a label after trimming spaces and folding case.

    ``mapping`` keys are already folded (upper or lower, per ``fold``); a
    key may list alternatives separated by ``|``. Anything else, NULL
    included, gives ``default``; with ``passthrough`` a non-blank unknown
    value is kept trimmed instead.
    """
    t = trim_spaces(c)
    folded = F.upper(t) if fold == "upper" else F.lower(t)
    expr = None
    for codes, label in mapping.items():
        cond = folded.isin(*codes.split("|"))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if passthrough:
        expr = expr.when(t.isNull() | (t == ""), F.lit(default)).otherwise(t)
    else:
        expr = expr.otherwise(F.lit(default))
    return expr


def strip_prefix(c, prefix: str) -> Column:
    """Remove one leading ``prefix`` in any case; other values pass unchanged."""
    c = col(c)
    n = len(prefix)
    return F.when(F.lower(F.substring(c, 1, n)) == prefix.lower(),
                  substring_from(c, n + 1)).otherwise(c)


def remove_chars(c, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col(c), chars, "")


def substring_from(c, start: int) -> Column:
    """Characters from 1-based position ``start`` to the end; empty when shorter."""
    return col(c).substr(F.lit(start), F.lit(2 ** 31 - 1))

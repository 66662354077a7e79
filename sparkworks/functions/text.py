"""Text, array and map column functions.

The functions build ``Column`` expressions (two helpers wrap them into a
DataFrame step) from Spark's built-in functions only, so rows never leave the
JVM.  Plain expressions are preferred over array lambdas, which Spark
evaluates without code generation.  Splitting follows the classic line-splitting convention of the JVM:
a regular-expression split whose trailing empty pieces are removed, where a
text with no separator at all (including the empty text) stays one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six white-space characters of the JVM's \s class: space, tab, newline,
# vertical tab, form feed and carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"

# A plain decimal number with an optional sign, fraction and exponent.  The
# patterns end in \z: the JVM's $ would also match before a final line break.
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"

# An integer: an optional sign followed by digits only.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_length(c: Column | str) -> Column:
    """Number of characters (Unicode code points)."""
    return F.char_length(_col(c))


def shift_scale(c: Column | str, offset: float, divisor: float = 1.0) -> Column:
    """``offset + c / divisor`` in double precision."""
    return F.lit(float(offset)) + _col(c).cast("double") / F.lit(float(divisor))


def literal(text: str) -> str:
    """A pattern that matches exactly ``text``."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_text(c: Column | str, pattern: str) -> Column:
    """Split on a regular expression and drop trailing empty pieces.

    ``""`` gives ``[""]``; a text made only of separators gives ``[]``;
    leading and inner empty pieces are kept.  Trailing separators are cut
    first, so one plain split does the rest (no per-element lambdas).
    """
    s = _col(c)
    trimmed = F.regexp_replace(s, f"(?:{pattern})+\\z", "")
    return (
        F.when(s.isNull(), F.lit(None).cast("array<string>"))
        .when(s == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, -1))
    )


def explode_tokens(
    df: DataFrame,
    c: str,
    pattern: str,
    token_col: str = "token",
    pos_col: str | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per piece of ``split_text(c, pattern)``; ``pos_col`` is 1-based."""
    keep = keep or []
    if pos_col:
        return df.select(
            *keep, F.posexplode(split_text(c, pattern)).alias("_pos", token_col)
        ).select(*keep, (F.col("_pos") + 1).alias(pos_col), token_col)
    return df.select(*keep, F.explode(split_text(c, pattern)).alias(token_col))


# The characters up to and including U+0020, as one string for btrim.
_CONTROL_OR_SPACE_CHARS = "".join(chr(i) for i in range(0x21))


def strip_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends (the JVM's trim)."""
    return F.btrim(_col(c), F.lit(_CONTROL_OR_SPACE_CHARS))


def trim_fields(array_col: Column | str) -> Column:
    """``strip_control`` applied to every element of a string array."""
    return F.transform(_col(array_col), strip_control)


def lower_text(c: Column | str) -> Column:
    """Unicode lower case."""
    return F.lower(_col(c))


def has_substring(c: Column | str, s: str) -> Column:
    """Case-sensitive substring test."""
    return _col(c).contains(s)


def has_token(array_col: Column | str, s: str) -> Column:
    """Whole-element test on an array of tokens."""
    return F.array_contains(_col(array_col), s)


def zip_to_map(keys: Column | str, values: Column | str) -> Column:
    """Map from paired keys and values, cut to the shorter side.

    When a key repeats, the later value wins.  Null keys are left out, since
    a map cannot hold them.
    """
    k, v = _col(keys), _col(values)
    n = F.least(F.size(k), F.size(v))
    ks = F.slice(k, 1, n)
    vs = F.slice(v, 1, n)
    pairs = F.arrays_zip(ks.alias("k"), vs.alias("v"))
    # Keep a pair only when its key does not occur again further on.
    kept = F.filter(
        pairs,
        lambda p, i: p["k"].isNotNull()
        & ~F.coalesce(
            F.array_contains(F.slice(ks, i + 2, F.greatest(n - i - 1, F.lit(0))), p["k"]),
            F.lit(False),
        ),
    )
    return F.map_from_entries(kept)


def next_repeat(names: Column | str) -> Column:
    """For each position, the position of the same name's next occurrence.

    Positions are 0-based; a name that does not occur again gets the array's
    size.  Computed once per header, it lets ``keyed_map`` pick the last
    occurrence of each name in a single pass over a record.
    """
    a = _col(names)
    return F.transform(
        a,
        lambda x, j: F.when(
            F.array_position(F.slice(a, j + 2, F.greatest(F.size(a) - j - 1, F.lit(0))), x) > 0,
            j + F.array_position(F.slice(a, j + 2, F.greatest(F.size(a) - j - 1, F.lit(0))), x),
        ).otherwise(F.size(a)),
    )


def keyed_map(names: Column | str, values: Column | str, repeats: Column | str) -> Column:
    """Names paired with values by position, cut to the shorter side; the later of a repeated name wins.

    ``repeats`` is ``next_repeat(names)``.  A position survives when its
    name does not occur again before the cut.
    """
    k, v, r = _col(names), _col(values), _col(repeats)
    n = F.least(F.size(k), F.size(v))
    kept = F.filter(
        F.sequence(F.lit(0), n - 1),
        lambda j: (n > 0) & (F.get(r, j) >= n) & F.get(k, j).isNotNull(),
    )
    general = F.map_from_arrays(F.transform(kept, lambda j: F.get(k, j)), F.transform(kept, lambda j: F.get(v, j)))
    # Names without repeats or nulls (the usual header) need no per-position work.
    plain = F.coalesce(F.array_min(r), F.size(k)) >= F.size(k)
    simple = F.map_from_arrays(F.slice(k, 1, n), F.slice(v, 1, n))
    no_null = F.size(F.array_compact(k)) == F.size(k)
    return F.when(plain & no_null, simple).otherwise(general)


def is_integer_text(c: Column | str) -> Column:
    """Whether the text is an optional sign followed by digits only."""
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column | str) -> Column:
    """Whether the text is a decimal number (optional exponent)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def array_parts(array_col: Column | str, position: int | None = None) -> dict[str, Column]:
    """Head, tail, size and (optionally) the element at a 0-based position.

    Positions past the end give null rather than an error.
    """
    a = _col(array_col)
    parts = {
        "head": F.get(a, 0),
        "tail": F.slice(a, 2, F.greatest(F.size(a) - 1, F.lit(0))),
        "size": F.size(a),
    }
    if position is not None:
        parts["at"] = F.get(a, position)
    return parts


def parse_or_sentinel(c: Column | str, sentinel: float = -1.0, marker: str = ".") -> Column:
    """A missing marker or blank field becomes ``sentinel``; else a double.

    Text that is neither a marker nor a number becomes null.
    """
    s = F.trim(_col(c))
    return (
        F.when(s.isNull() | (s == F.lit("")) | (s == F.lit(marker)), F.lit(float(sentinel)))
        .otherwise(s.try_cast("double"))
    )


def format_sentence(template: str, *cols: Column | str) -> Column:
    """``format_string`` with a null result when any argument is null."""
    cs = [_col(c) for c in cols]
    any_null = F.lit(False)
    for c in cs:
        any_null = any_null | c.isNull()
    return F.when(any_null, F.lit(None).cast("string")).otherwise(
        F.format_string(template, *cs)
    )

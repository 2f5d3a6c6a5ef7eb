"""Column -> Column helpers for the code cleaning rules.

Every helper is a built-in Spark expression, so it stays inside whole-stage
code generation and never crosses into Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The semicolon layout marks a row without a class with this exact text.
CLASS_SENTINEL = "000-1"

# Width of a zero-padded industry class code.
CLASS_WIDTH = 5


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The file name: the part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def year_from_filename(name: Column | str) -> Column:
    """The four digits just before the extension of a file name, as an int.

    ``ESTB2019.txt`` gives 2019; a name without such digits gives null.
    Only the base name should be passed, so a dot in a folder name
    (``raw.v1/ESTB2019.txt``) cannot shift the match.
    """
    digits = F.regexp_extract(_col(name), r"(\d{4})\.[^.]*$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def zero_pad_code(c: Column | str, width: int = CLASS_WIDTH) -> Column:
    """Left-pad a code with zeros to ``width`` characters, never shortening it.

    A leading '-' stays in front of the zeros (``-1`` gives ``-0001``), as the
    usual ``zfill`` rule does; null stays null.
    """
    c = _col(c)
    signed = c.startswith("-")
    digits = F.when(signed, F.substring(c, 2, 1 << 30)).otherwise(c)
    room = F.when(signed, F.lit(width - 1)).otherwise(F.lit(width))
    padded = F.lpad(digits, F.greatest(F.length(digits), room), F.lit("0"))
    # Most codes are long enough and need none of this work.
    return F.when(F.length(c) >= width, c).when(signed, F.concat(F.lit("-"), padded)).otherwise(padded)


def code_prefix(c: Column | str, length: int = 6) -> Column:
    """The first ``length`` characters of a code (a 7-digit municipality code
    carries a check digit after the 6-digit key)."""
    return F.substring(_col(c), 1, length)


def float_suffix_repair(c: Column | str, file_name: Column | str, tag: str) -> Column:
    """Remove every literal '.0' from a code when the upper-cased file name
    contains ``tag``; a delivery written through a float column carries that
    suffix on every code."""
    c = _col(c)
    # The name is looked at only where there is something to remove.
    return F.when(
        c.contains(".0") & F.upper(_col(file_name)).contains(tag.upper()), F.replace(c, F.lit(".0"), F.lit(""))
    ).otherwise(c)


def strip_leading_zeros(c: Column | str) -> Column:
    """``'01'`` gives ``'1'``; an all-zero code keeps one zero."""
    return F.regexp_replace(_col(c), r"^0+(?=.)", "")


def non_finite_to_zero(c: Column | str) -> Column:
    """Null, NaN and +/- infinity become 0.0."""
    c = _col(c)
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def round_half_even(c: Column | str, decimals: int = 3) -> Column:
    """Scale, round to the nearest integer with ties to even, unscale.

    ``rint`` on the scaled double is the binary64 behaviour of the usual
    array libraries: 0.5625 gives 0.562. Spark's ``round`` (half up) and
    ``bround`` (decimal arithmetic) disagree with it on some ties.
    """
    scale = float(10**decimals)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def round_half_away(c: Column | str, decimals: int = 2) -> Column:
    """Round to ``decimals`` places, ties away from zero (for percentages)."""
    return F.round(_col(c), decimals)


def clean_quotient(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in doubles; a zero divisor or a non-finite
    result becomes 0, then the value is rounded to 3 decimals half to even."""
    return round_half_even(non_finite_to_zero(F.try_divide(numerator, denominator)))


def parse_count(c: Column | str) -> Column:
    """A count written as text, with an optional '.0' suffix, as a long;
    null or unreadable text counts as 0."""
    t = F.trim(_col(c))
    t = F.when(t.endswith(".0"), F.substring(t, F.lit(1), F.length(t) - 2)).otherwise(t)
    return F.coalesce(t.try_cast("long"), F.lit(0).cast("long"))


def lq_label(c: Column | str) -> Column:
    """Label a rounded quotient: above 1 specialized, equal average, below low."""
    c = _col(c)
    return (
        F.when(c > 1, F.lit("especializada"))
        .when(c == 1, F.lit("media"))
        .when(c < 1, F.lit("baixa"))
    )

"""Column expressions shared by the jobs.

All but ``plain_number`` are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Retired ingredient codes of the older plant and the current code each one
# stands for: 112086 and 112186 mean 115102, 112210 means 112221, 112283 and
# 112292 mean 112281.
MATERIAL_ALIASES = {
    112086: 115102,
    112186: 115102,
    112210: 112221,
    112283: 112281,
    112292: 112281,
}

# Recipe-share bands, in percent of the first batch's target: up to 1 is
# Small, above 1 and below 3 is Med, 3 or more is Large.
SMALL_BAND_MAX = 1.0
LARGE_BAND_MIN = 3.0


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_from_parts(prefix: str = "End") -> Column:
    """A zone-free time from six integer parts ``<prefix>YY .. <prefix>SS``.

    Null when a part is null or the parts form no valid date and time; a
    second of 60 rolls into the next minute.
    """
    return F.try_make_timestamp_ntz(
        F.col(f"{prefix}YY"),
        F.col(f"{prefix}MM"),
        F.col(f"{prefix}DD"),
        F.col(f"{prefix}HH"),
        F.col(f"{prefix}NN"),
        F.col(f"{prefix}SS"),
    )


def recode_material(c="MaterialID", aliases: dict[int, int] | None = None) -> Column:
    """Replace retired ingredient codes by the current code, in one pass."""
    aliases = MATERIAL_ALIASES if aliases is None else aliases
    c = col_(c)
    expr = None
    for old, new in aliases.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None else expr.when(c == F.lit(old), F.lit(new)))
    return c if expr is None else expr.otherwise(c)


def percent(numerator, denominator) -> Column:
    """numerator / denominator * 100; null on a zero or null denominator."""
    return F.try_divide(col_(numerator), col_(denominator)) * F.lit(100.0)


def size_band(target_percent="TarPercbyFirst") -> Column:
    """Recipe-share band of an ingredient; null stays null."""
    p = col_(target_percent)
    return (
        F.when(p <= F.lit(SMALL_BAND_MAX), F.lit("Small"))
        .when((p > F.lit(SMALL_BAND_MAX)) & (p < F.lit(LARGE_BAND_MIN)), F.lit("Med"))
        .when(p >= F.lit(LARGE_BAND_MIN), F.lit("Large"))
    )


def after(c, cutoff: str) -> Column:
    """Strictly after a zone-free time written as 'yyyy-MM-dd HH:mm:ss'."""
    return col_(c) > F.lit(cutoff).cast("timestamp_ntz")


def day_of(c) -> Column:
    return F.to_date(col_(c))


def month_of(c) -> Column:
    """First day of the month of a time, as a date."""
    return F.trunc(F.to_date(col_(c)), "month")


def no_nulls(*cols) -> Column:
    """True when none of the columns is null."""
    out = F.lit(True)
    for c in cols:
        out = out & col_(c).isNotNull()
    return out


def strict(agg_value: Column, any_null: Column) -> Column:
    """An aggregate that is null when any input was null (missing is unknown)."""
    return F.when(~any_null, agg_value)


def plain_number(c, significant: int = 15) -> Column:
    """A number as plain decimal text with at most ``significant`` significant
    digits and no trailing zeros (100 gives '100').

    Rounding follows the number's exact binary value, which the JVM's own
    formatter does not, so this runs as an Arrow-batched pandas function; it
    is meant for small summary tables. The function body is self-contained so
    executors need nothing but pandas to run it.
    """

    def format_plain(value):
        from decimal import Decimal

        if value is None or value != value:
            return None
        text = f"{float(value):.{significant}g}"
        if "e" in text or "E" in text:
            text = format(Decimal(text), "f")
        if "." in text:
            text = text.rstrip("0").rstrip(".")
        return text

    @F.pandas_udf("string")
    def fmt(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if pd.isna(v) else format_plain(v))

    return fmt(col_(c))


# Weights are summed as whole micro-pounds so a sum is exact and does not
# depend on the order rows arrive in (a floating sum does, in its last bits,
# which can move a share across a band edge).
MICRO = 1_000_000


def micro_units(c) -> Column:
    """A weight in whole micro-pounds, for exact summation."""
    return F.round(col_(c) * F.lit(float(MICRO))).cast("long")


def from_micro_units(c) -> Column:
    """Back from whole micro-pounds to pounds."""
    return col_(c) / F.lit(float(MICRO))


def xx_uniform(*cols, seed: int = 0) -> Column:
    """A deterministic pseudo-random number in [0, 1) from column values.

    It depends only on the values and the seed, never on partitioning.
    """
    h = F.xxhash64(F.lit(seed), *[col_(c) for c in cols])
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))

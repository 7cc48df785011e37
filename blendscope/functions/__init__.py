"""Column expressions: times from parts, code recoding, shares and bands."""

from blendscope.functions.columns import (
    MATERIAL_ALIASES,
    after,
    day_of,
    from_micro_units,
    micro_units,
    month_of,
    no_nulls,
    percent,
    plain_number,
    recode_material,
    size_band,
    strict,
    time_from_parts,
    xx_uniform,
)

__all__ = [
    "MATERIAL_ALIASES",
    "after",
    "day_of",
    "from_micro_units",
    "micro_units",
    "month_of",
    "no_nulls",
    "percent",
    "plain_number",
    "recode_material",
    "size_band",
    "strict",
    "time_from_parts",
    "xx_uniform",
]

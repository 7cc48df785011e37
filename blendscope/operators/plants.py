"""Per-plant settings and adapters from each export to the canonical additions.

The two plants' scripts differ only in settings, so one pipeline serves both;
a third plant needs an adapter to the canonical shape and a ``PlantRules``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendscope.functions import no_nulls, recode_material, time_from_parts
from blendscope.sources import schemas


@dataclass(frozen=True)
class PlantRules:
    """How one plant's log is cleaned and its recipe targets are read.

    site          plant code written into combined tables
    cutoff        rows must end strictly after this zone-free time
    value_limit   a lot fails when some ingredient's target or actual spread
                  exceeds this many pounds (None: no such rule)
    zero_rule     a lot fails when it logs ingredient code 0
    one_batch_rule a lot fails when its highest batch number is 1
    target_policy 'lowest_batch': an ingredient's recipe target is its target
                  in the lowest batch holding it; 'batch_one': only batch 1
    """

    site: str
    cutoff: str
    value_limit: float | None
    zero_rule: bool
    one_batch_rule: bool
    target_policy: str


# The older plant checks only completeness; data collection began 2018.
P1 = PlantRules("P1", "2018-01-01 00:00:00", None, False, False, "lowest_batch")
# The newer plant checks four logging rules; data collection began 2019.
P2 = PlantRules("P2", "2019-01-01 00:00:00", 1000.0, True, True, "batch_one")

CANONICAL = [f.name for f in schemas.CANONICAL_ADDITIONS.fields]


def p1_canonical(p1_log: DataFrame, keep_complete: bool = True) -> DataFrame:
    """The older plant's log in canonical columns, codes recoded.

    ``complete`` is true when no source column and no end time is null; a
    row lacking any of them is later dropped as incomplete.
    """
    source_cols = schemas.P1_LOG.fieldNames()
    end_time = time_from_parts("End")
    cols = [
        F.lit("P1").alias("Site"),
        F.col("RecordID").alias("record_id"),
        F.col("Lot").alias("LOT_NUM"),
        F.col("Batch").alias("BATCH_NUM"),
        recode_material("MaterialID").alias("MaterialID"),
        F.col("TargetWeight").alias("TARGET"),
        F.col("AddWeight").alias("ACTUAL"),
        F.col("OrderWeight").alias("TRGT_WGHT"),
        end_time.alias("END_TIME"),
    ]
    if keep_complete:
        cols.append((no_nulls(*source_cols) & end_time.isNotNull()).alias("complete"))
    return p1_log.select(*cols)


def p2_canonical(additions: DataFrame, keep_complete: bool = True) -> DataFrame:
    """The newer plant's additions in canonical columns.

    The ordered weight lives in the orders export and is attached per lot,
    so ``TRGT_WGHT`` is null here.
    """
    source_cols = schemas.P2_ADDITIONS.fieldNames()
    cols = [
        F.lit("P2").alias("Site"),
        F.col("ADD_ID").alias("record_id"),
        F.col("LOT_NUM"),
        F.col("BATCH_NUM"),
        F.col("MaterialID"),
        F.col("TARGET"),
        F.col("ACTUAL"),
        F.lit(None).cast("double").alias("TRGT_WGHT"),
        F.col("END_TIME"),
    ]
    if keep_complete:
        cols.append(no_nulls(*source_cols).alias("complete"))
    return additions.select(*cols)


def p2_joined_canonical(additions: DataFrame, orders: DataFrame) -> DataFrame:
    """The newer plant's additions joined to every order row of their lot.

    An addition without an order keeps one row with a null ordered weight;
    one with two order rows appears twice, as the raw join does.
    """
    o = orders.select(F.col("LOT_NUM").alias("_o_lot"), F.col("TRGT_WGHT").alias("_o_wt"))
    joined = additions.join(o, additions["LOT_NUM"].eqNullSafe(o["_o_lot"]), "left")
    return joined.select(
        F.lit("P2").alias("Site"),
        F.col("ADD_ID").alias("record_id"),
        F.col("LOT_NUM"),
        F.col("BATCH_NUM"),
        F.col("MaterialID"),
        F.col("TARGET"),
        F.col("ACTUAL"),
        F.col("_o_wt").alias("TRGT_WGHT"),
        F.col("END_TIME"),
    )

"""The lot pipeline: deduplicate additions, judge lots, measure recipe accuracy.

One chain, each step keyed by the lot and something finer, so each stage
has a single consumer and Spark never recomputes an earlier stage:

1. ``addition_groups``  one row per (lot, batch, material): the first logged
   record's values plus spreads and null flags over every record of the key.
   Re-sent copies and re-weighs collapse here.
2. ``with_batch_sizes`` a window per (lot, batch) counting its distinct
   materials.
3. ``material_groups``  one row per (lot, material): weight spreads for the
   value rule, and the ingredient's accuracy parts over kept records.
4. ``lot_context``      a window per lot over its materials adds every rule's
   verdict and the lot totals to each (lot, material) row.

The windows of this chain hold one batch's or one lot's distinct materials, which
the ingredient catalogue bounds. ``clean_rows`` judges the additions themselves,
by windows over each lot's distinct additions.

The merges are idempotent (min-by record id, max, min, logical or), so
re-aggregating the union of partial results of overlapping inputs gives the
same groups; the incremental and streaming jobs rely on this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendscope.functions import after, from_micro_units, micro_units, percent, strict
from blendscope.operators.plants import PlantRules

KEY = ["LOT_NUM", "BATCH_NUM", "MaterialID"]

# Columns of addition_groups; all merge idempotently.
GROUP_COLUMNS = KEY + [
    "record_id",
    "TARGET",
    "ACTUAL",
    "END_TIME",
    "TRGT_WGHT",
    "complete",
    "tar_max",
    "tar_min",
    "tar_null",
    "act_max",
    "act_min",
    "act_null",
    "end_max",
    "end_null",
]


#: Additions that one task takes at a time; grouping and sorting them takes up to 2 KB each.
ROWS_PER_TASK = 250_000


def task_count(rows: DataFrame) -> list[int]:
    """How many tasks the rows need, as the first arguments of a repartition: none where Spark's own number will do.

    Spark sizes tasks by compressed bytes, and exports compress so well that a task would
    get millions of rows. So large tables are counted.
    """
    tasks = -(-rows.count() // ROWS_PER_TASK)
    return [] if tasks <= rows.sparkSession.sparkContext.defaultParallelism else [tasks]


def by_lot(additions: DataFrame, *lot: str, ranges: bool = False) -> DataFrame:
    """The additions shuffled by lot, so that later groups and windows within lots need no other shuffle.

    Large exports are dealt to as many tasks as their row count asks for. With ``ranges`` each task has consecutive lots.
    """
    deal = additions.repartitionByRange if ranges else additions.repartition
    return deal(*task_count(additions), *(lot or ["LOT_NUM"]))


def addition_groups(canonical: DataFrame, *more: "F.Column") -> DataFrame:
    """One row per (lot, batch, material), nulls forming their own keys, with further aggregates if given.

    The values are those of the record with the smallest record id (the
    first logged; equal ids are re-sent copies). Spreads and null flags cover
    every record of the key, duplicates and incomplete rows included, as the
    lot rules require.
    """
    rid = F.col("record_id")
    return canonical.groupBy(*KEY).agg(
        F.min(rid).alias("record_id"),
        F.min_by("TARGET", rid).alias("TARGET"),
        F.min_by("ACTUAL", rid).alias("ACTUAL"),
        F.min_by("END_TIME", rid).alias("END_TIME"),
        F.min_by("TRGT_WGHT", rid).alias("TRGT_WGHT"),
        F.min_by("complete", rid).alias("complete"),
        F.max("TARGET").alias("tar_max"),
        F.min("TARGET").alias("tar_min"),
        F.bool_or(F.col("TARGET").isNull()).alias("tar_null"),
        F.max("ACTUAL").alias("act_max"),
        F.min("ACTUAL").alias("act_min"),
        F.bool_or(F.col("ACTUAL").isNull()).alias("act_null"),
        F.max("END_TIME").alias("end_max"),
        F.bool_or(F.col("END_TIME").isNull()).alias("end_null"),
        *more,
    )


def merge_addition_groups(partials: DataFrame) -> DataFrame:
    """Re-aggregate partial ``addition_groups`` rows of overlapping inputs."""
    rid = F.col("record_id")
    return partials.groupBy(*KEY).agg(
        F.min(rid).alias("record_id"),
        F.min_by("TARGET", rid).alias("TARGET"),
        F.min_by("ACTUAL", rid).alias("ACTUAL"),
        F.min_by("END_TIME", rid).alias("END_TIME"),
        F.min_by("TRGT_WGHT", rid).alias("TRGT_WGHT"),
        F.min_by("complete", rid).alias("complete"),
        F.max("tar_max").alias("tar_max"),
        F.min("tar_min").alias("tar_min"),
        F.bool_or("tar_null").alias("tar_null"),
        F.max("act_max").alias("act_max"),
        F.min("act_min").alias("act_min"),
        F.bool_or("act_null").alias("act_null"),
        F.max("end_max").alias("end_max"),
        F.bool_or("end_null").alias("end_null"),
    )


def clean_row(plant: PlantRules) -> "F.Column":
    """A kept record: complete and ending after the plant's cutoff."""
    return F.col("complete") & F.coalesce(after("END_TIME", plant.cutoff), F.lit(False))


def with_batch_sizes(groups: DataFrame) -> DataFrame:
    """Add ``ningreds``, the number of distinct materials of the row's batch
    (a null material counting as one). The window holds one batch's distinct
    materials, so its size is bounded by the ingredient catalogue."""
    w = Window.partitionBy("LOT_NUM", "BATCH_NUM")
    return groups.withColumn("ningreds", F.count(F.lit(1)).over(w))


def material_groups(groups: DataFrame, plant: PlantRules, exact_variants: bool = False) -> DataFrame:
    """Per (lot, material): strict spreads and the ingredient's accuracy parts.

    Spreads are null when any value of the group is null. The accuracy parts
    cover the kept records only (``n_kept`` of them). ``groups`` must carry
    ``ningreds`` (see ``with_batch_sizes``).
    """
    ok = clean_row(plant)
    if plant.target_policy == "lowest_batch":
        first_target = F.min_by(F.col("TARGET"), F.when(ok, F.col("BATCH_NUM")))
    elif plant.target_policy == "batch_one":
        first_target = F.max(F.when(ok & (F.col("BATCH_NUM") == 1), F.col("TARGET")))
    else:
        raise ValueError(f"unknown target policy {plant.target_policy!r}")
    tar_null = F.bool_or("tar_null")
    act_null = F.bool_or("act_null")
    extra = [F.collect_set("ningreds").alias("ningreds_set")] if exact_variants else []
    return groups.groupBy("LOT_NUM", "MaterialID").agg(
        strict(F.max("tar_max"), tar_null).alias("TarMax"),
        strict(F.min("tar_min"), tar_null).alias("TarMin"),
        strict(F.max("act_max"), act_null).alias("ActMax"),
        strict(F.min("act_min"), act_null).alias("ActMin"),
        strict(F.max("end_max"), F.bool_or("end_null")).alias("end_strict"),
        F.max("end_max").alias("end_latest"),
        F.max("BATCH_NUM").alias("batch_max"),
        F.bool_or(F.col("BATCH_NUM").isNull()).alias("batch_null"),
        F.min("ningreds").alias("ningreds_min"),
        F.max("ningreds").alias("ningreds_max"),
        F.max(F.when(ok, F.col("END_TIME"))).alias("EndTime"),
        F.sum(F.when(ok, micro_units("ACTUAL"))).alias("ingred_u"),
        first_target.alias("FirstBatchIngredWeight"),
        F.sum(F.when(ok & (F.col("BATCH_NUM") == 1), micro_units("TARGET"))).alias("b1_target_u"),
        F.max(F.when(ok, F.col("TRGT_WGHT"))).alias("row_order_wt"),
        F.count_if(ok).alias("n_kept"),
        *extra,
    ).withColumns(
        {
            "TarRange": F.col("TarMax") - F.col("TarMin"),
            "ActRange": F.col("ActMax") - F.col("ActMin"),
            "IngredWeight": from_micro_units("ingred_u"),
        }
    )


def value_error(plant: PlantRules) -> "F.Column":
    """The (lot, material) group's target or actual spread exceeds the limit."""
    if plant.value_limit is None:
        return F.lit(False)
    limit = F.lit(plant.value_limit)
    return F.coalesce(F.col("TarRange") > limit, F.lit(False)) | F.coalesce(F.col("ActRange") > limit, F.lit(False))


LOT_COLUMNS = [
    "value_error",
    "zero_material",
    "max_batch",
    "EndTime_lot",
    "end_latest_lot",
    "ActTotalOrderWt",
    "FirstBatchTarWt",
    "OrderWt",
    "n_kept_lot",
    "missing",
    "one_batch",
    "rules_ok",
    "ok",
]


def broken_rules(plant: PlantRules) -> "F.Column":
    """The lot breaks a rule that the plant applies, from its verdict columns."""
    failed = F.col("missing")
    if plant.value_limit is not None:
        failed = failed | F.col("value_error")
    if plant.zero_rule:
        failed = failed | F.col("zero_material")
    if plant.one_batch_rule:
        failed = failed | F.col("one_batch")
    return failed


def lot_context(materials: DataFrame, plant: PlantRules, lot_orders: DataFrame | None = None,
                exact_variants: bool = False) -> DataFrame:
    """Every (lot, material) row with its lot's verdicts and totals.

    The lot-level values are window aggregates over the lot's materials, so
    the lot never passes through a separate aggregate and join; a window
    holds one lot's distinct materials, bounded by the ingredient catalogue.

    missing       batches hold different numbers of distinct materials
    value_error   some material's target or actual spread exceeds the limit
    zero_material some addition logs ingredient code 0
    one_batch     the highest batch number is 1 (and none is null)
    rules_ok      the lot passes every rule the plant applies
    ok            rules_ok and, where the ordered weight comes from an orders
                  export, the lot has an order with a weight
    """
    w = Window.partitionBy("LOT_NUM")
    lot = {
        "value_error": F.bool_or(value_error(plant)).over(w),
        "zero_material": F.coalesce(F.bool_or(F.col("MaterialID") == 0).over(w), F.lit(False)),
        "max_batch": strict(F.max("batch_max").over(w), F.bool_or("batch_null").over(w)),
        "EndTime_lot": strict(F.max("end_strict").over(w), F.bool_or(F.col("end_strict").isNull()).over(w)),
        "end_latest_lot": F.max("end_latest").over(w),
        "ActTotalOrderWt": from_micro_units(F.sum("ingred_u").over(w)),
        "FirstBatchTarWt": from_micro_units(F.sum("b1_target_u").over(w)),
        "row_order_wt_lot": F.max("row_order_wt").over(w),
        "n_kept_lot": F.sum("n_kept").over(w),
        "missing": F.min("ningreds_min").over(w) != F.max("ningreds_max").over(w),
    }
    if exact_variants:
        lot["n_diffningreds"] = F.size(F.array_distinct(F.flatten(F.collect_list("ningreds_set").over(w)))).cast("long")
    ctx = materials.withColumns(lot).withColumn("one_batch", F.coalesce(F.col("max_batch") == 1, F.lit(False)))
    failed = broken_rules(plant)
    if lot_orders is not None:
        ctx = ctx.join(lot_orders, "LOT_NUM", "left").withColumns(
            {
                "OrderWt": F.col("order_weight"),
                "has_order": F.coalesce(F.col("order_rows") > 0, F.lit(False)),
            }
        )
        passes = ~failed & F.col("OrderWt").isNotNull()
    else:
        ctx = ctx.withColumn("OrderWt", F.col("row_order_wt_lot"))
        passes = ~failed
    return ctx.withColumn("rules_ok", ~failed).withColumn("ok", passes)


def lot_verdicts(context: DataFrame) -> DataFrame:
    """One row per lot from the lot context (all its rows agree on lot values).

    The context is already partitioned by lot, so this needs no shuffle.
    """
    cols = [c for c in LOT_COLUMNS + ["has_order", "n_diffningreds"] if c in context.columns]
    out = context.groupBy("LOT_NUM").agg(*[F.first(c).alias(c) for c in cols])
    return out.withColumnsRenamed({"EndTime_lot": "EndTime", "end_latest_lot": "end_latest", "n_kept_lot": "n_kept"})


def lot_orders(orders: DataFrame) -> DataFrame:
    """Per lot of an orders export: its row count and the weight of its first
    row in export order (file, then row)."""
    return orders.groupBy("LOT_NUM").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.min_by("TRGT_WGHT", F.struct("_file", "_row")).alias("order_weight"),
    )


def accuracy(context: DataFrame, *more: "F.Column") -> DataFrame:
    """Ingredient accuracy of every kept (lot, material), with further columns if given.

    TarPercbyFirst  recipe share: first-batch target of the ingredient over
                    the lot's total batch-1 target, in percent
    ActPerc         delivered share: ingredient's weighed pounds over the
                    lot's weighed pounds, in percent
    OrderDiff_inPerc the deviation, ActPerc - TarPercbyFirst
    Division by zero gives null.
    """
    kept = context.where(F.col("ok") & (F.col("n_kept") > 0))
    tar = percent("FirstBatchIngredWeight", "FirstBatchTarWt")
    act = percent("IngredWeight", "ActTotalOrderWt")
    return kept.select(
        "LOT_NUM",
        "MaterialID",
        "EndTime",
        "IngredWeight",
        "ActTotalOrderWt",
        "OrderWt",
        "FirstBatchTarWt",
        "FirstBatchIngredWeight",
        tar.alias("TarPercbyFirst"),
        act.alias("ActPerc"),
        (act - tar).alias("OrderDiff_inPerc"),
        *more,
    )


def judged_rows(groups: DataFrame, plant: PlantRules) -> DataFrame:
    """Every (lot, batch, material) row with its lot's verdicts, as in ``lot_context``.

    All windows lie within a lot, so rows that are partitioned by lot are not shuffled again,
    nor joined back to the lots. Windows sort on disk where a lot is too large for memory.
    """
    material, lot = Window.partitionBy("LOT_NUM", "MaterialID"), Window.partitionBy("LOT_NUM")
    spread = lambda kind: strict(
        F.max(f"{kind}_max").over(material) - F.min(f"{kind}_min").over(material), F.bool_or(f"{kind}_null").over(material)
    )
    rows = with_batch_sizes(groups).withColumns({"TarRange": spread("tar"), "ActRange": spread("act")})
    max_batch = strict(F.max("BATCH_NUM").over(lot), F.bool_or(F.col("BATCH_NUM").isNull()).over(lot))
    return rows.withColumns(
        {
            "missing": F.min("ningreds").over(lot) != F.max("ningreds").over(lot),
            "value_error": F.bool_or(value_error(plant)).over(lot),
            "zero_material": F.coalesce(F.bool_or(F.col("MaterialID") == 0).over(lot), F.lit(False)),
            "one_batch": F.coalesce(max_batch == 1, F.lit(False)),
        }
    )


def flagged_rows(groups: DataFrame, plant: PlantRules, lot_orders: DataFrame | None = None) -> DataFrame:
    """The judged rows with a flag ``kept``: of passing lots, complete and after the cutoff.

    The ordered weight comes from the lot where the plant keeps it in a separate
    export; records without one are incomplete.
    """
    rows, kept = judged_rows(groups, plant), ~broken_rules(plant) & clean_row(plant)
    if lot_orders is not None:
        rows = rows.join(lot_orders.select("LOT_NUM", "order_weight"), "LOT_NUM", "left").withColumn("TRGT_WGHT", F.col("order_weight"))
        kept = kept & F.col("order_weight").isNotNull()
    return rows.withColumn("kept", kept)


def clean_rows(groups: DataFrame, plant: PlantRules, lot_orders: DataFrame | None = None) -> DataFrame:
    """The kept records: the first logged one of each (lot, batch, material)."""
    return flagged_rows(groups, plant, lot_orders).where("kept")


ERROR_TYPES = ["Missing", "One Batch", "Value Error"]


def error_candidates(context: DataFrame, plant: PlantRules) -> DataFrame:
    """Every logging error of every lot with the time it is dated by.

    Missing and One Batch carry the lot's latest time, Value Error the
    offending material's; a time is null when any time of its group is.
    Lots logging material 0 are dropped but not reported for it. Lot-level
    candidates repeat on each of the lot's rows; ``first_error`` keeps one.
    """
    kinds = [F.when(F.col("missing"), F.struct(F.col("EndTime_lot").alias("EndTime"), F.lit("Missing").alias("ErrorType")))]
    if plant.one_batch_rule:
        kinds.append(F.when(F.col("one_batch"), F.struct(F.col("EndTime_lot").alias("EndTime"), F.lit("One Batch").alias("ErrorType"))))
    if plant.value_limit is not None:
        kinds.append(F.when(value_error(plant), F.struct(F.col("end_strict").alias("EndTime"), F.lit("Value Error").alias("ErrorType"))))
    found = context.select("LOT_NUM", F.explode(F.array_compact(F.array(*kinds))).alias("c"))
    return found.select("LOT_NUM", "c.EndTime", "c.ErrorType")


def first_error(candidates: DataFrame) -> DataFrame:
    """One row per lot: its earliest error (null times last), ties broken by
    the error type in ascending order."""
    first = candidates.groupBy("LOT_NUM").agg(
        F.min(F.struct(F.col("EndTime").isNull().alias("n"), "EndTime", "ErrorType")).alias("f")
    )
    return first.select("LOT_NUM", F.col("f.EndTime").alias("EndTime"), F.col("f.ErrorType").alias("ErrorType"))

"""The shared stages of each plant's job, composed lazily.

``p1_stages`` and ``p2_stages`` give every intermediate table of one
plant's cleaning and accuracy job, each built when first asked for. Nothing
runs until a job selects from them. The additions are shuffled once, by lot: every
later group and window lies within a lot, and a lot holds few rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from blendscope.operators import lots as L
from blendscope.operators.plants import P1, P2, PlantRules, p1_canonical, p2_canonical
from blendscope.sources import read_p1_log, read_p2_additions, read_p2_orders


class PlantStages:
    """The stages of one plant's job, each built on first use.

    A job that selects only the accuracy never builds the lot verdicts or the
    kept records, so its plan is assembled and analysed faster; the stages
    that are built share one chain, so Spark still plans them together.

    raw       canonical additions with ``complete``
    groups    one row per (lot, batch, material)
    lot_orders one row per lot of the orders export, where the plant has one
    materials one row per (lot, material), with its lot's verdicts
    lots      one row per lot
    accuracy  ingredient accuracy of kept lots
    clean     kept records, canonical columns
    """

    def __init__(self, plant: PlantRules, groups: DataFrame, lot_orders: DataFrame | None = None,
                 exact_variants: bool = False, raw: DataFrame | None = None):
        self.plant = plant
        self.raw = raw
        self.groups = groups
        self.lot_orders = lot_orders
        self._exact_variants = exact_variants

    @cached_property
    def materials(self) -> DataFrame:
        materials = L.material_groups(L.with_batch_sizes(self.groups), self.plant, exact_variants=self._exact_variants)
        return L.lot_context(materials, self.plant, self.lot_orders, exact_variants=self._exact_variants)

    @cached_property
    def lots(self) -> DataFrame:
        return L.lot_verdicts(self.materials)

    @cached_property
    def accuracy(self) -> DataFrame:
        return L.accuracy(self.materials)

    @cached_property
    def clean(self) -> DataFrame:
        return L.clean_rows(self.groups, self.plant, self.lot_orders)


def stages_from_canonical(raw: DataFrame, plant: PlantRules, orders: DataFrame | None = None,
                          exact_variants: bool = False) -> PlantStages:
    return stages_from_groups(L.addition_groups(L.by_lot(raw)), plant, orders, exact_variants, raw=raw)


def stages_from_groups(groups: DataFrame, plant: PlantRules, orders: DataFrame | None = None,
                       exact_variants: bool = False, raw: DataFrame | None = None) -> PlantStages:
    """The stages after deduplication, from (lot, batch, material) groups."""
    return PlantStages(plant, groups, None if orders is None else L.lot_orders(orders), exact_variants, raw=raw)


def p1_stages(spark: SparkSession, data_dir: str, exact_variants: bool = False) -> PlantStages:
    raw = p1_canonical(read_p1_log(spark, data_dir))
    return stages_from_canonical(raw, P1, exact_variants=exact_variants)


def p2_stages(spark: SparkSession, data_dir: str, exact_variants: bool = False) -> PlantStages:
    raw = p2_canonical(read_p2_additions(spark, data_dir))
    orders = read_p2_orders(spark, data_dir)
    return stages_from_canonical(raw, P2, orders=orders, exact_variants=exact_variants)


def stages_for(spark: SparkSession, data_dir: str, site: str, exact_variants: bool = False) -> PlantStages:
    if site == "P1":
        return p1_stages(spark, data_dir, exact_variants)
    if site == "P2":
        return p2_stages(spark, data_dir, exact_variants)
    raise ValueError(f"unknown site {site!r}")

"""Both analyses as one job: every result and report table from one state of the exports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.operators import lots as L
from blendscope.operators.plants import P1, P2, PlantRules, p1_canonical, p2_canonical
from blendscope.operators.stats import mean_se
from blendscope.plans import accuracy, cleaning, quality, reports, statistics
from blendscope.plans.stages import PlantStages
from blendscope.session import fresh_folder
from blendscope.sinks import write_and_read_back
from blendscope.sources import read_p1_log, read_p2_additions, read_p2_orders

#: Each table with the function that makes it from others, ``t``, and what its folder is
#: partitioned by. A table may use any other; there are no cycles.
TABLES: dict[str, tuple[Callable[["ReportTables"], DataFrame], list[str]]] = {
    "clean_p1": (lambda t: cleaning.p1_clean_columns(t.p1.clean), []),
    "clean_p2": (lambda t: cleaning.p2_clean_columns(t.p2.clean), []),
    "cleaning_retention": (lambda t: cleaning.with_percent_kept(t.row_counts()), []),
    "blend_accuracy_p1": (lambda t: t.p1.accuracy, []),
    "blend_accuracy_p2": (lambda t: t.p2.accuracy, []),
    "plant_comparison": (lambda t: accuracy.combine_plants(accuracy.tag_plants(t["blend_accuracy_p1"], t["blend_accuracy_p2"])), []),
    "error_by_order_size": (lambda t: reports.deviations_with(t["plant_comparison"], "ActTotalOrderWt"), []),
    "error_by_ingredient_weight": (lambda t: reports.deviations_with(t["plant_comparison"], "IngredWeight"), []),
    "error_density": (lambda t: statistics.density_table(t["plant_comparison"]), []),
    "abs_error_by_site": (lambda t: mean_se(t["plant_comparison"], ["Site"], reports.abs_dev()), []),
    "error_by_size_band": (lambda t: reports.size_band_table(t["plant_comparison"]), ["Size"]),
    "error_by_material_panel": (lambda t: reports.material_panel_table(t["plant_comparison"]), ["panel"]),
    "abs_error_by_material": (lambda t: mean_se(t["plant_comparison"], ["MaterialID", "Site"], reports.abs_dev()), []),
    "error_log": (lambda t: quality.error_log_from(t.p2), []),
    "daily_error_counts": (lambda t: quality.daily_counts_from(t["error_log"]), []),
}


class ReportTables(dict[str, DataFrame]):
    """The tables written so far, as read back; one that is asked for is written first.

    The exports are read once, into tables of distinct additions and of ordered weights
    below the session's shared folder. All reports come from these, so exports that arrive
    during the run change none of them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_path: str) -> None:
        self.spark, self.out_path = spark, out_path
        orders = self.kept(L.lot_orders(read_p2_orders(spark, data_dir)), "lot-orders")
        self.p1 = PlantStages(P1, self.distinct_additions(p1_canonical(read_p1_log(spark, data_dir)), P1))
        self.p2 = PlantStages(P2, self.distinct_additions(p2_canonical(read_p2_additions(spark, data_dir)), P2), lot_orders=orders)

    def kept(self, rows: DataFrame, purpose: str) -> DataFrame:
        return write_and_read_back(self.spark, rows, [], fresh_folder(self.spark, purpose))

    def distinct_additions(self, raw: DataFrame, plant: PlantRules) -> DataFrame:
        groups = L.addition_groups(L.by_lot(raw), F.count("*").alias("raw_rows"))
        return L.by_lot(self.kept(groups, f"additions-{plant.site.lower()}"))

    def row_counts(self) -> DataFrame:
        """Rows before and after cleaning; the newer plant's are counted once per order of their lot."""
        lots = self.p2.groups.join(self.p2.lot_orders, "LOT_NUM", "left")
        times = F.greatest(F.coalesce("order_rows", F.lit(0)), F.lit(1))
        raw = {"P1": self.p1.groups.agg(F.sum("raw_rows").alias("n")), "P2": lots.agg(F.sum(F.col("raw_rows") * times).alias("n"))}
        counts = [
            rows.select(F.lit(site).alias("Site"), F.coalesce("n", F.lit(0)).alias("raw_rows"), F.lit(self[f"clean_{site.lower()}"].count()).cast("long").alias("clean_rows"))
            for site, rows in raw.items()
        ]
        return counts[0].unionByName(counts[1])

    def __missing__(self, name: str) -> DataFrame:
        make, partition_by = TABLES[name]
        self[name] = write_and_read_back(self.spark, make(self), partition_by, f"{self.out_path}/{name}")
        return self[name]


def publish_reports(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the plant comparison, the logging errors and all tables behind them.

    Each table is a folder below ``out_path``, named after the job that returns the same
    rows; a rerun replaces it, also where it has no rows. Returns the rows of each table as
    counted in its folder.
    """
    tables = ReportTables(spark, data_dir, out_path or fresh_folder(spark, "reports"))
    return spark.createDataFrame([(name, tables[name].count()) for name in TABLES], "table_name string, rows long")

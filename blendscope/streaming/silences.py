"""Orders whose weighing stopped too early, kept current from both plants' streams.

A lot falls silent when its next addition, or the plant's latest one, comes much later.
Each micro-batch is logged and its lots are judged anew from the log, as in
``streaming.incremental``. So a stall that late rows disprove disappears, and neither the
order of the rows nor a restart changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blendscope.functions import after, from_micro_units, micro_units
from blendscope.operators.lots import KEY
from blendscope.session import fresh_folder
from blendscope.sources import read_p2_orders, schemas, table_path
from blendscope.streaming.incremental import LotTables, p1_tables, p2_tables
from blendscope.streaming.streams import export_stream, run_merges

#: A lot is silent after so many minutes without an addition, and stalled below this part of its order.
SILENT_MINUTES, FILLED_PERCENT = 60, 95.0

SILENCES_SCHEMA = T.StructType(
    [
        T.StructField("LOT_NUM", T.LongType()),
        T.StructField("silent_from", T.TimestampNTZType()),
        T.StructField("resumed_at", T.TimestampNTZType()),
        T.StructField("pounds", T.DoubleType()),
        T.StructField("ordered", T.DoubleType()),
    ]
)


class LotSilences:
    """One plant's silences, in the state folder of its incremental tables.

    The table holds every long gap between a lot's additions, and each lot's last addition;
    whether a lot is silent after that one depends on the plant's latest.
    """

    def __init__(self, tables: LotTables, minutes: int = SILENT_MINUTES) -> None:
        self.tables, self.minutes = tables, minutes

    def merge(self, additions: DataFrame) -> None:
        """Log the additions after the plant's cutoff, and judge their lots again."""
        rows = self.tables.canonical(additions)
        number = F.when(after("END_TIME", self.tables.plant.cutoff), F.col("record_id"))
        first = rows.groupBy(*KEY).agg(
            F.min(number).alias("record_id"), F.min_by("ACTUAL", number).alias("ACTUAL"), F.min_by("END_TIME", number).alias("END_TIME"), F.max("TRGT_WGHT").alias("ordered")
        )
        self.tables.log("additions", first)
        self.tables.refresh_from("additions", first, {"silences": self.silences})

    def silences(self, logged: DataFrame) -> DataFrame:
        """Gaps and last additions of the lots whose additions were logged."""
        first = logged.groupBy(*KEY).agg(F.min_by("ACTUAL", "record_id").alias("ACTUAL"), F.min_by("END_TIME", "record_id").alias("END_TIME"), F.max("ordered").alias("ordered"))
        times = first.groupBy("LOT_NUM", "END_TIME").agg(F.coalesce(F.sum(micro_units("ACTUAL")), F.lit(0)).alias("pounds"), F.max("ordered").alias("ordered"))
        lot = Window.partitionBy("LOT_NUM")
        times = times.withColumn("ordered", F.max("ordered").over(lot)).where(F.col("END_TIME").isNotNull())
        steps = times.withColumns({"resumed_at": F.lead("END_TIME").over(lot.orderBy("END_TIME")), "so_far": F.sum("pounds").over(lot.orderBy("END_TIME"))})
        if self.tables.static_orders is not None:
            ordered = self.tables.static_orders.groupBy("LOT_NUM").agg(F.max("TRGT_WGHT").alias("ordered"))
            steps = steps.drop("ordered").join(ordered, "LOT_NUM", "left")
        steps = steps.where(F.col("resumed_at").isNull() | self.long_gap(F.col("END_TIME"), F.col("resumed_at")))
        return steps.select("LOT_NUM", F.col("END_TIME").alias("silent_from"), "resumed_at", F.round(from_micro_units("so_far"), 2).alias("pounds"), "ordered")

    def long_gap(self, start: "F.Column", end: "F.Column") -> "F.Column":
        return F.timestamp_diff("MICROSECOND", start, end) > self.minutes * 60_000_000

    def stalled(self, percent: float = FILLED_PERCENT) -> DataFrame:
        """The silences of lots that had less than ``percent`` of their order."""
        found = self.tables.table("silences", SILENCES_SCHEMA)
        latest = found.agg(F.max("silent_from"))
        silent = self.long_gap(F.col("silent_from"), F.coalesce("resumed_at", latest.scalar()))
        return found.where(silent & (F.col("pounds") < F.col("ordered") * (percent / 100))).select(F.lit(self.tables.plant.site).alias("Site"), "*")


def stream_stalled_lots(spark: SparkSession, data_dir: str, state: str | None = None, minutes: int = SILENT_MINUTES, percent: float = FILLED_PERCENT) -> DataFrame:
    """Each time that weighing of an order stopped for long before the order was filled.

    Both plants' additions are read as streams, the orders as a static table. With the same
    ``state`` folder a later call goes on where the last one stopped.

    silent_from  time of the last addition before the silence
    resumed_at   time of the next one; null if there is none yet
    pounds       weighed up to then
    """
    state = state or fresh_folder(spark, "stream-stalled-lots")
    orders = read_p2_orders(spark, data_dir)
    plants = {"p1_log": (p1_tables(spark, f"{state}/p1"), schemas.P1_LOG), "p2_additions": (p2_tables(spark, f"{state}/p2", orders), schemas.P2_ADDITIONS)}
    found = []
    for name, (tables, schema) in plants.items():
        silences = LotSilences(tables, minutes)
        run_merges(export_stream(spark, table_path(data_dir, name), schema), silences.merge, f"{tables.root}/_stream")
        found.append(silences.stalled(percent))
    return found[0].unionByName(found[1])

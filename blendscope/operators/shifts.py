"""Lasting shifts in long series of measurements, found by ranks.

A stretch of n values is tested by the sums of its first t ranks. Their largest distance
from what they would be without a shift says where to split, and whether to. Both parts
are tested likewise. Stretches that one task can hold are split there by prefix sums over
an array. Longer ones are first split by Spark: ranks come from the counts of equal
values, and the running sums from sums per day, so no series is ever in one place.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blendscope.operators import lots
from blendscope.session import ensure_checkpoint_dir

#: Values that one task takes at a time.
IN_TASK = 1_000_000
#: A stretch is split if chance alone would shift it as much with less than this probability.
SIGNIFICANCE = 0.05

#: The place before all others, as a time in microseconds and a record id.
START = -(1 << 63)
DAY = 86_400_000_000


def least_shift(n: int, significance: float) -> float:
    """The distance of rank sums that a stretch of n values must exceed to be split."""
    return math.sqrt(math.log(2 / significance) * (n**3 + n**2) / 6)


def split_points(values: np.ndarray, significance: float = SIGNIFICANCE) -> list[int]:
    """Where the periods of a series begin, the first at 0."""
    starts, open_stretches = [], [(0, len(values))]
    while open_stretches:
        a, b = open_stretches.pop()
        n = b - a
        if n > 1:
            _, which, counts = np.unique(values[a:b], return_inverse=True, return_counts=True)
            # twice the mean rank of equal values, less n + 1
            centred = (2 * np.cumsum(counts) - counts - n)[which]
            distance = np.abs(np.cumsum(centred))[:-1]
            t = int(np.argmax(distance))
            if distance[t] > least_shift(n, significance):
                open_stretches += [(a, a + t + 1), (a + t + 1, b)]
                continue
        starts.append(a)
    return sorted(starts)


def split_by_spark(rows: DataFrame, keys: list[str], significance: float) -> DataFrame:
    """Each stretch's best place to split, ``at``; no row for a stretch that stays whole.

    Values that are more common than a task should hold are few, so their ranks go to the
    rows instead. Within a day the running sum is farthest from zero at its highest or its
    lowest, so each day leaves only these two places.
    """
    stretch, tasks = [*keys, "after"], lots.task_count(rows)
    same = rows.groupBy(*stretch, "value").agg(F.count("*").alias("same"))
    whole = Window.partitionBy(*stretch)
    same = same.withColumns({"n": F.sum("same").over(whole), "up_to": F.sum("same").over(whole.orderBy("value"))})
    equal = [*stretch, "value"]
    ranks = same.select(*equal, "same", "n", (2 * F.col("up_to") - F.col("same") - F.col("n")).alias("centred")).checkpoint()
    is_common = F.col("same") > lots.ROWS_PER_TASK
    common = F.broadcast(ranks.where(is_common))
    rare = rows.join(common, equal, "left_anti").repartition(*tasks, *equal).join(ranks.where(~is_common).repartition(*tasks, *equal), equal)
    ranked = rows.join(common, equal).unionByName(rare).withColumn("day", F.floor(F.col("place.time") / DAY))
    in_day = F.sum("centred").over(Window.partitionBy(*stretch, "day").orderBy("place"))
    days = ranked.repartition(*tasks, *stretch, "day").withColumn("in_day", in_day).groupBy(*stretch, "day").agg(
        F.max("n").alias("n"), F.sum("centred").alias("sum"),
        F.array(*(F.min(F.struct((sign * F.col("in_day")).alias("far"), "place", "in_day")) for sign in (1, -1))).alias("ends"),
    )
    days = days.withColumn("before", F.sum("sum").over(whole.orderBy("day")) - F.col("sum")).withColumn("end", F.explode("ends"))
    distance = F.abs(F.col("before") + F.col("end.in_day"))
    best = days.groupBy(*stretch, "n").agg(F.min(F.struct((-distance).alias("distance"), "end.place")).alias("best"))
    n = F.col("n").cast("double")
    least = F.sqrt(F.lit(math.log(2 / significance) / 6) * (n * n * n + n * n))
    return best.where(-F.col("best.distance") > least).select(*stretch, F.col("best.place").alias("at"))


def shift_periods(rows: DataFrame, keys: list[str], significance: float = SIGNIFICANCE, in_task: int = IN_TASK) -> DataFrame:
    """The periods between lasting shifts of each series.

    ``rows`` has the series' ``keys``, a ``time`` in microseconds and an ``id``, which
    order it, and a whole ``value``. Returns the keys, ``start`` and ``end`` of each period,
    the ``first`` id in it, its number of ``values`` and their ``total``. Distances are exact for series of up to
    four billion values; for longer ones Spark reports an overflow.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    stretch, place = [*keys, "after"], F.struct("time", "id")
    start = F.struct(F.lit(START).alias("time"), F.lit(START).alias("id"))
    rows = rows.select(*keys, place.alias("place"), "value", start.alias("after")).checkpoint()
    whole = []  # stretches that Spark found to be without a shift
    totals = F.min("place")["time"].alias("start"), F.max("place.time").alias("end"), F.min("place")["id"].alias("first"), F.count("*").alias("values"), F.sum("value").alias("total")
    short = []
    while True:
        long = rows.groupBy(*stretch).count().where(F.col("count") > in_task).select(*stretch).checkpoint()
        few = F.broadcast(long)  # each stands for more than ``in_task`` rows
        short.append(rows.join(few, stretch, "left_anti").repartition(*lots.task_count(rows), *stretch))
        if long.isEmpty():
            break
        rows = rows.join(few, stretch)
        splits = F.broadcast(split_by_spark(rows, keys, significance).checkpoint())
        whole.append(rows.join(splits, stretch, "left_anti").groupBy(*stretch).agg(*totals).drop("after"))
        after = F.when(F.col("place") > F.col("at"), F.col("at")).otherwise(F.col("after"))
        rows = rows.join(splits, stretch).withColumn("after", after).drop("at").checkpoint()

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema if f.name in keys}
    schema = ", ".join(f"`{k}` {kind}" for k, kind in kinds.items()) + ", start long, end long, first long, values long, total long"

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(["time", "id"])
        starts = np.array(split_points(series["value"].to_numpy(), significance))
        ends = np.append(starts[1:], len(series))
        found = {k: series[k].iloc[0] for k in keys} | {
            "start": series["time"].to_numpy()[starts], "end": series["time"].to_numpy()[ends - 1], "first": series["id"].to_numpy()[starts], "values": ends - starts,
            "total": np.add.reduceat(series["value"].to_numpy(), starts),
        }
        return pd.DataFrame(found)

    for part in short:
        flat = part.select(*keys, "after", "place.time", "place.id", "value")
        whole.append(flat.groupBy(*stretch).applyInPandas(periods, schema))
    found = whole[0]
    for part in whole[1:]:
        found = found.unionByName(part)
    return found

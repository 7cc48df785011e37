"""Statistical operators over deviation tables, all as Spark aggregates.

Each statistic is a grouped aggregate with map-side partial aggregation, so
a group holding a large share of the rows (a common ingredient, a whole
plant) never gathers in one task. Iterative procedures loop on the driver
over small per-group state tables; the values themselves stay distributed.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blendscope.session import ensure_checkpoint_dir


def mean_se(df: DataFrame, keys: list[str], value: Column, bars: bool = True) -> DataFrame:
    """Mean of ``value`` per group with one standard error (sample standard
    deviation over sqrt(n); null for a single value)."""
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(value).alias("mean_abs"),
        (F.stddev_samp(value) / F.sqrt(F.count(value))).alias("se"),
    )
    if bars:
        out = out.withColumns(
            {"ymin": F.col("mean_abs") - F.col("se"), "ymax": F.col("mean_abs") + F.col("se")}
        )
    return out


def welch(df: DataFrame, group: Column, first, second, value: Column) -> DataFrame:
    """Welch's two-sample comparison of ``value`` between two groups.

    One row: sizes, means, difference of means, t and the Welch-Satterthwaite
    degrees of freedom; t and df are null when a group has fewer than two
    values or both variances are zero.
    """
    a = F.when(group == F.lit(first), value)
    b = F.when(group == F.lit(second), value)
    s = df.agg(
        F.count(a).alias("n1"), F.count(b).alias("n2"), F.avg(a).alias("m1"), F.avg(b).alias("m2"),
        F.var_samp(a).alias("v1"), F.var_samp(b).alias("v2"),
    )
    e1 = F.col("v1") / F.col("n1")
    e2 = F.col("v2") / F.col("n2")
    defined = (F.col("n1") >= 2) & (F.col("n2") >= 2) & ~((F.col("v1") == 0) & (F.col("v2") == 0))
    t = (F.col("m1") - F.col("m2")) / F.sqrt(e1 + e2)
    dof = (e1 + e2) * (e1 + e2) / (e1 * e1 / (F.col("n1") - 1) + e2 * e2 / (F.col("n2") - 1))
    return s.select(
        "n1", "n2", "m1", "m2", (F.col("m1") - F.col("m2")).alias("diff"),
        F.when(defined, t).alias("t"), F.when(defined, dof).alias("df"),
    )


def ols_fit(df: DataFrame, keys: list[str], x: Column, y: Column) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per group.

    Built from numerically stable moment aggregates (co-moments are merged
    pairwise across partitions). slope and intercept are null with fewer
    than two distinct x; r2 = 1 - SS_res / SS_tot, null when all y are equal.
    """
    g = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
        F.min(y).alias("_ymin"),
        F.max(y).alias("_ymax"),
    )
    fits = F.col("_xmin") < F.col("_xmax")
    slope = F.when(fits, F.col("_cxy") / F.col("_vx"))
    varies = F.col("_ymin") < F.col("_ymax")
    r2 = F.when(fits & varies, F.least(F.lit(1.0), slope * slope * F.col("_vx") / F.col("_vy")))
    return g.select(
        *keys, "n", slope.alias("slope"), F.when(fits, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
    )


# Beyond this many bandwidths a Gaussian kernel term underflows to exactly
# 0.0 in double precision (exp(-39^2 / 2) < 2^-1074), so skipping those grid
# points leaves every density bit-for-bit as the full sum.
EXACT_KERNEL_REACH = 39.0


def kernel_density(values: DataFrame, group: str, value: str, bandwidth: float = 0.03, points: int = 512,
                   view: tuple[float, float] | None = None, reach: float = EXACT_KERNEL_REACH,
                   materialize: bool = True) -> DataFrame:
    """Gaussian kernel density per group on one common grid, scaled to peak 1.

    The grid has ``points`` evenly spaced points from the smallest to the
    largest value over all groups. Each value is sent only to the grid
    points within ``reach`` bandwidths, and the kernel sums are aggregated
    per (group, point) with map-side partial sums, so the shuffle is at most
    groups x points rows per task. Groups with fewer than two values give no
    rows.
    """
    v = values.select(F.col(group).alias("_g"), F.col(value).alias("_x")).where(F.col("_x").isNotNull())
    if materialize:
        # the grid bounds and the kernel sums both read the values; write them
        # once to the shared checkpoint folder instead of computing them twice
        ensure_checkpoint_dir(values.sparkSession)
        v = v.checkpoint()
    bounds = v.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    last = points - 1
    step = (hi - lo) / F.lit(float(last))
    c = F.lit(reach * bandwidth)

    def grid_x(i: Column) -> Column:
        return F.when(i == F.lit(last), hi).otherwise(lo + i.cast("double") * step)

    first_i = F.when(step > 0, F.ceil(F.greatest(F.lit(0.0), (F.col("_x") - c - lo) / step)).cast("int")).otherwise(0)
    last_i = F.when(step > 0, F.floor(F.least(F.lit(float(last)), (F.col("_x") + c - lo) / step)).cast("int")).otherwise(last)
    spread = v.select("_g", "_x", F.explode(F.sequence(first_i, last_i)).alias("_i"))
    z = (grid_x(F.col("_i")) - F.col("_x")) / F.lit(bandwidth)
    sums = spread.groupBy("_g", "_i").agg(F.sum(F.exp(F.lit(-0.5) * z * z)).alias("_k"))

    sizes = v.groupBy("_g").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    grid = sizes.select("_g", "_n", F.explode(F.sequence(F.lit(0), F.lit(last))).alias("_i"))
    norm = F.col("_n") * F.lit(bandwidth * math.sqrt(2.0 * math.pi))
    dens = grid.join(sums, ["_g", "_i"], "left").select(
        "_g", "_i", (F.coalesce(F.col("_k"), F.lit(0.0)) / norm).alias("density")
    )
    peaks = dens.groupBy("_g").agg(F.max("density").alias("_peak"))
    out = dens.join(peaks, "_g").select(
        F.col("_g").alias(group),
        (F.col("_i") + 1).cast("int").alias("point"),
        grid_x(F.col("_i")).alias("x"),
        "density",
        F.try_divide(F.col("density"), F.col("_peak")).alias("scaled"),
    )
    if view is not None:
        out = out.withColumn("in_view", F.col("x").between(F.lit(view[0]), F.lit(view[1])))
    return out


def trimmed_limits(spark: SparkSession, values: DataFrame, keys: list[str], value: str, sigmas: float = 3.0) -> DataFrame:
    """Control limits m +- sigmas * s per group, trimmed until stable.

    Each round computes mean m and sample deviation s of the group's
    remaining values and drops those outside [m - sigmas*s, m + sigmas*s];
    a group stops when a round drops nothing or fewer than two values remain.
    Equal values have exactly that value as mean and no deviation.
    Output per group: center, lower, upper of its last round, n_kept,
    n_total and rounds.

    The rounds loop on the driver over a per-group state table (one row per
    group); each round is one distributed aggregate of the values that lie
    inside the group's cumulative bounds. Values and state are checkpointed
    so lineage does not grow with the rounds. Groups are numbered, as joins by
    one number send the driver about 1 MB a round, and joins by several columns 67 MB.
    """
    ensure_checkpoint_dir(spark)
    found = values.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull()).checkpoint()
    k = F.lit(sigmas)

    def moments(df: DataFrame, by: list[str]) -> DataFrame:
        equal = F.min("_v") == F.max("_v")
        return df.groupBy(*by).agg(
            F.count(F.lit(1)).alias("_n"),
            F.when(equal, F.min("_v")).otherwise(F.avg("_v")).alias("_m"),
            F.when(equal & (F.count(F.lit(1)) > 1), 0.0).otherwise(F.stddev_samp("_v")).alias("_s"),
        )

    first = moments(found, keys)
    state = first.select(
        F.monotonically_increasing_id().alias("_g"),
        *keys,
        F.col("_n").alias("n_total"),
        F.col("_n").alias("n_prev"),
        F.col("_m").alias("center"),
        F.col("_s").alias("sd"),
        (F.col("_m") - k * F.col("_s")).alias("lo"),
        (F.col("_m") + k * F.col("_s")).alias("hi"),
        F.lit(1).alias("rounds"),
        F.col("_s").isNull().alias("done"),
        F.col("_n").alias("n_kept"),
    ).checkpoint()
    numbers = state.select("_g", *(F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)))
    same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(keys)))
    vals = found.join(F.broadcast(numbers), same).select("_g", "_v").checkpoint()
    while not (active := state.where(~F.col("done"))).isEmpty():
        inside = vals.join(F.broadcast(active.select("_g", "lo", "hi")), "_g").where(
            (F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi"))
        )
        upd = state.join(F.broadcast(moments(inside, ["_g"])), "_g", "left").withColumn("_n", F.coalesce(F.col("_n"), F.lit(0)))
        stop = F.col("done") | (F.col("_n") == F.col("n_prev")) | (F.col("_n") < 2)
        state = upd.select(
            "_g",
            *keys,
            "n_total",
            F.when(stop, F.col("n_prev")).otherwise(F.col("_n")).alias("n_prev"),
            F.when(stop, F.col("center")).otherwise(F.col("_m")).alias("center"),
            F.when(stop, F.col("sd")).otherwise(F.col("_s")).alias("sd"),
            F.when(stop, F.col("lo")).otherwise(F.greatest("lo", F.col("_m") - k * F.col("_s"))).alias("lo"),
            F.when(stop, F.col("hi")).otherwise(F.least("hi", F.col("_m") + k * F.col("_s"))).alias("hi"),
            F.when(stop, F.col("rounds")).otherwise(F.col("rounds") + 1).alias("rounds"),
            stop.alias("done"),
            F.when(F.col("done"), F.col("n_kept")).otherwise(F.col("_n")).alias("n_kept"),
        ).checkpoint()
    return state.select(
        *keys,
        "center",
        (F.col("center") - k * F.col("sd")).alias("lower"),
        (F.col("center") + k * F.col("sd")).alias("upper"),
        F.col("n_kept").cast("long").alias("n_kept"),
        F.col("n_total").cast("long").alias("n_total"),
        F.col("rounds").cast("int").alias("rounds"),
    )

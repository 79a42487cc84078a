"""Lower quantiles per group: exact, and sketched for very large samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmon import config
from txmon.operators.asof import as_of


def _target_rank(n: Column, q: Column) -> Column:
    """Zero-based position of the lower quantile ``q`` among ``n`` sorted values."""
    return F.floor((n - F.lit(1)).cast("double") * q).cast("long")


def ranked(values: DataFrame, groups: list[str], value: str, count: str) -> DataFrame:
    """Adds ``_before``, the number of smaller entries in the row's group, where each row stands for ``count`` equal ones.

    Rows are sorted in ranges of groups and values, so a large group is spread over many tasks; each range counts its own
    rows and begins where the ranges before it end. The ranges are stored, since a repeated sampling could draw others.
    """
    placed = values.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sizes = placed.groupBy(*groups, "_range").agg(F.sum(count).alias("_size"))
    so_far = Window.partitionBy(*groups).orderBy("_range")
    starts = sizes.select(*groups, "_range", (F.sum("_size").over(so_far) - F.col("_size")).alias("_start"))
    own = Window.partitionBy(*groups, "_range").orderBy(value)
    return (placed.join(starts, [*groups, "_range"])
            .withColumn("_before", F.col("_start") + F.sum(count).over(own) - F.col(count)).drop("_range", "_start"))


def lower_quantiles(
    points: DataFrame,
    groups: list[str],
    value: str,
    percentiles: tuple[float, ...] = config.PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact lower quantiles: per group with ``n`` values, the value at zero-based position ``floor((n-1) q)``.

    Output: ``groups``, ``percentile``, ``threshold``. No built-in percentile matches this position rule, and
    ranking whole groups would put each group in one task. Instead a sketch brackets each target position
    between two observed values, one pass counts the values below and inside each bracket, and only the
    distinct values inside a bracket (about ``4 n / accuracy`` positions) are ranked. Ties collapse before the
    ranking, so a value repeated a billion times costs one row. If a bracket ever missed its target, all distinct
    values of that group are ranked, so the result is exact in every case. :func:`ranked` spreads that work over tasks,
    however large a group is. ``points`` is read three times; materialise it first when it is expensive.
    """
    width = 2.0 / accuracy
    probes = sorted({p for q in percentiles for p in (max(0.0, q - width), min(1.0, q + width))})
    pos = {p: i for i, p in enumerate(probes)}

    stats = points.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, probes, accuracy).alias("_probe"),
    )
    bounds = stats.select(
        *groups,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(q).alias("percentile"),
                        _target_rank(F.col("_n"), F.lit(q)).alias("_k"),
                        F.col("_probe")[pos[max(0.0, q - width)]].alias("_lo"),
                        F.col("_probe")[pos[min(1.0, q + width)]].alias("_hi"),
                    )
                    for q in percentiles
                ]
            )
        ).alias("_b"),
    ).select(*groups, "_b.*")

    v = F.col(value)
    counted = (
        points.join(bounds, groups)
        .groupBy(*groups, "percentile", "_k")
        .agg(
            F.sum(F.when(v < F.col("_lo"), 1).otherwise(0)).alias("_below"),
            F.sum(F.when((v >= F.col("_lo")) & (v <= F.col("_hi")), 1).otherwise(0)).alias("_inside"),
            F.first("_lo").alias("_lo"),
            F.first("_hi").alias("_hi"),
        )
        .withColumn("_ok", (F.col("_below") <= F.col("_k")) & (F.col("_k") < F.col("_below") + F.col("_inside")))
        .withColumn("_offset", F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)))
    )
    candidates = (
        points.join(counted, groups)
        .where(~F.col("_ok") | ((v >= F.col("_lo")) & (v <= F.col("_hi"))))
        .groupBy(*groups, "percentile", "_k", "_offset", value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    place = F.col("_k") - F.col("_offset") - F.col("_before")
    return ranked(candidates, [*groups, "percentile"], value, "_c").where((place >= 0) & (place < F.col("_c"))).select(
        *groups, "percentile", F.col(value).alias("threshold")
    )


def quantiles_without(
    points: DataFrame, groups: list[str], member: str, value: str, percentiles: tuple[float, ...] = config.PERCENTILES
) -> DataFrame:
    """Each group's lower quantiles with and without the values of each of its members.

    Output: ``groups``, ``member``, ``percentile``, ``own_points`` (the member's values), ``threshold`` and
    ``threshold_without``, which is NULL where no other member has values. The group is not ranked again for every member:
    a member's value lies before position ``k`` of the others' values if at most ``k`` of those are smaller. The number of
    such values, added to ``k``, is the position in the whole group, where the value is looked up. So the work grows with
    the number of values, and large groups and members are spread over tasks.
    """
    own = points.groupBy(*groups, member, value).agg(F.count(F.lit(1)).alias("_own")).checkpoint(eager=True)
    every = own.groupBy(*groups, value).agg(F.sum("_own").alias("_all"))
    placed = ranked(every, groups, value, "_all").checkpoint(eager=True)
    totals = placed.groupBy(*groups).agg(F.sum("_all").alias("_n"))
    sizes = own.groupBy(*groups, member).agg(F.sum("_own").alias("own_points")).join(totals, groups)

    smaller = placed.select(*groups, value, F.col("_before").alias("_smaller"))
    others = F.col("_smaller") - F.col("_before")
    rest = F.col("_n") - F.col("own_points")
    targets = [_target_rank(rest, F.lit(q)) for q in percentiles]
    passed = (
        ranked(own, [*groups, member], value, "_own").join(smaller, [*groups, value]).join(sizes, [*groups, member])
        .groupBy(*groups, member, "own_points", "_n")
        .agg(*[F.sum(F.when(others <= k, F.col("_own")).otherwise(0)).alias(f"_passed{i}") for i, k in enumerate(targets)])
    )
    asked = passed.select(*groups, member, "own_points", F.inline(F.array(*[
        F.struct(F.lit(q).alias("percentile"), F.when(rest > 0, k + F.col(f"_passed{i}")).alias("_position"))
        for i, (q, k) in enumerate(zip(percentiles, targets))])))
    without = as_of(asked, placed.select(*groups, F.col("_before").alias("_position"), F.col(value).alias("threshold_without")),
                    groups, "_position")

    whole = totals.select(*groups, F.inline(F.array(*[
        F.struct(F.lit(q).alias("percentile"), _target_rank(F.col("_n"), F.lit(q)).alias("_k")) for q in percentiles])))
    place = F.col("_k") - F.col("_before")
    thresholds = placed.join(whole, groups).where((place >= 0) & (place < F.col("_all"))).select(
        *groups, "percentile", F.col(value).alias("threshold"))
    return without.join(thresholds, [*groups, "percentile"]).select(
        *groups, member, "percentile", "own_points", "threshold", "threshold_without")


def approx_lower_quantiles(
    points: DataFrame,
    groups: list[str],
    value: str,
    percentiles: tuple[float, ...] = config.PERCENTILES,
    accuracy: int = 10_000,
    steps: int = 1_000,
) -> DataFrame:
    """Lower quantiles from one quantile sketch per group, built in one pass that combines before the shuffle.

    The sketch is read at ``steps`` evenly spaced ranks, and each percentile takes the one nearest to the middle of
    its target position. The rank error is at most ``1 / accuracy + 1 / (2 steps)`` of the group, which is less than
    one position, and so no error, in a group of fewer than ``steps`` values. All percentiles of a group come from
    the same sketch, so they never decrease as the percentile rises. NULL values are skipped.
    """
    ranks = [i / steps for i in range(steps + 1)]
    sketches = points.where(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(value, ranks, accuracy).alias("_at")
    )

    def answer(q: float) -> Column:
        middle = (_target_rank(F.col("_n"), F.lit(q)) + F.lit(0.5)) / F.col("_n")
        threshold = F.col("_at")[F.round(middle * steps).cast("int")]
        return F.struct(F.lit(q).alias("percentile"), threshold.alias("threshold"))

    return sketches.select(*groups, F.explode(F.array(*map(answer, percentiles))).alias("_q")).select(*groups, "_q.*")

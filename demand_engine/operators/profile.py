"""Profiles and the tables behind charts: means by group, statistics, histograms,
correlations and rates.

Global bounds (a histogram's range, a table's row count) are fetched as a few numbers
and inlined as literals, so no table is joined to a one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mean_by(df: DataFrame, by: str, value: str) -> DataFrame:
    """Rows and mean of ``value`` per ``by``."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(value).alias(f"mean_{value}")
    )


def profile_by_flag(
    df: DataFrame, by: str, flag: str, value: str, false_name: str, true_name: str
) -> DataFrame:
    """Mean of ``value`` per ``by``, one column per value of a boolean ``flag``."""
    return df.groupBy(by).agg(
        F.avg(F.when(~F.col(flag), F.col(value))).alias(false_name),
        F.avg(F.when(F.col(flag), F.col(value))).alias(true_name),
    )


def monthly_mean(df: DataFrame, ts: str, value: str) -> DataFrame:
    """Rows and mean of ``value`` per calendar month (its first day)."""
    return df.groupBy(F.trunc(F.to_date(F.col(ts)), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(value).alias(f"mean_{value}")
    )


def category_summary(df: DataFrame, by: str, value: str) -> DataFrame:
    """Count, mean and exact median per category, ranked by mean (ties by name)."""
    summary = (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(value).alias(f"mean_{value}"),
            F.median(F.col(value).cast("double")).alias(f"median_{value}"),
        )
    )
    w = Window.orderBy(F.col(f"mean_{value}").desc(), F.col(by).asc())
    return summary.withColumn("rank", F.row_number().over(w).cast("int"))


# Percentiles of ``describe``: the target's distribution in tenths and tails.
DESCRIBE_PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def describe(df: DataFrame, cols: list[str], percentiles=DESCRIBE_PERCENTILES) -> DataFrame:
    """Count, mean, sample std, min, exact percentiles and max per column.

    Percentiles interpolate linearly between the two nearest ranks (position
    ``q * (n - 1)``), like NumPy's default. Exact percentiles keep each column's
    distinct values per task; the inputs here are hourly tables.
    """
    exprs = []
    for c in cols:
        v = F.col(c).cast("double")
        exprs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.percentile(v, list(percentiles)).alias(f"{c}__pct"),
        ]
    agg = df.agg(*exprs)
    names = [f"p{int(round(q * 100)):02d}" for q in percentiles]
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            *[F.col(f"{c}__pct")[i].alias(n) for i, n in enumerate(names)],
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return agg.select(F.inline(F.array(*entries)))


def _bin_bounds(lo: Column, hi: Column, bins: int) -> tuple[Column, Column]:
    """Range of equal-width bins; a constant range is widened by 0.5 on each side."""
    same = lo == hi
    return (
        F.when(same, lo - 0.5).otherwise(lo),
        F.when(same, hi + 0.5).otherwise(hi),
    )


def histogram(
    df: DataFrame, value: str, bins: int, by: str | None = None
) -> DataFrame:
    """Equal-width histogram with shared edges, empty bins included.

    Bin ``b`` (1..bins) holds ``lower <= v < upper``; the last bin also holds the
    greatest value. With ``by``, counts are per value of ``by`` present, over edges
    shared by all groups. Columns: [by,] bin, lower, upper, rows.
    """
    values = df.where(F.col(value).isNotNull()).select(
        *([by] if by else []), F.col(value).cast("double").alias("v")
    )
    # The range is two numbers, fetched once and inlined as literals.
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if bounds["lo"] is None:
        lo_raw = hi_raw = F.lit(None).cast("double")
    else:
        lo_raw, hi_raw = F.lit(float(bounds["lo"])), F.lit(float(bounds["hi"]))
    lo, hi = _bin_bounds(lo_raw, hi_raw, bins)
    width = (hi - lo) / F.lit(bins)

    def lower_of(b: Column) -> Column:
        return lo + (b - 1).cast("double") * width

    def upper_of(b: Column) -> Column:
        return F.when(b == bins, hi).otherwise(lo + b.cast("double") * width)

    guess = F.least(F.greatest(F.floor((F.col("v") - lo) / width) + 1, F.lit(1)), F.lit(bins))
    # Correct the floating-point guess so that lower <= v < upper holds exactly.
    fixed = (
        F.when((guess > 1) & (F.col("v") < lower_of(guess)), guess - 1)
        .when((guess < bins) & (F.col("v") >= upper_of(guess)), guess + 1)
        .otherwise(guess)
    )
    keys = [by] if by else []
    counts = (
        values.withColumn("bin", fixed.cast("int"))
        .groupBy(*keys, "bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    if by:
        grid_base = values.select(by).distinct()
    else:
        grid_base = values.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).select()
    grid = grid_base.select(*keys, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    b = F.col("bin")
    return (
        grid.join(counts, [*keys, "bin"], "left")
        .select(
            *keys,
            b.cast("int").alias("bin"),
            lower_of(b).alias("lower"),
            upper_of(b).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
    )


def correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, pairwise-complete.

    Each row is unpivoted into one (a, b, x_a, x_b) entry per unordered column pair,
    entries with a missing value are dropped, and one grouped aggregation over the
    pair key gives the covariance and both standard deviations over exactly the
    complete rows. A constant column or fewer than two complete rows gives null, and
    ``r(a, b)`` and ``r(b, a)`` are the same value.
    """
    x = {c: F.col(c).cast("double") for c in cols}
    pairs = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), x[a].alias("xa"), x[b].alias("xb"))
        for i, a in enumerate(cols)
        for b in cols[i:]
    ]
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
    stats = (
        long.where(F.col("xa").isNotNull() & F.col("xb").isNotNull())
        .groupBy("a", "b")
        .agg(
            F.try_divide(
                F.covar_samp("xa", "xb"), F.stddev_samp("xa") * F.stddev_samp("xb")
            ).alias("r")
        )
    )
    names = F.array(*[F.lit(c) for c in cols])
    grid = df.sparkSession.range(1).select(F.explode(names).alias("a")).select(
        "a", F.explode(names).alias("b")
    )
    order = {c: i for i, c in enumerate(cols)}
    rank = F.create_map(*[v for c, i in order.items() for v in (F.lit(c), F.lit(i))])
    first = F.when(rank[F.col("a")] <= rank[F.col("b")], F.col("a")).otherwise(F.col("b"))
    second = F.when(rank[F.col("a")] <= rank[F.col("b")], F.col("b")).otherwise(F.col("a"))
    keyed = grid.select("a", "b", first.alias("_a"), second.alias("_b"))
    return keyed.join(
        stats.select(F.col("a").alias("_a"), F.col("b").alias("_b"), "r"), ["_a", "_b"], "left"
    ).select("a", "b", "r")


def approx_percentiles(
    df: DataFrame, by: str, value: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Exact row count and approximate percentiles of ``value`` per ``by``.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error about
    ``1 / accuracy``), so a group holding a third of all rows stays cheap.
    """
    names = [f"p{int(round(q * 100))}" for q in qs]
    return (
        df.groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.percentile_approx(F.col(value).cast("double"), list(qs), accuracy).alias("_p"),
        )
        .select(by, "hours", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value and each value's share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("rows") / total)


def rate_by(df: DataFrame, label: str, by: str) -> DataFrame:
    """Rows and positive rate per value of ``by``."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(label).cast("double")).alias("rate")
    )


def rate_by_indicators(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """Rows and positive rate among rows where each indicator equals 1."""
    exprs = []
    for c in cols:
        on = F.col(c) == 1
        exprs += [
            F.count_if(on).alias(f"{c}__rows"),
            F.avg(F.when(on, F.col(label).cast("double"))).alias(f"{c}__rate"),
        ]
    agg = df.agg(*exprs)
    entries = [
        F.struct(
            F.lit(c).alias("indicator"),
            F.col(f"{c}__rows").alias("rows"),
            F.col(f"{c}__rate").alias("rate"),
        )
        for c in cols
    ]
    return agg.select(F.inline(F.array(*entries)))

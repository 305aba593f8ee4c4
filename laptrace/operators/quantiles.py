"""Exact quantiles of groups of any size.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer.  Here a sketch first brackets each wanted rank; then values below a
bracket are only counted, and just the values inside it are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The sketch is off by at most one in ``ACCURACY`` ranks; brackets leave ten times that on both sides.
ACCURACY = 10_000
MARGIN = 10


def exact_quantiles(
    values: DataFrame, by: list[str], probs: list[float], value: str = "value", accuracy: int = ACCURACY
) -> DataFrame:
    """``quantiles`` (array, linear between ranks) and ``n`` (values present) per group with any value.

    Rank ``p * (n - 1)`` counts from 0; nulls are skipped.
    """
    vals = values.filter(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    reach = MARGIN / accuracy

    edges = [max(p - reach, 0.0) for p in probs] + [min(p + reach, 1.0) for p in probs]
    brackets = vals.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", edges, accuracy).alias("_edges"),
    )
    # In a small group the margin is less than the two ranks a quantile lies between, so all of it is ordered.
    small = F.col("n") * reach < 2
    brackets = brackets.select(
        *by,
        "n",
        *[F.when(small | F.lit(p <= reach), F.col("_min")).otherwise(F.col("_edges")[i]).alias(f"_low{i}") for i, p in enumerate(probs)],
        *[
            F.when(small | F.lit(p >= 1 - reach), F.col("_max")).otherwise(F.col("_edges")[len(probs) + i]).alias(f"_high{i}")
            for i, p in enumerate(probs)
        ],
    )
    v = F.col("_v")
    # One entry per wanted rank: the value if inside the bracket, null if below it, none if above.
    entries = [
        F.when(v <= F.col(f"_high{i}"), F.struct(F.lit(i).alias("i"), F.when(v >= F.col(f"_low{i}"), v).alias("v")))
        for i in range(len(probs))
    ]
    counted = (
        vals.join(brackets, by)
        .select(*by, "n", F.inline(F.array_compact(F.array(*entries))))
        .groupBy(*by, "n", "i", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    in_order = Window.partitionBy(*by, "i").orderBy(F.col("v").asc_nulls_first())
    rank = F.array(*[F.lit(float(p)) for p in probs])[F.col("i")] * (F.col("n") - 1)
    ranked = counted.withColumn("upto", F.sum("c").over(in_order)).withColumn("rank", rank)
    found = ranked.groupBy(*by, "n", "i", "rank").agg(
        F.min(F.when(F.col("upto") > F.floor("rank"), F.col("v"))).alias("a"),
        F.min(F.when(F.col("upto") > F.ceil("rank"), F.col("v"))).alias("b"),
        F.coalesce(F.max(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).alias("below"),
    )
    inside = (F.col("below") <= F.floor("rank")) & F.col("b").isNotNull()
    between = F.col("a") + (F.col("b") - F.col("a")) * (F.col("rank") - F.floor("rank"))
    q = F.when(inside, between).otherwise(F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
    return (
        found.select(*by, "n", "i", q.alias("q"))
        .groupBy(*by, "n")
        .agg(F.array(*[F.max(F.when(F.col("i") == i, F.col("q"))) for i in range(len(probs))]).alias("quantiles"))
    )

"""What is bought together: how categories attract each other, and bundles of three products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def category_affinity(weights: DataFrame, category_links: DataFrame) -> DataFrame:
    """How often products of one category lead to products of another, and the lift over chance.

    Pairs are summed by (category, target) before they meet the target's
    categories, so a best-seller brings one row for each category and not one for
    each pair.  Lift is frequency * T / (F * G): T over all pairs, F over those
    from ``category``, G over those to ``bought_with``.
    """
    start = category_links.select(F.col("product_id").alias("src"), "category")
    end = category_links.select(F.col("product_id").alias("dst"), F.col("category").alias("bought_with"))
    outgoing = weights.join(start, "src").groupBy("category", "dst").agg(F.sum("frequency").alias("f"))
    incoming = weights.groupBy("dst").agg(F.sum("frequency").alias("f")).join(end, "dst")
    together = outgoing.join(end, "dst").groupBy("category", "bought_with").agg(F.sum("f").alias("frequency"))
    from_sums = outgoing.groupBy("category").agg(F.sum("f").cast("double").alias("_from"))
    to_sums = incoming.groupBy("bought_with").agg(F.sum("f").cast("double").alias("_to"))
    total = weights.agg(F.sum("frequency").cast("double")).scalar()
    return (together.join(from_sums, "category").join(to_sums, "bought_with")
            .select("category", "bought_with", "frequency",
                    (F.col("frequency") * total / (F.col("_from") * F.col("_to"))).alias("lift")))


def product_bundles(strong_edges: DataFrame) -> DataFrame:
    """All sets of three products of which every two are strongly bought together.

    Each link is kept at the end with fewer links (ties by id).  No product then
    keeps more than the square root of twice the number of links, however popular
    it is, so pairing the links that one product keeps stays small; a pair is a
    bundle if its other two products are linked as well.
    """
    links = (strong_edges.where("src <> dst")
             .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
             .agg(F.sum("frequency").alias("f")))
    degrees = (links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id")
               .agg(F.count(F.lit(1)).alias("degree")))
    a, b = (degrees.select(F.col("id").alias(end), F.struct("degree", "id").alias(f"_{end}")) for end in "ab")
    kept = links.join(a, "a").join(b, "b").select(
        F.least("_a", "_b").alias("low"), F.greatest("_a", "_b").alias("high"), "f")
    first = kept.select("low", F.col("high").alias("middle"), F.col("f").alias("f1"))
    second = kept.select("low", "high", F.col("f").alias("f2"))
    closing = kept.select(F.col("low").alias("middle"), "high", F.col("f").alias("f3"))
    ids = F.array_sort(F.array("low.id", "middle.id", "high.id"))
    return (first.join(second, "low").where(F.col("middle") < F.col("high")).join(closing, ["middle", "high"])
            .select(ids[0].alias("product_a"), ids[1].alias("product_b"), ids[2].alias("product_c"),
                    (F.col("f1") + F.col("f2") + F.col("f3")).alias("frequency")))

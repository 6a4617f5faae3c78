"""Graph vertices and edges from the staged membership, review and link tables.

Every edge operator keeps only edges whose endpoints exist.  Endpoint checks are
``left_semi`` joins, which never multiply rows and let Spark choose a broadcast
or a shuffle from the measured size of the product table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from productgraph.functions.dates import parse_review_date


def product_ids(products: DataFrame) -> DataFrame:
    return products.select("product_id").where(F.col("product_id").isNotNull())


def link_groups(group_members: DataFrame, products: DataFrame) -> DataFrame:
    """Product-to-group edges of catalog products; exact repeats collapse."""
    return (group_members.select("product_id", "group_name")
            .join(product_ids(products), "product_id", "left_semi")
            .distinct())


def link_categories(category_members: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct product-to-category edges of catalog products (names case-sensitive)."""
    return (category_members.select("product_id", "category")
            .join(product_ids(products), "product_id", "left_semi")
            .distinct())


def normalize_review_dates(reviews: DataFrame) -> DataFrame:
    """Every review row with its date text parsed; impossible dates become NULL."""
    return reviews.select("product_id", "customer_id",
                          parse_review_date(F.col("review_date")).alias("review_date"),
                          "rating", "votes", "helpful")


def link_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Typed review edges of catalog products; repeats stay as parallel edges."""
    return normalize_review_dates(reviews.join(product_ids(products), "product_id", "left_semi"))


def link_similar(similar_links: DataFrame, products: DataFrame) -> DataFrame:
    """Similar edges resolved from target ASIN to product id; unknown targets vanish.

    Repeated input rows stay repeated and self links are kept.
    """
    targets = products.select(F.col("asin").alias("similar_asin"), F.col("product_id").alias("dst")) \
        .where(F.col("similar_asin").isNotNull())
    return (similar_links.join(product_ids(products), "product_id", "left_semi")
            .join(targets, "similar_asin", "inner")
            .select(F.col("product_id").alias("src"), "dst"))


def pair_counts(edges: DataFrame) -> DataFrame:
    """Rows per directed (src, dst) pair; repeats and self-loops count like any row."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("frequency"))


def keep_known_endpoints(weights: DataFrame, ids: DataFrame) -> DataFrame:
    """Pairs whose src and dst are both in ``ids`` (a ``product_id`` column)."""
    return (weights.join(ids.withColumnRenamed("product_id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("product_id", "dst"), "dst", "left_semi")
            .select("src", "dst", "frequency"))


def copurchase_frequency(copurchase_edges: DataFrame, products: DataFrame) -> DataFrame:
    """Directed pair weights over all snapshots, between catalog products.

    The count is a map-side combined aggregate, so a hot target never reaches a
    single task as raw rows.
    """
    return keep_known_endpoints(pair_counts(copurchase_edges), product_ids(products))


def strong_copurchases(weights: DataFrame, min_frequency: int = 2) -> DataFrame:
    """Pairs bought together at least ``min_frequency`` times."""
    return weights.where(F.col("frequency") >= F.lit(int(min_frequency)))


def copurchase_changes(copurchase_edges: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs that each snapshot has and the one before it lacks (added), or the reverse (dropped).

    Snapshots follow each other in text order.  They are few, so numbering them
    is a small table; a pair's history is at most one row for each of them.
    """
    order = Window.orderBy("snapshot")
    snapshots = copurchase_edges.select("snapshot").distinct().select(
        "snapshot", F.row_number().over(order).alias("number"), F.lead("snapshot").over(order).alias("following"))
    ids = product_ids(products)
    held = (copurchase_edges.select("snapshot", "src", "dst").distinct()
            .join(ids.withColumnRenamed("product_id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("product_id", "dst"), "dst", "left_semi")
            .join(snapshots, "snapshot"))
    history = Window.partitionBy("src", "dst").orderBy("number")
    held = held.select("*", F.lag("number").over(history).alias("before"), F.lead("number").over(history).alias("after"))
    added = F.when((F.col("number") > 1) & ~F.col("before").eqNullSafe(F.col("number") - 1),
                   F.struct("snapshot", F.lit("added").alias("change")))
    dropped = F.when(F.col("following").isNotNull() & ~F.col("after").eqNullSafe(F.col("number") + 1),
                     F.struct(F.col("following").alias("snapshot"), F.lit("dropped").alias("change")))
    return (held.select("src", "dst", F.explode(F.array_compact(F.array(added, dropped))).alias("event"))
            .select("event.snapshot", "src", "dst", "event.change"))


def merge_weights(existing: DataFrame, delta_edges: DataFrame) -> DataFrame:
    """Additive upsert of pair weights: new pairs are inserted, known pairs add the delta count.

    One union and one aggregate: a full outer merge in a single shuffle.
    """
    delta = pair_counts(delta_edges.select("src", "dst"))
    return (existing.select("src", "dst", "frequency").unionByName(delta)
            .groupBy("src", "dst").agg(F.sum("frequency").cast("long").alias("frequency")))


def entity_vertices(group_members: DataFrame, category_members: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct group names, category names and reviewer ids, over all rows."""
    groups = group_members.select(F.lit("group").alias("kind"), F.col("group_name").alias("name"))
    categories = category_members.select(F.lit("category").alias("kind"), F.col("category").alias("name"))
    reviewers = reviews.select(F.lit("reviewer").alias("kind"), F.col("customer_id").alias("name"))
    return groups.unionByName(categories).unionByName(reviewers).where(F.col("name").isNotNull()).distinct()


def group_vertices(group_members: DataFrame) -> DataFrame:
    return group_members.select("group_name").where(F.col("group_name").isNotNull()).distinct()


def category_vertices(category_members: DataFrame) -> DataFrame:
    return category_members.select("category").where(F.col("category").isNotNull()).distinct()


def customer_vertices(reviews: DataFrame) -> DataFrame:
    return reviews.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()

"""Delta load, storage and rescoring jobs.

Each job takes ``(spark, tables_dir)`` and an optional ``out_dir``; without
one, output goes under the session's shared checkpoint folder, keyed by the
input folder.  Jobs overwrite their own output tables, so a rerun after a stop
produces the same tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productgraph import schemas
from productgraph.operators import audit, scoring
from productgraph.operators import graph as g
from productgraph.operators.rescoring import changed_sources, rescore
from productgraph.plans.graph import CatalogGraph
from productgraph.session import job_dir, reliable_checkpoint
from productgraph.sources import catalog_dump as dump
from productgraph.sources import staging_csv
from productgraph.sources.edge_lists import EDGE_FILE_PREFIX, read_delta_edges as delta_edges
from productgraph.sources.storage import latest_version, read_stored, version_path, write_keyed
from productgraph.sources.tables import load_catalog_tables, read_table, snapshot_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.catalog_lines(read_table(spark, tables_dir, "raw_lines"))


# Parsing views of the delta dump ------------------------------------------------

def catalog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.catalog_records(_lines(spark, tables_dir))


def parse_delta_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.parse_groups(_lines(spark, tables_dir))


def parse_delta_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.parse_categories(_lines(spark, tables_dir))


def parse_delta_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.parse_similar(_lines(spark, tables_dir))


def parse_delta_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The delta's reviews; lines too short to be one are quarantined as ``review_rejects`` with the staged delta."""
    lines = _lines(spark, tables_dir)
    write_keyed(dump.review_rejects(lines), f"{out_dir or job_dir(spark, 'delta_catalog', tables_dir)}/review_rejects",
                DELTA_PARTS["review_rejects"][1])
    return dump.parse_reviews(lines)


def review_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump.review_rejects(_lines(spark, tables_dir))


def read_delta_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delta_edges(read_table(spark, tables_dir, "raw_lines"))


# Delta catalog load ---------------------------------------------------------------

DELTA_PARTS = {
    "products": (dump.parse_products, ["product_id"]),
    "groups": (dump.parse_groups, ["product_id"]),
    "categories": (dump.parse_categories, ["product_id", "category"]),
    "similar": (dump.parse_similar, ["product_id", "position"]),
    "reviews": (dump.parse_reviews, ["product_id", "file_name", "line_no"]),
    "review_rejects": (dump.review_rejects, ["file_name", "line_no"]),
}


def load_delta_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the delta dump once and stage every part of each record as a table.

    Writes products, groups, categories, similar links, reviews and the
    rejected review lines (quarantine) under ``out_dir``, overwriting, and
    returns the staged products.
    """
    root = out_dir or job_dir(spark, "delta_catalog", tables_dir)
    lines = reliable_checkpoint(_lines(spark, tables_dir))
    for part, (parse, key) in DELTA_PARTS.items():
        write_keyed(parse(lines), f"{root}/{part}", key)
    return read_stored(spark, f"{root}/products")


def _delta_product_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "raw_lines").where(F.col("file_name").startswith(dump.CATALOG_FILE_PREFIX))
    text = dump.strip(F.col("line"))
    return (lines.where(text.startswith("Id:"))
            .select(F.regexp_extract(text, r"^Id:\s*([+-]?\d{1,18})\s*$", 1).alias("_id"))
            .where(F.col("_id") != "").select(F.col("_id").cast("long").alias("product_id")).distinct())


# Co-purchase delta merge ------------------------------------------------------------

MERGE_PARTS = ["pairs", "applied", "products"]
SCORE_PARTS = ["rounds", "pairs"]


def merge_copurchase_delta(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the delta edge files to the co-purchase weights, each file at most once.

    State is versioned under ``out_dir``: the counts of all pairs ever named,
    the delta files already counted, and the delta products seen.  A pair whose
    product isn't known yet is kept with its count, and shows as soon as a later
    delta or the catalog brings the product; so the weights don't depend on
    whether deltas come one by one or together, or in which order.  A run adds
    what is new as the next version; with nothing new it only reads the state,
    so reruns and restarts never count a delta twice.
    """
    root = out_dir or snapshot_dir(spark, "copurchase_weights", tables_dir, ("copurchase_edges",))
    current = latest_version(spark, root, MERGE_PARTS)
    tables = load_catalog_tables(spark, tables_dir)
    if current is None:
        pairs = g.pair_counts(tables.copurchase_edges)
        applied = spark.createDataFrame([], "file_name string")
        products = spark.createDataFrame([], "product_id long")
    else:
        pairs, applied, products = (read_stored(spark, version_path(root, current, part)) for part in MERGE_PARTS)
    new_files = reliable_checkpoint(tables.raw_lines.where(F.col("file_name").startswith(EDGE_FILE_PREFIX))
                                    .select("file_name").distinct().join(applied, "file_name", "left_anti"))
    new_products = reliable_checkpoint(_delta_product_ids(spark, tables_dir).join(products, "product_id", "left_anti"))
    if current is None or not (new_files.isEmpty() and new_products.isEmpty()):
        delta = delta_edges(tables.raw_lines).join(new_files, "file_name", "left_semi")
        current = (current or 0) + 1
        write_keyed(g.merge_weights(pairs, delta), version_path(root, current, "pairs"), ["src", "dst"])
        write_keyed(applied.unionByName(new_files), version_path(root, current, "applied"))
        write_keyed(products.unionByName(new_products), version_path(root, current, "products"))
        pairs, _, products = (read_stored(spark, version_path(root, current, part)) for part in MERGE_PARTS)
    return g.keep_known_endpoints(pairs, g.product_ids(tables.products).unionByName(products).distinct())


def refresh_scores_with_delta(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rescore the catalog with the delta products, reviews and co-purchase pairs; replace the stored scores.

    The pairs and the scores of every round are kept as a new version beside the
    stored scores, so that the next refresh only rescores what changed since.
    """
    root = out_dir or job_dir(spark, "catalog_graph", tables_dir)
    tables = load_catalog_tables(spark, tables_dir)
    lines = reliable_checkpoint(_lines(spark, tables_dir))
    delta_products = dump.parse_products(lines)
    products = (tables.products.select("product_id", "asin", "title", "salesrank", "avg_rating")
                .unionByName(delta_products).dropDuplicates(["product_id"]))
    reviews = (g.normalize_review_dates(tables.reviews)
               .unionByName(dump.parse_reviews(lines).drop("line_no", "file_name")))
    linked = reviews.join(g.product_ids(products), "product_id", "left_semi")
    weights = merge_copurchase_delta(spark, tables_dir, out_dir and f"{out_dir}/copurchase_weights")
    strong = reliable_checkpoint(g.strong_copurchases(weights))
    intrinsic = reliable_checkpoint(scoring.intrinsic_cents(products, linked))
    current = latest_version(spark, f"{root}/score_state", SCORE_PARTS)
    if current is None:
        rounds = rescore(None, intrinsic, strong)
    else:
        before, pairs = (read_stored(spark, version_path(f"{root}/score_state", current, part)) for part in SCORE_PARTS)
        rounds = rescore(before, intrinsic, strong, changed_sources(pairs, strong))
    for part, table, key in zip(SCORE_PARTS, (rounds, strong), ("product_id", "src")):
        write_keyed(table, version_path(f"{root}/score_state", (current or 0) + 1, part), [key])
    write_keyed(rounds.select("product_id", (F.get("rounds", F.lit(0)) / 100.0).alias("intrinsic_score"),
                              (F.element_at("rounds", -1) / 100.0).alias("total_score")),
                f"{root}/product_scores", ["product_id"])
    return read_stored(spark, f"{root}/product_scores", schemas.PRODUCT_SCORES)


# Graph build ------------------------------------------------------------------------

def build_catalog_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the scored product graph; returns the product scores.

    Stored under ``out_dir`` (overwriting): vertex tables products, groups,
    categories, reviewers; edge tables product_groups, product_categories,
    reviews, similar, copurchases with dangling endpoints removed; score
    tables product_scores and reviewer_scores; and the load audit
    graph_counts.  Every table is laid out by its lookup key; products can also
    be found by ASIN and reviews by customer or year (`productgraph.plans.lookups`).
    """
    root = out_dir or job_dir(spark, "catalog_graph", tables_dir)
    store_graph(CatalogGraph.from_dir(spark, tables_dir), root)
    return read_stored(spark, f"{root}/product_scores", schemas.PRODUCT_SCORES)


def store_graph(graph: CatalogGraph, root: str) -> None:
    """Write every table of ``graph`` under ``root``, as `build_catalog_graph` describes.

    Edges and reviewer scores are read from there once they are written, by
    ``graph`` too, so that scoring and the audit don't derive them again.
    """
    t, spark = graph.tables, graph.products.sparkSession
    write_keyed(graph.products.select("product_id", "asin", "title", "salesrank", "avg_rating"),
                f"{root}/products", ["product_id"], lookups=["asin"])
    write_keyed(g.group_vertices(t.group_members), f"{root}/groups", ["group_name"])
    write_keyed(g.category_vertices(t.category_members), f"{root}/categories", ["category"])
    write_keyed(g.customer_vertices(t.reviews), f"{root}/reviewers", ["customer_id"])
    write_keyed(graph.group_links, f"{root}/product_groups", ["group_name", "product_id"])
    write_keyed(graph.category_links, f"{root}/product_categories", ["category", "product_id"])
    write_keyed(graph.review_edges.withColumn("review_year", F.year("review_date")), f"{root}/reviews", ["product_id"],
                lookups=["customer_id"], folders="review_year")
    graph.review_edges = read_stored(spark, f"{root}/reviews").drop("review_year")
    write_keyed(graph.similar_edges, f"{root}/similar", ["src"])
    write_keyed(graph.copurchase_weights, f"{root}/copurchases", ["src", "dst"])
    graph.copurchase_weights = read_stored(spark, f"{root}/copurchases")
    write_keyed(graph.scores, f"{root}/product_scores", ["product_id"])
    write_keyed(graph.reviewer_scores, f"{root}/reviewer_scores", ["customer_id"])
    graph.reviewer_scores = read_stored(spark, f"{root}/reviewer_scores")
    counts = audit.graph_counts(graph.products, graph.copurchase_weights, graph.strong_edges,
                                graph.review_edges, graph.reviewer_scores)
    write_keyed(counts, f"{root}/graph_counts")


def apply_catalog_delta(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Join a delta load to the catalog, rescore everything and store the merged graph.

    The graph's tables lie under ``out_dir`` as `build_catalog_graph` stores
    them, with the staged delta (rejected review lines among it) in ``delta``
    and the applied edge files recorded with the co-purchase weights.  All
    tables are made from the staged inputs, so a rerun or restart adds nothing
    twice.  Returns one row per product: what is linked to it, and its score.
    """
    root = out_dir or job_dir(spark, "applied_delta", tables_dir)
    load_delta_catalog(spark, tables_dir, f"{root}/delta")
    delta = {part: read_stored(spark, f"{root}/delta/{part}") for part in DELTA_PARTS}
    tables = load_catalog_tables(spark, tables_dir)
    merged = replace(
        tables,
        products=tables.products.unionByName(delta["products"]).dropDuplicates(["product_id"]),
        group_members=tables.group_members.unionByName(delta["groups"]),
        category_members=tables.category_members.unionByName(delta["categories"]),
        similar_links=tables.similar_links.unionByName(delta["similar"].drop("position")),
        reviews=tables.reviews.unionByName(delta["reviews"].drop("file_name", "line_no")
                                           .withColumn("review_date", F.col("review_date").cast("string"))))
    graph = CatalogGraph(merged)
    graph.copurchase_weights = merge_copurchase_delta(spark, tables_dir, out_dir and f"{out_dir}/copurchase_weights")
    store_graph(graph, root)
    stored = load_stored_graph(spark, root)
    asins = merged.products.select(F.col("asin").alias("similar_asin")).distinct()
    count = F.count(F.lit(1))
    parts = [
        stored["product_groups"].groupBy("product_id").agg(F.count("group_name").alias("groups")),
        stored["product_categories"].groupBy("product_id").agg(F.count("category").alias("categories")),
        merged.similar_links.join(asins, "similar_asin", "left_semi").groupBy("product_id").agg(count.alias("similar")),
        stored["reviews"].groupBy("product_id").agg(count.alias("reviews")),
        stored["copurchases"].groupBy(F.col("src").alias("product_id")).agg(
            count.alias("copurchased"), F.sum("frequency").alias("frequency")),
    ]
    new = delta["products"].select("product_id", F.lit(True).alias("from_delta")).distinct()
    out = stored["product_scores"].select("product_id", "total_score").join(new, "product_id", "left")
    for part in parts:
        out = out.join(part, "product_id", "left")
    return out.fillna(False, ["from_delta"]).fillna(0).select(
        "product_id", "from_delta", "groups", "categories", "similar", "reviews", "copurchased", "frequency", "total_score")


def load_stored_graph(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables ``build_catalog_graph`` stored under ``root``."""
    names = ["products", "groups", "categories", "reviewers", "product_groups", "product_categories", "reviews",
             "similar", "copurchases", "product_scores", "reviewer_scores", "graph_counts"]
    return {n: read_stored(spark, f"{root}/{n}") for n in names}


# CSV staging round trip ---------------------------------------------------------------

def stage_catalog_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five staged tables as headered CSV folders, read them back and check them.

    Raises if any table does not come back row for row and value for value.
    Returns (table_name, row_count) after the round trip.
    """
    root = out_dir or job_dir(spark, "staging_csv", tables_dir)
    t = load_catalog_tables(spark, tables_dir)
    sources = {
        "product_data": t.products,
        "product_groups": t.group_members,
        "product_categories": t.category_members,
        "product_similar": t.similar_links,
        "product_reviews": t.reviews,
    }
    counts = []
    for table, df in sources.items():
        cols = staging_csv.STAGING_TABLES[table][1]
        path = f"{root}/{table}"
        rows = staging_csv.write_csv(df, table, path)
        if not staging_csv.same_rows(df.select(*cols), staging_csv.read_csv(spark, table, path)):
            raise ValueError(f"CSV round trip changed table {table}")
        counts.append((table, rows))
    return spark.createDataFrame(counts, "table_name string, row_count long")

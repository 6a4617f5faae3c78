"""The derived product graph of a set of staged tables, built lazily and once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productgraph import schemas
from productgraph.functions.dates import may_fall_between
from productgraph.operators import graph as g
from productgraph.operators import scoring
from productgraph.sources.storage import materialized
from productgraph.sources.tables import CatalogTables, load_catalog_tables, snapshot_dir

# Inputs the product scores depend on.
SCORE_INPUTS = ("catalog_products", "product_reviews", "copurchase_edges")


class CatalogGraph:
    """Vertices, checked edges and scores derived from ``CatalogTables``.

    Each property is a lazy DataFrame; ``scores`` runs the iterative scoring
    (with checkpoints) the first time it is used.  A graph read from a folder
    stores its product scores once per snapshot of the score inputs (keyed by
    a digest of their files), so every job over the same tables reuses one
    scoring run instead of repeating it.
    """

    def __init__(self, tables: CatalogTables, tables_dir: str | None = None):
        self.tables = tables
        self.tables_dir = tables_dir

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "CatalogGraph":
        return cls(load_catalog_tables(spark, tables_dir), tables_dir)

    @property
    def products(self) -> DataFrame:
        return self.tables.products

    @cached_property
    def group_links(self) -> DataFrame:
        return g.link_groups(self.tables.group_members, self.products)

    @cached_property
    def category_links(self) -> DataFrame:
        return g.link_categories(self.tables.category_members, self.products)

    @cached_property
    def review_edges(self) -> DataFrame:
        return g.link_reviews(self.tables.reviews, self.products)

    def review_edges_between(self, start, end) -> DataFrame:
        """Review edges whose date may fall in [start, end].

        The window is tested on the raw date text first, where the Parquet scan
        can use it; the exact test on the parsed date still follows.
        """
        window = may_fall_between(F.col("review_date"), start, end)
        reviews = self.tables.reviews
        return g.link_reviews(reviews.where(window) if window is not None else reviews, self.products)

    @cached_property
    def similar_edges(self) -> DataFrame:
        return g.link_similar(self.tables.similar_links, self.products)

    @cached_property
    def copurchase_weights(self) -> DataFrame:
        return g.copurchase_frequency(self.tables.copurchase_edges, self.products)

    @cached_property
    def strong_edges(self) -> DataFrame:
        return g.strong_copurchases(self.copurchase_weights)

    def _computed_scores(self) -> DataFrame:
        return scoring.product_scores(self.products, self.review_edges, self.strong_edges)

    @cached_property
    def scores(self) -> DataFrame:
        if self.tables_dir is None:
            return self._computed_scores()
        spark = self.products.sparkSession
        path = snapshot_dir(spark, "product_scores", self.tables_dir, SCORE_INPUTS)
        return materialized(spark, path, self._computed_scores, ["product_id"], schemas.PRODUCT_SCORES)

    @cached_property
    def reviewer_scores(self) -> DataFrame:
        return scoring.reviewer_scores(self.review_edges)

"""Results do not depend on the number of shuffle partitions."""

from collections import Counter

import pytest

from productgraph.operators import scoring
from productgraph.plans import queries
from productgraph.plans.graph import CatalogGraph


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")

    def use(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
    yield use
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_scores_for_any_partition_count(spark, odd_dir, partitions):
    results = []
    for n in (2, 9):
        partitions(n)
        graph = CatalogGraph.from_dir(spark, odd_dir)
        results.append(rows(scoring.product_scores(graph.products, graph.review_edges, graph.strong_edges)))
    assert results[0] == results[1]

import os

import pyarrow as pa

from productgraph.operators.scoring import propagate_cents
from productgraph.plans.graph import CatalogGraph
from productgraph.plans.ingest import store_graph


def test_scoring_derives_its_edges_once(spark):
    derived = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            derived.add(batch.num_rows)
            yield pa.record_batch(batch.columns, ["src", "dst", "frequency"])

    edges = spark.createDataFrame([(1, 2, 2), (2, 1, 3), (3, 1, 2)], "src long, dst long, frequency long")
    intrinsic = spark.createDataFrame([(1, 100), (2, 200), (3, 0)], "product_id long, cents long")
    scores = propagate_cents(intrinsic, edges.mapInArrow(counted, edges.schema), iterations=1)
    assert {tuple(r) for r in scores.collect()} == {(1, 200), (2, 250), (3, 50)}
    assert derived.value == 3


def test_a_stored_graph_goes_on_from_its_tables(spark, small_dir, tmp_path):
    graph = CatalogGraph.from_dir(spark, small_dir)
    store_graph(graph, str(tmp_path))
    for table, stored in (("copurchases", graph.copurchase_weights), ("reviews", graph.review_edges),
                          ("reviewer_scores", graph.reviewer_scores)):
        assert all(os.path.join(str(tmp_path), table) in path for path in stored.inputFiles())
    fresh = CatalogGraph.from_dir(spark, small_dir)
    assert graph.review_edges.schema.names == fresh.review_edges.schema.names
    assert graph.review_edges.exceptAll(fresh.review_edges).isEmpty()
    assert fresh.review_edges.exceptAll(graph.review_edges).isEmpty()

"""Approximate summaries against exact answers, within their stated error bounds."""

import os
from bisect import bisect_left, bisect_right

import pytest

from productgraph.plans import sketches
from productgraph.plans.graph import CatalogGraph


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def linked(spark, mid_dir):
    graph = CatalogGraph.from_dir(spark, mid_dir)
    groups = graph.group_links.select("product_id", "group_name").distinct()
    return graph.review_edges.join(groups, "product_id").select("group_name", "customer_id", "helpful").collect()


def test_distinct_reviewers_within_bound(spark, mid_dir, linked):
    exact = {}
    for r in linked:
        exact.setdefault(r.group_name, set()).add(r.customer_id)
    got = {r.group_name: r.reviewers for r in sketches.approx_distinct_reviewers(spark, mid_dir).collect()}
    assert set(exact) <= set(got)
    for group, ids in exact.items():
        n = len(ids)
        assert abs(got[group] - n) <= (0.05 * n if n >= 1000 else 50), group


def test_helpful_quantiles_within_one_percent_of_rank(spark, mid_dir, linked):
    values = {}
    for r in linked:
        if r.helpful is not None:
            values.setdefault(r.group_name, []).append(r.helpful)
    got = {r.group_name: (r.p50, r.p90) for r in sketches.approx_helpful_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(values)
    for group, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9), got[group]):
            lo, hi = bisect_left(vs, v), bisect_right(vs, v) - 1
            assert lo <= hi, (group, q, v)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n - 1, (group, q, v)


def test_heavy_copurchase_targets(spark, mid_dir):
    edges = spark.read.parquet(os.path.join(mid_dir, "copurchase_edges.parquet")).select("dst").collect()
    total = len(edges)
    exact = {}
    for r in edges:
        exact[r.dst] = exact.get(r.dst, 0) + 1
    got = {r.dst: r.estimated_count for r in sketches.approx_top_copurchase_targets(spark, mid_dir).collect()}
    assert {d for d, c in exact.items() if c >= 0.001 * total} == set(got)
    for d, est in got.items():
        assert exact[d] <= est <= exact[d] + 0.0001 * total

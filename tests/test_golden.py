"""The hand-worked four-product catalog through ingest, scoring and the catalog queries."""

import pytest

import golden
from productgraph.plans import ingest, queries as q


@pytest.fixture(scope="module")
def gdir(spark, tmp_path_factory):
    return golden.write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_parse_products(spark, gdir):
    got = {r.product_id: r for r in ingest.load_delta_catalog(spark, gdir).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    assert (got[0].title, got[0].salesrank, got[0].avg_rating) == ("", None, 0.0)
    assert got[1].title == "Tides: A Field Guide" and got[1].avg_rating == 4.5
    assert got[2].title == 'Harbour Songs, "Live"'
    assert got[3].salesrank is None


def test_parse_groups_categories_similar(spark, gdir):
    assert rows(ingest.parse_delta_groups(spark, gdir), "product_id", "group_name") == [
        (1, "Book"), (2, "Music"), (3, "Book")]
    cats = rows(ingest.parse_delta_categories(spark, gdir), "product_id", "category")
    assert cats == sorted([(1, "Books"), (1, "Science"), (1, "General"), (1, "Travel"), (2, "Music"),
                           (2, "General"), (3, "Books"), (3, "Science")])
    assert rows(ingest.parse_delta_similar(spark, gdir), "product_id", "position", "similar_asin") == [
        (1, 1, "B000000013"), (1, 2, "B000000012"), (1, 3, "ZZZZZZZZZZ"), (3, 1, "0000000011")]


def test_parse_reviews_and_rejects(spark, gdir):
    reviews = rows(ingest.parse_delta_reviews(spark, gdir), "product_id", "customer_id", "rating", "helpful")
    assert reviews == [(1, "CA", 5, 7), (1, "CB", 3, 0), (2, "CA", 4, 0), (2, "CA", 4, 63)]
    rejects = ingest.review_rejects(spark, gdir).collect()
    assert len(rejects) == 1 and rejects[0].product_id == 2 and rejects[0].line.startswith("2005-7-2")


def test_records(spark, gdir):
    recs = rows(ingest.catalog_records(spark, gdir), "product_id", "first_line", "line_count")
    assert [r[0] for r in recs] == [0, 1, 2, 3]
    assert recs[0][1] == 4 and recs[0][2] == 4


def test_copurchase_frequency(spark, gdir):
    assert rows(q.copurchase_frequency(spark, gdir), "src", "dst", "frequency") == [
        (1, 2, 3), (1, 3, 2), (2, 1, 2), (3, 1, 1)]


def test_scores(spark, gdir):
    got = {r.product_id: (r.intrinsic_score, r.total_score) for r in q.propagate_scores(spark, gdir).collect()}
    assert got == {0: (0.0, 0.0), 1: (48.0, 90.05), 2: (96.0, 140.7), 3: (0.0, 0.0)}


def test_reviewer_scores(spark, gdir):
    assert rows(q.reviewer_scores(spark, gdir), "customer_id", "score") == [("CA", 8.0), ("CB", 0.0)]


def test_link_similar(spark, gdir):
    assert rows(q.link_similar(spark, gdir), "src", "dst") == [(1, 2), (1, 3), (3, 1)]

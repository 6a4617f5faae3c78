"""A four-product catalog, made up for the tests, with answers worked out by hand."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from productgraph import schemas

# Invented catalog dump: a preamble, a discontinued product, CRLF-free text.
DUMP = """# preamble, ignored
Total items: 4

Id:   0
ASIN: 0000000010
  discontinued product

Id:   1
ASIN: 0000000011
  title: Tides: A Field Guide
  group: Book
  salesrank: 120
  similar: 3  B000000013  B000000012  ZZZZZZZZZZ
  categories: 2
   |Books[1]|Science[10]|General[100]
   |Books[1]|Travel[11]|General[101]
  reviews: total: 2  downloaded: 2  avg rating: 4.5
    2005-6-28  cutomer: CA  rating: 5  votes:  10  helpful:   7
    2005-7-6  cutomer: CB  rating: 3  votes:   2  helpful:   0

Id:   2
ASIN: B000000012
  title: Harbour Songs, "Live"
  group: Music
  salesrank: 45
  similar: 0
  categories: 1
   |[2]|Music[3]|General[102]
  reviews: total: 3  downloaded: 3  avg rating: 4
    2005-7-1  cutomer: CA  rating: 4  votes:  70  helpful:  63
    2005-7-7  cutomer: CA  rating: 4  votes:   1  helpful:   0
    2005-7-2  cutomer: CC  rating: 4

Id:   3
ASIN: B000000013
  title: Tides: A Field Guide
  group: Book
  similar: 1  0000000011
  categories: 1
   |Books[1]|Science[10]
  reviews: total: 0  downloaded: 0  avg rating: 0
"""

SNAPSHOTS = {
    "0302": [(1, 2), (1, 3), (2, 1), (1, 99)],
    "0312": [(1, 2), (1, 3), (1, 99)],
    "0505": [(1, 2), (2, 1)],
    "0601": [(3, 1)],
}

PRODUCTS = [
    (0, "0000000010", "", None, 0.0),
    (1, "0000000011", "Tides: A Field Guide", 120, 4.5),
    (2, "B000000012", 'Harbour Songs, "Live"', 45, 4.0),
    (3, "B000000013", "Tides: A Field Guide", None, 0.0),
]
GROUPS = [(1, "Book"), (2, "Music"), (3, "Book")]
CATEGORIES = [(1, "Books"), (1, "Science"), (1, "General"), (1, "Travel"), (2, "Music"), (2, "General"),
              (3, "Books"), (3, "Science")]
SIMILAR = [(1, "B000000013"), (1, "B000000012"), (1, "ZZZZZZZZZZ"), (3, "0000000011")]
REVIEWS = [
    (1, "CA", "2005-6-28", 5, 10, 7),
    (1, "CB", "2005-7-6", 3, 2, 0),
    (2, "CA", "2005-7-1", 4, 70, 63),
    (2, "CA", "2005-7-7", 4, 1, 0),
]
SEARCHES = [(1, "The BEST sci-fi, $5!"), (2, "What?"), (3, "")]
REQUESTS = [
    (1, "2024-03-01 00:00:00", "common_products", "Books|General", "total_score", "DESC", 1, 21, 0.0),
    (2, "2024-03-01 00:01:00", "common_products", "General", "total_score", "DESC", 1, 21, 0.0),
    (3, "2024-03-01 00:02:00", "common_products", "Books|Music", "total_score", "DESC", 1, 21, 0.0),
    (4, "2024-03-01 00:03:00", "group", "Book", "salesrank", "ASC", 1, 21, 0.0),
    (5, "2024-03-01 00:04:00", "group", "Book", "salesrank", "DESC", 1, 21, 0.0),
    (6, "2024-03-01 00:05:00", "category_search", "boks", "total_score", "DESC", 1, 21, 0.0),
    (7, "2024-03-01 00:06:00", "category_search", "b", "total_score", "DESC", 1, 21, 0.0),
    (8, "2024-03-01 00:07:00", "product", "0000000011", "helpful_desc", "DESC", 1, 21, 0.0),
    (9, "2024-03-01 00:08:00", "product", "B000000013", "rating_asc", "DESC", 1, 21, 0.0),
    (10, "2024-03-01 00:09:00", "user_reviews", "CA", "total_score", "DESC", 1, 21, 0.0),
    (11, "2024-03-01 00:10:00", "group", "Book", "salesrank", "ASC", 0, 21, 0.0),
]


def raw_lines() -> list[tuple]:
    rows, line_id = [], 0
    for no, line in enumerate(DUMP.split("\n")[:-1], start=1):
        rows.append((line_id, "catalog-delta-000.txt", no, line))
        line_id += 1
    for tag, pairs in SNAPSHOTS.items():
        lines = ["# made-up co-purchase pairs", ""] + [f"{a}\t{b}" for a, b in pairs]
        for no, line in enumerate(lines, start=1):
            rows.append((line_id, f"edges{tag}-delta-000.txt", no, line))
            line_id += 1
    return rows


def write_tables(spark: SparkSession, root: str) -> str:
    """Write the golden catalog as staged Parquet tables under ``root``."""
    import datetime as dt

    edges = [(tag, a, b) for tag, pairs in SNAPSHOTS.items() for a, b in pairs]
    requests = [(r[0], dt.datetime.fromisoformat(r[1]), *r[2:]) for r in REQUESTS]
    data = {
        "catalog_products": PRODUCTS, "group_members": GROUPS, "category_members": CATEGORIES,
        "similar_links": SIMILAR, "product_reviews": REVIEWS, "copurchase_edges": edges,
        "raw_lines": raw_lines(), "search_queries": SEARCHES, "api_requests": requests,
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, schemas.INPUT_TABLES[name]).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(root, f"{name}.parquet"))
    return root

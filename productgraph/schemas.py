"""Declared schemas of every input and stored table.

Schemas are always declared, never inferred: ASINs may be all digits with
leading zeros, and staged text must keep empty strings apart from NULLs.
"""

from pyspark.sql import types as T

L, S, D, I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


CATALOG_PRODUCTS = _schema(("product_id", L), ("asin", S), ("title", S), ("salesrank", L), ("avg_rating", D))
GROUP_MEMBERS = _schema(("product_id", L), ("group_name", S))
CATEGORY_MEMBERS = _schema(("product_id", L), ("category", S))
SIMILAR_LINKS = _schema(("product_id", L), ("similar_asin", S))
PRODUCT_REVIEWS = _schema(("product_id", L), ("customer_id", S), ("review_date", S), ("rating", I),
                          ("votes", I), ("helpful", I))
COPURCHASE_EDGES = _schema(("snapshot", S), ("src", L), ("dst", L))
RAW_LINES = _schema(("line_id", L), ("file_name", S), ("line_no", L), ("line", S))
SEARCH_QUERIES = _schema(("query_id", L), ("text", S))
API_REQUESTS = _schema(("request_id", L), ("requested_at", T.TimestampType()), ("route", S), ("arg", S),
                       ("sort_by", S), ("sort_order", S), ("page", I), ("per_page", I), ("min_rating", D))
TRENDING_REQUESTS = _schema(("request_id", L), ("start_date", T.DateType()), ("end_date", T.DateType()))
EMBEDDINGS = _schema(("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I))
QUERY_VECTORS = _schema(("query_id", L), ("embedding", T.ArrayType(T.FloatType())))
CATALOG_VECTORS = _schema(("kind", S), ("name", S), ("embedding", T.ArrayType(T.FloatType())))

INPUT_TABLES = {
    "catalog_products": CATALOG_PRODUCTS,
    "group_members": GROUP_MEMBERS,
    "category_members": CATEGORY_MEMBERS,
    "similar_links": SIMILAR_LINKS,
    "product_reviews": PRODUCT_REVIEWS,
    "copurchase_edges": COPURCHASE_EDGES,
    "raw_lines": RAW_LINES,
    "search_queries": SEARCH_QUERIES,
    "api_requests": API_REQUESTS,
    "trending_requests": TRENDING_REQUESTS,
    "embeddings": EMBEDDINGS,
    "query_vectors": QUERY_VECTORS,
    "catalog_vectors": CATALOG_VECTORS,
}

REVIEW_EDGES = _schema(("product_id", L), ("customer_id", S), ("review_date", T.DateType()), ("rating", I),
                       ("votes", I), ("helpful", I))
COPURCHASE_WEIGHTS = _schema(("src", L), ("dst", L), ("frequency", L))
PRODUCT_SCORES = _schema(("product_id", L), ("intrinsic_score", D), ("total_score", D))
REVIEWER_SCORES = _schema(("customer_id", S), ("score", D))
SCORE_ROUNDS = _schema(("product_id", L), ("rounds", T.ArrayType(L)))
SCORE_HISTORY = _schema(("snapshot", S), ("product_id", L), ("total_score", D))

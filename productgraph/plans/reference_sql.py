"""DuckDB SQL stating what many of the queries return, used to check the Spark jobs.

The SQL runs over the staged tables registered as views under their table
names.  It states each answer the plain way (for example a ``row_number``
over every request), which is easy to read but not how the Spark jobs scale.
"""

from __future__ import annotations

from productgraph.functions.text import STOP_WORDS

SCORE_ROUNDS = 5

# Linked tables and scores in integer cents, shared by the statements below.
GRAPH_CTES = """
prod AS (SELECT product_id FROM catalog_products),
rev AS (
    SELECT product_id, customer_id, try_strptime(review_date, '%Y-%m-%d')::DATE AS review_date,
           rating, votes, helpful
    FROM product_reviews WHERE product_id IN (SELECT product_id FROM prod)),
glinks AS (SELECT DISTINCT product_id, group_name FROM group_members WHERE product_id IN (SELECT product_id FROM prod)),
clinks AS (SELECT DISTINCT product_id, category FROM category_members WHERE product_id IN (SELECT product_id FROM prod)),
stats AS (SELECT product_id, avg(rating) AS m, coalesce(sum(helpful), 0) AS h FROM rev GROUP BY product_id),
intr AS (
    SELECT p.product_id,
           CASE WHEN s.m IS NULL THEN 0
                ELSE CAST(round(round(pow(2.0, s.m) * log2(1 + s.h), 2) * 100) AS BIGINT) END AS i
    FROM prod p LEFT JOIN stats s USING (product_id)),
freq AS (
    SELECT src, dst, count(*) AS frequency FROM copurchase_edges
    WHERE src IN (SELECT product_id FROM prod) AND dst IN (SELECT product_id FROM prod)
    GROUP BY src, dst),
strong AS (SELECT src, dst, frequency FROM freq WHERE frequency >= 2),
t0 AS (SELECT product_id, i AS t FROM intr),
""" + "".join(f"""t{k + 1} AS (
    SELECT x.product_id,
           x.i + coalesce((sum(e.frequency * p.t) + sum(e.frequency)) // (2 * sum(e.frequency)), 0) AS t
    FROM intr x LEFT JOIN strong e ON e.src = x.product_id LEFT JOIN t{k} p ON p.product_id = e.dst
    GROUP BY x.product_id, x.i),
""" for k in range(SCORE_ROUNDS)) + f"""scores AS (
    SELECT x.product_id, x.i / 100.0 AS intrinsic_score, t.t / 100.0 AS total_score
    FROM intr x JOIN t{SCORE_ROUNDS} t USING (product_id)),
rscores AS (
    SELECT customer_id,
           round(sum(CASE WHEN helpful <= 0 THEN 0.0 ELSE least(5.0, log2(1 + helpful)) END), 6) AS score
    FROM rev WHERE helpful IS NOT NULL GROUP BY customer_id),
scored AS (
    SELECT p.product_id, p.title, p.asin, p.avg_rating, p.salesrank, s.total_score
    FROM catalog_products p JOIN scores s USING (product_id))
"""


def _with(body: str) -> str:
    return "WITH " + GRAPH_CTES + body


LINK_GROUPS_SQL = _with("SELECT product_id, group_name FROM glinks")
LINK_CATEGORIES_SQL = _with("SELECT product_id, category FROM clinks")
LINK_REVIEWS_SQL = _with("SELECT * FROM rev")
NORMALIZE_REVIEW_DATES_SQL = """
SELECT product_id, customer_id, try_strptime(review_date, '%Y-%m-%d')::DATE AS review_date, rating, votes, helpful
FROM product_reviews"""
LINK_SIMILAR_SQL = _with("""
SELECT s.product_id AS src, p.product_id AS dst
FROM similar_links s JOIN catalog_products p ON p.asin = s.similar_asin
WHERE s.product_id IN (SELECT product_id FROM prod)""")
COPURCHASE_FREQUENCY_SQL = _with("SELECT src, dst, frequency FROM freq")
STRONG_COPURCHASES_SQL = _with("SELECT src, dst, frequency FROM strong")
ENTITY_VERTICES_SQL = """
SELECT DISTINCT 'group' AS kind, group_name AS name FROM group_members WHERE group_name IS NOT NULL
UNION SELECT DISTINCT 'category', category FROM category_members WHERE category IS NOT NULL
UNION SELECT DISTINCT 'reviewer', customer_id FROM product_reviews WHERE customer_id IS NOT NULL"""
INTRINSIC_SCORES_SQL = _with("SELECT product_id, intrinsic_score FROM scores")
PROPAGATE_SCORES_SQL = _with("SELECT product_id, intrinsic_score, total_score FROM scores")
REVIEWER_SCORES_SQL = _with("SELECT customer_id, score FROM rscores")
TOP_REVIEWERS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY score DESC, customer_id) AS INTEGER) AS rank, customer_id, score
FROM rscores ORDER BY score DESC, customer_id LIMIT 10""")
TRENDING_PRODUCTS_SQL = _with("""
, counts AS (
    SELECT product_id, count(*) AS review_count FROM rev
    WHERE review_date BETWEEN DATE '2005-06-28' AND DATE '2005-07-06' GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY c.review_count DESC, s.total_score DESC, c.product_id) AS INTEGER) AS rank,
       c.product_id, s.asin, s.title, c.review_count, s.total_score
FROM counts c JOIN scored s USING (product_id)
ORDER BY c.review_count DESC, s.total_score DESC, c.product_id LIMIT 10""")
TRENDING_PRODUCTS_BY_REQUEST_SQL = _with("""
, ranked AS (
    SELECT q.request_id, r.product_id, count(*) AS review_count, any_value(s.total_score) AS total_score,
           row_number() OVER (PARTITION BY q.request_id
                              ORDER BY count(*) DESC, any_value(s.total_score) DESC, r.product_id) AS rank
    FROM trending_requests q JOIN rev r ON r.review_date BETWEEN q.start_date AND q.end_date
    JOIN scores s USING (product_id) GROUP BY q.request_id, r.product_id)
SELECT request_id, rank, product_id, asin, title, review_count, total_score
FROM ranked JOIN catalog_products USING (product_id) WHERE rank <= 10""")
RECOMMEND_FOR_REVIEWERS_SQL = _with("""
, seen AS (SELECT DISTINCT customer_id, product_id FROM rev),
reached AS (
    SELECT customer_id, e.dst AS product_id, sum(e.frequency) AS strength
    FROM seen JOIN strong e ON e.src = seen.product_id GROUP BY ALL),
ranked AS (
    SELECT c.*, s.total_score,
           row_number() OVER (PARTITION BY customer_id ORDER BY strength DESC, total_score DESC, product_id) AS rank
    FROM reached c ANTI JOIN seen USING (customer_id, product_id) JOIN scores s USING (product_id))
SELECT customer_id, rank, product_id, asin, title, strength, total_score
FROM ranked JOIN catalog_products USING (product_id) WHERE rank <= 10""")
COPURCHASE_CHANGES_SQL = """
WITH snaps AS (SELECT snapshot, lead(snapshot) OVER (ORDER BY snapshot) AS later
               FROM (SELECT DISTINCT snapshot FROM copurchase_edges)),
held AS (SELECT DISTINCT snapshot, src, dst FROM copurchase_edges
         WHERE src IN (SELECT product_id FROM catalog_products) AND dst IN (SELECT product_id FROM catalog_products))
SELECT s.later AS snapshot, src, dst, 'dropped' AS change
FROM held h JOIN snaps s USING (snapshot)
WHERE s.later IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM held x WHERE x.snapshot = s.later AND x.src = h.src AND x.dst = h.dst)
UNION ALL
SELECT h.snapshot, src, dst, 'added'
FROM held h JOIN snaps s ON s.later = h.snapshot
WHERE NOT EXISTS (SELECT 1 FROM held x WHERE x.snapshot = s.snapshot AND x.src = h.src AND x.dst = h.dst)"""
APPROX_TOP_COPURCHASE_TARGETS_SQL = """
SELECT dst, count(*) AS estimated_count FROM copurchase_edges GROUP BY dst
HAVING count(*) >= 0.001 * (SELECT count(*) FROM copurchase_edges)"""
GROUP_LEADERBOARD_SQL = _with("""
, ranked AS (
    SELECT g.group_name, s.product_id, s.title, s.total_score,
           row_number() OVER (PARTITION BY g.group_name ORDER BY s.total_score DESC, s.product_id) AS rank
    FROM glinks g JOIN scored s USING (product_id))
SELECT group_name, CAST(rank AS INTEGER) AS rank, product_id, title, total_score FROM ranked WHERE rank <= 10""")
CATEGORY_LEADERBOARD_SQL = _with("""
, ranked AS (
    SELECT c.category, s.product_id, s.title, s.total_score,
           row_number() OVER (PARTITION BY c.category ORDER BY s.total_score DESC, s.product_id) AS rank
    FROM clinks c JOIN scored s USING (product_id))
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, title, total_score FROM ranked WHERE rank <= 10""")
REVIEWER_ACTIVITY_BY_MONTH_SQL = _with("""
SELECT date_trunc('month', review_date)::DATE AS month, count(*) AS reviews, count(DISTINCT customer_id) AS reviewers,
       avg(rating) AS mean_rating, sum(helpful) AS helpful_sum
FROM rev WHERE review_date IS NOT NULL GROUP BY 1""")
GRAPH_COUNTS_SQL = _with("""
SELECT 'products' AS metric, (SELECT count(*) FROM catalog_products) AS value
UNION ALL SELECT 'copurchase_edges', (SELECT count(*) FROM freq)
UNION ALL SELECT 'strong_sources', (SELECT count(DISTINCT src) FROM strong)
UNION ALL SELECT 'scorable_reviewers', (SELECT count(DISTINCT customer_id) FROM rev WHERE helpful IS NOT NULL)
UNION ALL SELECT 'scored_reviewers', (SELECT count(*) FROM rscores)""")

# Catalog pages: one ordered list per request, NULL largest, ties by product id.
_PAGE_ORDER = """
    CASE WHEN asc_ AND k <> 'title' THEN num END ASC NULLS LAST,
    CASE WHEN NOT asc_ AND k <> 'title' THEN num END DESC NULLS FIRST,
    CASE WHEN asc_ AND k = 'title' THEN title END ASC NULLS LAST,
    CASE WHEN NOT asc_ AND k = 'title' THEN title END DESC NULLS FIRST,
    product_id"""


def _page_sql(route: str, members: str, extra: str) -> str:
    return _with(f"""
, req AS (
    SELECT request_id, arg, min_rating, page, per_page,
           CASE WHEN sort_by IN ('total_score', 'title', 'avg_rating', 'salesrank') THEN sort_by
                ELSE 'total_score' END AS k,
           coalesce(sort_order = 'ASC', false) AS asc_
    FROM api_requests WHERE route = '{route}'),
members AS ({members}),
cand AS (
    SELECT r.request_id, r.page, r.per_page, r.k, r.asc_, s.*,
           CASE r.k WHEN 'total_score' THEN s.total_score WHEN 'avg_rating' THEN s.avg_rating
                    WHEN 'salesrank' THEN CAST(s.salesrank AS DOUBLE) END AS num
    FROM req r JOIN members m ON m.request_id = r.request_id JOIN scored s ON s.product_id = m.product_id
    WHERE s.avg_rating >= r.min_rating),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {_PAGE_ORDER}) AS position FROM cand)
SELECT request_id, position, product_id, title, asin, total_score, avg_rating{extra}
FROM ranked
WHERE page >= 1 AND position BETWEEN (page - 1) * per_page + 1 AND page * per_page""")


_GROUP_MEMBERS = "SELECT r.request_id, g.product_id FROM req r JOIN glinks g ON g.group_name = r.arg"
_CATEGORY_MEMBERS = "SELECT r.request_id, c.product_id FROM req r JOIN clinks c ON c.category = r.arg"
_COMMON_MEMBERS = """
    SELECT request_id, product_id FROM (
        SELECT r.request_id, c.product_id, count(DISTINCT c.category) AS n, len(list_distinct(string_split(r.arg, '|'))) AS need
        FROM req r CROSS JOIN unnest(list_distinct(string_split(r.arg, '|'))) AS u(name)
        JOIN clinks c ON c.category = u.name
        WHERE r.arg IS NOT NULL AND r.arg <> ''
        GROUP BY r.request_id, c.product_id, r.arg) WHERE n = need"""

BROWSE_GROUP_SQL = _page_sql("group", _GROUP_MEMBERS, "")
BROWSE_CATEGORY_SQL = _page_sql("category", _CATEGORY_MEMBERS, ", salesrank")
PRODUCTS_IN_ALL_CATEGORIES_SQL = _page_sql("common_products", _COMMON_MEMBERS, ", salesrank")


def _count_sql(route: str, members: str, where: str = "") -> str:
    return _with(f"""
, req AS (SELECT request_id, arg, min_rating, per_page FROM api_requests WHERE route = '{route}' {where}),
members AS ({members}),
totals AS (
    SELECT r.request_id, count(DISTINCT m.product_id) AS total
    FROM req r JOIN members m ON m.request_id = r.request_id JOIN catalog_products p ON p.product_id = m.product_id
    WHERE p.avg_rating >= r.min_rating GROUP BY r.request_id)
SELECT r.request_id, coalesce(t.total, 0) AS total,
       CAST(ceil(coalesce(t.total, 0) / r.per_page) AS BIGINT) AS pages
FROM req r LEFT JOIN totals t USING (request_id)""")


GROUP_COUNTS_SQL = _count_sql("group", _GROUP_MEMBERS)
CATEGORY_COUNTS_SQL = _count_sql("category", _CATEGORY_MEMBERS)
ALL_CATEGORIES_COUNT_SQL = _count_sql("common_products", _COMMON_MEMBERS, "AND arg IS NOT NULL AND arg <> ''")

LIST_GROUPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY group_name) AS INTEGER) AS position, group_name
FROM (SELECT DISTINCT group_name FROM group_members WHERE group_name IS NOT NULL)"""
LIST_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category) AS INTEGER) AS position, category
FROM (SELECT DISTINCT category FROM category_members WHERE category IS NOT NULL)"""

_PRODUCT_REQUESTS = """
, preq AS (
    SELECT r.request_id, r.sort_by, p.product_id
    FROM api_requests r JOIN catalog_products p ON p.asin = r.arg WHERE r.route = 'product')"""

LOOKUP_PRODUCTS_SQL = _with(_PRODUCT_REQUESTS + """
SELECT q.request_id, s.product_id, s.asin, s.title, s.salesrank, s.avg_rating, s.total_score
FROM preq q JOIN scored s USING (product_id)""")
CATEGORIES_OF_PRODUCT_SQL = _with(_PRODUCT_REQUESTS + """
SELECT q.request_id, c.category FROM preq q JOIN clinks c USING (product_id)""")
SIMILAR_PRODUCTS_SQL = _with(_PRODUCT_REQUESTS + """
, edges AS (
    SELECT s.product_id AS src, p.product_id AS dst
    FROM similar_links s JOIN catalog_products p ON p.asin = s.similar_asin
    WHERE s.product_id IN (SELECT product_id FROM prod))
SELECT q.request_id,
       row_number() OVER (PARTITION BY q.request_id ORDER BY n.total_score DESC, n.product_id) AS rank,
       n.asin, n.title, n.total_score
FROM preq q JOIN edges e ON e.src = q.product_id JOIN scored n ON n.product_id = e.dst""")
COPURCHASED_PRODUCTS_SQL = _with(_PRODUCT_REQUESTS + """
SELECT q.request_id,
       row_number() OVER (PARTITION BY q.request_id ORDER BY e.frequency DESC, e.dst) AS rank,
       n.asin, n.title, e.frequency
FROM preq q JOIN strong e ON e.src = q.product_id JOIN catalog_products n ON n.product_id = e.dst""")
PRODUCT_REVIEWS_SORTED_SQL = _with(_PRODUCT_REQUESTS + """
, ordered AS (
    SELECT q.request_id, r.*,
           CASE WHEN q.sort_by IN ('helpful_asc', 'helpful_desc', 'rating_asc', 'rating_desc', 'date_asc', 'date_desc')
                THEN q.sort_by ELSE 'helpful_desc' END AS o
    FROM preq q JOIN rev r USING (product_id))
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY
           CASE WHEN o = 'helpful_asc' THEN helpful END ASC NULLS LAST,
           CASE WHEN o = 'helpful_desc' THEN helpful END DESC NULLS FIRST,
           CASE WHEN o = 'rating_asc' THEN rating END ASC NULLS LAST,
           CASE WHEN o = 'rating_desc' THEN rating END DESC NULLS FIRST,
           CASE WHEN o = 'date_asc' THEN review_date END ASC NULLS LAST,
           CASE WHEN o = 'date_desc' THEN review_date END DESC NULLS FIRST,
           customer_id ASC NULLS LAST, review_date ASC NULLS LAST, rating ASC NULLS LAST,
           votes ASC NULLS LAST, helpful ASC NULLS LAST) AS rank,
       customer_id, review_date, rating, votes, helpful
FROM ordered""")

PRODUCT_DETAIL_SQL = _with(_PRODUCT_REQUESTS + """
, wanted AS (SELECT DISTINCT product_id FROM preq),
cats AS (
    SELECT product_id, list(category ORDER BY category) AS categories
    FROM clinks WHERE product_id IN (SELECT product_id FROM wanted) GROUP BY product_id),
sim AS (
    SELECT s.product_id,
           list(struct_pack(asin := n.asin, title := n.title, total_score := n.total_score)
                ORDER BY n.total_score DESC, n.asin) AS similar
    FROM similar_links s JOIN catalog_products t ON t.asin = s.similar_asin JOIN scored n ON n.product_id = t.product_id
    WHERE s.product_id IN (SELECT product_id FROM wanted)
    GROUP BY s.product_id),
cop AS (
    SELECT e.src AS product_id,
           list(struct_pack(asin := n.asin, title := n.title, frequency := e.frequency)
                ORDER BY e.frequency DESC, n.asin) AS copurchased
    FROM strong e JOIN catalog_products n ON n.product_id = e.dst
    WHERE e.src IN (SELECT product_id FROM wanted) GROUP BY e.src),
revs AS (
    SELECT product_id,
           list(struct_pack(customer_id := customer_id, review_date := review_date, rating := rating,
                            votes := votes, helpful := helpful)
                ORDER BY helpful DESC NULLS FIRST, customer_id ASC NULLS LAST, review_date ASC NULLS LAST,
                         rating ASC NULLS LAST, votes ASC NULLS LAST) AS reviews
    FROM rev WHERE product_id IN (SELECT product_id FROM wanted) GROUP BY product_id)
SELECT q.request_id, q.product_id, s.asin, s.title, s.total_score,
       coalesce(c.categories, []) AS categories, coalesce(m.similar, []) AS similar,
       coalesce(o.copurchased, []) AS copurchased, coalesce(v.reviews, []) AS reviews
FROM preq q JOIN scored s USING (product_id)
LEFT JOIN cats c USING (product_id) LEFT JOIN sim m USING (product_id)
LEFT JOIN cop o USING (product_id) LEFT JOIN revs v USING (product_id)""")

REVIEWER_PROFILE_SQL = _with("""
, req AS (SELECT request_id, arg AS customer_id FROM api_requests WHERE route = 'user_reviews')
SELECT r.request_id, r.customer_id,
       r.customer_id IS NOT NULL AND r.customer_id IN (SELECT customer_id FROM product_reviews) AS found,
       CASE WHEN r.customer_id IN (SELECT customer_id FROM product_reviews) THEN s.score ELSE 0.0 END AS score
FROM req r LEFT JOIN rscores s USING (customer_id)""")
REVIEWER_TOP_REVIEWS_SQL = _with("""
, req AS (SELECT request_id, arg AS customer_id FROM api_requests WHERE route = 'user_reviews'),
ranked AS (
    SELECT q.request_id, r.*, row_number() OVER (PARTITION BY q.request_id ORDER BY
           r.helpful DESC NULLS FIRST, r.product_id, r.review_date ASC NULLS LAST, r.rating ASC NULLS LAST,
           r.votes ASC NULLS LAST) AS rank
    FROM req q JOIN rev r USING (customer_id))
SELECT x.request_id, CAST(x.rank AS INTEGER) AS rank, p.asin, p.title, x.helpful, x.rating, x.review_date
FROM ranked x JOIN catalog_products p USING (product_id) WHERE x.rank <= 10""")

EMBEDDABLE_PRODUCTS_SQL = """
SELECT product_id, asin, title FROM catalog_products
WHERE asin IS NOT NULL AND title IS NOT NULL AND regexp_matches(title, '\\S')"""
DEDUPE_TITLES_SQL = """
SELECT title, arg_max(asin, product_id) AS asin, max(product_id) AS product_id
FROM catalog_products WHERE asin IS NOT NULL AND title IS NOT NULL AND regexp_matches(title, '\\S')
GROUP BY title"""

READ_DELTA_EDGES_SQL = """
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t
    FROM raw_lines WHERE starts_with(file_name, 'edges')),
tok AS (SELECT *, regexp_split_to_array(t, '\\s+') AS parts FROM l WHERE t <> '' AND NOT starts_with(t, '#'))
SELECT file_name, line_no, regexp_extract(file_name, 'edges(\\d{4})', 1) AS snapshot,
       CAST(parts[1] AS BIGINT) AS src, CAST(parts[2] AS BIGINT) AS dst
FROM tok WHERE regexp_matches(parts[1], '^[+-]?\\d+$') AND regexp_matches(coalesce(parts[2], ''), '^[+-]?\\d+$')"""

_RECORD_LINES = """
WITH l AS (
    SELECT file_name, line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t
    FROM raw_lines WHERE starts_with(file_name, 'catalog-delta-')),
m AS (SELECT *, max(CASE WHEN starts_with(t, 'Id:') THEN line_no END)
          OVER (PARTITION BY file_name ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS first_line FROM l),
ids AS (SELECT file_name, line_no AS first_line,
               CAST(nullif(regexp_extract(t, '^Id:\\s*(\\d+)', 1), '') AS BIGINT) AS product_id
        FROM l WHERE starts_with(t, 'Id:')),
rl AS (SELECT m.*, ids.product_id FROM m JOIN ids USING (file_name, first_line))
"""
CATALOG_RECORDS_SQL = _RECORD_LINES + """
SELECT product_id, file_name, first_line, count(*) AS line_count FROM rl GROUP BY ALL"""
REVIEW_REJECTS_SQL = _RECORD_LINES + """
SELECT file_name, line_no, product_id, t AS line FROM rl
WHERE contains(t, 'cutomer:') AND len(regexp_split_to_array(t, '\\s+')) < 9"""
PARSE_DELTA_GROUPS_SQL = _RECORD_LINES + """
SELECT product_id, arg_max(trim(split_part(substr(t, 7), ':', 1)), line_no) AS group_name
FROM rl WHERE starts_with(t, 'group:') GROUP BY file_name, first_line, product_id"""

PARSE_DELTA_CATEGORIES_SQL = _RECORD_LINES + """,
lv AS (SELECT product_id, unnest(string_split(substr(t, 2), '|')) AS level FROM rl WHERE starts_with(t, '|'))
SELECT DISTINCT product_id, regexp_replace(split_part(level, '[', 1), '^\\s+|\\s+$', '', 'g') AS category
FROM lv WHERE contains(level, '[') AND regexp_replace(split_part(level, '[', 1), '^\\s+|\\s+$', '', 'g') <> ''"""
PARSE_DELTA_SIMILAR_SQL = _RECORD_LINES + """,
sim AS (SELECT product_id, arg_max(t, line_no) AS t FROM rl WHERE starts_with(t, 'similar:')
        GROUP BY file_name, first_line, product_id),
tok AS (SELECT product_id,
               regexp_split_to_array(regexp_replace(substr(t, 9), '^\\s+|\\s+$', '', 'g'), '\\s+') AS parts
        FROM sim),
pos AS (SELECT product_id, parts, unnest(generate_series(2, len(parts))) AS i FROM tok)
SELECT product_id, CAST(i - 1 AS INTEGER) AS position, parts[i] AS similar_asin FROM pos WHERE parts[i] <> ''"""
PARSE_DELTA_REVIEWS_SQL = _RECORD_LINES + """,
tok AS (SELECT product_id, line_no, file_name, regexp_split_to_array(t, '\\s+') AS parts
        FROM rl WHERE contains(t, 'cutomer:'))
SELECT product_id, line_no, file_name, parts[3] AS customer_id,
       try_strptime(parts[1], '%Y-%m-%d')::DATE AS review_date,
       CASE WHEN regexp_matches(parts[5], '^[+-]?\\d{1,18}$') THEN TRY_CAST(parts[5] AS INTEGER) END AS rating,
       CASE WHEN regexp_matches(parts[7], '^[+-]?\\d{1,18}$') THEN TRY_CAST(parts[7] AS INTEGER) END AS votes,
       CASE WHEN regexp_matches(parts[9], '^[+-]?\\d{1,18}$') THEN TRY_CAST(parts[9] AS INTEGER) END AS helpful
FROM tok WHERE len(parts) >= 9"""
_DELTA_PRODUCTS = """
last AS (
    SELECT product_id,
           arg_max(t, line_no) FILTER (WHERE starts_with(t, 'ASIN:')) AS asin_line,
           arg_max(t, line_no) FILTER (WHERE starts_with(t, 'title:')) AS title_line,
           arg_max(t, line_no) FILTER (WHERE starts_with(t, 'salesrank:')) AS rank_line,
           arg_max(t, line_no) FILTER (WHERE contains(t, 'avg rating:')) AS rating_line
    FROM rl GROUP BY file_name, first_line, product_id),
vals AS (
    SELECT product_id,
           regexp_replace(substr(asin_line, 6), '^\\s+|\\s+$', '', 'g') AS asin,
           regexp_replace(substr(title_line, 7), '^\\s+|\\s+$', '', 'g') AS title,
           regexp_replace(substr(rank_line, 11), '^\\s+|\\s+$', '', 'g') AS rank_text,
           regexp_extract(rating_line, 'avg rating:\\s*(\\S+)', 1) AS rating_text
    FROM last),
delta_products AS (
    SELECT product_id, asin, coalesce(title, '') AS title,
           CASE WHEN regexp_matches(rank_text, '^[+-]?\\d{1,18}$') THEN TRY_CAST(rank_text AS BIGINT) END AS salesrank,
           coalesce(CASE WHEN regexp_matches(rating_text, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
                         THEN TRY_CAST(rating_text AS DOUBLE) END, 0.0) AS avg_rating
    FROM vals)
"""
LOAD_DELTA_CATALOG_SQL = _RECORD_LINES + "," + _DELTA_PRODUCTS + "SELECT * FROM delta_products"

# Product scores are the answer of the graph build.
BUILD_CATALOG_GRAPH_SQL = PROPAGATE_SCORES_SQL

_DELTA_EDGES = """
el AS (
    SELECT file_name, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t
    FROM raw_lines WHERE starts_with(file_name, 'edges')),
etok AS (SELECT regexp_split_to_array(t, '\\s+') AS parts FROM el WHERE t <> '' AND NOT starts_with(t, '#')),
delta_edges AS (
    SELECT CAST(parts[1] AS BIGINT) AS src, CAST(parts[2] AS BIGINT) AS dst FROM etok
    WHERE regexp_matches(parts[1], '^[+-]?\\d+$') AND regexp_matches(coalesce(parts[2], ''), '^[+-]?\\d+$')),
known AS (SELECT product_id FROM catalog_products UNION SELECT product_id FROM ids WHERE product_id IS NOT NULL),
merged AS (
    SELECT src, dst, count(*) AS frequency
    FROM (SELECT src, dst FROM copurchase_edges UNION ALL SELECT src, dst FROM delta_edges)
    GROUP BY src, dst
    HAVING src IN (SELECT product_id FROM known) AND dst IN (SELECT product_id FROM known))
"""
MERGE_COPURCHASE_DELTA_SQL = _RECORD_LINES + "," + _DELTA_EDGES + "SELECT src, dst, frequency FROM merged"

_DELTA_INPUTS = (_RECORD_LINES.replace("\nWITH ", "\n", 1) + "," + _DELTA_EDGES + "," + _DELTA_PRODUCTS + """,
all_products AS (
    SELECT product_id, asin, title, salesrank, avg_rating FROM catalog_products
    UNION ALL SELECT product_id, asin, title, salesrank, avg_rating FROM delta_products),
rtok AS (SELECT product_id, regexp_split_to_array(t, '\\s+') AS parts FROM rl WHERE contains(t, 'cutomer:')),
all_reviews AS (
    SELECT product_id, customer_id, review_date, rating, votes, helpful FROM product_reviews
    UNION ALL
    SELECT product_id, parts[3],
           strftime(try_strptime(parts[1], '%Y-%m-%d')::DATE, '%Y-%m-%d'),
           CASE WHEN regexp_matches(parts[5], '^[+-]?\\d{1,18}$') THEN TRY_CAST(parts[5] AS INTEGER) END,
           CASE WHEN regexp_matches(parts[7], '^[+-]?\\d{1,18}$') THEN TRY_CAST(parts[7] AS INTEGER) END,
           CASE WHEN regexp_matches(parts[9], '^[+-]?\\d{1,18}$') THEN TRY_CAST(parts[9] AS INTEGER) END
    FROM rtok WHERE len(parts) >= 9),
""")
# The scoring statements over the catalog, its reviews and its co-purchase weights after the delta load.
_REFRESHED_GRAPH = (GRAPH_CTES
                    .replace("prod AS (SELECT product_id FROM catalog_products)",
                             "prod AS (SELECT product_id FROM all_products)")
                    .replace("FROM product_reviews WHERE", "FROM all_reviews WHERE")
                    .replace("SELECT src, dst, count(*) AS frequency FROM copurchase_edges",
                             "SELECT src, dst, sum(frequency) AS frequency FROM merged")
                    .replace("FROM catalog_products p JOIN scores", "FROM all_products p JOIN scores"))
REFRESH_SCORES_WITH_DELTA_SQL = ("WITH " + _DELTA_INPUTS + _REFRESHED_GRAPH
                                 + "SELECT product_id, intrinsic_score, total_score FROM scores")
APPLY_CATALOG_DELTA_SQL = ("WITH " + _DELTA_INPUTS + _REFRESHED_GRAPH + f""",
all_groups AS (SELECT product_id, group_name FROM group_members UNION ALL
               SELECT product_id, group_name FROM ({PARSE_DELTA_GROUPS_SQL})),
all_categories AS (SELECT product_id, category FROM category_members UNION ALL
                   SELECT product_id, category FROM ({PARSE_DELTA_CATEGORIES_SQL})),
all_similar AS (SELECT product_id, similar_asin FROM similar_links UNION ALL
                SELECT product_id, similar_asin FROM ({PARSE_DELTA_SIMILAR_SQL})),
gn AS (SELECT product_id, count(DISTINCT group_name) AS groups FROM all_groups GROUP BY 1),
cn AS (SELECT product_id, count(DISTINCT category) AS categories FROM all_categories GROUP BY 1),
sn AS (SELECT product_id, count(*) AS "similar" FROM all_similar
       WHERE similar_asin IN (SELECT asin FROM all_products) GROUP BY 1),
rn AS (SELECT product_id, count(*) AS reviews FROM all_reviews GROUP BY 1),
pn AS (SELECT src AS product_id, count(*) AS copurchased, sum(frequency) AS frequency FROM merged GROUP BY 1)
SELECT product_id, product_id NOT IN (SELECT product_id FROM catalog_products) AS from_delta,
       coalesce(groups, 0) AS groups, coalesce(categories, 0) AS categories, coalesce("similar", 0) AS "similar",
       coalesce(reviews, 0) AS reviews, coalesce(copurchased, 0) AS copurchased,
       CAST(coalesce(frequency, 0) AS BIGINT) AS frequency, total_score
FROM scores LEFT JOIN gn USING (product_id) LEFT JOIN cn USING (product_id) LEFT JOIN sn USING (product_id)
LEFT JOIN rn USING (product_id) LEFT JOIN pn USING (product_id)""")

_CLEANED = """
SELECT query_id, text,
       trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
           lower(text),
           '(https?://|www\\.)\\S*', '', 'g'),
           '\\S+@\\S*\\.\\S*', '', 'g'),
           '\\+?\\(?\\d(?:[\\s\\-.()]*\\d){6,}\\)?', '', 'g'),
           '\\p{P}', '', 'g'),
           '[\\r\\n\\t\\f\\x0B]', ' ', 'g'),
           ' {2,}', ' ', 'g')) AS cleaned
FROM search_queries"""
CLEAN_QUERY_TEXT_SQL = "SELECT query_id, cleaned FROM (" + _CLEANED + ")"
REMOVE_STOP_WORDS_SQL = """
WITH c AS (""" + _CLEANED + """),
w AS (SELECT query_id, text, list_filter(regexp_split_to_array(cleaned, '\\s+'), lambda x: x <> '' AND NOT list_contains(
          ['""" + "', '".join(STOP_WORDS) + """'], x)) AS words FROM c)
SELECT query_id, CASE WHEN len(words) > 0 THEN array_to_string(words, ' ') ELSE text END AS terms FROM w"""


COSINE_TOP_K_SQL = """
WITH usable AS (
    SELECT 'query' AS kind, query_id, NULL AS name, CAST(embedding AS DOUBLE[]) AS v FROM query_vectors
    UNION ALL SELECT kind, NULL, name, CAST(embedding AS DOUBLE[]) FROM catalog_vectors WHERE kind IN ('category', 'group')),
units AS (
    SELECT kind, query_id, name, v, sqrt(list_inner_product(v, v)) AS length FROM usable
    WHERE len(v) > 0 AND len(list_filter(v, lambda x: x IS NULL OR isnan(x))) = 0),
scored AS (
    SELECT q.query_id, c.kind, c.name, round(max(list_inner_product(q.v, c.v) / (q.length * c.length)), 6) AS score
    FROM units q JOIN units c ON q.kind = 'query' AND c.kind <> 'query' AND q.length > 0 AND c.length > 0
    GROUP BY ALL)
SELECT query_id, kind, CAST(row_number() OVER (PARTITION BY query_id, kind ORDER BY score DESC, name) AS INTEGER) AS rank, name, score
FROM scored WHERE score >= 0.3 QUALIFY rank <= 3"""


def _history_rounds() -> str:
    """One statement for each round: scores of every snapshot from those of the round before."""
    return "".join(f"""h{k + 1} AS (
    SELECT x.snapshot, x.product_id,
           x.i + coalesce((sum(e.frequency * p.t) + sum(e.frequency)) // (2 * sum(e.frequency)), 0) AS t
    FROM h0 x LEFT JOIN reached e ON e.src = x.product_id AND e.snapshot = x.snapshot
    LEFT JOIN h{k} p ON p.product_id = e.dst AND p.snapshot = e.snapshot
    GROUP BY x.snapshot, x.product_id, x.i),
""" for k in range(SCORE_ROUNDS))


SCORE_HISTORY_SQL = _with(""",
snaps AS (SELECT DISTINCT snapshot FROM copurchase_edges),
reached AS (
    SELECT s.snapshot, e.src, e.dst, count(*) AS frequency
    FROM snaps s JOIN copurchase_edges e ON e.snapshot <= s.snapshot
    WHERE e.src IN (SELECT product_id FROM prod) AND e.dst IN (SELECT product_id FROM prod)
    GROUP BY ALL HAVING count(*) >= 2),
h0 AS (SELECT snapshot, product_id, i, i AS t FROM snaps, intr),
""" + _history_rounds().rstrip(",\n") + f"""
SELECT snapshot, product_id, t / 100.0 AS total_score FROM h{SCORE_ROUNDS}""")
CATEGORY_AFFINITY_SQL = _with(""",
pairs AS (
    SELECT a.category, b.category AS bought_with, sum(f.frequency) AS frequency
    FROM freq f JOIN clinks a ON a.product_id = f.src JOIN clinks b ON b.product_id = f.dst GROUP BY ALL),
starts AS (SELECT category, sum(frequency) AS n FROM freq JOIN clinks ON product_id = src GROUP BY ALL),
ends AS (SELECT category, sum(frequency) AS n FROM freq JOIN clinks ON product_id = dst GROUP BY ALL)
SELECT p.category, bought_with, CAST(frequency AS BIGINT) AS frequency,
       CAST(frequency AS DOUBLE) * (SELECT sum(frequency) FROM freq) / (CAST(s.n AS DOUBLE) * e.n) AS lift
FROM pairs p JOIN starts s ON s.category = p.category JOIN ends e ON e.category = p.bought_with""")
PRODUCT_BUNDLES_SQL = _with(""",
links AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, sum(frequency) AS f FROM strong WHERE src <> dst GROUP BY ALL)
SELECT x.a AS product_a, x.b AS product_b, y.b AS product_c, CAST(x.f + y.f + z.f AS BIGINT) AS frequency
FROM links x JOIN links y ON y.a = x.b JOIN links z ON z.a = x.a AND z.b = y.b""")
REVIEWER_PAIRS_SQL = _with(""",
rated AS (SELECT customer_id, product_id, avg(rating) AS r FROM rev WHERE rating IS NOT NULL GROUP BY ALL)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS common,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN round(
           (count(*) * sum(a.r * b.r) - sum(a.r) * sum(b.r))
           / sqrt((count(*) * sum(a.r * a.r) - sum(a.r) ** 2) * (count(*) * sum(b.r * b.r) - sum(b.r) ** 2)), 6) END AS similarity
FROM rated a JOIN rated b ON a.product_id = b.product_id AND a.customer_id < b.customer_id
GROUP BY ALL HAVING count(*) >= 5""")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL for every query stated here."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and isinstance(sql, str)}

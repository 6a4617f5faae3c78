"""Category search and semantic product search over whole tables of requests and queries.

Fuzzy category search compares typed requests with the distinct category names
by token-sort similarity.  An index on the characters that names hold, and how
often, finds the few names that can reach the cut-off for each typed text.

Semantic search embeds cleaned queries and catalog names, finds the nearest
categories, groups and titles (``vector_search``), and answers with direct
title hits or, failing those, the first products of the matched categories and
groups, plus a templated sentence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from productgraph.functions.fuzzy import token_sort_key, token_sort_score
from productgraph.functions.text import clean_text, remove_stop_words
from productgraph.operators.ranking import fill_forward, top_k_within
from productgraph.operators.vector_search import nearest_by_dot

FUZZY_LIMIT = 15
FUZZY_MIN_SCORE = 60


def _least_shared(length: Column, min_score: float) -> Column:
    """Characters that a text of this length shares with any other that reaches ``min_score``.

    A common subsequence of L characters scores 200 L / (la + lb), and the cut
    comes after half-even rounding, so min_score - 0.5 still counts.  As L is no
    more than lb, lb is at least la * s / (1 - s).
    """
    s = (min_score - 0.5) / 200.0
    return F.ceil(s / (1.0 - s) * length - 1e-9)


def _character_index(keys: DataFrame, frequency: DataFrame | None, min_score: float) -> tuple[DataFrame, DataFrame]:
    """``marks`` of each distinct ``key``, the rarest first, and the table of how many keys hold a mark.

    A mark is a character with the number of its occurrence in the key, so two
    keys share as many marks as characters.  ``prefix`` is how many of its marks
    a key has to look up: if two keys share enough characters, one of those is
    among the marks that each looks up.
    """
    characters = F.array_sort(F.split("key", ""))
    marks = F.transform(characters, lambda c, i: F.concat(c, (i - F.array_position(characters, c)).cast("string")))
    each = keys.where("key <> ''").select("key").distinct().select("key", F.explode(marks).alias("mark"))
    frequency = each.groupBy("mark").agg(F.count(F.lit(1)).alias("n")) if frequency is None else frequency
    length = F.length("key")
    return (each.join(frequency, "mark", "left").groupBy("key")
            .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "mark"))).alias("marks"))
            .select("key", F.col("marks.mark").alias("marks"),
                    (length - _least_shared(length, min_score) + 1).cast("int").alias("prefix"))), frequency


def similar_keys(typed: DataFrame, names: DataFrame, min_score: float) -> DataFrame:
    """Pairs of ``key`` and ``name_key`` that share enough characters to reach ``min_score``."""
    known, frequency = _character_index(names, None, min_score)
    asked, _ = _character_index(typed, frequency, min_score)
    lookups = lambda index: index.select("key", F.explode(F.slice("marks", F.lit(1), F.col("prefix"))).alias("mark"))
    pairs = (lookups(asked).join(lookups(known).withColumnRenamed("key", "name_key"), "mark").select("key", "name_key").distinct()
             .join(asked.select("key", F.col("marks").alias("_asked")), "key")
             .join(known.select(F.col("key").alias("name_key"), F.col("marks").alias("_known")), "name_key"))
    shared = F.size(F.array_intersect("_asked", "_known"))
    return pairs.where(200.0 * shared >= (min_score - 0.5) * (F.size("_asked") + F.size("_known")) - 1e-6).select("key", "name_key")


def fuzzy_categories(requests: DataFrame, categories: DataFrame, limit: int = FUZZY_LIMIT,
                     min_score: int = FUZZY_MIN_SCORE) -> DataFrame:
    """Best ``limit`` category names per category-search request, by token-sort score.

    Queries are trimmed and lower-cased; fewer than 2 characters gives no
    rows.  Names whose half-even rounded score is below ``min_score`` drop;
    the order is unrounded score descending, then name.  Each typed text is
    scored once, however many requests repeat it.
    """
    q = F.lower(F.regexp_replace(F.col("arg"), r"^(?U)\s+|(?U)\s+$", ""))
    typed = (requests.select("request_id", q.alias("_q")).where(F.length("_q") >= 2)
             .select("request_id", token_sort_key(F.col("_q")).alias("key")))
    names = (categories.select("category").where(F.col("category").isNotNull()).distinct()
             .withColumn("name_key", token_sort_key(F.col("category"))))
    scored = (similar_keys(typed, names.select(F.col("name_key").alias("key")), min_score)
              .withColumn("score", token_sort_score(F.col("key"), F.col("name_key")))
              .where(F.bround("score", 0) >= F.lit(float(min_score))))
    best = top_k_within(scored.join(names, "name_key"), ["key"], [F.col("score").desc(), F.col("category").asc()], limit)
    return typed.join(best, "key").select("request_id", F.col("rank").cast("int").alias("rank"), "category", "score")


def resolve_categories(fuzzy: DataFrame) -> DataFrame:
    """The single best category per request (rank 1 of the fuzzy search)."""
    return fuzzy.where(F.col("rank") == 1).select("request_id", "category", "score")


def next_selection(searches: DataFrame, selections: DataFrame) -> DataFrame:
    """Pair each search request with the selection request that follows it most closely in time.

    Both tables carry request_id and requested_at; a selection at the same
    instant counts as following, and ties go to the lower request id.  A
    search with no later selection gets none.  This is an as-of join: the
    union is scanned from the latest instant backwards and every search takes
    the last selection seen, with a distributed fill (no single-task window).
    """
    micros = F.unix_micros(F.col("requested_at"))
    s = searches.select("request_id", "requested_at", F.lit(1).alias("_kind"),
                        F.lit(None).cast("long").alias("_sel"))
    c = selections.select("request_id", "requested_at", F.lit(0).alias("_kind"), F.col("request_id").alias("_sel"))
    both = s.unionByName(c).withColumn("_ord", F.struct((-micros).alias("t"), F.col("_kind").alias("k"),
                                                        (-F.col("request_id")).alias("r")))
    filled = fill_forward(both, [], "_ord", "_sel", "selection_id")
    return filled.where(F.col("_kind") == 1).select("request_id", "selection_id")


def suggest_categories(fuzzy: DataFrame, pairing: DataFrame, selections: DataFrame) -> DataFrame:
    """Fuzzy suggestions minus the names the paired selection already lists; ranks are kept."""
    chosen = (pairing.join(selections.select(F.col("request_id").alias("selection_id"), "arg"), "selection_id")
              .select("request_id", F.explode(F.split(F.col("arg"), r"\|")).alias("category")))
    return (fuzzy.join(chosen, ["request_id", "category"], "left_anti")
            .select("request_id", "rank", "category"))


# Semantic search -------------------------------------------------------------

def clean_queries(queries: DataFrame) -> DataFrame:
    """query_id, text, cleaned and terms (stop words removed, raw text when nothing is left)."""
    cleaned = clean_text(F.col("text"))
    return (queries.select("query_id", "text", cleaned.alias("cleaned"))
            .withColumn("terms", remove_stop_words(F.col("cleaned"), F.col("text"))))


def embeddable_products(products: DataFrame) -> DataFrame:
    """Catalog products with an ASIN and a title holding a non-space character."""
    return (products.where(F.col("asin").isNotNull() & F.col("title").isNotNull()
                           & F.col("title").rlike(r"(?U)\S"))
            .select("product_id", "asin", "title"))


def dedupe_titles(entries: DataFrame) -> DataFrame:
    """One entry per exact title: the product with the highest id wins."""
    return (entries.groupBy("title")
            .agg(F.max_by("asin", "product_id").alias("asin"), F.max("product_id").alias("product_id")))


def label_hits(query_vectors: DataFrame, categories: DataFrame, groups: DataFrame, k: int = 3,
               threshold: float = 0.3) -> DataFrame:
    """Nearest ``k`` categories and groups per query by cosine similarity.

    ``categories`` and ``groups``: name, vector.  Output: query_id, kind, rank, name, score.
    """
    out = []
    for kind, labels in (("category", categories), ("group", groups)):
        hits = nearest_by_dot(query_vectors, labels.select("name", "vector"), k, threshold, ["name"], "name",
                              normalize_queries=True, normalize_candidates=True)
        out.append(hits.select("query_id", F.lit(kind).alias("kind"), "rank", "name", "score"))
    return out[0].unionByName(out[1])


def title_hits(query_vectors: DataFrame, items: DataFrame, k: int = 3, threshold: float = 0.3) -> DataFrame:
    """Nearest ``k`` titles per query by inner product with the unit query; items as stored.

    ``items``: asin, title, vector.  Output: query_id, rank, asin, title, score.
    """
    hits = nearest_by_dot(query_vectors, items.select("asin", "title", "vector"), k, threshold,
                          ["asin", "title"], "asin", normalize_queries=True, normalize_candidates=False)
    return hits.select("query_id", "rank", "asin", "title", "score")


def enrich_hits(hits: DataFrame, products: DataFrame) -> DataFrame:
    """Title hits with the catalog product's details; hits outside the catalog drop."""
    details = products.select("asin", "title", "salesrank", "avg_rating").dropDuplicates(["asin"])
    return (hits.select("query_id", "rank", "asin", "score").join(details, "asin")
            .select("query_id", "rank", "asin", "title", "salesrank", "avg_rating", "score"))


def first_products(matches: DataFrame, members: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Per query, the ``limit`` lowest product ids linked to any matched name.

    ``matches``: query_id, name.  ``members``: name, product_id (linked).
    Each name is first cut to its own ``limit`` lowest ids (a bounded top-k,
    safe for names holding most products); the lowest ids of a union are
    always among the lowest ids of its parts.
    """
    per_name = top_k_within(members.select("name", "product_id").distinct(), ["name"],
                            [F.col("product_id").asc()], limit).drop("rank")
    pooled = matches.select("query_id", "name").join(per_name, "name").select("query_id", "product_id").distinct()
    top = top_k_within(pooled, ["query_id"], [F.col("product_id").asc()], limit)
    details = products.select("product_id", "asin", "title", "salesrank", "avg_rating")
    return top.join(details, "product_id").select(
        "query_id", F.col("rank").cast("int").alias("rank"), "product_id", "asin", "title", "salesrank",
        "avg_rating")


def merge_candidates(by_category: DataFrame, by_group: DataFrame) -> DataFrame:
    """Category candidates in rank order, then group candidates; the first ASIN occurrence wins."""
    both = (by_category.select("query_id", "rank", "asin", F.lit(0).alias("_src"))
            .unionByName(by_group.select("query_id", "rank", "asin", F.lit(1).alias("_src"))))
    first = both.groupBy("query_id", "asin").agg(F.min(F.struct("_src", "rank")).alias("_at"))
    ranked = top_k_within(first, ["query_id"], [F.col("_at").asc()], 1 << 30)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "asin",
                         F.when(F.col("_at._src") == 0, "category").otherwise("group").alias("source"))


PRODUCT_STRUCT = T.ArrayType(T.StructType([
    T.StructField("asin", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("salesrank", T.LongType()), T.StructField("avg_rating", T.DoubleType()),
    T.StructField("score", T.DoubleType())]))


def _names(hits: DataFrame, kind: str) -> DataFrame:
    return (hits.where(F.col("kind") == kind).groupBy("query_id")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("rank", "name"))), lambda x: x["name"])
                 .alias(f"{kind}_names")))


def summary_sentence(query: Column, categories: Column, groups: Column, count: Column, direct: Column) -> Column:
    """One sentence on what was found: the query, how many products, and the two best categories and groups."""
    listed = lambda label, names: F.when(F.size(names) > 0, F.concat(F.lit(label), F.array_join(F.slice(names, 1, 2), ", ")))
    related = F.concat_ws("; ", listed("categories: ", categories), listed("groups: ", groups))
    related = F.when(related != "", F.concat(F.lit(" ("), related, F.lit(")"))).otherwise("")
    quoted = F.concat(F.lit('"'), query, F.lit('"'))
    return (F.when(count == 0, F.concat(F.lit("Nothing in the catalog fits "), quoted, F.lit(".")))
            .when(direct, F.concat(quoted, F.lit(": "), count.cast("string"), F.lit(" by title"), related, F.lit(".")))
            .otherwise(F.concat(quoted, F.lit(": "), count.cast("string"), F.lit(" by subject"), related, F.lit("."))))


def answer_queries(queries: DataFrame, label_matches: DataFrame, title_matches: DataFrame, products: DataFrame,
                   category_links: DataFrame, group_links: DataFrame, k: int = 10, fallback_limit: int = 10) -> DataFrame:
    """One answer row per query: summary, at most ``k`` products, matched categories and groups.

    A query with any title hit answers with those products (details added,
    by similarity); otherwise with the category candidates followed by the
    group candidates, first occurrence of an ASIN winning.  The sentence
    counts products before the cut to ``k``.
    """
    direct = enrich_hits(title_matches, products)
    direct_rows = direct.select("query_id", "rank", "asin", "title", "salesrank", "avg_rating", "score")
    has_direct = direct.select("query_id").distinct()
    fallback_q = queries.select("query_id").join(has_direct, "query_id", "left_anti")
    matches = label_matches.join(fallback_q, "query_id", "left_semi")
    by_cat = first_products(matches.where(F.col("kind") == "category").select("query_id", "name"),
                            category_links.select(F.col("category").alias("name"), "product_id"), products,
                            fallback_limit)
    by_grp = first_products(matches.where(F.col("kind") == "group").select("query_id", "name"),
                            group_links.select(F.col("group_name").alias("name"), "product_id"), products,
                            fallback_limit)
    merged = merge_candidates(by_cat, by_grp)
    details = products.select("asin", "title", "salesrank", "avg_rating").dropDuplicates(["asin"])
    fallback_rows = (merged.join(details, "asin")
                     .select("query_id", "rank", "asin", "title", "salesrank", "avg_rating",
                             F.lit(None).cast("double").alias("score")))
    rows = direct_rows.unionByName(fallback_rows)
    lists = rows.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("_found"),
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "asin", "title", "salesrank", "avg_rating",
                                                         "score"))),
                    lambda x: F.struct(x["asin"].alias("asin"), x["title"].alias("title"),
                                       x["salesrank"].alias("salesrank"), x["avg_rating"].alias("avg_rating"),
                                       x["score"].alias("score"))).alias("_all"))
    empty_names = F.array().cast(T.ArrayType(T.StringType()))
    out = (queries.select("query_id", "text")
           .join(lists, "query_id", "left")
           .join(has_direct.withColumn("_direct", F.lit(True)), "query_id", "left")
           .join(_names(label_matches, "category"), "query_id", "left")
           .join(_names(label_matches, "group"), "query_id", "left"))
    cats = F.coalesce(F.col("category_names"), empty_names)
    grps = F.coalesce(F.col("group_names"), empty_names)
    found = F.coalesce(F.col("_found"), F.lit(0))
    products_col = F.coalesce(F.slice(F.col("_all"), 1, k), F.array().cast(PRODUCT_STRUCT))
    return out.select("query_id",
                      summary_sentence(F.col("text"), cats, grps, found,
                                       F.coalesce(F.col("_direct"), F.lit(False))).alias("summary"),
                      products_col.alias("products"), cats.alias("categories"), grps.alias("groups"))


"""Jobs over whole tables: each reads ``<tables_dir>/<name>.parquet`` and returns one DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from productgraph.llm import (
    lattice_lm, lexical_search, merge_dropout, ngram_join, packing, quality_classifier, quality_rules, repeats, suffix_automata,
    threshold_search, token_counts, warc,
)
from productgraph.session import shared_dir
from productgraph.sources.tables import table_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _fold(folds: int):
    """A stable fold for each document: the CRC-32 of its id's digits, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _byte_bpe() -> str:
    """The byte-level BPE file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def count_passage_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of a document's tokens fall to each of its passages of 100 words."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _byte_bpe(), token_counts.passages(100))


def _merge_vocabulary() -> str:
    """The SentencePiece file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_varied(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token ids with merge dropout, and whether they decode to the same text."""
    ids = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", merge_dropout.encode(F.col("text"), _merge_vocabulary(), owner=F.col("doc_id")).alias("ids"))
    return ids.select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                      (merge_dropout.decode(F.col("ids"), _merge_vocabulary()) == F.coalesce("text", F.lit("")))
                      .alias("lossless"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, whether it fails the fixed limits, and whether the rules keep it."""
    documents = _table(spark, tables_dir, "documents")
    trees = quality_rules.train_rules(documents, _table(spark, tables_dir, "labels"))
    return (documents.select("doc_id", quality_rules.judged(F.col("text"), trees).alias("found"))
            .select("doc_id", "found.*"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; one fold in five is held out of the training."""
    documents = _table(spark, tables_dir, "documents")
    trees = quality_classifier.train_classifier(documents, _table(spark, tables_dir, "labels").where(_fold(5) != 0))
    return (documents.select("doc_id", (_fold(5) == 0).alias("held_out"),
                             quality_classifier.quality_score(F.col("text"), trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_classifier.KEEP_SCORE).cast("int")))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every packed document: its place, its length and a checksum of its token ids."""
    return (packing.pack(_table(spark, tables_dir, "documents"), _byte_bpe())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                    "offset"))


def score_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a subword lattice model; one fold in ten is held out."""
    found = lattice_lm.score_texts(_table(spark, tables_dir, "documents"), _fold(10) != 0,
                                   _merge_vocabulary())
    return found.select("doc_id", (_fold(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                        "score")


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return repeats.without_repeats(_table(spark, tables_dir, "documents")).select(
        "document.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def remove_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that occur more than once."""
    return suffix_automata.without_repeated_passages(_table(spark, tables_dir, "documents")).select(
        "document.doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))


def group_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return ngram_join.similar_groups(_table(spark, tables_dir, "documents"), words=3, percent=90)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector."""
    return threshold_search.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that share the most telling terms with each benchmark item."""
    return lexical_search.top_documents(_table(spark, tables_dir, "benchmark"), _table(spark, tables_dir, "documents"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page in the shared checkpoint folder and read all records back."""
    folder = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    return warc.read_records(warc.write_archives(_table(spark, tables_dir, "pages"), folder), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")

"""Quality rules: fixed limits on repetition and length, then boosted trees that may only bend one way.

The trees read the statistics of a text (`document_stats`).  On statistics
whose direction is known the score is monotonic: more stray symbols, repeated
lines or shouting never make a text look better, and more distinct words never
make it look worse.  So a text cannot pass by adding junk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from productgraph.llm.boosting import FlatTrees, train
from productgraph.llm.document_stats import COUNTS, RATES, statistics
from productgraph.llm.text_blocks import blocks

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
LEAST_SCORE = 0.5
TRAINING_ROWS = 20_000         # at most this many labelled texts are fitted, chosen by a hash of their id

#: With all else equal the score may only fall (-1) or only rise (+1) as these grow.
DIRECTIONS = {"symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1, "exclaims_per_word": -1,
              "marked_share": -1, "echo_share": -1, "distinct_share": 1}

_OUT = pa.struct([(name, pa.int64()) for name in COUNTS]
                 + [("base_failed", pa.bool_()), ("rule_score", pa.float64()), ("kept", pa.bool_())])


def labelled_rates(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Statistics and labels of at most ``most`` labelled texts.

    ``labels`` holds ``doc_id`` and ``quality``; rows without either are left
    out.  The sample is the labelled ids of smallest hash, so it doesn't depend
    on how the tables are partitioned.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                rates = statistics(block)[1]
                yield pa.record_batch([batch["quality"].slice(block.first, block.n),
                                       pa.array(list(rates), pa.list_(pa.float64()))], ["quality", "rates"])

    found = texts.mapInArrow(measured, "quality int, rates array<double>").toPandas()
    if not len(found):
        return np.zeros((0, len(RATES))), np.zeros(0)
    rows, marks = np.stack(found["rates"]), found["quality"].to_numpy(float)
    order = np.lexsort((marks, *rows.T))                         # the same sums whatever order rows arrive in
    return rows[order], (marks[order] > 0).astype(float)


def train_rules(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> FlatTrees:
    """Monotonic trees for the probability that a text is of good quality."""
    rows, marks = labelled_rates(documents, labels, most)
    return train(rows, marks, monotone={RATES.index(name): sign for name, sign in DIRECTIONS.items()})


def judged(text: Column, trees: FlatTrees, least_score: float = LEAST_SCORE) -> Column:
    """A struct for each text: the counts, ``base_failed``, ``rule_score`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 percent of the words lie in
    repeated eight-word runs.  ``kept``: it didn't fail and scores at least
    ``least_score``.  A null text is an empty one, and fails.
    """
    @F.arrow_udf(from_arrow_type(_OUT))
    def judge(column: pa.Array) -> pa.Array:
        parts = []
        for block in blocks(column):
            counts, rates = statistics(block)
            failed = (counts["n_words"] < LEAST_WORDS) | \
                     (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])
            score = trees.probability(rates)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(counts[name]) for name in COUNTS]
                + [pa.array(failed), pa.array(score), pa.array(~failed & (score >= least_score))],
                fields=list(_OUT)))
        return pa.concat_arrays(parts or [pa.array([], _OUT)])

    return judge(text)


def keep_good(documents: DataFrame, trees: FlatTrees, least_score: float = LEAST_SCORE) -> DataFrame:
    """The documents that the trees accept, with their columns unchanged.

    The fixed limits are left to `judged`: a clean text of a few words stays.
    """
    return documents.where(judged(F.col("text"), trees)["rule_score"] >= least_score)

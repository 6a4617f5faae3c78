"""Quality classifier: histogram gradient-boosted trees over the statistics of whole texts.

The trees are trained on labelled texts and scored in tasks as flat arrays
(`boosting.FlatTrees`).  Only the text is looked at: ids, sources, languages and
labels are no input of a score.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from productgraph.llm.boosting import FlatTrees, train
from productgraph.llm.document_stats import statistics
from productgraph.llm.quality_rules import labelled_rates
from productgraph.llm.text_blocks import blocks

TRAINING_ROWS = 40_000         # at most this many labelled texts are fitted, chosen by a hash of their id
KEEP_SCORE = 0.3


def train_classifier(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> FlatTrees:
    """Trees for the probability that ``labels.quality`` is 1."""
    return train(*labelled_rates(documents, labels, most), trees=120, depth=5, rate=0.1)


def quality_score(text: Column, trees: FlatTrees) -> Column:
    """Probability (0 to 1) that a text is of good quality; a null text is an empty one."""
    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([pa.array(trees.probability(statistics(block)[1])) for block in blocks(column)]
                                or [pa.array([], pa.float64())])

    return score(text)


def keep_good(documents: DataFrame, trees: FlatTrees, least_score: float = KEEP_SCORE) -> DataFrame:
    """The documents that score at least ``least_score``, with their columns unchanged."""
    return documents.where(quality_score(F.col("text"), trees) >= least_score)

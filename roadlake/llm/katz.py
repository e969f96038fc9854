"""Distributed Katz backoff language model for corpus-scale training and scoring.

The probability of a token given a context is the n-gram's Good-Turing discounted count divided by
the context's count. An unseen n-gram backs off to the probability under the next shorter context,
multiplied by a backoff weight that normalizes the context's probabilities to sum to exactly one
(Katz, "Estimation of probabilities from sparse data", 1987).

The model is neither pruned nor broadcast. Counts and weights are stored in hash-partitioned
tables, and each block of documents looks up each of its distinct n-grams once. A frequent word
therefore costs one lookup per block rather than one per occurrence.

See ``katz_training`` for training and ``katz_scoring`` for scoring.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from roadlake.llm.ngrams import MAX_DISCOUNTED_COUNT, Discounts
from roadlake.llm.shards import (
    KEY_ARRAY_FIELD,
    PackedField,
    Sharding,
    iter_chunks,
    chunk_schema,
    sum_by_key,
)
from roadlake.sources.folders import Folder

BLOCK_BYTES = 4 * 2**20
NUM_PASSES = 2

COUNT_FIELD = PackedField("count")
WEIGHT_FIELD = PackedField("weight", np.float64, default=1.0, by_byte=False)
COUNTS_SCHEMA = chunk_schema("order", KEY_ARRAY_FIELD, COUNT_FIELD)
WEIGHTS_SCHEMA = chunk_schema(KEY_ARRAY_FIELD, WEIGHT_FIELD)

_FREQUENCIES_SCHEMA = "order long, count long, grams long, occurrences long"
_COUNT_CAP = MAX_DISCOUNTED_COUNT + 2


@dataclass(frozen=True)
class ModelSummary:
    """Small set of model-wide statistics needed by every task."""

    sharding: Sharding
    tokens: int
    words: int
    discounts: dict[int, Discounts]
    unseen_words: int
    """Estimated number of distinct out-of-vocabulary words."""
    unseen_mass: float
    """Unigram probability mass, distributed uniformly over the out-of-vocabulary words."""

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)


@dataclass(frozen=True)
class KatzModel:
    """Chunked n-gram ``counts`` and per-context backoff ``weights``, with summary statistics."""

    counts: DataFrame
    weights: DataFrame
    summary: ModelSummary

    def save(self, path: str) -> None:
        """Write the model to a new directory so it can be reused to score other corpora."""
        self.counts.write.partitionBy("order").parquet(f"{path}/counts")
        self.weights.write.parquet(f"{path}/weights")
        metadata = {"order": self.summary.order, **asdict(self.summary.sharding)}
        Folder(self.counts.sparkSession, path).write_note(
            "shape.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        metadata = json.loads(Folder(spark, path).read_note("shape.json"))
        counts = spark.read.schema(COUNTS_SCHEMA).parquet(f"{path}/counts")
        weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{path}/weights")
        return cls(
            counts,
            weights,
            build_model_summary(counts, metadata.pop("order"), Sharding(**metadata)),
        )


def estimate_row_bytes() -> Column:
    """Estimate the size of a text in bytes, counting its boundary token as one word."""
    return octet_length("text") + 8


def build_model_summary(
    ngrams: DataFrame, order: int, sharding: Sharding
) -> ModelSummary:
    """Compute the model summary from a histogram of n-gram counts.

    The histogram is capped because discounts depend only on the frequencies of low counts.
    """
    histogram = (
        ngrams.select("order", "size", COUNT_FIELD.name)
        .mapInArrow(_count_frequencies, _FREQUENCIES_SCHEMA)
        .groupBy("order", "count")
        .sum("grams", "occurrences")
    )
    frequencies = np.zeros((order + 1, _COUNT_CAP + 1), dtype=np.int64)
    num_tokens = 0
    for n, count, num_distinct, occurrences in histogram.collect():
        frequencies[n, count] = num_distinct
        num_tokens += occurrences if n == 1 else 0

    discounts = {n: Discounts(frequencies[n]) for n in range(1, order + 1)}
    total_discount = float(
        frequencies[1] @ discounts[1].taken(np.arange(_COUNT_CAP + 1))
    )
    singletons, doubletons = frequencies[1, 1:3].tolist()
    # Chao's estimator for the number of unseen species.
    unseen_words = singletons * (singletons - 1) // (2 * (doubletons + 1)) + 1
    vocab_size = int(frequencies[1].sum())
    unseen_mass = total_discount / num_tokens if num_tokens else 1.0
    return ModelSummary(
        sharding, num_tokens, vocab_size, discounts, unseen_words, unseen_mass
    )


def _count_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        counts = COUNT_FIELD.read(chunk)
        capped = np.minimum(counts, _COUNT_CAP)
        indices, num_ngrams, occurrences = sum_by_key(
            capped, np.ones_like(counts), counts
        )
        columns = [
            np.full(len(indices), chunk["order"][0].as_py()),
            capped[indices],
            num_ngrams,
            occurrences,
        ]
        yield pa.record_batch(columns, ["order", "count", "grams", "occurrences"])

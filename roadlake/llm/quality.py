"""Quality filtering with heuristic rules and an isolation forest on the rule statistics.

The forest is trained on documents labelled good, so it needs no examples of each kind of
low-quality text. The anomaly threshold is chosen to minimize errors on the labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from roadlake.llm.arrays import (
    combine_hashes,
    covered,
    parent_indices,
    segment_sums,
    rolling_hashes,
)
from roadlake.llm.documents import KEY_FIELD, select_keyed_texts, text_or_empty
from roadlake.llm.isolation import IsolationForest
from roadlake.llm.staging import stage_to_disk
from roadlake.llm.words import WORD_PATTERN, WordBatch, split_text_batches
from roadlake.operators.joins import Lookup

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
DEFAULT_ANOMALY_THRESHOLD = 0.75

# Regex character class counted by each statistic.
_CHARACTER_CLASSES = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_marks": r"[^\p{L}\p{M}\p{N}]",
}
_STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_short_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echo_words",
)
# (numerator, denominator) pairs. Ratios keep length alone from making a document an outlier.
_RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_short_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    *((name, "word_chars") for name in _CHARACTER_CLASSES),
)
_MAX_SHORT_WORD_LENGTH = 3
_SCORE_BINS = 1000


@dataclass(frozen=True)
class ForestSettings:
    """Training hyperparameters for the isolation forest."""

    sample_size: int = 8192
    """Maximum number of good documents in the training sample."""
    trees: int = 100
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the anomaly score at or above which documents are rejected."""

    forest: IsolationForest
    threshold: float

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the heuristic rules and the forest, preserving all columns.

        Each row is evaluated on its own text, so no shuffle is needed.
        """

        @arrow_udf("boolean")
        def passes_quality_checks(texts: pa.Array) -> pa.Array:
            batches = split_text_batches([pa.record_batch({"text": texts})])
            counts = pa.Table.from_batches(_count(batch["text"]) for batch in batches)
            is_inlier = self.forest.scores(_build_features(counts)) < self.threshold
            return pa.array(is_inlier & ~counts["base_failed"].to_numpy())

        return docs.filter(passes_quality_checks(text_or_empty()))


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``key`` and the statistics below for each row. Null text counts as zero words.

    - ``n_words``, ``word_chars``: number of words and their total length in code points.
    - ``n_short_words``: words of at most three code points.
    - ``n_symbols``, ``n_capitals``: characters in ``#*$%&|<>``, and uppercase letters.
    - ``n_marks``: characters that are neither letters nor digits.
    - ``n_lines``, ``n_dup_lines``: lines with a word, and those that duplicate an earlier line.
    - ``n_repeat_words``: words in eight-word windows that occur more than once in the text.
    - ``n_echo_words``: words identical to the previous word.
    - ``base_failed``: true if there are fewer than 20 words or more than 30% are repeated.
    """

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield _count(batch["text"]).add_column(0, "key", batch["key"])

    fields = [
        KEY_FIELD,
        *(f"{name} long" for name in _STATISTIC_COLUMNS),
        "base_failed boolean",
    ]
    return select_keyed_texts(docs).mapInArrow(
        compute_batch_statistics, ", ".join(fields)
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> QualityModel:
    """Train a model on the labelled documents that can be used to filter any corpus.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). The forest is trained on a
    bounded sample of the good documents that pass the heuristic rules; the threshold is calibrated
    on all labelled documents that pass them. Null labels are ignored, and an id with conflicting
    labels counts as bad. Without bad labels the threshold defaults to 0.75. With fewer than two
    good documents the forest cannot be trained, and only the heuristic rules reject documents.
    """
    label_lookup = Lookup(_aggregate_labels(labels), ["doc_id"])
    texts = docs.select("doc_id", "text")
    # If the labels are too large to broadcast, compute statistics for all texts to avoid shuffling text.
    if label_lookup.is_small:
        texts = label_lookup.join_to(texts, "left_semi")
    return _fit_model(compute_rule_statistics(texts), label_lookup.rows, settings)


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the ``compute_rule_statistics`` output with an ``anomaly`` score and a ``kept`` flag.

    The model is trained as in ``train_quality_model``. Duplicate rows get the same result.
    """
    statistics = stage_to_disk(compute_rule_statistics(docs))
    model = _fit_model(statistics, _aggregate_labels(labels), settings)
    is_kept = ~col("base_failed") & (col("anomaly") < model.threshold)
    return statistics.select("*", _anomaly_score(model.forest)).withColumn(
        "kept", is_kept
    )


def filter_quality_documents(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all columns and without shuffling text."""
    return train_quality_model(docs, labels, settings).keep(docs)


def calibrate_threshold(scored: DataFrame) -> float:
    """Return the ``anomaly`` threshold that minimizes misclassifications against the ``good`` label.

    The search uses a score histogram over all rows, and ties resolve to the median candidate.
    Scores up to 0.5 do not indicate an anomaly and are never rejected.
    """
    score_bin = floor(col("anomaly") * _SCORE_BINS).alias("step")
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_BINS + 1), dtype=np.int64)
    for row in scored.groupBy("good", score_bin).count().collect():
        histogram[int(row["good"]), row["step"]] = row["count"]
    if not bad_counts.any():
        return DEFAULT_ANOMALY_THRESHOLD
    cutoff_bins = np.arange(_SCORE_BINS // 2, _SCORE_BINS + 1)
    errors = (bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum())[
        cutoff_bins
    ]
    best_bins = cutoff_bins[errors == errors.min()]
    return float(best_bins[len(best_bins) // 2] + 1) / _SCORE_BINS


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    is_good = F.min(col("quality").cast("int")) > 0
    return labels.groupBy("doc_id").agg(is_good.alias("good")).dropna()


def _fit_model(
    statistics: DataFrame, doc_labels: DataFrame, settings: ForestSettings
) -> QualityModel:
    passed = statistics.filter(~col("base_failed"))
    labelled = stage_to_disk(
        passed.join(doc_labels, col("key.doc_id") == col("doc_id"))
    )
    sample_hash = xxhash64("key", lit(settings.seed))
    sample = (
        labelled.filter("good")
        .groupBy(pmod(sample_hash, lit(settings.sample_size)).alias("slot"))
        .agg(*(min_by(name, sample_hash).alias(name) for name in _STATISTIC_COLUMNS))
    )
    features = _build_features(sample.toArrow().sort_by("slot"))
    forest = IsolationForest(features, settings.trees, seed=settings.seed)
    return QualityModel(
        forest, calibrate_threshold(labelled.select(_anomaly_score(forest), "good"))
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    @arrow_udf("double")
    def score(counts: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(_build_features(pa.Table.from_struct_array(counts)))
        )

    return score(struct(*_STATISTIC_COLUMNS)).alias("anomaly")


def _build_features(counts: pa.Table) -> np.ndarray:
    values = {name: counts[name].to_numpy() for name in _STATISTIC_COLUMNS}
    return np.column_stack(
        [values[num] / values[denom].clip(min=1) for num, denom in _RATIO_FEATURES]
    )


def _count(texts: pa.Array) -> pa.RecordBatch:
    words = WordBatch(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    word_stats = {
        "word_chars": lengths,
        "n_short_words": lengths <= _MAX_SHORT_WORD_LENGTH,
    } | {
        name: pc.count_substring_regex(words.vocabulary, pattern).to_numpy()
        for name, pattern in _CHARACTER_CLASSES.items()
    }
    counts = {
        name: segment_sums(values[words.ids], words.bounds)
        for name, values in word_stats.items()
    }
    counts["n_words"], counts["n_repeat_words"] = words.counts, _count_repeated_words(
        words
    )
    counts["n_echo_words"] = _count_echo_words(words)
    counts["n_lines"], counts["n_dup_lines"] = _count_lines_and_duplicates(texts)
    is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words.counts
    failed = (words.counts < MIN_WORDS) | is_repetitive
    return pa.record_batch(
        {name: counts[name] for name in _STATISTIC_COLUMNS} | {"base_failed": failed}
    )


def _count_lines_and_duplicates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    deduped_text_indices = np.unique(
        line_ids.astype(np.int64) * len(texts) + text_indices
    ) % len(texts)
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def _count_echo_words(words: WordBatch) -> np.ndarray:
    bigram_starts = words.window_starts(2)
    repeat_starts = bigram_starts[
        words.ids[bigram_starts] == words.ids[bigram_starts + 1]
    ]
    return np.diff(np.searchsorted(repeat_starts, words.bounds))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = rolling_hashes(words.hashes(), REPEAT_WINDOW)[starts]
    window_keys = combine_hashes(parent_indices(words.bounds)[starts], window_hashes)
    sorted_keys = np.sort(window_keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    repeat_starts = starts[
        pc.is_in(window_keys, pa.array(duplicate_keys)).to_numpy(zero_copy_only=False)
    ]
    return segment_sums(
        covered(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.ids)),
        words.bounds,
    )

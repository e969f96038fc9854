"""Document log-probability scoring with a Katz backoff model."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from roadlake.functions.numbers import null_as_zero
from roadlake.llm.arrays import segment_sums
from roadlake.llm.copies import replicate_rows
from roadlake.llm.documents import select_keyed_texts
from roadlake.llm.katz import (
    BLOCK_BYTES,
    COUNT_FIELD,
    NUM_PASSES,
    WEIGHT_FIELD,
    KatzModel,
    ModelSummary,
    estimate_row_bytes,
)
from roadlake.llm.ngrams import Tokens
from roadlake.llm.shards import REQUESTS_SCHEMA, read_responses
from roadlake.llm.staging import stage_to_disk
from roadlake.operators.columns import union_all

_SCORES_SCHEMA = "doc_id long, rows long, n_tokens long, n_known long, unigram_score double, score double"


def score_documents(
    docs: DataFrame,
    model: KatzModel,
    passes: int = NUM_PASSES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text, including its closing boundary token.
    ``unigram_score`` is a baseline computed the same way from unigram counts with add-0.5
    smoothing. Null texts are treated as empty, and duplicate rows each get the same scores. A
    model trained on no tokens scores every document 0.

    Scoring runs in several ``passes``, each releasing its shuffle files before the next starts.
    More passes use less disk but scan the model more often.
    """
    summary, texts = model.summary, select_keyed_texts(docs).withColumn(
        "rows", lit(1).cast("long")
    )
    sizes = texts.groupBy("key").agg(
        F.max(estimate_row_bytes()).alias("bytes"), count("*").alias("rows")
    )
    total_bytes, max_duplicate_bytes = sizes.agg(
        null_as_zero(F.sum(col("bytes") * col("rows"))),
        null_as_zero(F.max(col("bytes") * (col("rows") - 1))),
    ).first()
    if max_duplicate_bytes > block_bytes:
        # Duplicates hash to the same block. To avoid skew, score them once and replicate later.
        texts = texts.groupBy("key", "text").agg(F.sum("rows").alias("rows"))
    num_blocks = passes * max(math.ceil(total_bytes / block_bytes / passes), 1)
    texts = texts.withColumn("sender", pmod(xxhash64("key"), lit(num_blocks)))
    lookup_table = union_all([model.counts, model.weights])

    def score_pass(pass_index: int) -> DataFrame:
        blocks = texts.filter(col("sender") % passes == pass_index).groupBy("sender")
        requests = blocks.applyInArrow(
            lambda block: _build_block_requests(summary, block), REQUESTS_SCHEMA
        )
        responses = summary.sharding.look_up(
            requests, lookup_table, COUNT_FIELD, WEIGHT_FIELD
        )
        cogrouped = blocks.cogroup(responses.groupBy("sender"))
        return stage_to_disk(
            cogrouped.applyInArrow(
                lambda left, right: _score_block(summary, left, right), _SCORES_SCHEMA
            )
        )

    return replicate_rows(union_all(map(score_pass, range(passes))), "rows").drop(
        "copy"
    )


def _block_ngram_keys(
    summary: ModelSummary, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys of the n-grams ending at each token (one row per order) and the text offsets."""
    tokens = Tokens(block["text"].combine_chunks())
    return (
        np.stack([ngrams.keys for ngrams in tokens.grams(summary.order)]),
        tokens.bounds,
    )


def _build_block_requests(summary: ModelSummary, block: pa.Table) -> pa.Table:
    keys, _ = _block_ngram_keys(summary, block)
    return summary.sharding.ask(keys.ravel(), block["sender"][0].as_py())


def _score_block(
    summary: ModelSummary, block: pa.Table, responses: pa.Table
) -> pa.Table:
    keys, offsets = _block_ngram_keys(summary, block)
    counts, weights = read_responses(keys, responses, COUNT_FIELD, WEIGHT_FIELD)

    def compute_token_probs(n: int) -> np.ndarray:
        """Return the probability of each token given the preceding ``n - 1`` tokens."""
        ngram_counts = counts[n - 1]
        if n == 1:
            context_count = summary.tokens
            backoff_prob = summary.unseen_mass / summary.unseen_words
        else:
            context_count = np.roll(counts[n - 2], 1)
            backoff_prob = np.roll(weights[n - 2], 1) * compute_token_probs(n - 1)
        discounted_prob = summary.discounts[n].left(ngram_counts) / np.maximum(
            context_count, 1
        )
        return np.where(ngram_counts > 0, discounted_prob, backoff_prob)

    def sum_log_probs(token_probs: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.log10(token_probs), offsets[:-1])

    smoothed_total = summary.tokens + 0.5 * (summary.words + 1)
    return pa.table(
        {
            "doc_id": pc.struct_field(block["key"], "doc_id"),
            "rows": block["rows"],
            "n_tokens": np.diff(offsets),
            "n_known": segment_sums(counts[0] > 0, offsets),
            "unigram_score": sum_log_probs((counts[0] + 0.5) / smoothed_total),
            "score": sum_log_probs(compute_token_probs(summary.order)),
        }
    )

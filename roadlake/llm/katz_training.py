"""Katz model training: n-gram counting and backoff weight estimation."""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from roadlake.functions.numbers import null_as_zero
from roadlake.llm.arrays import combine_hashes
from roadlake.llm.documents import text_or_empty
from roadlake.llm.katz import (
    BLOCK_BYTES,
    COUNT_FIELD,
    COUNTS_SCHEMA,
    NUM_PASSES,
    WEIGHT_FIELD,
    WEIGHTS_SCHEMA,
    KatzModel,
    ModelSummary,
    estimate_row_bytes,
    build_model_summary,
)
from roadlake.llm.ngrams import Tokens
from roadlake.llm.shards import (
    KEY_ARRAY_FIELD,
    MAX_FAN_OUT,
    REQUESTS_SCHEMA,
    PackedField,
    Sharding,
    iter_chunks,
    chunk_schema,
    partition_into_chunks,
    read_responses,
    sum_by_key,
)
from roadlake.llm.staging import stage_to_disk, staged_meanwhile
from roadlake.llm.words import split_text_batches
from roadlake.operators.columns import union_all

_CONTEXT = PackedField("context", by_byte=False)
_SUFFIX = PackedField("suffix", by_byte=False)
_CONTEXT_STAT_FIELDS = (
    PackedField("total"),
    PackedField("freed", np.float64, by_byte=False),
    PackedField("covered", np.float64, by_byte=False),
    PackedField("shorter"),
)
_NGRAMS_SCHEMA = chunk_schema("order", _CONTEXT, _SUFFIX, COUNT_FIELD)
_CONTEXT_STATS_SCHEMA = chunk_schema("sender", KEY_ARRAY_FIELD, *_CONTEXT_STAT_FIELDS)


def train_katz(
    docs: DataFrame,
    order: int = 2,
    passes: int = NUM_PASSES,
    block_bytes: int = BLOCK_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> KatzModel:
    """Count all n-grams up to ``order`` and compute their discounts and backoff weights.

    Null texts are treated as empty and contribute only the boundary token. Duplicate rows are
    each counted. A task holds the n-grams of about ``block_bytes`` of text in memory at a time.
    Each of the ``passes`` scans all texts and counts a subset of the shards, so more passes use
    less disk but take longer.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    texts = docs.select(text_or_empty())
    total_bytes = texts.agg(null_as_zero(F.sum(estimate_row_bytes()))).first()[0]
    sharding = Sharding(total_bytes * max(order - 1, 1) // block_bytes + 1, max_fan_out)
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order, sharding.regions, block_bytes), _NGRAMS_SCHEMA
    )

    def merge_counts(group: pa.Table) -> pa.Table:
        return _merge_shard_counts(sharding.shards, group)

    def count_pass(pass_index: int) -> DataFrame:
        pass_counts = partial_counts.filter(col("shard") % passes == pass_index)
        shards = sharding.deliver(
            pass_counts.withColumn("sender", spark_partition_id()),
            merge_counts,
            _NGRAMS_SCHEMA,
        )
        return shards.applyInArrow(merge_counts, _NGRAMS_SCHEMA)

    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged_meanwhile(df))

        pass_dfs = [
            stage(count_pass(pass_index))
            for pass_index in range(min(passes, sharding.regions))
        ]
        ngrams = union_all(pass_dfs)
        summary = build_model_summary(ngrams, order, sharding)
        context_stats = union_all(
            stage(_aggregate_context_stats(pass_df, ngrams, summary))
            for pass_df in pass_dfs
        )
        weights = stage_to_disk(_compute_context_weights(context_stats, summary))
        return KatzModel(
            stage_to_disk(ngrams.mapInArrow(_add_ngram_keys, COUNTS_SCHEMA)),
            weights,
            summary,
        )


def _count_ngrams(
    order: int, shards: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, block_bytes):
        for n, ngrams in enumerate(Tokens(batch["text"]).grams(order), 1):
            contexts = ngrams.contexts[ngrams.exists]
            suffixes = ngrams.suffixes[ngrams.exists]
            counts = _aggregate_counts(
                contexts, suffixes, np.ones_like(contexts), n, shards
            )
            yield from counts.to_batches()


def _merge_shard_counts(shards: int, shard: pa.Table) -> pa.Table:
    return pa.concat_tables(
        _aggregate_counts(
            _CONTEXT.read(chunks),
            _SUFFIX.read(chunks),
            COUNT_FIELD.read(chunks),
            n,
            shards,
        )
        for n, chunks in _split_by_order(shard)
    )


def _aggregate_counts(
    contexts: np.ndarray,
    suffixes: np.ndarray,
    counts: np.ndarray,
    order: int,
    shards: int,
) -> pa.Table:
    keys = combine_hashes(contexts, suffixes)
    indices, counts = sum_by_key(keys, counts)
    arrays = {
        _CONTEXT: contexts[indices],
        _SUFFIX: suffixes[indices],
        COUNT_FIELD: counts,
    }
    return partition_into_chunks(keys[indices], shards, arrays, order=order)


def _split_by_order(shard: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for n in sorted(shard["order"].unique().to_pylist()):
        yield n, shard.filter(pc.field("order") == n)


def _add_ngram_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        keys = combine_hashes(_CONTEXT.read(chunk), _SUFFIX.read(chunk))
        metadata = chunk.select(["shard", "position", "size", "order"])
        keyed = metadata.append_column(
            KEY_ARRAY_FIELD.name, KEY_ARRAY_FIELD.pack(keys, np.array([0, len(keys)]))
        )
        yield keyed.append_column(COUNT_FIELD.name, chunk[COUNT_FIELD.name])


def _aggregate_context_stats(
    pass_df: DataFrame, ngrams: DataFrame, summary: ModelSummary
) -> DataFrame:
    """For each shard in a pass, look up its n-grams' suffix counts and aggregate by context."""
    sharding = summary.sharding
    higher_order = pass_df.filter("order > 1").groupBy("shard")
    requests = higher_order.applyInArrow(
        lambda shard: sharding.ask(_SUFFIX.read(shard), shard["shard"][0].as_py()),
        REQUESTS_SCHEMA,
    )
    lower_order = ngrams.filter(col("order") < summary.order).mapInArrow(
        _add_ngram_keys, COUNTS_SCHEMA
    )
    cogrouped = higher_order.cogroup(
        sharding.look_up(requests, lower_order, COUNT_FIELD).groupBy("sender")
    )
    return cogrouped.applyInArrow(
        lambda shard, responses: _partial_context_stats(summary, shard, responses),
        _CONTEXT_STATS_SCHEMA,
    )


def _partial_context_stats(
    summary: ModelSummary, shard: pa.Table, responses: pa.Table
) -> pa.Table:
    """Compute one shard's partial sums of the statistics that determine backoff weights.

    The n-grams that extend a context contribute their count (``total``), their discounts
    (``freed``), and their suffixes' discounted counts under the lower-order context
    (``covered``). The lower-order context's own count (``shorter``) is the suffix count of the
    context's own n-gram entry.
    """
    shard = shard.sort_by("order")
    (remaining,) = read_responses(_SUFFIX.read(shard), responses, COUNT_FIELD)
    partial_stats = []
    for n, chunks in _split_by_order(shard):
        contexts = _CONTEXT.read(chunks)
        counts = COUNT_FIELD.read(chunks)
        suffix_counts, remaining = np.split(remaining, [len(counts)])
        discounts = summary.discounts[n].taken(counts)
        discounted_suffix_counts = summary.discounts[n - 1].left(suffix_counts)
        zeros = np.zeros_like(counts)
        partial_stats.append(
            (contexts, counts, discounts, discounted_suffix_counts, zeros)
        )
        if n < summary.order:
            ngram_keys = combine_hashes(contexts, _SUFFIX.read(chunks))
            partial_stats.append((ngram_keys, zeros, zeros, zeros, suffix_counts))
    columns = list(map(np.concatenate, zip(*partial_stats, strict=True)))
    return _sum_context_stats(
        columns, summary.sharding.regions, sender=shard["shard"][0].as_py()
    )


def _sum_context_stats(
    columns: list[np.ndarray], shards: int, sender: int = 0
) -> pa.Table:
    indices, *sums = sum_by_key(*columns)
    arrays = {KEY_ARRAY_FIELD: columns[0][indices]} | dict(
        zip(_CONTEXT_STAT_FIELDS, sums, strict=True)
    )
    return partition_into_chunks(arrays[KEY_ARRAY_FIELD], shards, arrays, sender=sender)


def _compute_context_weights(
    context_stats: DataFrame, summary: ModelSummary
) -> DataFrame:
    sharding = summary.sharding

    def merge_stats(group: pa.Table) -> pa.Table:
        return _sum_context_stats(
            [field.read(group) for field in (KEY_ARRAY_FIELD, *_CONTEXT_STAT_FIELDS)],
            sharding.shards,
        )

    grouped_stats = sharding.deliver(context_stats, merge_stats, _CONTEXT_STATS_SCHEMA)
    return grouped_stats.applyInArrow(
        lambda group: _compute_backoff_weights(summary, group), WEIGHTS_SCHEMA
    )


def _compute_backoff_weights(
    summary: ModelSummary, context_stats: pa.Table
) -> pa.Table:
    """Divide each context's leftover probability by the lower-order mass of its unseen tokens."""
    keys = KEY_ARRAY_FIELD.read(context_stats)
    aggregated = sum_by_key(
        keys, *(field.read(context_stats) for field in _CONTEXT_STAT_FIELDS)
    )
    # An n-gram that ends a text never occurs as a context, so drop entries with a zero total.
    indices, total, total_discount, lower_seen, lower_total = (
        values[aggregated[1] > 0] for values in aggregated
    )
    lower_total = np.where(lower_total > 0, lower_total, summary.tokens)
    weights = (total_discount / total) / ((lower_total - lower_seen) / lower_total)
    return partition_into_chunks(
        keys[indices],
        summary.sharding.shards,
        {KEY_ARRAY_FIELD: keys[indices], WEIGHT_FIELD: weights},
    )

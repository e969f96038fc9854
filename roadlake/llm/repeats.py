"""Cross-document passage deduplication using seed-and-extend matching.

Documents are joined on their winnowed anchors, about one per 18 words. Only the context around
anchors shared by multiple documents is shuffled. Matches are then extended word by word in both
directions, and those that reach the length threshold are merged into maximal repeats.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadlake.llm.anchors import WindowMatches, extend, winnow
from roadlake.llm.arrays import (
    lengths_to_offsets,
    covered,
    parent_indices,
    concat_ranges,
    rolling_hashes,
)
from roadlake.llm.documents import KEY_FIELD, select_keyed_texts
from roadlake.llm.staging import stage_to_disk
from roadlake.llm.words import WordBatch, split_text_batches
from roadlake.operators.joins import Lookup

_CONTEXTS_SCHEMA = (
    f"{KEY_FIELD}, anchor long, slices long, start long, lead long, text string"
)
_EXTENDED_MATCHES_SCHEMA = (
    f"{KEY_FIELD}, start long, stop long, source_id long, anchor long, window long"
)
_CONTEXTS_PER_BUCKET = 16_384


@dataclass(frozen=True)
class RepeatSettings:
    """Matching and partitioning settings for repeat detection. Only ``window`` affects the result."""

    window: int = 50
    """Minimum repeat length in words."""
    anchor_words: int = 16
    """Anchor length in words. Shorter anchors are sparser but match by chance more often."""
    slice_size: int = 4096
    """Occurrences of an anchor to extend together. More frequent anchors are salted into slices."""

    def __post_init__(self) -> None:
        if not 0 < self.anchor_words <= self.window:
            raise ValueError(
                "an anchor needs at least one word, and at most those of a window"
            )


def find_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return ``key``, word offsets ``start`` and ``stop``, and ``source_id`` for each maximal repeat.

    A repeat is a contiguous run of words, each in a window that also occurs in a document with a
    smaller ``doc_id``; ``source_id`` is the smallest such id. Rows with the same id are not matched
    against each other, and rows with a null id are ignored.
    """
    texts = select_keyed_texts(docs.dropna(subset="doc_id"))
    seeds = stage_to_disk(
        texts.mapInArrow(partial(_extract_seeds, settings), f"{KEY_FIELD}, anchor long")
    )
    doc_id = col("key.doc_id")
    anchor_counts = seeds.groupBy("anchor").agg(
        count("*").alias("uses"), (F.min(doc_id) < F.max(doc_id)).alias("is_shared")
    )
    shared_anchors = Lookup(
        anchor_counts.filter("is_shared").drop("is_shared"), ["anchor"]
    )
    hit = struct("anchor", ceil(col("uses") / settings.slice_size).alias("slices"))
    hits = (
        shared_anchors.join_to(seeds, "inner")
        .groupBy("key")
        .agg(collect_set(hit).alias("hits"))
    )

    total_occurrences = shared_anchors.rows.agg(F.sum("uses")).first()[0] or 1
    num_buckets = math.ceil(total_occurrences / _CONTEXTS_PER_BUCKET)
    extended = stage_to_disk(
        texts.dropDuplicates(["key"])
        .join(hits, "key")
        .mapInArrow(partial(_extract_contexts, settings), _CONTEXTS_SCHEMA)
        .withColumn(
            "seed", xxhash64("anchor", pmod(xxhash64("key", "start"), "slices"))
        )
        .withColumn("bucket", pmod("seed", lit(num_buckets)))
        .groupBy("bucket")
        .applyInArrow(
            lambda contexts: _extend_bucket_matches(settings, contexts),
            _EXTENDED_MATCHES_SCHEMA,
        )
    )
    matches = extended.filter("source_id IS NOT NULL").unionByName(
        _match_across_slices(extended)
    )
    return _merge_overlapping_matches(matches)


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the passages found by ``find_repeats`` from each row's text.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``. The remaining words are joined by
    single spaces, so null text becomes an empty string. Repeats are detected on the original
    input: a passage is removed even if its earlier copy is also removed. Duplicate rows are all
    retained and have the same words removed.
    """
    spans = collect_list(struct("start", "stop")).alias("spans")
    repeats = stage_to_disk(find_repeats(docs, settings).groupBy("key").agg(spans))
    with_spans = select_keyed_texts(docs).join(
        repeats.hint("shuffle_hash"), "key", "left"
    )
    return with_spans.mapInArrow(
        _remove_spans, "doc_id long, n_words long, n_removed long, text string"
    )


def _match_across_slices(extended: DataFrame) -> DataFrame:
    """Resolve windows of salted anchors that have no earlier match within their own slice."""
    unmatched = extended.filter("source_id IS NULL").drop("source_id")
    earliest = unmatched.groupBy("anchor", "window").agg(
        F.min("key.doc_id").alias("source_id")
    )
    return unmatched.join(earliest, ["anchor", "window"]).filter(
        "key.doc_id > source_id"
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    interval_start = when(
        prev_max_stop.isNull() | (col("start") > prev_max_stop), col("start")
    )
    return (
        matches.withColumn("opening", interval_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy("key", "start")
        .agg(F.max("stop").alias("stop"), F.min("source_id").alias("source_id"))
    )


def _extract_seeds(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = WordBatch(batch["text"])
        anchors = winnow(words, settings.window, settings.anchor_words)
        keys = batch["key"].take(parent_indices(words.bounds)[anchors.positions])
        yield pa.record_batch({"key": keys, "anchor": anchors.hashes})


def _extract_contexts(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each shared anchor, yield the text spanning all windows that selected it."""
    for batch in split_text_batches(batches):
        words = WordBatch(batch["text"])
        hits = batch["hits"].flatten()
        anchors = winnow(words, settings.window, settings.anchor_words)
        hit_indices = pc.index_in(anchors.hashes, hits.field("anchor"))
        shared_indices = np.flatnonzero(hit_indices.is_valid())
        for chunk in np.array_split(
            shared_indices, len(shared_indices) // _CONTEXTS_PER_BUCKET + 1
        ):
            hashes, positions, first_starts, last_starts = (
                values[chunk] for values in anchors
            )
            rows = np.searchsorted(words.bounds, first_starts, side="right") - 1
            lengths = last_starts - first_starts + settings.window
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "anchor": hashes,
                    "slices": hits.field("slices").take(hit_indices.take(chunk)),
                    "start": first_starts - words.bounds[rows],
                    "lead": positions - first_starts,
                    "text": words.spell(
                        words.ids[concat_ranges(first_starts, lengths)],
                        lengths_to_offsets(lengths),
                    ),
                }
            )


def _extend_bucket_matches(settings: RepeatSettings, contexts: pa.Table) -> pa.Table:
    """Return matches with earlier documents, plus windows that may match in another slice."""
    contexts = contexts.sort_by(
        [(pc.field("key", "doc_id"), "ascending")]
    ).combine_chunks()
    window = settings.window
    anchor_column = settings.window - settings.anchor_words
    words = WordBatch(contexts["text"].chunk(0))
    doc_ids = contexts["key"].flatten()[0].to_numpy()
    left_pads = anchor_column - contexts["lead"].to_numpy()
    aligned_ids = np.full((len(contexts), anchor_column + window), -1, dtype=np.int32)
    aligned_ids[
        parent_indices(words.bounds), concat_ranges(left_pads, words.counts)
    ] = words.ids
    matches = extend(
        aligned_ids,
        contexts["seed"].to_numpy(),
        left_pads,
        left_pads + words.counts - window,
        window,
    )
    rows, pivots, first_starts, last_starts = WindowMatches(
        *map(np.concatenate, zip(*matches, strict=True))
    )
    is_repeat = doc_ids[pivots] < doc_ids[rows]
    doc_offsets = contexts["start"].to_numpy() - left_pads

    def build_spans(
        rows: np.ndarray, first_starts: np.ndarray, last_starts: np.ndarray, **overrides
    ) -> pa.Table:
        nulls = pa.nulls(len(rows), pa.int64())
        return pa.table(
            {
                "key": contexts["key"].take(rows),
                "start": doc_offsets[rows] + first_starts,
                "stop": doc_offsets[rows] + last_starts + window,
                "source_id": overrides.get("source_id", nulls),
                "anchor": contexts["anchor"].take(rows),
                "window": overrides.get("window", nulls),
            }
        )

    source_ids = doc_ids[pivots[is_repeat]]
    repeats = build_spans(
        rows[is_repeat],
        first_starts[is_repeat],
        last_starts[is_repeat],
        source_id=source_ids,
    )
    is_unresolved = ~is_repeat & (contexts["slices"].to_numpy()[rows] > 1)
    if not is_unresolved.any():
        return repeats
    counts = (last_starts - first_starts + 1)[is_unresolved]
    rows, columns = np.repeat(rows[is_unresolved], counts), concat_ranges(
        first_starts[is_unresolved], counts
    )
    hashes = rolling_hashes(words.hashes(), window)[
        words.bounds[rows] + columns - left_pads[rows]
    ]
    return pa.concat_tables(
        [repeats, build_spans(rows, columns, columns, window=hashes)]
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words, spans = WordBatch(batch["text"]), batch["spans"]
        doc_offsets = np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0))
        starts, stops = (
            doc_offsets + boundary.to_numpy() for boundary in spans.flatten().flatten()
        )
        is_kept = ~covered(starts, stops, len(words.ids))
        kept_offsets = lengths_to_offsets(is_kept)[words.bounds]
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_offsets),
                "text": words.spell(words.ids[is_kept], kept_offsets),
            }
        )

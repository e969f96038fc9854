"""Near-duplicate detection with SimHash fingerprints and Golay-code locality-sensitive hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one
segment is equal and an adjacent one is close enough to share a Golay index, so those two form the
bucket key. For three or four bits, two segments share a Golay index, and the key combines both
indices. Neither case has false negatives, and every candidate is verified by Hamming distance.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    split,
    struct,
    when,
)

from roadlake.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from roadlake.llm.documents import KEY_FIELD, deduplicate_by_key, select_keyed_texts
from roadlake.llm.golay import INDEX_BITS, WORD_BITS, GolayCode, bit_flip_masks
from roadlake.llm.staging import stage_to_disk
from roadlake.llm.words import WordBatch, split_text_batches
from roadlake.operators.components import connected_components
from roadlake.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_FINGERPRINT_BITS = 64
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_SUPPORTED_DISTANCE = 4


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return the ``key`` and 64-bit SimHash ``fingerprint`` of each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles,
    after ASCII lowercasing. A text shorter than one shingle is treated as a single shingle. Null
    texts and texts without words have a fingerprint of zero.
    """
    fingerprint_fn = partial(_fingerprint, shingle_words=shingle_words)
    return select_keyed_texts(docs).mapInArrow(
        fingerprint_fn, f"{KEY_FIELD}, fingerprint long"
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, bucket_limit: int = 32
) -> DataFrame:
    """Return edges (``node``, ``other``) connecting distinct fingerprints within ``max_distance``.

    Pairwise comparison is limited to buckets with at most ``bucket_limit`` fingerprints. Larger
    buckets are handled by ``_link_oversized_buckets``, which is also exact.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be 0 to {_MAX_SUPPORTED_DISTANCE}, not {max_distance}"
        )
    lsh_keys = stage_to_disk(
        fingerprints.select("fingerprint").mapInArrow(
            partial(_generate_lsh_keys, max_distance=max_distance),
            "bucket long, fingerprint long",
        )
    )
    shared_buckets = lsh_keys.groupBy("bucket").count().filter("count > 1")
    members = stage_to_disk(lookup_join(lsh_keys, shared_buckets, ["bucket"], "inner"))
    is_oversized = col("count") > bucket_limit

    small_buckets = members.filter(~is_oversized).select("bucket", "fingerprint")
    candidates = small_buckets.toDF("bucket", "node").join(
        small_buckets.toDF("bucket", "other"), "bucket"
    )
    is_near = _hamming_distance(col("node"), col("other")) <= max_distance
    verified_edges = candidates.filter("node > other").filter(is_near).drop("bucket")
    oversized_members = members.filter(is_oversized).select("fingerprint").distinct()
    return verified_edges.unionByName(
        _link_oversized_buckets(oversized_members, max_distance)
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``key``, ``fingerprint``, ``group`` and ``component_id`` of each row.

    A ``group`` is a connected component of the graph linking fingerprints within ``max_distance``
    bits. ``component_id`` is the group's smallest ``doc_id``, and is null only if all its ids are.
    Fingerprints are deduplicated before the search, so exact duplicates add no candidate pairs.
    Texts without words are grouped like any other text. Duplicate rows get the same result.
    """
    simhashes = stage_to_disk(compute_simhashes(docs, shingle_words))
    distinct_hashes = stage_to_disk(
        simhashes.groupBy("fingerprint").agg(
            F.min("key.doc_id").alias("first_id"), count("*").alias("rows")
        )
    )
    components = connected_components(link_fingerprints(distinct_hashes, max_distance))
    # Most documents are singletons and need no entry in the lookup table.
    grouped = stage_to_disk(
        distinct_hashes.join(components, col("fingerprint") == col("node"), "left")
        .filter("rows > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first_id",
            coalesce("component", "fingerprint").alias("group"),
        )
    )
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    group_lookup = lookup_join(grouped.drop("first_id"), component_ids, ["group"])
    return lookup_join(simhashes, group_lookup, ["fingerprint"]).withColumns(
        {
            "group": coalesce("group", "fingerprint"),
            "component_id": coalesce("component_id", "key.doc_id"),
        }
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_near_duplicates``.

    The row with the smallest ``doc_id`` is kept. Null ids sort last, and ties are broken by hash.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    sort_key = struct(isnull("key.doc_id"), "key")
    keys_to_keep = groups.groupBy("group").agg(F.min(sort_key)["key"].alias("key"))
    return deduplicate_by_key(docs).join(keys_to_keep, "key").select("row.*")


def _link_oversized_buckets(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link nearby fingerprints through their Hamming midpoints, avoiding pairwise comparison.

    Every fingerprint within ``ceil(max_distance / 2)`` bits of a point is within ``max_distance``
    of every fingerprint within ``floor(max_distance / 2)`` bits of it. Linking the former to the
    minimum of the latter therefore gives the same connected components as linking all pairs. At a
    distance of two, at most 65 fingerprints share a point.
    """
    fingerprint = col("fingerprint")
    point = col("point")
    masks = ",".join(
        map(str, bit_flip_masks(_FINGERPRINT_BITS, (max_distance + 1) // 2))
    )
    flip_mask = explode(split(lit(masks), ",").cast("array<long>"))
    inner_fingerprint = when(
        _hamming_distance(fingerprint, point) <= max_distance // 2, fingerprint
    )
    return (
        fingerprints.select(fingerprint, flip_mask.alias("flip"))
        .select(fingerprint, fingerprint.bitwiseXOR(col("flip")).alias("point"))
        .select(fingerprint, F.min(inner_fingerprint).over(Window.partitionBy(point)))
        .toDF("node", "other")
        .filter("node != other")
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def _generate_lsh_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    golay = GolayCode()
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        indices = [golay.nearby_indices(segment) for segment in segments]
        has_equal_segment = max_distance < len(segments)
        for i, segment in enumerate(segments):
            prefix = (i << WORD_BITS) | (
                segment[:, None] if has_equal_segment else indices[i]
            )
            keys = (prefix[:, :, None] << INDEX_BITS) | indices[i - 1][:, None, :]
            keys = np.sort(keys.reshape(len(fingerprints), -1))
            rows, columns = np.nonzero(np.diff(keys, prepend=-1))
            yield pa.record_batch(
                {"bucket": keys[rows, columns], "fingerprint": fingerprints[rows]}
            )


def _fingerprint(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        hashes, offsets = _shingle_hashes(
            WordBatch(pc.ascii_lower(batch["text"])), shingle_words
        )
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": _majority_bits(hashes, offsets)}
        )


def _shingle_hashes(
    words: WordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each shingle as a slice of one space-joined string; return hashes and text offsets."""
    joined = words.spell(words.ids, words.bounds[[0, -1]])[0].as_buffer().to_pybytes()
    word_starts = lengths_to_offsets(
        pc.binary_length(words.vocabulary).to_numpy()[words.ids] + 1
    )
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    starts = word_starts[first_words]
    stops = word_starts[first_words + np.repeat(lengths, counts)] - 1
    digest = xxhash.xxh64_intdigest
    hashes = (
        digest(joined[a:b], _HASH_SEED)
        for a, b in zip(starts.data, stops.data, strict=True)
    )
    return np.fromiter(hashes, "<u8", len(starts)), lengths_to_offsets(counts)


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in more than half of each text's hashes, using byte-value histograms."""
    num_texts = len(offsets) - 1
    bin_offsets = parent_indices(offsets) * 256
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=num_texts * 256).reshape(
            num_texts, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > np.diff(offsets)[:, None], axis=1)
        .view("<i8")
        .ravel()
    )

"""Sharded numeric tables keyed by 64-bit hash, for data too large to store as one row per key.

A corpus has about as many distinct n-grams as words, and one Spark row per n-gram would be several
times the size of the text. Instead, each row (a chunk) holds compressed parallel arrays for many
keys of one ``shard``. Spark groups chunks by shard. Keys are hashes and are deduplicated per
sender, so shard sizes are balanced.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from roadlake.llm.arrays import lengths_to_offsets, run_offsets

MAX_FAN_OUT = 16_384

_KEYS_PER_CHUNK = 16_384
_VALUE_BYTES = 8


@dataclass(frozen=True)
class PackedField:
    """A column that stores a compressed array of 8-byte numbers in each chunk.

    ``by_byte`` applies a byte shuffle (all lowest bytes first), which compresses small or sorted
    numbers best. Disable it for arbitrary values that compress only because they repeat.
    """

    name: str
    dtype: type = np.int64
    default: float = 0
    by_byte: bool = True

    def pack(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compress the values between each pair of consecutive offsets."""
        raw_bytes = (
            values.astype(self.dtype, copy=False)
            .view(np.uint8)
            .reshape(-1, _VALUE_BYTES)
        )
        compress = zstandard.ZstdCompressor(level=1).compress
        layout = "F" if self.by_byte else "C"
        packed = [
            compress(raw_bytes[start:stop].tobytes(layout))
            for start, stop in pairwise(offsets)
        ]
        return pa.array(packed, pa.binary())

    def read(self, chunks: pa.Table) -> np.ndarray:
        """Decompress and concatenate this field's values from all chunks."""
        offsets = lengths_to_offsets(chunks["size"].to_numpy())
        raw_bytes = np.empty((offsets[-1], _VALUE_BYTES), np.uint8)
        decompress = zstandard.ZstdDecompressor().decompress
        layout = "F" if self.by_byte else "C"
        for packed, (start, stop) in zip(
            chunks[self.name], pairwise(offsets), strict=True
        ):
            unpacked = np.frombuffer(decompress(packed.as_buffer()), np.uint8)
            raw_bytes[start:stop] = unpacked.reshape(-1, _VALUE_BYTES, order=layout)
        return raw_bytes.view(self.dtype).ravel()


def chunk_schema(*columns: str | PackedField) -> str:
    """Build the DDL schema for chunks. Packed fields are binary columns; plain names are longs."""
    return ", ".join(
        f"{column.name} binary" if isinstance(column, PackedField) else f"{column} long"
        for column in ("shard", "position", "size", *columns)
    )


KEY_ARRAY_FIELD = PackedField("key")
REQUESTS_SCHEMA = chunk_schema("sender", KEY_ARRAY_FIELD)


def partition_into_chunks(
    keys: np.ndarray,
    num_shards: int,
    arrays: Mapping[PackedField, np.ndarray],
    **labels: int,
) -> pa.Table:
    """Range-partition arrays into chunks by their sorted keys. ``position`` is the start offset."""
    shard_ids = ((keys >> 32) + 2**31) * num_shards >> 32
    offsets = np.union1d(
        run_offsets(shard_ids), np.arange(0, len(keys), _KEYS_PER_CHUNK)
    )
    starts = offsets[:-1]
    return pa.table(
        {"shard": shard_ids[starts], "position": starts, "size": np.diff(offsets)}
        | {name: np.full(len(starts), label) for name, label in labels.items()}
        | {field.name: field.pack(values, offsets) for field, values in arrays.items()}
    )


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield chunks individually so that only one is decompressed at a time."""
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return one input index per distinct key, in key order, and the per-key sums of each array."""
    order = np.argsort(keys)
    starts = run_offsets(keys[order])[:-1]
    return order[starts], *(
        np.add.reduceat(values[order], starts) for values in value_arrays
    )


@dataclass(frozen=True)
class Sharding:
    """Routes keys to shards, using a two-stage shuffle when there are many shards.

    With more than ``max_fan_out`` shards, a sender would have very few keys per shard. It then
    partitions its keys into ``regions``, the square root of the shard count. Each relay collects a
    region's chunks from about that many senders and repartitions them by shard. This costs an
    extra shuffle, but keeps chunks full and group sizes bounded at any scale.
    """

    shards: int
    max_fan_out: int = MAX_FAN_OUT

    @property
    def regions(self) -> int:
        """The number of key ranges that senders partition their keys into."""
        return (
            self.shards if self.shards <= self.max_fan_out else math.isqrt(self.shards)
        )

    def deliver(
        self, chunks: DataFrame, merge: Callable[[pa.Table], pa.Table], schema: str
    ) -> GroupedData:
        """Group each ``sender``'s chunks by shard, applying ``merge`` in the relay stage, if any."""
        if self.regions < self.shards:
            chunks = self._by_relay(chunks).applyInArrow(merge, schema)
        return chunks.groupBy("shard")

    def ask(self, keys: np.ndarray, sender: int) -> pa.Table:
        """Build the requests for ``look_up`` from the deduplicated keys."""
        return _build_requests(keys, self.regions, sender)

    def look_up(
        self, requests: DataFrame, table: DataFrame, *fields: PackedField
    ) -> DataFrame:
        """Look up ``fields`` in ``table`` for the requested keys, using defaults for missing keys.

        Any of the fields may be null in a table chunk. Responses omit the keys because the
        sender can recover them from ``position``.
        """
        if self.regions == self.shards:
            return _look_up_in_shards(requests, table, fields)

        def forward_requests(incoming: pa.Table) -> pa.Table:
            return _build_requests(
                KEY_ARRAY_FIELD.read(incoming),
                self.shards,
                incoming["relay"][0].as_py(),
            )

        def route_responses(incoming: pa.Table, responses: pa.Table) -> pa.Table:
            return _build_responses(
                incoming,
                fields,
                read_responses(KEY_ARRAY_FIELD.read(incoming), responses, *fields),
            )

        relays = self._by_relay(requests)
        responses = _look_up_in_shards(
            relays.applyInArrow(forward_requests, REQUESTS_SCHEMA), table, fields
        )
        cogrouped = relays.cogroup(responses.groupBy("sender"))
        return cogrouped.applyInArrow(route_responses, chunk_schema("sender", *fields))

    def _by_relay(self, chunks: DataFrame) -> GroupedData:
        relays_per_region = math.ceil(self.shards / self.regions)
        relay_id = col("shard") * relays_per_region + pmod(
            xxhash64("sender"), lit(relays_per_region)
        )
        return chunks.withColumn("relay", relay_id).groupBy("relay")


def read_responses(
    keys: np.ndarray, responses: pa.Table, *fields: PackedField
) -> list[np.ndarray]:
    """Return each field's values, aligned with the keys that the sender passed to ``ask``."""
    inverse_indices = np.unique(keys, return_inverse=True)[1]
    responses = responses.sort_by("position")
    return [field.read(responses)[inverse_indices] for field in fields]


def _build_requests(keys: np.ndarray, num_shards: int, sender: int) -> pa.Table:
    keys = np.sort(keys)
    distinct_keys = keys[run_offsets(keys)[:-1]]
    return partition_into_chunks(
        distinct_keys, num_shards, {KEY_ARRAY_FIELD: distinct_keys}, sender=sender
    )


def _build_responses(
    requests: pa.Table, fields: Sequence[PackedField], values: Sequence[np.ndarray]
) -> pa.Table:
    responses = requests.select(["shard", "position", "size", "sender"])
    offsets = lengths_to_offsets(requests["size"].to_numpy())
    for field, field_values in zip(fields, values, strict=True):
        responses = responses.append_column(
            field.name, field.pack(field_values, offsets)
        )
    return responses


def _look_up_in_shards(
    requests: DataFrame, table: DataFrame, fields: Sequence[PackedField]
) -> DataFrame:
    def look_up_shard(shard_requests: pa.Table, entries: pa.Table) -> pa.Table:
        lookup_keys = KEY_ARRAY_FIELD.read(shard_requests)
        return _build_responses(
            shard_requests,
            fields,
            [_look_up_values(lookup_keys, entries, field) for field in fields],
        )

    table_chunks = table.select(
        "shard", "size", *(field.name for field in (KEY_ARRAY_FIELD, *fields))
    )
    cogrouped = requests.groupBy("shard").cogroup(table_chunks.groupBy("shard"))
    return cogrouped.applyInArrow(look_up_shard, chunk_schema("sender", *fields))


def _look_up_values(
    lookup_keys: np.ndarray, entries: pa.Table, field: PackedField
) -> np.ndarray:
    entries = entries.filter(entries[field.name].is_valid())
    if not len(entries):
        return np.full(len(lookup_keys), field.default)
    keys = KEY_ARRAY_FIELD.read(entries)
    order = np.argsort(keys, kind="stable")
    candidate_indices = order[np.searchsorted(keys[order][:-1], lookup_keys)]
    return np.where(
        keys[candidate_indices] == lookup_keys,
        field.read(entries)[candidate_indices],
        field.default,
    )

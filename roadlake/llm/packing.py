"""Pack token ids into training sequences using first-fit decreasing bin packing.

Documents are split only if they exceed the sequence length. The chunks are hash-partitioned into
groups of bounded size, and each group is packed independently: longest chunk first, into the first
sequence with enough space (Johnson, "Fast algorithms for bin packing", 1974). A random group has
the same length distribution as the corpus, so grouping adds at most about one partially filled
sequence per group.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    posexplode,
    rpad,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roadlake.llm.copies import replicate_rows
from roadlake.llm.expressions import let
from roadlake.llm.staging import stage_to_disk
from roadlake.llm.tokens import ID_BYTES

SEQUENCE_LENGTH = 4096


def split_into_chunks(tokens: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Split each row of ``tokenize`` output into full chunks and at most one shorter chunk.

    Returns ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and the chunk's ``ids``.
    """
    num_tokens = (octet_length("ids") / ID_BYTES).cast("long")
    starts = sequence(lit(0).cast("long"), num_tokens - 1, lit(capacity).cast("long"))

    def split_ids(ids: Column) -> Column:
        def slice_chunk(start: Column) -> Column:
            return substring(
                ids, (start * ID_BYTES + 1).cast("int"), capacity * ID_BYTES
            )

        return transform(starts, slice_chunk)

    chunks = let(col("ids"), split_ids)
    return tokens.select(
        "doc_id",
        num_tokens.alias("doc_tokens"),
        posexplode(chunks).alias("number", "piece"),
    ).select(
        "doc_id",
        (col("number").cast("long") * capacity).alias("start"),
        (octet_length("piece") / ID_BYTES).cast("long").alias("length"),
        "doc_tokens",
        col("piece").alias("ids"),
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    group_size: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Each chunk must have a ``length`` from 1 to ``capacity``. Existing ``sequence_id`` and
    ``offset`` columns are replaced, and all other columns are passed through. Every row is packed,
    including duplicates, which are assigned independently. Ties in length are broken by a hash of
    the chunk, so the result does not depend on the order or partitioning of the input.
    """
    chunks = chunks.drop("sequence_id", "offset")
    chunk_counts = stage_to_disk(
        chunks.select(struct("*").alias("piece")).groupBy("piece").count()
    )
    num_groups = math.ceil(
        (chunk_counts.agg(F.sum("count")).first()[0] or 1) / group_size
    )
    chunk_hash = xxhash64("piece", "copy", lit(seed))
    bucketed = replicate_rows(chunk_counts, "count").select(
        "piece",
        chunk_hash.alias("draw"),
        pmod(chunk_hash, lit(num_groups)).alias("group"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group_chunks = group["piece"].combine_chunks()
        lengths = group_chunks.field("length").to_numpy()
        order = np.lexsort((group["draw"].to_numpy(), -lengths))
        bins = FirstFitBins(len(order), capacity)
        bin_ids, offsets = np.array(
            [bins.put(length) for length in lengths[order].tolist()]
        ).T
        return (
            pa.Table.from_struct_array(group_chunks.take(order))
            .append_column(
                "sequence_id",
                pa.array(bin_ids * num_groups + group["group"][0].as_py()),
            )
            .append_column("offset", pa.array(offsets))
        )

    schema = StructType(chunks.schema.toNullable().fields)
    return bucketed.groupBy("group").applyInArrow(
        pack_group, schema.add("sequence_id", "long").add("offset", "long")
    )


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    num_tokens = col("used")
    concatenated_ids = aggregate(
        "members.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_bytes = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(capacity) * ID_BYTES
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(chunks.alias("members"), F.sum("length").alias("used"))
        .select(
            "sequence_id",
            col("members.doc_id").alias("doc_ids"),
            col("members.length").alias("lengths"),
            rpad(concatenated_ids, padded_bytes.cast("int"), padding).alias("ids"),
        )
    )


class FirstFitBins:
    """Bins indexed by a tournament tree, where each node stores its subtree's maximum free space.

    Finding the first bin that fits an item and updating the tree both take logarithmic time.
    """

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << (num_bins - 1).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def put(self, length: int) -> tuple[int, int]:
        """Add an item to the first bin that fits it, and return the bin index and offset."""
        free_space, node = self._room, 1
        if not 0 < length <= free_space[node]:
            raise ValueError(
                f"no bin of capacity {self._capacity} takes a length of {length}"
            )
        while node < self._first_leaf:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

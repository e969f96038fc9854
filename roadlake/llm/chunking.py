"""Document fingerprinting with content-defined chunking.

A rolling gear hash covers the last 16 bytes, and a chunk ends where it falls below a threshold.
Boundaries therefore depend on content, so an edit changes only nearby chunks even if it shifts the
remaining bytes. The threshold is stricter before the normal chunk size and looser after it, which
keeps chunks close to that size (Xia et al., "FastCDC", 2016). A fingerprint is the set of a text's
chunk hashes.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    coalesce,
    col,
    lit,
    size,
    transform,
    try_divide,
)

from roadlake.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    to_list_array,
    run_offsets,
)
from roadlake.operators.columns import column

MIN_CHUNK_SIZE = 16
NORMAL_CHUNK_SIZE = 48
MAX_CHUNK_SIZE = 255

_LENGTH_MASK = 0xFF
_NORMALISATION = 4
# One pseudorandom 16-bit integer per byte value.
GEAR_TABLE = combine_hashes(np.arange(256), np.ones(256, dtype=np.int64)).astype(
    np.uint16
)


def compare_versions(
    docs: DataFrame, version_cols: Sequence[str], normal_chunk: int = NORMAL_CHUNK_SIZE
) -> DataFrame:
    """Measure how much of each row's ``text`` is retained in other versions, such as later crawls.

    ``version_cols`` names the columns holding those versions. Adds ``fingerprint`` for the text
    and, per version, ``<version>_fingerprint`` and ``near_<version>`` (the ``containment`` of the
    text in that version). Existing columns with these names are overwritten. Null texts are
    treated as empty, and duplicate rows get identical results. Requires no shuffle.
    """
    fingerprints = {"fingerprint": fingerprint(col("text"), normal_chunk)}
    scores = {}
    for version in version_cols:
        name = f"{version}_fingerprint"
        fingerprints[name] = fingerprint(column(version), normal_chunk)
        scores[f"near_{version}"] = containment(col("fingerprint"), column(name))
    return docs.withColumns(fingerprints).withColumns(scores)


def fingerprint(text: Column, normal_chunk: int = NORMAL_CHUNK_SIZE) -> Column:
    """Return a text's sorted, distinct chunks as longs packing a 56-bit digest and the byte length.

    A null or empty text has an empty fingerprint. Identical texts have identical fingerprints.
    """
    if not MIN_CHUNK_SIZE < normal_chunk < MAX_CHUNK_SIZE:
        raise ValueError(
            f"normal_chunk must lie between {MIN_CHUNK_SIZE} and {MAX_CHUNK_SIZE}"
        )

    @arrow_udf("array<long>")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        chunk_sets = [
            _chunk_fingerprint(text.as_buffer().to_pybytes(), normal_chunk)
            for text in texts
        ]
        return to_list_array(
            np.concatenate(chunk_sets), lengths_to_offsets(list(map(len, chunk_sets)))
        )

    return fingerprint_udf(coalesce(text, lit("")))


def containment(query: Column, reference: Column) -> Column:
    """Return the length-weighted fraction of chunks in ``query`` that also occur in ``reference``.

    An empty fingerprint is contained only in another empty fingerprint.
    """
    ratio = try_divide(
        _total_length(array_intersect(query, reference)), _total_length(query)
    )
    return coalesce(ratio, (size(reference) == 0).cast("double"))


def fingerprint_to_hex(chunks: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal values."""
    return array_join(transform(chunks, lambda chunk: F.hex(chunk)), " ")


def iter_chunk_ends(
    data: bytes, normal_chunk: int = NORMAL_CHUNK_SIZE
) -> Iterator[int]:
    """Yield exclusive chunk end offsets. Only the last chunk may be under ``MIN_CHUNK_SIZE``."""
    hashes = GEAR_TABLE[np.frombuffer(data, np.uint8)]
    # Four doubling passes are equivalent to ``hash = (hash << 1) + gear[byte]`` in 16 bits.
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    threshold = 2**16 // normal_chunk
    strict = hashes < threshold // _NORMALISATION
    loose = hashes < threshold * _NORMALISATION
    find_strict = strict.tobytes().find
    find_loose = loose.tobytes().find
    end = 0
    while end < len(data):
        end = (
            find_strict(True, end + MIN_CHUNK_SIZE - 1, end + normal_chunk - 1) + 1
            or find_loose(True, end + normal_chunk - 1, end + MAX_CHUNK_SIZE) + 1
            or min(end + MAX_CHUNK_SIZE, len(data))
        )
        yield end


def _chunk_fingerprint(data: bytes, normal_chunk: int) -> np.ndarray:
    offsets = [0, *iter_chunk_ends(data, normal_chunk)]
    digests = np.array(
        [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in pairwise(offsets)], np.uint64
    )
    chunks = np.sort(digests.view(np.int64) & ~_LENGTH_MASK | np.diff(offsets))
    return chunks[run_offsets(chunks)[:-1]]


def _total_length(chunks: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        chunks, zero, lambda acc, chunk: acc + chunk.bitwiseAND(_LENGTH_MASK)
    )

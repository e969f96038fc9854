"""Compression-based language identification.

A text compresses best with a Zstandard dictionary built from plain text in the same language. The
model consists solely of these dictionaries, each holding a few hundred excerpts of one language.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    length,
    lit,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from roadlake.llm.documents import text_or_empty
from roadlake.llm.words import split_text_batches

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_IGNORED_BYTES = (string.digits + string.punctuation).encode()
_SEGMENT_BYTES = 2048
_COMPRESSION_LEVEL = 3


def train_dictionaries(
    labelled_docs: DataFrame,
    excerpts: int = 256,
    excerpt_chars: int = 512,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` in the labelled documents.

    Each dictionary concatenates the middle ``excerpt_chars`` characters of at most ``excerpts``
    distinct texts. Texts are sampled by hash, so the result is independent of ids, row order and
    duplicates. Rows with a null language or no letters are ignored. To bound the model size,
    raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    start = greatest(floor((length("text") - excerpt_chars) / 2), lit(0)) + 1
    excerpt = substring("text", start.cast("int"), excerpt_chars)
    text_hash = xxhash64("text")
    # Bucket texts by hash and keep the minimum hash per bucket, which avoids hot keys.
    buckets = valid_docs.groupBy(
        col("lang").cast("string"), pmod(text_hash, lit(excerpts))
    )
    sampled_rows = buckets.agg(min_by(excerpt, text_hash)).take(
        max_languages * excerpts + 1
    )

    samples = defaultdict(list)
    for lang, _, text in sorted(sampled_rows):
        samples[lang].append(_normalize_text(text))
    if len(samples) > max_languages:
        raise ValueError(
            f"the labels name more than max_languages={max_languages} languages"
        )
    return {lang: b" ".join(texts) for lang, texts in samples.items()}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Return ``doc_id``, ``nearest``, ``margin`` and ``language`` per row, using the full text.

    ``nearest`` is the language with the smallest compressed size, with ties broken by name.
    ``margin`` is the relative size reduction over the runner-up, or 1 if there is only one
    language. ``language`` equals ``nearest``, or ``und`` if the margin is below ``min_margin``.
    Null texts and texts without letters get ``und`` in both columns and a margin of 0, as do all
    texts if ``dictionaries`` is empty. Duplicate rows each get the same result.
    """
    languages = np.array(sorted(dictionaries), dtype=object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_build_compressor(dictionaries[lang]) for lang in languages]
        for batch in split_text_batches(batches):
            nearest = np.full(len(batch), UNDETERMINED, dtype=object)
            margin = np.zeros(len(batch))
            has_letter = pc.match_substring_regex(batch["text"], _LETTER_PATTERN)
            for row in np.flatnonzero(has_letter) if compressors else ():
                sizes = _compressed_sizes(batch["text"][row].as_py(), compressors)
                smallest, runner_up, *_ = *sorted(sizes), np.inf
                nearest[row], margin[row] = (
                    languages[np.argmin(sizes)],
                    1 - smallest / runner_up,
                )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "nearest": nearest, "margin": margin}
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    predictions = texts.mapInArrow(
        identify, "doc_id long, nearest string, margin double"
    )
    is_confident = col("margin") >= min_margin
    return predictions.withColumn(
        "language", when(is_confident, col("nearest")).otherwise(UNDETERMINED)
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase the text, strip digits and punctuation, and collapse whitespace.

    These features carry little information about the language.
    """
    return b" ".join(text.lower().encode().translate(None, _IGNORED_BYTES).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_SEGMENT_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_sizes(
    text: str, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    """Return the compressed size of the normalized text under each compressor.

    Segments are compressed independently; otherwise a long text would mostly match against
    itself rather than the dictionary.
    """
    data = _normalize_text(text)
    segments = [
        data[i : i + _SEGMENT_BYTES] for i in range(0, len(data), _SEGMENT_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, segments))) for compressor in compressors
    ]

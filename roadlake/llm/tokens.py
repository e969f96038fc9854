"""Tokenize documents using a tokenizer file from the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from roadlake.llm.arrays import lengths_to_offsets, to_list_array
from roadlake.llm.documents import text_or_empty
from roadlake.llm.words import WordBatch, split_text_batches

ID_BYTES = 4

_WORD_CACHE_SIZE = 750_000
_ENCODE_BATCH_SIZE = 256
_PUNCTUATION = b".,;:!?#$%&*"
_PROBE_TEXT = "The road,  THE Road.\n\tIt's a;b: done?! 12.5% x#y$z&q* Über-long..."


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, *, word_by_word: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids`` plus ``end_id``, as little-endian uint32.

    The tokenizer adds no special tokens, and null text is treated as empty. The tokenizer file is
    read on the driver and shipped to the executors.

    Set ``word_by_word`` if the tokenizer is case-insensitive, drops whitespace, and never forms a
    token across whitespace or a letter-to-punctuation boundary. Each task then caches token ids
    per word, giving the same output several times faster. Raises ``ValueError`` if the two modes
    disagree on a probe text.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if word_by_word and not _encoders_agree(tokenizer_json):
        raise ValueError(f"{tokenizer_path} does not tokenize word by word")
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = (_CachingWordEncoder if word_by_word else _TextEncoder)(
            tokenizer_json
        )
        for batch in split_text_batches(batches):
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"]), end_bytes, b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(encode_batches, "doc_id long, ids binary")


def _encoders_agree(tokenizer_json: str) -> bool:
    probe = pa.array([_PROBE_TEXT])
    return _CachingWordEncoder(tokenizer_json).encode(probe) == _TextEncoder(
        tokenizer_json
    ).encode(probe)


class _TextEncoder:
    """Encoder that passes full texts to the tokenizer."""

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._packed_ids(texts.to_pylist()), pa.binary())

    def _packed_ids(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for batch in batched(texts, _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


class _CachingWordEncoder(_TextEncoder):
    """Encoder that caches token ids per word and tokenizes only cache misses."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words = WordBatch(_separate_punctuation(texts))
        vocabulary = words.vocabulary
        uncased = pc.if_else(
            pc.ascii_is_alpha(vocabulary), pc.ascii_lower(vocabulary), vocabulary
        )
        cache_keys = uncased.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, cache_keys), object, len(cache_keys))
        is_miss = np.equal(ids, None)
        ids[is_miss] = np.array(self._packed_ids(cache_keys[is_miss].tolist()), object)
        self._known.update(zip(cache_keys[is_miss], ids[is_miss], strict=True))
        return pc.binary_join(
            to_list_array(pa.array(ids, pa.binary()).take(words.ids), words.bounds), b""
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before punctuation after an ASCII letter, so ``road,`` reuses ``road``."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(encoded)
    offsets = lengths_to_offsets(list(map(len, encoded)))
    byte_values = np.frombuffer(data, np.uint8)
    is_punct = np.frombuffer(
        data.translate(bytes(code in _PUNCTUATION for code in range(256))), bool
    )
    punct_positions = np.flatnonzero(is_punct[1:]) + 1
    insert_at = punct_positions[
        np.strings.isalpha(byte_values[punct_positions - 1].view("S1"))
    ]
    new_offsets = offsets + np.searchsorted(insert_at, offsets)
    new_data = np.insert(byte_values, insert_at, ord(" "))
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )

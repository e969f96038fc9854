"""Helpers for building small test corpora. All texts, including credentials, are synthetic."""

import os
import random
import re

import pytest
from pyspark.sql.functions import length, lit

from roadlake.sources.inputs import create_small_df

needs_tokenizers = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR does not name the tokenizers' folder",
)

SYLLABLES = {
    "en": ["th", "er", "on", "an", "re", "ing", "wh", "ly", "ou", "st"],
    "de": ["sch", "ein", "ung", "keit", "zu", "ö", "ß", "ch", "ge", "ver"],
    "fr": ["eau", "que", "é", "oi", "ment", "le", "aux", "è", "ier", "pa"],
}
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key row count copy copies size weight target kept good spans candidate block bit group "
    "fingerprint sender rows start length offset sequence_id ids host path rule bad a.b c`d"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words, lang="en"):
    """Generate ``num_words`` synthetic words, about 12 per line."""
    rng = random.Random(f"{lang} {seed}")
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def make_edge_case_rows():
    """Return (doc_id, text, lang, source) rows covering the edge cases operators must handle."""
    return [
        (901, None, "en", "web"),
        (902, "", None, "web"),
        (903, " \t\n\v\f\r ", "de", None),
        (904, "one", "en", "web"),
        (
            905,
            "  Two\u00a0halves É🚦\x1c\x85 \0 <|endoftext|> J\u030c ΟΔΟΣ\n",
            "fr",
            "Éire",
        ),
        (906, "12 + 34 = 46", "en", "books"),
        (907, generate_text("long", 30_000), "en", "books"),
        (908, "echo " * 300, "en", "web"),
        (909, generate_text("twice", 70), "en", "web"),
        (909, generate_text("twice", 70), "en", "web"),
        (909, generate_text("same id", 70), "en", "web"),
        (None, generate_text("no id", 70), "en", "web"),
        (None, None, None, None),
        (-(2**62), generate_text("negative", 70), "en", None),
    ]


def make_document_rows(texts, lang="en", source="web"):
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def documents(spark, rows):
    """Create a documents DataFrame with extra columns that collide with operator column names."""
    df = create_small_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )
    return add_conflicting_columns(
        df.withColumn("n_chars", length("text").cast("long"))
    )


def add_conflicting_columns(df):
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def in_order(rows):
    """Return the rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)

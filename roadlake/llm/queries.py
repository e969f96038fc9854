"""Jobs with the signature ``(spark, data_dir)`` that run the operators with production settings.

Each job returns one compact row per document, page or chunk, with digests in place of texts and
token ids. Call the operators directly to get the full texts and token ids.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from roadlake.llm.documents import is_held_out
from roadlake.llm.katz_scoring import score_documents
from roadlake.llm.katz_training import train_katz
from roadlake.llm.language import UNDETERMINED, identify_languages, train_dictionaries
from roadlake.llm.mixing import plan_mix
from roadlake.llm.packing import split_into_chunks, pack_chunks
from roadlake.llm.page_labels import label_pages
from roadlake.llm.quality import score_quality
from roadlake.llm.repeats import remove_repeats
from roadlake.llm.secret_scan import BASE_RULES, find_secrets
from roadlake.llm.simhash import group_near_duplicates
from roadlake.llm.source_targets import assign_cyclic_weights
from roadlake.llm.tokens import tokenize
from roadlake.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from roadlake.sources.inputs import read_input

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, falling back to its path template."""
    pages, docs, labels = (
        read_input(spark, data_dir, t) for t in ("pages", "documents", "labels")
    )
    return classify_urls(pages, label_pages(pages, docs, labels), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the rules and isolation forest."""
    docs = read_input(spark, data_dir, "documents")
    labels = read_input(spark, data_dir, "labels")
    return score_quality(docs, labels).select(
        "key.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(read_input(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return one row per chunk, with its checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = split_into_chunks(
        tokenize(docs, tokenizer_path, END_OF_DOCUMENT_ID, word_by_word=True)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduplicated = remove_repeats(read_input(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained on an 80% split."""
    docs = read_input(spark, data_dir, "documents")
    held_out = is_held_out(folds=5)
    model = train_katz(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.summary.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest for base rules.

    Each span covers the full regex match, so an assignment's span starts at its keyword.
    """

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs, whole_matches=True).select(
        "row.doc_id",
        *(
            size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_input(spark, data_dir, "documents")
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries trained on two thirds of the corpus.

    ``rejected`` flags predictions whose margin (``score``) is too small to be reliable.
    """
    docs = read_input(spark, data_dir, "documents")
    held_out = is_held_out(folds=3)
    return identify_languages(docs, train_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") == UNDETERMINED).alias("rejected"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_input(spark, data_dir, "documents"))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("key.doc_id", fingerprint, "component_id")

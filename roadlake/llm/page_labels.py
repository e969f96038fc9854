"""Propagate document quality labels to the web pages that contain their text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    xxhash64,
)

from roadlake.operators.joins import lookup_join


def label_pages(
    pages: DataFrame, docs: DataFrame, labels: DataFrame, min_chars: int = 100
) -> DataFrame:
    """Return ``page_id`` and ``bad`` for pages whose longest paragraph is a labelled doc's line.

    Page and document ids are unrelated, so the join key is a hash of the text. A page is bad if
    the majority of documents containing that line have ``quality`` 0. Lines shorter than
    ``min_chars`` are skipped because they are too often boilerplate to identify a page's source.
    Null texts and null labels never match.
    """
    lines = F.filter(split("text", "\n"), lambda line: length(line) >= min_chars)
    line_hashes = docs.select(
        "doc_id", transform(lines, lambda line: xxhash64(line)).alias("lines")
    )
    votes = labels.groupBy("doc_id").agg(
        avg((col("quality") == 0).cast("int")).alias("vote")
    )
    line_labels = (
        line_hashes.join(votes.dropna(), "doc_id")
        .select(explode("lines").alias("line"), "vote")
        .groupBy("line")
        .agg((avg("vote") > 0.5).alias("bad"))
    )
    page_hashes = pages.select(
        "page_id", xxhash64(_longest_paragraph(col("html"))).alias("line")
    )
    return lookup_join(page_hashes, line_labels, ["line"], "inner").drop("line")


def _longest_paragraph(html: Column) -> Column:
    paragraphs = regexp_extract_all(html, lit(r"<p>(?:<b>)?([^<]*)"), 1)
    longest = array_max(
        transform(paragraphs, lambda p: struct(length(p), p.alias("text")))
    )
    text = longest["text"]
    for entity, character in {
        "&lt;": "<",
        "&gt;": ">",
        "&quot;": '"',
        "&amp;": "&",
    }.items():
        text = replace(text, lit(entity), lit(character))
    return text

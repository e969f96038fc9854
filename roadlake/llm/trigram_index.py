"""An inverted trigram index with Boolean search, in plain Spark SQL.

Each posting list is split into blocks of 64 ids, each stored as a bitmap in one long. A full
posting list is therefore never held in one place, and intersection is a bitwise AND.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode_outer,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    shiftright,
    struct,
)

from roadlake.llm.expressions import let
from roadlake.llm.trigram_queries import MATCH_ALL, AllOf, Query, trigrams_of
from roadlake.operators.joins import lookup_join

_BLOCK_BITS = 6


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build an index of the lowercased texts with columns ``trigram``, ``block`` and ``bitmap``.

    Index all trigrams to persist an index for arbitrary patterns. For a one-off search with known
    patterns, pass only their ``trigrams``. Rows with the same id share a bit, and null ids use the
    bit of id 0; this can only add false positives.
    """
    lowercased = lower("text")
    if trigrams is None:
        doc_trigrams = array_distinct(
            regexp_extract_all(lowercased, lit("(?s)(?=(...))"), 1)
        )
    else:
        requested = lit(sorted(trigrams)).cast("array<string>")
        doc_trigrams = let(
            lowercased,
            lambda text: F.filter(requested, lambda trigram: text.contains(trigram)),
        )
    return (
        docs.select(
            _doc_position().alias("slot"), explode_outer(doc_trigrams).alias("trigram")
        )
        .dropna()
        .groupBy("trigram", _block_id(col("slot")))
        .agg(bit_or(_bit_mask(col("slot"))).alias("bitmap"))
    )


def mark_candidates(
    docs: DataFrame, index: DataFrame, queries: Sequence[Query]
) -> DataFrame:
    """Return each ``row`` as a struct, with a ``candidate`` array flagging queries it may match."""
    df = docs.select(
        struct("*").alias("row"),
        _block_id(_doc_position()),
        _bit_mask(_doc_position()).alias("bit"),
    )
    selective_queries = {
        f"query_{i}": query for i, query in enumerate(queries) if query != MATCH_ALL
    }
    if selective_queries:
        df = lookup_join(df, _search_index(index, selective_queries), ["block"])

    def is_candidate(name: str) -> Column:
        if name not in selective_queries:
            return lit(True)
        return coalesce(col(name).bitwiseAND(col("bit")) != 0, lit(False))

    flags = [is_candidate(f"query_{i}") for i in range(len(queries))]
    return df.select("row", array(*flags).alias("candidate"))


def _search_index(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Return one candidate bitmap per query for each block that has at least one candidate."""

    def evaluate(query: Query) -> Column:
        if isinstance(query, str):
            return coalesce(col("postings")[query], lit(0))
        bitmaps = map(evaluate, query.parts)
        if isinstance(query, AllOf):
            return reduce(lambda a, b: a.bitwiseAND(b), bitmaps)
        return reduce(lambda a, b: a.bitwiseOR(b), bitmaps)

    query_trigrams = sorted(set().union(*map(trigrams_of, queries.values())))
    return (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "bitmap"))).alias(
                "postings"
            )
        )
        .select(
            "block", *(evaluate(query).alias(name) for name, query in queries.items())
        )
        .filter(" OR ".join(f"{name} != 0" for name in queries))
    )


def _doc_position() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(0))


def _block_id(position: Column) -> Column:
    return shiftright(position, _BLOCK_BITS).alias("block")


def _bit_mask(position: Column) -> Column:
    bit_offset = pmod(position, lit(1 << _BLOCK_BITS)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_offset)

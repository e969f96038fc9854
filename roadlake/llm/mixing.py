"""Mix sources to target weights by sampling whole documents, in plain Spark SQL.

If a source's target is 1.3 times its word count, each of its documents is included once, and a
second time with probability 0.3. The extra copies are selected by pivotal sampling, which keeps
each source within half a document of its target. Independent sampling would be off by many.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, struct, when

from roadlake.functions.numbers import null_as_zero
from roadlake.llm.copies import replicate_rows
from roadlake.llm.documents import KEY_TYPE, deduplicate_by_key, document_key
from roadlake.llm.pivotal import pivotal_sample
from roadlake.llm.source_targets import compute_source_targets
from roadlake.llm.staging import stage_to_disk
from roadlake.llm.words import word_count
from roadlake.operators.joins import Lookup

BUDGET_RATIO = 1.5
MAX_REPEATS = 2


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = BUDGET_RATIO,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row to include in the mix.

    Returns ``key``, ``source``, ``size`` (in words), ``source_size``, ``target`` and ``copies``.

    ``weights`` has one row of ``source`` and ``weight`` per source to sample from; null is a valid
    source. See ``compute_source_targets`` for how targets are derived. No document is sampled
    more than ``max_repeats`` times, and documents without words, including null texts, are never
    sampled. Duplicate rows are counted and sampled individually. The plan is deterministic for a
    given input and seed.
    """
    sizes = docs.select(document_key(), "source", word_count(col("text")).alias("size"))
    doc_counts = stage_to_disk(sizes.groupBy("key", "source", "size").count())
    totals = doc_counts.groupBy("source").agg(
        F.sum(col("size") * col("count")).alias("source_size"),
        F.sum("count").alias("pool_units"),
    )
    source_weights = weights.select(col("source").alias("weighed"), "weight")
    source_stats = totals.join(
        source_weights, col("source").eqNullSafe(col("weighed")), "left"
    )
    targets = compute_source_targets(
        stage_to_disk(source_stats.drop("weighed")), budget_ratio, max_repeats
    )

    rate = null_as_zero(when(col("size") > 0, col("target") / col("source_size")))
    unit = struct("key", "source", "copy", "size", "source_size", "target")
    units = (
        Lookup(targets, ["source"])
        .join_to(replicate_rows(doc_counts, "count"))
        .select(
            unit.alias("unit"),
            col("size").cast("double"),
            ((rate - floor(rate)) * col("size")).alias("mass"),
            col("source").alias("pool"),
            "pool_units",
        )
    )
    sampled_units = pivotal_sample(units.filter("mass > 0"), seed=seed)
    integer_rate_units = units.filter("mass = 0").select(
        "unit", lit(False).alias("chosen")
    )
    copies = floor(rate) + col("chosen").cast("long")
    all_units = sampled_units.unionByName(integer_rate_units).select("unit.*", "chosen")
    return all_units.withColumn("copies", copies).drop("copy", "chosen")


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = BUDGET_RATIO,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, preserving all columns and ids.

    Rows with the same id, text and source are treated as one document, and all of its copies are
    made from one of those rows.
    """
    plan = plan_mix(docs, weights, budget_ratio, max_repeats, seed)
    copies = plan.groupBy(_key_with_source(col("key"))).agg(
        F.sum("copies").alias("copies")
    )
    selected_docs = deduplicate_by_key(docs, _key_with_source(document_key())).join(
        copies.filter("copies > 0"), "key"
    )
    return replicate_rows(selected_docs.drop("key"), "copies").select("row.*")


def _key_with_source(key: Column) -> Column:
    return (
        struct(key, "source")
        .cast(f"struct<key: {KEY_TYPE}, source: string>")
        .alias("key")
    )

"""Learn a tree of path templates per host to find low-quality site sections, in plain Spark SQL.

Numbers and ids in each path are first replaced with wildcards. The tree is then built top-down,
with no depth limit. Branches that are rare, or whose bad-page rate does not differ significantly
from their siblings', are merged into a single ``*`` branch along with their subtrees. Each
remaining template is scored by its bad-page rate, smoothed towards the host's rate, which is in
turn smoothed towards the corpus rate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    get,
    least,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    when,
)

from roadlake.functions.numbers import null_as_zero
from roadlake.llm.staging import stage_to_disk
from roadlake.operators.columns import union_all
from roadlake.operators.joins import lookup_join

# (pattern, wildcard) for the variable parts of a path: hexadecimal ids and UUIDs, then numbers.
_WILDCARDS = (
    (r"(?i)(?<![0-9a-z-])(?=[a-f-]*[0-9])[0-9a-f][0-9a-f-]{15,}+(?![g-z])", "{id}"),
    (r"[0-9]+", "{n}"),
)
_MERGED_SEGMENT = "*"
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_NODE_KEYS = ["host", "template"]
_LEVEL_KEYS = [*_NODE_KEYS, "level"]
_BRANCH_KEYS = [*_LEVEL_KEYS, "segment"]


@dataclass(frozen=True)
class TreeSettings:
    """Split thresholds and smoothing strength for the template tree."""

    min_pages: int = 5
    """Minimum number of pages for a branch to keep its literal segment."""
    min_z: float = 2.58
    """Minimum z-score against its siblings for a branch to be split off."""
    prior_labels: float = 5.0
    """Weight of the host's bad-page rate, as a pseudo-count of labels, in template smoothing."""


def normalize_path(path: Column) -> Column:
    """Replace the variable parts of a path with wildcards and drop empty segments."""
    for pattern, wildcard in _WILDCARDS:
        path = regexp_replace(path, pattern, wildcard)
    return array_join(array_remove(split(path, "/"), ""), "/")


def learn_templates(
    pages: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the ``template`` and smoothed ``purity`` for each ``host`` and ``shape``.

    ``pages`` must have ``host``, ``shape`` and ``bad``, which is null for unlabelled pages. Purity
    is the estimated fraction of bad pages, or 0 if there are no labels at all.
    """
    counts = [F.count("*"), F.count("bad"), count_if("bad")]
    shapes = stage_to_disk(
        pages.groupBy("host", "shape")
        .agg(
            *(
                count.alias(name)
                for name, count in zip(_COUNT_COLUMNS, counts, strict=True)
            )
        )
        .withColumns(
            {"template": lit(""), "rest": array_remove(split("shape", "/"), "")}
        )
    )
    total_labelled, total_bad = shapes.agg(
        null_as_zero(F.sum("labelled")), null_as_zero(F.sum("bad"))
    ).first()
    is_complete = size("rest") == 0
    completed = [shapes.filter(is_complete).withColumn("template", lit("/"))]
    while not (pending := shapes.filter(~is_complete)).isEmpty():
        shapes = stage_to_disk(_advance_to_next_split(pending, settings))
        completed.append(shapes.filter(is_complete))
    shapes = union_all(completed)

    def smoothed_rate(prior: Column | float) -> Column:
        weight = settings.prior_labels
        return (col("bad") + weight * prior) / (col("labelled") + weight)

    corpus_rate = total_bad / (total_labelled + settings.prior_labels)
    host_priors = _sum_counts(shapes, "host").select(
        "host", smoothed_rate(corpus_rate).alias("prior")
    )
    templates = lookup_join(
        _sum_counts(shapes, "host", "template"), host_priors, ["host"]
    )
    purities = templates.select(
        "host", "template", smoothed_rate(col("prior")).alias("purity")
    )
    return lookup_join(
        shapes.select("host", "shape", "template"), purities, ["host", "template"]
    )


def _advance_to_next_split(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move segments from ``rest`` into ``template``, up to and including the node's next split.

    Above the first level where a branch splits off, all paths under a node share one template
    prefix (``trunk``). The number of iterations therefore depends on the splits that the labels
    support, not on path depth.
    """
    branches = stage_to_disk(_classify_branches(shapes, settings))
    levels = branches.groupBy(*_LEVEL_KEYS).agg(
        bool_or("is_apart").alias("is_fork"),
        F.max(when(col("is_sole"), col("segment")).otherwise(_MERGED_SEGMENT)).alias(
            "name"
        ),
    )
    segment_names = sort_array(collect_list(struct("level", "name")))["name"]
    prefixes = levels.groupBy(*_NODE_KEYS).agg(
        F.min(when(col("is_fork"), col("level"))).alias("level"),
        array_join(segment_names, "/").alias("trunk"),
    )
    shapes_at_split = lookup_join(shapes, prefixes, _NODE_KEYS).withColumn(
        "segment", get("rest", "level")
    )
    split_branches = branches.filter("is_apart").select(
        *_BRANCH_KEYS, col("segment").alias("name")
    )

    prefix_length = least("level", size("rest"))
    prefix = when(
        prefix_length > 0,
        call_function("substring_index", "trunk", lit("/"), prefix_length),
    )
    split_segment = when(
        col("segment").isNotNull(), coalesce("name", lit(_MERGED_SEGMENT))
    )
    return (
        lookup_join(shapes_at_split, split_branches, _BRANCH_KEYS)
        .withColumn("template", concat_ws("/", "template", prefix, split_segment))
        .withColumn("rest", F.slice("rest", prefix_length + 2, size("rest")))
        .select(*shapes.columns)
    )


def _classify_branches(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Flag branches that are alone at their level (``is_sole``) or split off (``is_apart``)."""
    segments = shapes.select(
        *_NODE_KEYS, *_COUNT_COLUMNS, posexplode("rest").alias("level", "segment")
    )
    branches = _sum_counts(segments, *_BRANCH_KEYS)
    parents = _sum_counts(segments, *_LEVEL_KEYS).select(
        *_LEVEL_KEYS, struct(*_COUNT_COLUMNS).alias("parent")
    )
    has_min_pages = col("pages") >= settings.min_pages
    return lookup_join(branches, parents, _LEVEL_KEYS).select(
        *_BRANCH_KEYS,
        (has_min_pages & (col("pages") == col("parent.pages"))).alias("is_sole"),
        (has_min_pages & (_sibling_z_score() >= settings.min_z)).alias("is_apart"),
    )


def _sibling_z_score() -> Column:
    """Return the absolute two-proportion z-score of a branch vs. its siblings; null if undefined."""
    labelled = col("labelled")
    bad = col("bad")
    parent = col("parent")
    sibling_labelled = parent["labelled"] - labelled
    pooled_rate = try_divide(parent["bad"], parent["labelled"])
    rate_diff = try_divide(bad, labelled) - try_divide(
        parent["bad"] - bad, sibling_labelled
    )
    variance = try_divide(
        pooled_rate * (1 - pooled_rate) * parent["labelled"],
        1.0 * labelled * sibling_labelled,
    )
    return try_divide(F.abs(rate_diff), sqrt(variance))


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))

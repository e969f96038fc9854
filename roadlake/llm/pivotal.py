"""Pivotal sampling (dependent rounding) over a reduction tree, in plain Spark SQL.

Each unit has a ``size`` and a ``mass`` between zero and its size. A pivotal step pairs two units
and assigns one of them as much of their combined mass as its size allows, with probabilities that
preserve both expected masses. One unit ends up full (selected) or empty (rejected), and the other
is carried into the next step (Deville and Tillé, "Unequal probability sampling without replacement
through a splitting method", 1998).

Each tree node reduces a bounded number of units and passes the one undecided unit to the next
level. Mass is conserved, so the sizes of the selected units sum to the total mass, except for the
rounding of one unit at the root.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from roadlake.functions.draws import KeyedRandom
from roadlake.llm.expressions import let
from roadlake.llm.staging import stage_to_disk
from roadlake.operators.columns import union_all


def pivotal_sample(units: DataFrame, fan_in: int = 128, seed: int = 0) -> DataFrame:
    """Return each ``unit`` with a ``chosen`` flag that is true with probability mass / size.

    ``units`` must have a unique ``unit``, its ``size`` and ``mass``, its ``pool`` (stratum), and
    ``pool_units``, the number of units in that pool. Each pool is reduced in a separate tree. The
    unit left undecided at the root is rounded to full or empty, whichever is nearer, so a pool's
    selected size differs from its total mass by at most half of that unit's size.
    """
    if fan_in < 2:
        raise ValueError(f"fan_in must be at least 2, not {fan_in}")
    decided_dfs = []
    for level in count():
        num_nodes = ceil(col("pool_units") / float(fan_in ** (level + 1)))
        level_df = stage_to_disk(
            _sample_level(
                units.withColumn("nodes", num_nodes), KeyedRandom(seed, "unit"), level
            )
        )
        decided_dfs.append(
            level_df.filter("chosen IS NOT NULL").select("unit", "chosen")
        )
        units = level_df.filter("chosen IS NULL")
        if units.isEmpty():
            return union_all(decided_dfs)


def _sample_level(units: DataFrame, rng: KeyedRandom, level: int) -> DataFrame:
    """Reduce one tree level. Undecided units get a null ``chosen`` and their updated ``mass``."""
    node_id = floor(rng.uniform(f"node {level}") * col("nodes"))
    candidate = struct(
        "size", rng.uniform(f"place {level}").alias("place"), "unit", "mass"
    )
    candidate = candidate.withField("draw", rng.uniform(f"odds {level}"))
    # Process the largest units first, so that the undecided unit tends to be a small one.
    nodes = units.groupBy("pool", "pool_units", "nodes", node_id).agg(
        sort_array(collect_list(candidate), asc=False).alias("players")
    )
    candidates = col("players")
    is_root = col("nodes") == 1
    outcomes = let(
        _run_pivotal_steps(candidates),
        lambda state: _resolve_outcomes(candidates, state, is_root),
    )
    return nodes.select("pool", "pool_units", inline(outcomes))


def _resolve_outcomes(
    candidates: Column, final_state: Column, is_root: Column
) -> Column:
    def resolve_outcome(candidate: Column, index: Column) -> Column:
        chosen_at_root = when(is_root, 2 * final_state["mass"] > final_state["size"])
        is_full = array_contains(final_state["full"], index)
        chosen = when(index == final_state["number"], chosen_at_root).otherwise(is_full)
        return struct(
            candidate["unit"].alias("unit"),
            candidate["size"].alias("size"),
            final_state["mass"].alias("mass"),
            chosen.alias("chosen"),
        )

    return transform(candidates, resolve_outcome)


def _run_pivotal_steps(candidates: Column) -> Column:
    """Fold the pivotal step over the candidates and return the final state.

    The state holds the undecided unit's index (``number``), ``size`` and ``mass``, and the indices
    of the selected units (``full``).
    """

    def make_state(
        index: Column, size: Column, mass: Column, selected: Column
    ) -> Column:
        fields = {"number": index, "size": size, "mass": mass, "full": selected}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def pivotal_step(acc: Column, index: Column) -> Column:
        candidate = candidates[index].withField("number", index)
        combined_mass = acc["mass"] + candidate["mass"]
        selected = acc["full"]

        def transfer_mass(recipient: Column, donor: Column) -> Column:
            overflow = combined_mass - recipient["size"]
            updated_selected = array_append(selected, recipient["number"])
            return when(
                overflow >= 0,
                make_state(donor["number"], donor["size"], overflow, updated_selected),
            ).otherwise(
                make_state(
                    recipient["number"], recipient["size"], combined_mass, selected
                )
            )

        max_mass = least(acc["size"], combined_mass)
        min_mass = greatest(combined_mass - candidate["size"], lit(0))
        acc_is_recipient = (
            candidate["draw"] * (max_mass - min_mass) < acc["mass"] - min_mass
        )
        return when(acc_is_recipient, transfer_mass(acc, candidate)).otherwise(
            transfer_mass(candidate, acc)
        )

    initial_state = make_state(
        lit(0), candidates[0]["size"], candidates[0]["mass"], array().cast("array<int>")
    )
    remaining_indices = F.slice(
        sequence(lit(0), F.size(candidates)), 2, F.size(candidates) - 1
    )
    return aggregate(remaining_indices, initial_state, pivotal_step)

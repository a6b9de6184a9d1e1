"""Exact sorted positions within groups of any size: the primitives shared by all rank operators.

Inputs are long-format DataFrames with key columns and a non-null ``value``, as produced by
:mod:`nthwise.operators.cells`. They are scanned several times, so materialize any input that is
expensive to compute. Passing a ``size`` bound avoids an extra scan to count the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nthwise import settings
from nthwise.arguments import require_positive
from nthwise.operators.targets import Targets
from nthwise.plans.search import with_bisection
from nthwise.plans.skew import broadcast_join
from nthwise.plans.slicing import SLICE, SizeBound, SlicedGroups, is_tied, slice_groups
from nthwise.plans.workspace import materialize

_POSITIONS_PER_CHUNK = 1 << 17


def value_spans(
    pairs: DataFrame,
    keys: Sequence[str],
    weights: Sequence[str] = (),
    *,
    focus: Targets | None = None,
    size: SizeBound | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per group and distinct value, with the span of sorted positions the value occupies.

    The span covers positions ``n_before + 1`` to ``n_before + n`` of the group's ``n_total``. If
    ``weights`` names count columns, each column ``w`` is summed into ``w``, ``w_before`` and ``w_total``.

    With ``focus``, only slices containing a target rank (by the first weight) are shuffled and
    sorted. Any other slice may be returned as a single span whose ``value`` is the slice's mean.
    """
    groups = _slice(pairs.select(*keys, "value", *weights), keys, weights, size)
    if groups.index is None:
        return groups.spans(groups.rows, num_partitions).drop(SLICE)
    pruned_slices = groups.index.filter(is_tied())
    if focus is not None:
        marked_slices = focus.with_marks(groups.index, groups.weights[0])
        pruned_slices = marked_slices.filter(is_tied() | (F.size("_marks") == 0)).drop(
            "_marks"
        )
    rows_to_sort = broadcast_join(
        groups.rows, pruned_slices.select(*groups.partition), groups.partition, "anti"
    )
    return (
        groups.spans(rows_to_sort, num_partitions)
        .unionByName(pruned_slices)
        .drop(SLICE)
    )


def select_ranks(
    pairs: DataFrame,
    keys: Sequence[str],
    targets: Targets,
    *,
    size: SizeBound | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return ``mark``, ``rank``, ``value`` and the value's span for each group and in-range target rank.

    If ``pairs`` has a column ``n``, it is used as a frequency weight.
    """
    weights = ["n"] if "n" in pairs.columns else []
    return targets.within(
        value_spans(
            pairs,
            keys,
            weights,
            focus=targets,
            size=size,
            num_partitions=num_partitions,
        )
    )


def with_rank_counts(
    df: DataFrame, keys: Sequence[str], *, size: SizeBound | None = None
) -> DataFrame:
    """Add each row's group size (``n_total``) and counts of smaller (``n_before``) and equal (``n_tied``) values.

    If ``df`` has a column ``n``, it is used as a frequency weight. Zero-weight rows are ranked but not counted.
    """
    groups = _slice(df, keys, ["n"] if "n" in df.columns else [], size)
    ranked = groups.standings(groups.rows.filter(~is_tied()))
    if groups.index is not None:
        tied_counts = (
            groups.index.filter(is_tied())
            .drop("value")
            .withColumnRenamed("n", "n_tied")
        )
        ranked = ranked.unionByName(
            broadcast_join(groups.rows, tied_counts, groups.partition, "inner")
        )
    return ranked.select(*df.columns, "n_before", "n_tied", "n_total")


def sorted_positions(
    pairs: DataFrame, keys: Sequence[str], *, size: SizeBound | None = None
) -> DataFrame:
    """Assign each pair a unique, consecutive, 1-based ``position`` within its group, like ``row_number``."""
    groups = _slice(pairs.select(*keys, "value"), keys, [], size)
    numbered = groups.positions(groups.rows.filter(~is_tied())).select(
        *keys, "position", "value"
    )
    if groups.index is None:
        return numbered
    # Rows in a tied slice are identical, so they can be regenerated in parallel from the row count.
    first = F.col("n_before") + 1
    last = F.col("n_before") + F.col("n")
    chunks = groups.index.filter(is_tied()).withColumn(
        "_start", F.explode(F.sequence(first, last, F.lit(_POSITIONS_PER_CHUNK)))
    )
    chunk_positions = F.sequence(
        "_start", F.least(F.col("_start") + (_POSITIONS_PER_CHUNK - 1), last)
    )
    repartitioned = chunks.repartition(
        settings.parallelism(pairs.sparkSession), *keys, "_start"
    )
    return numbered.unionByName(
        repartitioned.select(
            *keys, F.explode(chunk_positions).alias("position"), "value"
        )
    )


def values_at(
    pairs: DataFrame,
    keys: Sequence[str],
    lookups: DataFrame,
    *,
    size: SizeBound | None = None,
) -> DataFrame:
    """Look up the ``value`` for each distinct key and ``position`` in ``lookups``, which may be of any size.

    Keys must not be null, and positions must lie between 1 and their group's size.
    """
    groups = _slice(pairs.select(*keys, "value"), keys, [], size)
    requested = lookups.select(*keys, "position").distinct()
    output_columns = [*keys, "position", "value"]
    if groups.index is None:
        return (
            groups.positions(groups.rows)
            .join(requested, requested.columns, "semi")
            .select(*output_columns)
        )
    routed = materialize(_route_to_slices(requested, groups))
    unresolved = routed.filter(~is_tied())
    rows_to_sort = groups.rows.filter(~is_tied()).join(
        unresolved.select(*groups.partition), groups.partition, "semi"
    )
    matched = groups.positions(rows_to_sort).join(
        unresolved.select(*requested.columns), requested.columns, "semi"
    )
    return matched.select(*output_columns).unionByName(
        routed.filter(is_tied()).select(*output_columns)
    )


def top_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], places: int
) -> DataFrame:
    """Return the first ``places`` rows per group, sorted ascending by ``order_by``, with a 1-based ``rank``.

    Up to :func:`max_top_k_limit`, each task applies the per-group limit before the shuffle, so a
    hot key costs no more than any other. Above that limit, large groups are sorted in slices.
    """
    if require_positive("places", places) <= max_top_k_limit(df.sparkSession):
        ranked = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        sort_keys = [sort_key.alias(f"_{i}") for i, sort_key in enumerate(order_by)]
        packed = materialize(
            df.select(
                *keys, F.struct(*sort_keys, F.struct("*").alias("row")).alias("value")
            )
        )
        ranked = sorted_positions(packed, keys).select(
            "value.row.*", F.col("position").alias("rank")
        )
    return ranked.filter(F.col("rank") <= places).withColumn(
        "rank", F.col("rank").cast("long")
    )


def max_top_k_limit(spark: SparkSession) -> int:
    """Return the largest per-group top-k limit that this session applies before a shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


def _slice(
    df: DataFrame, keys: Sequence[str], weights: Sequence[str], size: SizeBound | None
) -> SlicedGroups:
    if not weights:
        df = df.withColumn("n", F.lit(1).cast("long"))
        weights = ["n"]
    return slice_groups(df, keys, weights, size=size)


def _route_to_slices(lookups: DataFrame, groups: SlicedGroups) -> DataFrame:
    """Add the slice containing each requested position, along with that slice's ``value``."""
    slices = F.sort_array(F.collect_list(F.struct("n_before", SLICE, "value")))
    with_slices = broadcast_join(
        lookups,
        groups.index.groupBy(*groups.keys).agg(slices.alias("_slices")),
        groups.keys,
    )
    located = with_bisection(
        with_slices,
        "_begun",
        groups.index.count(),
        lambda i: F.get("_slices", i)["n_before"] < F.col("position"),
    )
    target_slice = F.get("_slices", F.col("_begun") - 1)
    return located.select(
        *lookups.columns,
        F.coalesce(target_slice[SLICE], F.lit(0)).alias(SLICE),
        target_slice["value"].alias("value"),
    )

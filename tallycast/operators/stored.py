"""Read and deduplicate the append-only forecast table, which accumulates reruns and retried writes.

The first pass aggregates the table to one row per node, run and method. This summary determines
which models to read for each node and reveals skew. The second pass filters out the other rows at
the scan, using a broadcast join or else a Bloom filter. It packs the remaining rows into partial
paths (pieces) before the shuffle, merges those into paths, and deduplicates each path. During this
pass a model is identified only by a hash key, checked for collisions against the summary; its
labels are joined back once per path.

Callers that only explode the paths do not need them fully packed. For them, the summary also
identifies the models with no duplicate cells, whose points come straight from the scan without
packing or a shuffle.

The table has one label column for each dimension of its hierarchy.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count_if,
    dense_rank,
    flatten,
    floor,
    inline,
    isnull,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from tallycast.bloom import PLACE_BITS, WORD_BITS, build_bloom_splitter, bloom_prefilter
from tallycast.functions.arrays import let, group_consecutive
from tallycast.functions.keys import STANDARD_HIERARCHY, Hierarchy
from tallycast.functions.numbers import finite_or_null, normalize_actual
from tallycast.operators.methods import ENSEMBLE
from tallycast.operators.paths import to_points_struct, to_rows, append_unpacked_points
from tallycast.operators.pieces import to_pieces
from tallycast.relational import (
    is_broadcastable,
    join_null_safe,
    repartition_by_work,
    collapse_oversized_groups,
)
from tallycast.session import checkpoint

# A point forecast is stored once per interval level; only this level is read.
POINT_COVERAGE = 0.8
AMOUNT_COLUMNS = ("actual", "forecast")
# A model has a few hundred points, and an aggregating task holds at least one entry per point.
MODELS_PER_TASK = 4000
# Cells are tracked in bitmap tiles of 2**4 horizons by 2**4 slots. No two months start in one slot.
TILE_BITS, DAYS_PER_SLOT = 4, 28


def _model_key(hierarchy: Hierarchy) -> tuple[str, ...]:
    return (*hierarchy.dimensions, "start_time", "method")


def _select_point_forecasts(stored: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    return stored.filter(col("coverage") == POINT_COVERAGE).select(
        *(*_model_key(hierarchy), "horizon", "period"),
        normalize_actual(col("actual")).alias("actual"),
        finite_or_null(col("forecast")).alias("forecast"),
        "is_best",
    )


def _compute_model_stats(
    rows: DataFrame, hierarchy: Hierarchy, find_repeats: bool
) -> DataFrame:
    """Compute ``n_rows``, ``is_marked`` (flagged as best) and optionally ``may_repeat`` per model.

    Duplicates are detected with a bitmap in which each row sets the bit for its cell. A model with
    as many set bits as rows is guaranteed to have no duplicate cells.
    """
    model_key = _model_key(hierarchy)
    horizon = col("horizon")
    aggregates = F.count("*").alias("n_rows"), bool_or(col("is_best") == 1).alias(
        "is_marked"
    )
    if not find_repeats:
        return rows.groupBy(*model_key).agg(*aggregates)

    slot = floor(unix_date("period") / DAYS_PER_SLOT).cast("int")
    tile_size = 2**TILE_BITS
    cell = coalesce(
        horizon.bitwiseAND(tile_size - 1) * tile_size + slot.bitwiseAND(tile_size - 1),
        lit(0),
    )
    bit_offset = col("cell").bitwiseAND(WORD_BITS - 1)
    word_index = shiftright("cell", PLACE_BITS)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    words = (
        bit_or(when(word_index == i, mask).otherwise(0))
        for i in range(tile_size**2 // WORD_BITS)
    )
    may_have_duplicates = F.count("*") > sum(map(bit_count, words))
    return (
        rows.withColumn("cell", cell)
        .groupBy(
            *model_key, shiftright(horizon, TILE_BITS), shiftright(slot, TILE_BITS)
        )
        .agg(*aggregates, may_have_duplicates.alias("may_repeat"))
        .repartition(*hierarchy.dimensions)
        .groupBy(*model_key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(bool_or(name).alias(name) for name in ("is_marked", "may_repeat")),
        )
    )


def _summarise_models(
    stored: DataFrame,
    hierarchy: Hierarchy,
    preferred_method: str = ENSEMBLE,
    find_repeats: bool = False,
) -> DataFrame:
    """Return the row count, adjacent runs and preferred flag for each node, run and method."""
    method = col("method")
    start = col("start_time")
    node_window = Window.partitionBy(*hierarchy.dimensions)
    run_window = node_window.orderBy("run_number")
    current_run_window = run_window.rangeBetween(0, 0)
    selected_method = coalesce(
        F.max(when(method == preferred_method, method)).over(current_run_window),
        F.min(when(col("is_marked"), method)).over(current_run_window),
    )
    return checkpoint(
        _compute_model_stats(
            _select_point_forecasts(stored, hierarchy), hierarchy, find_repeats
        )
        .withColumn("run_number", dense_rank().over(node_window.orderBy(start)))
        .withColumns(
            {
                "previous_start_time": F.max(start).over(
                    run_window.rangeBetween(-1, -1)
                ),
                "next_start_time": F.max(start).over(run_window.rangeBetween(1, 1)),
                "is_preferred": method == selected_method,
            }
        )
    )


def _model_hash(model: Sequence[str], salt: int) -> Column:
    # xxhash64 skips nulls, so include null flags to distinguish their positions.
    return xxhash64(lit(salt), *model, *map(isnull, model))


def _model_id(summary: DataFrame, model: Sequence[str]) -> Column:
    """Return a salted hash of the ``model`` columns that has no collisions in the summary."""
    hashes = (_model_hash(model, salt) for salt in count())
    return next(
        key
        for key in hashes
        if summary.groupBy(key).count().filter("count > 1").isEmpty()
    )


def _read_paths(
    stored: DataFrame,
    summary: DataFrame,
    condition: Column,
    fields: Sequence[str],
    hierarchy: Hierarchy,
    whole: bool = True,
) -> DataFrame:
    """Read paths for summary rows matching ``condition``, merging duplicates by per-field max."""
    model_key = _model_key(hierarchy)
    point_cols = ["period", *fields]
    path_cols = (*model_key, hierarchy.node_level().alias("node_level"), "horizon")
    model_id = _model_id(summary, model_key)
    summary = summary.withColumn("model_id", model_id)
    rows = _select_point_forecasts(stored, hierarchy).withColumn("model_id", model_id)
    if whole:
        return _gather_paths(rows, summary, condition, model_key, point_cols).select(
            *path_cols, "points"
        )

    # Split the rows and the summary with the same Bloom filter so false positives are still read.
    split = build_bloom_splitter(
        summary.filter(~condition | col("may_repeat")), ["model_id"]
    )
    (matched_rows, unique_rows), (matched_summary, _) = split(rows), split(summary)
    paths = _gather_paths(
        matched_rows, checkpoint(matched_summary), condition, model_key, point_cols
    )
    return append_unpacked_points(
        paths.select(*path_cols, "points"), unique_rows.select(*path_cols, *point_cols)
    )


def _gather_paths(
    rows: DataFrame,
    summary: DataFrame,
    condition: Column,
    model: Sequence[str],
    point: Sequence[str],
) -> DataFrame:
    """Group rows into one path per ``model_id`` and horizon, for models matching ``condition``."""
    cell_key = [*model, "model_id", "horizon", "period"]
    fields = point[1:]

    def deduplicate(rows: DataFrame) -> DataFrame:
        max_exprs = [F.max(name).alias(name) for name in fields]
        return rows.groupBy(*cell_key).agg(*max_exprs) if fields else rows.distinct()

    rows, models = rows.select(*cell_key, *fields), summary.filter(condition).select(
        *model, "model_id"
    )
    can_broadcast = is_broadcastable(models)
    if not can_broadcast:
        rows = bloom_prefilter(rows, models, ["model_id"])
    rows = collapse_oversized_groups(
        rows, summary.select("model_id", "n_rows"), deduplicate
    )
    if can_broadcast:
        selected = rows.join(broadcast(models.select("model_id")), "model_id")
        paths = _pack_paths(selected, models, point).join(broadcast(models), "model_id")
    else:
        paths = _choose_after_packing(rows, models, point)
    merged = paths.withColumn("points", _merge_pieces(col("pieces"), point))
    return merged.withColumn("points", to_points_struct(col("points"), point))


def _merge_pieces(pieces: Column, point: Sequence[str]) -> Column:
    """Merge pieces into sorted, deduplicated points. A single piece is already in that form."""

    def merge_duplicates(duplicates: Column) -> Column:
        return struct(*(array_max(duplicates[name]).alias(name) for name in point))

    def deduplicate(points: Column) -> Column:
        has_duplicates = size(array_distinct(points["period"])) < size(points)
        groups = let(
            points["period"], lambda periods: group_consecutive(points, periods)
        )
        return when(has_duplicates, transform(groups, merge_duplicates)).otherwise(
            points
        )

    merged = let(sort_array(flatten(pieces)), deduplicate)
    return when(size(pieces) == 1, pieces[0]).otherwise(merged)


def _repartition_by_model(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Repartition rows by ``model_id``, limiting the number of ``models`` per task."""
    return repartition_by_work(rows, ["model_id"], models.count() / MODELS_PER_TASK)


def _pack_paths(rows: DataFrame, models: DataFrame, point: Sequence[str]) -> DataFrame:
    """Collect the ``pieces`` for each ``model_id`` and horizon, partitioned by ``model_id``."""
    path_key = ["model_id", "horizon"]
    pieces = _repartition_by_model(to_pieces(rows, path_key, point), models)
    return pieces.groupBy(*path_key).agg(collect_list("points").alias("pieces"))


def _choose_after_packing(
    rows: DataFrame, models: DataFrame, point: Sequence[str]
) -> DataFrame:
    """Pack and filter paths with one shuffle of the rows when ``models`` is too large to broadcast.

    The paths are already partitioned by the join key, so the join needs no second shuffle. It adds
    the labels and removes the few Bloom filter false positives.
    """
    build_side = _repartition_by_model(models, models).hint("shuffle_hash")
    return _pack_paths(rows, models, point).join(build_side, "model_id")


def get_latest_paths(
    stored: DataFrame,
    fields: Sequence[str] = AMOUNT_COLUMNS,
    hierarchy: Hierarchy = STANDARD_HIERARCHY,
    whole: bool = True,
) -> DataFrame:
    """Return one deduplicated path per node, method and horizon, from each node's latest run only.

    Args:
        whole: If false, only models that may have duplicate cells are shuffled into paths, and all
            other points stay unpacked. That output is meant for ``to_rows``, which returns the same
            rows either way.
    """
    summary = _summarise_models(stored, hierarchy, find_repeats=not whole)
    is_latest = col("next_start_time").isNull()
    return _read_paths(stored, summary, is_latest, fields, hierarchy, whole).drop(
        "start_time"
    )


def get_preferred_paths(
    stored: DataFrame,
    preferred_method: str = ENSEMBLE,
    hierarchy: Hierarchy = STANDARD_HIERARCHY,
) -> DataFrame:
    """Return each node's latest paths for ``preferred_method``, or else the first flagged best."""
    summary = _summarise_models(stored, hierarchy, preferred_method)
    is_selected = col("next_start_time").isNull() & col("is_preferred")
    return _read_paths(stored, summary, is_selected, AMOUNT_COLUMNS, hierarchy).drop(
        "start_time"
    )


def period_bounds(
    paths: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Return the period range across methods and the first ensemble period per node and horizon."""
    first = array_min("points.period")
    last = array_max("points.period")
    return paths.groupBy(*hierarchy.dimensions, "horizon").agg(
        F.count("*").alias("n_methods"),
        F.min(first).alias("first_period"),
        F.max(last).alias("last_period"),
        F.min(when(col("method") == ENSEMBLE, first)).alias("first_ensemble_period"),
    )


def rerun_changes(
    stored: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Compare each run of a node with the previous run, over cells with a finite forecast."""
    previous_start = col("previous_start_time")
    start = col("start_time")
    next_start = col("next_start_time")
    node_key = hierarchy.dimensions
    model_key = _model_key(hierarchy)
    summary = _summarise_models(stored, hierarchy)
    has_rerun = previous_start.isNotNull() | next_start.isNotNull()
    reruns = summary.filter(has_rerun).select(*model_key, previous_start, next_start)
    paths = _read_paths(stored, summary, has_rerun, ["forecast"], hierarchy)

    # Each run is the new side of one comparison and the old side of the next.
    forecast = col("forecast")
    null_value = lit(None).cast("double")
    names = ("previous_start_time", "start_time", "old", "new")
    sides = (
        struct(*(value.alias(name) for value, name in zip(side, names)))
        for side in (
            (previous_start, start, null_value, forecast),
            (start, next_start, forecast, null_value),
        )
    )
    old, new = col("old"), col("new")
    return (
        to_rows(join_null_safe(paths, reruns, model_key, "inner"))
        .select(*node_key, "method", "horizon", "period", inline(array(*sides)))
        .filter(previous_start.isNotNull() & start.isNotNull())
        .groupBy(*node_key, start, previous_start, "method", "horizon", "period")
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .groupBy(*node_key, start, previous_start)
        .agg(
            count_if(old.isNull() & new.isNotNull()).alias("n_added"),
            count_if(old.isNotNull() & new.isNull()).alias("n_removed"),
            count_if(old != new).alias("n_changed"),
            count_if(old == new).alias("n_same"),
            F.max(F.abs(new - old)).alias("max_change"),
        )
    )


def refresh_actuals(
    forecasts: DataFrame, targets: DataFrame, hierarchy: Hierarchy = STANDARD_HIERARCHY
) -> DataFrame:
    """Update each forecast's ``actual`` from ``targets`` and record the change in ``status``.

    ``old_actual`` preserves the value known at the time of the run, so the refresh is idempotent.
    """
    if "old_actual" not in forecasts.columns:
        forecasts = forecasts.withColumn("old_actual", col("actual"))
    old_actual = col("old_actual")
    new_actual = col("value")
    status = (
        when(old_actual.isNull() & new_actual.isNotNull(), "filled")
        .when(old_actual != new_actual, "restated")
        .otherwise("unchanged")
    )
    output_cols = ("period", "horizon", "forecast", "old_actual", "actual", "status")
    return (
        forecasts.withColumn("series_id", hierarchy.node_id())
        .join(
            targets.select("series_id", "period", "value"),
            ["series_id", "period"],
            "left",
        )
        .withColumns({"actual": coalesce(new_actual, old_actual), "status": status})
        .select(*hierarchy.dimensions, *output_cols)
    )

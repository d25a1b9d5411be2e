"""Hierarchy definitions and the series ids that identify their nodes."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
)

# A series id is its labels joined by the separator; TOTAL marks a rolled-up dimension.
SEPARATOR = "||"
TOTAL = "Total"
# Column names used alongside the labels in a run's tables, so dimensions cannot use them.
RESERVED_NAMES = frozenset(
    """actual amount as_of cells coverage end_time feature forecast horizon init_time is_best label
    labels level_name loaded_at method model_id n_members n_series node_level period points problem
    route run_id series_id side start_time total value variance weight width""".split()
)


@dataclass(frozen=True)
class Hierarchy:
    """A set of dimensions and the aggregation levels at which they are forecast.

    Attributes:
        dimensions: Names of a node's label columns, in the order they appear in its id.
        levels: The grouping set of each ``node_level``; other dimensions are rolled up. The bottom
            level groups by all dimensions and is appended last unless listed explicitly.
        separator: Delimiter between the labels of an id. If unset, an id is a JSON array with null
            for rolled-up dimensions, and labels may contain arbitrary text.
        total: The label of a rolled-up dimension.
    """

    dimensions: Sequence[str]
    levels: Sequence[Sequence[str]]
    separator: str | None = SEPARATOR
    total: str = TOTAL

    def __post_init__(self) -> None:
        dimensions = tuple(self.dimensions)
        valid_names = {
            name.lower() for name in dimensions if name.isidentifier()
        } - RESERVED_NAMES
        if not dimensions or len(valid_names) < len(dimensions):
            raise ValueError(
                f"dimensions need distinct plain names of their own, not {dimensions}"
            )
        if unknown := set(chain(*self.levels)) - set(dimensions):
            raise ValueError(f"levels keep the undeclared {', '.join(sorted(unknown))}")
        levels = [
            tuple(name for name in dimensions if name in group_cols)
            for group_cols in self.levels
        ]
        if len(set(levels)) < len(levels):
            raise ValueError("a level is declared twice")
        object.__setattr__(self, "dimensions", dimensions)
        object.__setattr__(self, "levels", tuple(dict.fromkeys([*levels, dimensions])))

    @classmethod
    def crossing(
        cls, *trees: Sequence[str], separator: str | None = SEPARATOR
    ) -> Hierarchy:
        """Build the cross product of the trees' levels. Each tree lists its dimensions top-down."""
        prefixes = ([tree[:depth] for depth in range(len(tree) + 1)] for tree in trees)
        levels = sorted(
            (tuple(chain(*combination)) for combination in product(*prefixes)), key=len
        )
        return cls(tuple(chain(*trees)), levels, separator)

    @property
    def bottom(self) -> int:
        return self.levels.index(self.dimensions)

    @property
    def all_levels(self) -> tuple[int, ...]:
        return tuple(range(len(self.levels)))

    @property
    def aggregate_levels(self) -> tuple[int, ...]:
        return tuple(level for level in self.all_levels if level != self.bottom)

    @property
    def label_schema(self) -> str:
        return ", ".join(f"`{name}` string" for name in self.dimensions)

    def parents(self, dimension: str) -> tuple[str, ...]:
        """Return the dimensions present in every level with ``dimension`` and in one without it."""

        def levels_containing(name: str) -> set[Sequence[str]]:
            return {group_cols for group_cols in self.levels if name in group_cols}

        return tuple(
            name
            for name in self.dimensions
            if levels_containing(dimension) < levels_containing(name)
        )

    def is_bottom(self) -> Column:
        return col("node_level").eqNullSafe(self.bottom)

    def is_aggregate(self) -> Column:
        return col("node_level") != self.bottom

    def level_name(self) -> Column:
        """Return the name of the row's ``node_level``, such as 'product+region' or 'total'."""
        return get(
            lit(["+".join(group_cols) or "total" for group_cols in self.levels]),
            "node_level",
        )

    def _pieces(self, series_id: Column | str) -> Column:
        if self.separator:
            return F.split(series_id, re.escape(self.separator))
        return from_json(series_id, "array<string>")

    def split(self, series_id: Column | str) -> dict[str, Column]:
        """Split an id into labels by dimension. Missing parts are null; extra ones are dropped."""
        parts = self._pieces(series_id)
        if not self.separator:
            parts = transform(parts, lambda label: coalesce(label, lit(self.total)))
        return {name: get(parts, i) for i, name in enumerate(self.dimensions)}

    def is_well_formed(self, series_id: Column | str) -> Column:
        return size(self._pieces(series_id)) == len(self.dimensions)

    def level_of_id(self, series_id: Column | str) -> Column:
        """Return an id's level, or null if it is malformed or its grouping set is undeclared."""
        parts = (get(self._pieces(series_id), i) for i in range(len(self.dimensions)))
        rollup_flags = [
            part == self.total if self.separator else part.isNull() for part in parts
        ]
        return when(
            self.is_well_formed(series_id),
            self.level_of_pattern(_to_bitmask(rollup_flags)),
        )

    def node_level(self) -> Column:
        """Return the row's level, or null for an undeclared grouping set or a null label."""
        rollup_flags = [col(name) == self.total for name in self.dimensions]
        return self.level_of_pattern(_to_bitmask(rollup_flags))

    def level_of_pattern(self, grouping_id: Column) -> Column:
        """Return the level for a bitmask of rolled-up dimensions (first dimension = high bit)."""
        bits = {name: 2**bit for bit, name in enumerate(reversed(self.dimensions))}
        level_masks = [
            sum(bits.values()) - sum(map(bits.get, group_cols))
            for group_cols in self.levels
        ]
        position = array_position(
            lit(level_masks).cast("array<long>"), grouping_id.cast("long")
        )
        return get(lit(list(self.all_levels)), position.cast("int") - 1)

    def kept_labels(self) -> list[Column]:
        """Return the row's labels, with null for rolled-up dimensions."""

        def is_grouping_column(name: str) -> Column:
            if self.separator:
                return col(name) != self.total
            matching_levels = [
                level
                for level, group_cols in enumerate(self.levels)
                if name in group_cols
            ]
            return col("node_level").isin(matching_levels)

        return [when(is_grouping_column(name), col(name)) for name in self.dimensions]

    def node_id(self, group_cols: Sequence[str] | None = None) -> Column:
        """Return the id of the row's node, or of its ancestor grouped by ``group_cols``.

        Null labels are omitted from delimited ids.
        """
        row_labels = map(col, self.dimensions) if self.separator else self.kept_labels()
        total_label = lit(self.total if self.separator else None).cast("string")
        keep_flags = (
            group_cols is None or name in group_cols for name in self.dimensions
        )
        labels = [
            label if keep else total_label
            for label, keep in zip(row_labels, keep_flags)
        ]
        if self.separator:
            return concat_ws(self.separator, *labels)
        return to_json(array(labels))


def _to_bitmask(flags: Sequence[Column]) -> Column:
    return sum(flag.cast("long") * 2**bit for bit, flag in enumerate(reversed(flags)))


# The hierarchy of the input tables: a product > line tree crossed with region.
NODE_COLUMNS = ("product", "line", "region")
STANDARD_HIERARCHY = Hierarchy(
    NODE_COLUMNS, ((), ("product",), ("product", "line"), ("region",), NODE_COLUMNS)
)
# The standard hierarchy plus product-by-region totals.
CROSSED_HIERARCHY = Hierarchy.crossing(("product", "line"), ("region",))
# The full cube: a level for every grouping set, such as a line across all products.
ALL_TOTALS_HIERARCHY = Hierarchy.crossing(*([name] for name in NODE_COLUMNS))

LEVELS = STANDARD_HIERARCHY.levels
node_id = STANDARD_HIERARCHY.node_id
node_level = STANDARD_HIERARCHY.node_level


def report_label(hierarchy: Hierarchy = STANDARD_HIERARCHY) -> Column:
    """Return the node's display name for reports. Unlike an id, it need not be unique.

    The grand total, the first dimension and its direct children use short names.
    """
    first_dim, *other_dims = hierarchy.dimensions
    short_labels = {
        (): lit("Total_Total"),
        (first_dim,): concat(first_dim, lit("_All")),
    }
    for name in other_dims:
        if hierarchy.parents(name) == (first_dim,):
            short_labels[first_dim, name] = concat(lit("All_"), name)
    label = concat_ws("_", *hierarchy.dimensions)
    for level in hierarchy.aggregate_levels:
        if (group_cols := hierarchy.levels[level]) in short_labels:
            label = when(
                col("node_level") == level, short_labels[group_cols]
            ).otherwise(label)
    return label


def artifact_name(series_id: Column) -> Column:
    """Sanitize an id for use in file names. Distinct ids can collide."""
    sanitized = regexp_replace(series_id, r"[^\p{L}0-9._]", ".")
    has_valid_start = series_id.rlike(r"^(\p{L}|\.(?![0-9]))")
    return when(has_valid_start, sanitized).otherwise(concat(lit("X"), sanitized))

"""Wide-format report tables, pivoted to one column per distinct label in the data."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    col,
    first,
    lit,
    posexplode,
    xxhash64,
)

from tallycast.relational import repartition_by_work
from tallycast.session import checkpoint_to_parquet
from tallycast.sources.tables import AppendTable

MAX_COLUMNS = 50_000
# Pivot memory estimate: each populated cell with its keys, plus one slot per row and column.
CELL_BYTES, SLOT_BYTES = 128, 8
BYTES_PER_TASK = 32 * 2**20


def collect_distinct_labels(labels_df: DataFrame) -> list[str]:
    """Collect the sorted, distinct pivot labels from a single-column DataFrame.

    Raises:
        ValueError: There are more than ``MAX_COLUMNS`` distinct labels.
    """
    rows = labels_df.distinct().take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"more than {MAX_COLUMNS} labels cannot be columns; keep the long form"
        )
    return sorted(label for (label,) in rows)


def column_names(
    labels: Iterable[str], taken: Iterable[str], prefix: str = ""
) -> dict[str, str]:
    """Map each label to a column name valid in any engine, adding a numeric suffix on collision."""
    names = {}
    used_names = {name.lower() for name in taken}
    for label in labels:
        base_name = (
            "_".join(re.findall("[a-z0-9]+", f"{prefix} {label}".lower())) or "unnamed"
        )
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        names[label] = next(name for name in candidates if name not in used_names)
        used_names.add(names[label])
    return names


class WideTable:
    """A table that pivots the ``value`` column into one column per distinct ``label``.

    All labels are stored in a single table. Each column's metadata holds its original label.
    """

    PART = "whole"

    def __init__(self, spark: SparkSession, folder: str, label: str, value: str):
        self.label = label
        self.value = value
        self._files = AppendTable(spark, folder, label="report")

    def write(
        self, rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[str], Column]
    ) -> None:
        """Pivot and write rows with non-null labels, aggregating each cell with ``agg_fn``."""
        if self._files.has(self.PART):
            raise FileExistsError(f"{self._files.folder} already holds a report")
        agg_expr = agg_fn(self.value).alias(self.value)
        cells = checkpoint_to_parquet(rows.groupBy(*keys, self.label).agg(agg_expr))
        names = column_names(
            collect_distinct_labels(cells.select(self.label)), keys, prefix=self.label
        )
        # Pivot on numeric IDs so that labels differing only in case do not collide.
        label_ids = list(range(1, len(names) + 1))
        label_id = array_position(
            lit(list(names)).cast("array<string>"), col(self.label)
        )
        n_rows = approx_count_distinct(xxhash64(lit(0), *keys))
        (n_bytes,) = cells.agg(
            F.count("*") * CELL_BYTES + n_rows * len(names) * SLOT_BYTES
        ).first()
        # Repartition by key first, or every task would build and shuffle a copy of each wide row.
        indexed_df = cells.withColumn("_number", label_id)
        partitioned_df = repartition_by_work(indexed_df, keys, n_bytes / BYTES_PER_TASK)
        pivoted = partitioned_df.groupBy(*keys).pivot("_number", label_ids)
        columns = (
            col(str(label_id)).alias(name, metadata={"label": label})
            for label_id, (label, name) in zip(label_ids, names.items())
        )
        self._files.append(
            self.PART, pivoted.agg(first(self.value)).select(*keys, *columns)
        )

    def read(self) -> DataFrame:
        """Read the table in its stored wide format."""
        return self._files.read([self.PART])

    def melt(self, **derived: Callable[[Column, Column], Column]) -> DataFrame:
        """Unpivot the table to one row per cell, keeping nulls and restoring the original labels.

        Each ``derived`` column is computed from the cell's value and an array of all values in
        its row, so cells in the same row can be compared without a shuffle.
        """
        wide_df = self.read()
        labels = {
            f.name: f.metadata["label"] for f in wide_df.schema if "label" in f.metadata
        }
        keys = [name for name in wide_df.columns if name not in labels]
        row_values = array(*labels).cast("array<double>")
        value = col("_amount")
        cells = wide_df.select("*", posexplode(row_values).alias("_index", "_amount"))
        label = lit(list(labels.values())).cast("array<string>")[col("_index")]
        derived_cols = (
            fn(value, row_values).alias(name) for name, fn in derived.items()
        )
        return cells.select(
            *keys, label.alias(self.label), value.alias(self.value), *derived_cols
        )

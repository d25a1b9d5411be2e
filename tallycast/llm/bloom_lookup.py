"""Invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011) as Spark SQL expressions.

An IBLT has three subtables of ``width`` cells, and each key hashes to one cell in each. A cell
stores the ``count`` of its keys, the XOR of the keys (``key``) and the XOR of their checksums
(``check``). Keys common to two tables therefore cancel when one is subtracted from the other.

A table is stored as a sorted array of its non-empty cells, so no step costs more than a sort.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallycast.functions.arrays import let

N_SUBTABLES = 3
CELL_FIELDS = ("cell", "count", "key", "check")
# Peeling fails if it needs more rounds than this. Wider tables need fewer rounds.
PEELING_ROUNDS = 24


def build_iblt(keys: Column, width: int) -> Column:
    """Build an IBLT from an array of distinct 64-bit keys."""
    return _merge(
        flatten(transform(keys, lambda key: _key_cell_updates(key, lit(1), width)))
    )


def subtract_iblt(table: Column, other: Column) -> Column:
    """Return the IBLT of the symmetric difference; keys only in ``other`` have negative counts."""
    negated = transform(other, lambda cell: cell.withField("count", -cell["count"]))
    return _merge(concat(table, negated))


def peel_iblt(difference: Column, width: int) -> Column:
    """Decode an IBLT into a struct of recovered keys (``found``) and remaining cells (``left``).

    A pure cell holds exactly one key, and removing that key from its other cells can make them pure
    too. Each key is recovered with a ``count`` of 1 or -1. Decoding is complete if no cells remain.
    """

    def find_pure_keys(cells: Column) -> Column:
        def is_pure(cell: Column) -> Column:
            return (F.abs(cell["count"]) == 1) & (
                cell["check"] == _checksum(cell["key"])
            )

        def to_signed_key(cell: Column) -> Column:
            return struct(cell["key"].alias("key"), cell["count"].alias("count"))

        return array_distinct(transform(F.filter(cells, is_pure), to_signed_key))

    def build_state(recovered: Column, cells: Column) -> Column:
        return let(
            cells,
            lambda remaining: struct(
                recovered.alias("found"),
                remaining.alias("left"),
                find_pure_keys(remaining).alias("lone"),
            ),
        )

    def remove_pure_keys(state: Column, _: Column) -> Column:
        pure_keys = state["lone"]
        removals = transform(
            pure_keys,
            lambda entry: _key_cell_updates(entry["key"], -entry["count"], width),
        )
        remaining = _merge(concat(state["left"], flatten(removals)))
        next_state = build_state(concat(state["found"], pure_keys), remaining)
        return when(size(pure_keys) > 0, next_state).otherwise(state)

    empty_keys = array().cast("array<struct<key: long, count: long>>")
    rounds = sequence(lit(1), lit(PEELING_ROUNDS))
    return aggregate(rounds, build_state(empty_keys, difference), remove_pure_keys)


def serialize_iblt(table: Column, width: int) -> Column:
    """Serialize an IBLT to a canonical string: its width, then four numbers per cell."""
    cells = transform(
        table, lambda cell: concat_ws(":", *(cell[name] for name in CELL_FIELDS))
    )
    return concat_ws(" ", lit(str(width)), cells)


def deserialize_iblt(text: Column) -> Column:
    """Parse a string produced by ``serialize_iblt``."""

    def parse_cell(cell: Column) -> Column:
        numbers = split(cell, ":").cast("array<long>")
        return let(
            numbers,
            lambda values: _make_cell(*(values[i] for i in range(len(CELL_FIELDS)))),
        )

    return transform(F.filter(split(text, " "), lambda _, index: index > 0), parse_cell)


def _make_cell(*values: Column) -> Column:
    return struct(
        *(value.cast("long").alias(name) for value, name in zip(values, CELL_FIELDS))
    )


def _checksum(key: Column) -> Column:
    return xxhash64(key)


def _key_cell_updates(key: Column, count: Column, width: int) -> Column:
    """Return the cell updates for a key, one per subtable."""
    cell_ids = (
        pmod(xxhash64(key, lit(i)), lit(width)) * N_SUBTABLES + i
        for i in range(N_SUBTABLES)
    )
    return array(
        *(_make_cell(cell_id, count, key, _checksum(key)) for cell_id in cell_ids)
    )


def _merge(entries: Column) -> Column:
    """Aggregate entries by cell, and drop cells whose entries cancel out."""

    def combine(acc: Column, entry: Column) -> Column:
        key, checksum = (acc[name].bitwiseXOR(entry[name]) for name in ("key", "check"))
        return _make_cell(entry["cell"], acc["count"] + entry["count"], key, checksum)

    def is_non_empty(cell: Column) -> Column:
        return (cell["check"] != 0) | (cell["key"] != 0) | (cell["count"] != 0)

    def reduce_runs(sorted_entries: Column) -> Column:
        def reduce_run(start: Column, end: Column) -> Column:
            tail = F.slice(
                sorted_entries,
                start + 2,
                coalesce(end, size(sorted_entries)) - start - 1,
            )
            return aggregate(tail, sorted_entries[start], combine)

        def mark_run_start(entry: Column, i: Column) -> Column:
            return when(
                ~entry["cell"].eqNullSafe(get(sorted_entries, i - 1)["cell"]), i
            ).otherwise(-1)

        run_starts = array_remove(transform(sorted_entries, mark_run_start), -1)
        return let(
            run_starts,
            lambda starts: zip_with(
                starts, F.slice(starts, 2, size(starts)), reduce_run
            ),
        )

    return F.filter(let(sort_array(entries), reduce_runs), is_non_empty)

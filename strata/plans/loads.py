"""Load jobs: re-runnable day-range reloads, partition compaction and typed
loading of whitespace-separated text records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import DayWindow
from strata.sources.warehouse import Warehouse


def reload_day_range(warehouse: Warehouse, rows: DataFrame, table: str,
                     window: DayWindow) -> DataFrame:
    """Load ``rows`` (the window's feed) into a day-partitioned table: the
    window's old days go, even those the feed no longer has; others stay."""
    return warehouse.replace_partition_range(rows.where(window.has_text("dt")), table, window)


def compact_day_partitions(warehouse: Warehouse, table: str, window: DayWindow) -> DataFrame:
    """Rewrite the window's day partitions into one file each."""
    present = set(warehouse.partition_values(table))
    chosen = [d for d in window.days() if d in present]
    return warehouse.compact_partitions(table, "dt", chosen)


def split_record(lines: DataFrame, fields: list[tuple[str, str]],
                 column: str = "value") -> DataFrame:
    """Trim each line, split it on runs of white space and type the tokens:
    field ``i`` is token ``i`` cast to its type, NULL when absent or not of
    that type."""
    trimmed = F.regexp_replace(F.col(column), r"(?U)^\s+|\s+$", "")
    tokens = F.split(trimmed, r"(?U)\s+")
    return lines.select(*[
        F.try_element_at(tokens, F.lit(i + 1)).try_cast(kind).alias(name)
        for i, (name, kind) in enumerate(fields)])


PEOPLE_FIELDS = [("name", "string"), ("age", "int")]


def load_people_lines(warehouse: Warehouse, lines: DataFrame, table: str,
                      partition_column: str, value: str) -> DataFrame:
    """Insert typed person records into the one named partition.  The first column of
    ``lines`` holds the text."""
    rows = split_record(lines, PEOPLE_FIELDS, lines.columns[0])
    return warehouse.load_static_partition(rows, table, partition_column, value)


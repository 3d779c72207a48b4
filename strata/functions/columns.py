"""Small column expressions: blank tests, sentinels, recodes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or the empty string."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def not_blank(c: str | Column) -> Column:
    c = col_of(c)
    return c.isNotNull() & (c != F.lit(""))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """NULL becomes the column's default (``-1`` for ids, ``''`` for text)."""
    return df.withColumns({
        name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType))
        for name, value in defaults.items()
    })


def fill_blanks(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """NULL, and for text also ``''``, becomes the column's default."""
    out = {}
    for name, value in defaults.items():
        c = F.col(name)
        if df.schema[name].dataType.typeName() == "string":
            out[name] = F.when(is_blank(c), F.lit(value)).otherwise(c)
        else:
            out[name] = F.coalesce(c, F.lit(value).cast(df.schema[name].dataType))
    return df.withColumns(out)


def force_package_for_ios(os_col: str | Column, package_col: str | Column,
                          ios: int = 3, package: int = 400) -> Column:
    """The mobile bundle package applies to every iOS row."""
    return F.when(col_of(os_col) == F.lit(ios), F.lit(package)).otherwise(col_of(package_col))


def lookup_with_default(mapping: Column, key: Column, default) -> Column:
    """The map's value for ``key``, or ``default`` when the key is absent."""
    return F.coalesce(F.try_element_at(mapping, key), F.lit(default))


def compare_item_sets(a: Column, b: Column) -> dict[str, Column]:
    """Shared items (sorted), their count, and the items only in ``b``."""
    shared = F.array_sort(F.array_intersect(a, b))
    return {"shared": shared, "shared_count": F.size(shared),
            "only_in_b": F.array_sort(F.array_except(b, a))}

"""The warehouse: catalog-managed, day-partitioned tables.

Each :class:`Warehouse` is one catalog database whose location lies below
the shared scratch folder (or a location the caller names).  Its tables are
*managed*, so Spark itself deletes a partition's files when the partition is
dropped; this library never removes files by path.

Load patterns offered here:

* :meth:`Warehouse.replace_partition_range` -- a re-runnable window load: write
  the new rows, then point each day's partition to them.  Days of the window that
  receive no new rows are cleared, which dynamic partition overwrite would not do.
* :meth:`Warehouse.merge_by_key` -- put changed rows into a table with one row for
  each key, writing only the partitions they touch.
* :meth:`Warehouse.stage` -- write an intermediate result and read it back.
  A job that reads its own target stages first, which also cuts lineage.
* :meth:`Warehouse.compact_partitions` -- rewrite chosen partitions into one
  file each through a staging table, leaving other partitions untouched.
* :meth:`Warehouse.load_static_partition` -- insert rows into one named
  partition.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DayWindow
from strata.session import scratch_root


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(value) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A catalog database holding managed tables in one storage format."""

    def __init__(self, spark: SparkSession, name: str | None = None,
                 location: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.name = name or f"wh_{uuid.uuid4().hex[:12]}"
        self.fmt = fmt
        root = (location or f"{scratch_root(spark)}/warehouse").rstrip("/")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(self.name)} "
                  f"LOCATION {_literal(root + '/' + self.name + '.db')}")

    # -- naming and reading -------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"{_quote(self.name)}.{_quote(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def partition_values(self, table: str) -> list[str]:
        """Values of the single partition column, from catalog metadata."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    # -- writing --------------------------------------------------------------
    def create_empty(self, table: str, like: DataFrame,
                     partition_by: Sequence[str] = ()) -> None:
        """Create ``table`` with ``like``'s schema if it does not exist."""
        if self.exists(table):
            return
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}"
                            for f in like.schema.fields)
        partitioned = (f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})"
                       if partition_by else "")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns}) "
                       f"USING {self.fmt}{partitioned}")

    @staticmethod
    def _balanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Group rows by output partition before a partitioned write; AQE
        splits a skewed partition and merges small ones (few files)."""
        return df.hint("rebalance", *partition_by) if partition_by else df

    def overwrite(self, df: DataFrame, table: str,
                  partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the whole table; returns the table as stored."""
        (self._balanced(df, partition_by).write.format(self.fmt).partitionBy(*partition_by)
         .mode("overwrite").saveAsTable(self.qualified(table)))
        return self.read(table)

    def append(self, df: DataFrame, table: str,
               partition_by: Sequence[str] = ()) -> None:
        """Append rows by column name, creating the table if needed."""
        df = self._balanced(df, partition_by)
        if self.exists(table):
            cols = self.read(table).columns
            df.select(*cols).write.insertInto(self.qualified(table))
        else:
            (df.write.format(self.fmt).partitionBy(*partition_by)
             .mode("append").saveAsTable(self.qualified(table)))

    def stage(self, df: DataFrame, table: str,
              partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialise ``df`` as a staging table and return it read back."""
        return self.overwrite(df, table, partition_by)

    def drop_partitions(self, table: str, column: str,
                        values: Iterable[str]) -> None:
        """``ALTER TABLE .. DROP IF EXISTS PARTITION`` for every value in one
        statement; values without a partition are no error."""
        values = list(values)
        if not values or not self.exists(table):
            return
        specs = ", ".join(f"PARTITION ({_quote(column)} = {_literal(v)})"
                          for v in values)
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP IF EXISTS {specs}")

    def _new_files(self, df: DataFrame, table: str, column: str) -> tuple[DataFrame, str]:
        """Write rows below the table's folder, where no partition refers to them yet."""
        where = self.spark.sql(f"DESCRIBE FORMATTED {self.qualified(table)}").where(
            "col_name = 'Location'").first()["data_type"]
        folder = f"{where.rstrip('/')}/_load-{uuid.uuid4().hex[:12]}"
        df = df.select(*self.read(table).columns)
        self._balanced(df, [column]).write.format(self.fmt).partitionBy(column).save(folder)
        return self.spark.read.format(self.fmt).schema(df.schema).load(folder), folder

    def _point_partitions(self, table: str, column: str, values: Sequence[str],
                          folder: str) -> None:
        """Let each partition refer to its part of ``folder``, from one moment to the next."""
        known = set(self.partition_values(table))
        spec = lambda v: f"PARTITION ({_quote(column)} = {_literal(v)})"
        place = lambda v: f"LOCATION {_literal(f'{folder}/{column}={v}')}"
        for v in values:
            if v in known:
                self.spark.sql(f"ALTER TABLE {self.qualified(table)} {spec(v)} SET {place(v)}")
        if new := " ".join(f"{spec(v)} {place(v)}" for v in values if v not in known):
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD {new}")

    def replace_partition_range(self, df: DataFrame, table: str,
                                window: DayWindow, column: str = "dt") -> DataFrame:
        """Re-runnable window load into a day-partitioned table.

        The new rows are written first, so a load that fails leaves the old ones.
        Then each day's partition is pointed to its new files.  A reader finds a day's
        old rows or its new ones, and one that began with the old files can finish, as
        they stay in the table's folder until the table is dropped.  Days of the window
        without new rows are dropped.  Rows dated outside the window are appended to
        their own partitions.  Returns the table.
        """
        self.create_empty(table, df, [column])
        rows, folder = self._new_files(df, table, column)
        days = list(window.days())
        found = {r[0] for r in rows.select(column).distinct().collect()}  # one for each partition
        self._point_partitions(table, column, sorted(found & set(days)), folder)
        self.drop_partitions(table, column, [d for d in days if d not in found])
        if found - set(days):
            outside = F.coalesce(~F.col(column).isin(days), F.lit(True))
            self.append(rows.where(outside), table, [column])
        return self.read(table)

    def merge_by_key(self, df: DataFrame, table: str, keys: Sequence[str],
                     column: str = "dt") -> DataFrame:
        """Put changed rows into a partitioned table that holds one row for each key.

        A changed row replaces that with its key, also where that is in another
        partition.  Only partitions that gain or lose a row are written again; to find
        them, the table's keys are read but no other column.  ``df`` has one row for
        each key, and ``column`` is not NULL.  Returns the table.
        """
        self.create_empty(table, df, [column])
        changes = self.stage(df, f"{table}__changes")
        target = self.read(table)
        keyed = changes.select(*keys)
        before = target.select(*keys, column).join(keyed, list(keys), "left_semi").select(column)
        touched = sorted(r[0] for r in changes.select(column).union(before).distinct().collect())
        if not touched:
            return target
        kept = target.where(F.col(column).isin(touched)).join(keyed, list(keys), "left_anti")
        rows, folder = self._new_files(kept.unionByName(changes), table, column)
        filled = {r[0] for r in rows.select(column).distinct().collect()}
        self._point_partitions(table, column, sorted(filled), folder)
        self.drop_partitions(table, column, [v for v in touched if v not in filled])
        return self.read(table)

    def load_static_partition(self, df: DataFrame, table: str, column: str,
                              value: str) -> DataFrame:
        """Insert ``df`` into the single partition ``column = value``."""
        rows = df.withColumn(column, F.lit(value).cast("string"))
        self.create_empty(table, rows, [column])
        cols = [c for c in self.read(table).columns if c != column]
        rows.createOrReplaceTempView("_strata_static_rows")
        select_list = ", ".join(_quote(c) for c in cols)
        self.spark.sql(
            f"INSERT INTO {self.qualified(table)} PARTITION "
            f"({_quote(column)} = {_literal(value)}) "
            f"SELECT {select_list} FROM _strata_static_rows")
        self.spark.catalog.dropTempView("_strata_static_rows")
        return self.read(table)

    def compact_partitions(self, table: str, column: str,
                           values: Iterable[str]) -> DataFrame:
        """Rewrite the chosen partitions into one file each.

        The chosen rows are staged first, so the rewrite never reads the
        files it replaces.  ``repartition(column)`` puts each partition's rows
        in one task, and dynamic partition overwrite replaces only the
        partitions present in the staged rows; every other partition keeps
        its files.  Rows are unchanged, repeats included.
        """
        values = list(values)
        target = self.read(table)
        chosen = target.where(F.col(column).isin(values))
        staged = self.stage(chosen, f"{table}__compact_stage", [column])
        cols = target.columns
        conf = self.spark.conf
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = conf.get(key)
        conf.set(key, "dynamic")
        try:
            (staged.repartition(F.col(column)).select(*cols)
             .write.option("maxRecordsPerFile", 0)
             .mode("overwrite").insertInto(self.qualified(table)))
        finally:
            conf.set(key, previous)
        return self.read(table)

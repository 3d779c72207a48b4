"""The serving store: document collections the dashboards read.

Offline, a collection is a JSON table in its own catalog database,
partitioned by ``dt`` held as text.  Holding ``dt`` as text normalises
documents whose day was written as a number, so a window replacement
removes both kinds.  With a document-store connector on the classpath the
same calls can target it by passing ``fmt`` and ``options`` (its range
delete then has to run through the store's own client).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DayWindow
from strata.sources.warehouse import Warehouse


class DocumentStore:
    """Collections named ``<database>.<collection>``."""

    def __init__(self, spark: SparkSession, name: str | None = None,
                 location: str | None = None):
        self._tables = Warehouse(spark, name=name, location=location, fmt="json")
        self.spark = spark
        self.name = self._tables.name

    @staticmethod
    def _table(collection: str) -> str:
        return collection.replace(".", "__")

    @staticmethod
    def _with_text_dt(df: DataFrame) -> DataFrame:
        return df.withColumn("dt", F.col("dt").cast("string"))

    def read(self, collection: str) -> DataFrame:
        return self._tables.read(self._table(collection))

    def overwrite(self, df: DataFrame, collection: str) -> DataFrame:
        """Replace a whole collection."""
        return self._tables.overwrite(df, self._table(collection))

    def replace_range(self, df: DataFrame, collection: str,
                      window: DayWindow) -> DataFrame:
        """Delete the window's documents, then append ``df``."""
        return self._tables.replace_partition_range(
            self._with_text_dt(df), self._table(collection), window, "dt")

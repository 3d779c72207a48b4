"""The payment table: one row for each payment, kept up to date night by night.

The operational store changes payments for weeks after they were made.  Each
night's load takes only what was updated that day, whichever month it belongs to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DayWindow, epoch_bounds
from strata.sources.tables import Tables
from strata.sources.warehouse import Warehouse

APRIL = DayWindow("20240401", "20240501")
TABLE = "payments"


def land_changed(payments: DataFrame, warehouse: Warehouse, window: DayWindow) -> DataFrame:
    """Merge the payments updated in ``window`` into the payment table.

    The range of update stamps reaches the scan.  Rows with one ``pay_id`` are
    copies, of which one stays.  Running a window again changes nothing.
    """
    first, last = epoch_bounds(window)
    changed = payments.where((F.col("updatets") >= first) & (F.col("updatets") < last))
    return warehouse.merge_by_key(changed.dropDuplicates(["pay_id"]), TABLE, ["pay_id"])


def land_changed_payments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment table after the nightly runs of April."""
    payments, warehouse = Tables(spark, base_dir).pay_orders, Warehouse(spark)
    for night in APRIL.nights():
        land_changed(payments, warehouse, night)
    return warehouse.read(TABLE).select(*payments.columns)


LAND_CHANGED_PAYMENTS_SQL = """
SELECT DISTINCT * FROM pay_orders
WHERE updatets >= epoch_ms(TIMESTAMP '2024-03-31 16:00:00')
  AND updatets < epoch_ms(TIMESTAMP '2024-04-30 16:00:00')
"""

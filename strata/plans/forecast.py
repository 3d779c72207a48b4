"""How likely accounts are to return, learned from the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DayWindow
from strata.plans.accounts import calendar_day, real_accounts
from strata.sources.tables import Tables

APRIL = DayWindow("20240401", "20240501")
#: Days of logins looked at before the day of a forecast, and days it looks ahead.
HISTORY, AHEAD = 60, 7

#: Whole numbers that describe an account's logins; see :func:`habits`.
HABITS = ["days", "last_week", "since_last", "since_first"]


def _window(first: dt.date, days: int) -> DayWindow:
    return DayWindow(f"{first:%Y%m%d}", f"{first + dt.timedelta(days=days):%Y%m%d}")


def habits(logins: DataFrame, active: DayWindow) -> DataFrame:
    """For each account with a login in ``active``: days with logins, those of the last
    week, and days since the last and the first one, as they stood when it ended."""
    end = dt.datetime.strptime(active.end, "%Y%m%d").date()
    seen = real_accounts(logins).where(_window(end - dt.timedelta(days=HISTORY), HISTORY).has_int("date"))
    ago = F.date_diff(F.lit(end), calendar_day("date"))
    days = seen.groupBy("uid").agg(F.collect_set("date").alias("dates"), F.min(ago).alias("since_last"),
                                   F.max(ago).alias("since_first"))
    recent = _window(end - dt.timedelta(days=7), 7)
    return days.where(F.exists("dates", active.has_int)).select(
        "uid", F.size("dates").alias("days"), F.size(F.filter("dates", recent.has_int)).alias("last_week"),
        *[F.coalesce(c, F.lit(HISTORY)).alias(c) for c in ("since_last", "since_first")])


def returned(logins: DataFrame, first: dt.date) -> DataFrame:
    """The accounts with a login in the ``AHEAD`` days from ``first`` on."""
    return real_accounts(logins).where(_window(first, AHEAD).has_int("date")).select(
        F.col("uid").alias("__uid")).distinct()


def _with_outcome(accounts: DataFrame, logins: DataFrame, first: dt.date) -> DataFrame:
    back = returned(logins, first)
    return accounts.join(back, F.col("uid") == F.col("__uid"), "left").withColumn(
        "returned", F.col("__uid").isNotNull()).drop("__uid")


def account_return_forecast(logins: DataFrame, active: DayWindow = APRIL) -> DataFrame:
    """``uid, score, returned`` for each account with a login in ``active``.

    The score is the chance of a login in the week after, by a logistic regression on the
    accounts' habits.  It learns from the last full week of ``active``: how habits up to
    then went with a return.  Accounts with equal habits are counted together first, so
    the fit sees a few thousand rows at most, however many accounts there are.  With no
    account to learn from, all scores are 0.5.
    """
    end = dt.datetime.strptime(active.end, "%Y%m%d").date()
    then = end - dt.timedelta(days=AHEAD)
    length = len(active.days())
    past = _with_outcome(habits(logins, _window(then - dt.timedelta(days=length), length)), logins, then)
    cells = past.groupBy(*HABITS, "returned").agg(F.count(F.lit(1)).cast("double").alias("accounts"))
    # one order and one partition: the same rows always give the same model
    cells = cells.coalesce(1).sortWithinPartitions(*HABITS, "returned")
    now = _with_outcome(habits(logins, active), logins, end)
    if cells.isEmpty():
        return now.select("uid", F.lit(0.5).alias("score"), "returned")

    def vectors(df: DataFrame) -> DataFrame:
        logs = df.select("*", *[F.log1p(c).alias(f"log_{c}") for c in HABITS])
        return VectorAssembler(inputCols=[f"log_{c}" for c in HABITS], outputCol="habits").transform(logs)

    model = LogisticRegression(featuresCol="habits", labelCol="label", weightCol="accounts",
                               regParam=1e-3).fit(
        vectors(cells.withColumn("label", F.col("returned").cast("double"))))
    scored = model.transform(vectors(now))
    return scored.select("uid", F.round(vector_to_array("probability")[1], 9).alias("score"), "returned")


def account_return_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return account_return_forecast(Tables(spark, base_dir).login_detail)

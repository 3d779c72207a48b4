"""Day windows, calendar spines, packed instants and epoch-day arithmetic.

Days travel as ``yyyyMMdd`` (int in facts, text in the ``dt`` partition
column).  A run window is half-open, ``[start, end)``.  Window bounds are job
parameters, so expanding them into their days or months happens on the
driver; data never does.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _parse_day(day: str | int) -> _dt.date:
    return _dt.datetime.strptime(str(day), "%Y%m%d").date()


@dataclass(frozen=True)
class DayWindow:
    """Half-open day range ``[start, end)`` in ``yyyyMMdd``."""

    start: str
    end: str

    def __post_init__(self):
        object.__setattr__(self, "start", str(self.start))
        object.__setattr__(self, "end", str(self.end))
        _parse_day(self.start)
        _parse_day(self.end)

    @staticmethod
    def yesterday(today: _dt.date | None = None) -> "DayWindow":
        """The default run window: yesterday up to today."""
        today = today or _dt.date.today()
        y = today - _dt.timedelta(days=1)
        return DayWindow(y.strftime("%Y%m%d"), today.strftime("%Y%m%d"))

    def days(self) -> list[str]:
        """Every day of the window; empty when ``start >= end``."""
        d, end = _parse_day(self.start), _parse_day(self.end)
        out = []
        while d < end:
            out.append(d.strftime("%Y%m%d"))
            d += _dt.timedelta(days=1)
        return out

    def nights(self) -> list["DayWindow"]:
        """One window for each day, as a nightly job takes them."""
        edges = [*self.days(), self.end]
        return [DayWindow(a, b) for a, b in zip(edges, edges[1:], strict=False)]

    def months(self) -> list[str]:
        """Every ``yyyyMM`` month touched by the window."""
        seen: list[str] = []
        for day in self.days():
            if day[:6] not in seen:
                seen.append(day[:6])
        return seen

    def has_text(self, col: str | Column) -> Column:
        """``start <= col < end`` on ``yyyyMMdd`` text; a plain string
        comparison, so the ``dt`` partition filter prunes partitions."""
        c = F.col(col) if isinstance(col, str) else col
        return (c >= F.lit(self.start)) & (c < F.lit(self.end))

    def has_int(self, col: str | Column) -> Column:
        """``start <= col < end`` on ``yyyyMMdd`` integers."""
        c = F.col(col) if isinstance(col, str) else col
        return (c >= F.lit(int(self.start))) & (c < F.lit(int(self.end)))

    def month_partitions(self, col: str | Column = "dt") -> Column:
        """Month-partition filter covering every month the window touches."""
        c = F.col(col) if isinstance(col, str) else col
        return c.isin(self.months())


def calendar_spine(spark: SparkSession, window: DayWindow,
                   name: str = "day") -> DataFrame:
    """One row per day of the window as a ``date``; none if the window is
    empty (``sequence`` would count down, so the guard matters)."""
    if window.start >= window.end:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    start = _parse_day(window.start)
    last = _parse_day(window.end) - _dt.timedelta(days=1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(last),
                             F.expr("INTERVAL 1 DAY"))).alias(name))


def day_text(col: str | Column) -> Column:
    """``date`` to ``yyyyMMdd`` text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyyMMdd")


def parse_offset_ms(offset: str) -> int:
    """``'+08:00'`` or ``'-05:30'`` to milliseconds east of UTC."""
    sign = -1 if offset.startswith("-") else 1
    hh, mm = offset.lstrip("+-").split(":")
    return sign * (int(hh) * 3600 + int(mm) * 60) * 1000


def local_day_of_epoch_ms(col: str | Column, offset: str = "+08:00") -> Column:
    """The local calendar day (as ``date``) holding an epoch-millisecond
    stamp at a fixed UTC offset.  Days are half-open, so 23:59:59.500 stays
    in its day.  Pure integer arithmetic: no session time zone involved."""
    c = F.col(col) if isinstance(col, str) else col
    shifted = c + F.lit(parse_offset_ms(offset))
    return F.date_from_unix_date(F.floor(shifted / F.lit(86_400_000)).cast("int"))


def wall_clock_of_epoch_ms(col: str | Column, offset: str = "+08:00") -> Column:
    """An epoch-millisecond stamp as the clock showed it at a fixed UTC offset, without
    a zone; the session's time zone plays no part."""
    c = (F.col(col) if isinstance(col, str) else col) + F.lit(parse_offset_ms(offset))
    day = F.floor(c / F.lit(86_400_000)).cast("int")
    seconds = (F.pmod(c, F.lit(86_400_000)).cast("decimal(18,6)") / 1000).cast("decimal(18,6)")
    return (F.date_from_unix_date(day).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds))


def epoch_bounds(window: DayWindow, offset: str = "+08:00") -> tuple[int, int]:
    """The window's first epoch millisecond and the first one after it, at a
    fixed UTC offset; plain numbers, so a filter on them reaches the scan."""
    midnight = [(_parse_day(day) - _dt.date(1970, 1, 1)).days * 86_400_000
                for day in (window.start, window.end)]
    return midnight[0] - parse_offset_ms(offset), midnight[1] - parse_offset_ms(offset)


def wall_clock(date: Column, time: Column) -> Column:
    """``yyyyMMdd`` and ``HHmmss`` (leading zeros lost) as a timestamp without
    zone; NULL unless both name a real calendar instant."""
    instant = F.try_make_timestamp_ntz(
        (date / 10000).cast("int"), ((date / 100).cast("int") % 100), date % 100,
        (time / 10000).cast("int"), ((time / 100).cast("int") % 100),
        (time % 100).cast("decimal(16,6)"))
    return F.when(date.between(10000101, 99991231) & time.between(0, 235959)
                  & (time % 100 < 60), instant)


def pack_instant(date: str | Column, time: str | Column) -> Column:
    """``yyyyMMdd`` and ``HHmmss`` (leading zeros lost) packed into the
    sortable number ``yyyyMMddHHmmss``; NULL when time has more than six
    digits or either part is NULL.  A bigint keeps aggregation hash-based."""
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    valid = (t >= 0) & (t <= 999_999)
    return F.when(valid, d.cast("long") * F.lit(1_000_000) + t.cast("long"))


def instant_text(col: str | Column) -> Column:
    """Packed instant back to its 14-character text form."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lpad(c.cast("string"), 14, "0")


def instant_date(col: str | Column) -> Column:
    """Day part of a packed instant as ``int`` yyyyMMdd."""
    c = F.col(col) if isinstance(col, str) else col
    return (c / F.lit(1_000_000)).cast("long").cast("int")


def instant_time(col: str | Column) -> Column:
    """Time part of a packed instant as ``int`` HHmmss."""
    c = F.col(col) if isinstance(col, str) else col
    return (c % F.lit(1_000_000)).cast("int")


def padded_instant(date: str | Column, time: str | Column) -> Column:
    """The integer written by ``date`` followed by ``time`` left-padded to
    six digits; a longer time is kept whole rather than truncated."""
    d = F.col(date) if isinstance(date, str) else date
    t = (F.col(time) if isinstance(time, str) else time).cast("string")
    t = F.when(F.length(t) < 6, F.lpad(t, 6, "0")).otherwise(t)
    return F.concat(d.cast("string"), t).try_cast("long")


def parse_timestamp(col: str | Column, fmt: str) -> Column:
    """Text to a timestamp in a Java date pattern; NULL when it does not
    parse."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(fmt))


def format_timestamp(col: str | Column, fmt: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, fmt)


def epoch_seconds(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_timestamp(c)


def from_epoch_seconds(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(c)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)

"""Report windows and the reporting dates the packaged jobs run for."""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gudang.functions.parse import date_lit

# Dates the packaged report jobs run for; every job also takes its own dates.
REPORT_DATE = dt.date(2026, 9, 30)
SNAPSHOT_DATE = dt.date(2026, 9, 27)
# "Today" for the default-date rule: the newest sales date falls back to it.
TODAY = dt.date(2027, 1, 10)
# Snapshot date of a stock file with neither an explicit date nor one in its name.
FALLBACK_SNAPSHOT_DATE = dt.date(2026, 9, 30)


def same_day_previous_month(d: dt.date) -> dt.date:
    """Same day number in the previous month, clamped to that month's last day."""
    y, m = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


@dataclass(frozen=True)
class Windows:
    """The three sales windows of a report for day ``d``.

    * day: ``d`` itself
    * mtd: first of ``d``'s month through ``d``
    * sp:  first of the previous month through the same day number there
    """

    d: dt.date

    @property
    def mtd_start(self) -> dt.date:
        return self.d.replace(day=1)

    @property
    def sp_end(self) -> dt.date:
        return same_day_previous_month(self.d)

    @property
    def sp_start(self) -> dt.date:
        return self.sp_end.replace(day=1)

    def in_day(self, c: Column) -> Column:
        return c == date_lit(self.d)

    def in_mtd(self, c: Column) -> Column:
        return c.between(date_lit(self.mtd_start), date_lit(self.d))

    def in_sp(self, c: Column) -> Column:
        return c.between(date_lit(self.sp_start), date_lit(self.sp_end))

    def scan_range(self, c: Column) -> Column:
        """Smallest date range holding all three windows, for scan pushdown."""
        return c.between(date_lit(self.sp_start), date_lit(self.d))

    def any_window(self, c: Column) -> Column:
        return self.in_mtd(c) | self.in_sp(c)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_of_month(d: dt.date) -> Column:
    return F.lit(d.day)

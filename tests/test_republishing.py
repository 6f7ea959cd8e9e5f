"""Past reports issued again after a load, against a comparison of all reports."""

import csv
import datetime as dt
from gudang.plans.brand_report import SALES_MEASURES, STOCK_MEASURES
from gudang.plans.republishing import affected_dates


def test_dates_that_read_a_day():
    day = dt.date
    # A sale on 31 January counts in that day's report and, from 28 February on, as the same period.
    assert affected_dates([day(2026, 1, 31)], [], day(2026, 1, 1), day(2026, 4, 30)) == [day(2026, 1, 31)]
    got = affected_dates([day(2026, 1, 28)], [day(2026, 4, 2)], day(2026, 1, 1), day(2026, 4, 30))
    assert got == [day(2026, 1, n) for n in (28, 29, 30, 31)] + [day(2026, 2, 28), day(2026, 4, 2)]
    assert affected_dates([], [], day(2026, 1, 1), day(2026, 1, 2)) == []

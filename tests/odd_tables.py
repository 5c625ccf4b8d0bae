"""A small, fully synthetic test dataset covering edge cases."""

import math
from datetime import date, datetime, time, timedelta

import numpy as np
import pyarrow.parquet as pq

from shelfcast.sources.tables import SCHEMAS, table_path
from tests.support import arrow_table, consecutive_dates

INT_MAX = 2**31 - 1
HEADER = "date,store,item,sales"
RUN_DATES = [date(2017, 9, 25), date(2017, 11, 6), date(2017, 12, 18)]
# Series with constant daily sales, as (store, item) -> daily total.
CONSTANT_SERIES = {(1, 2): 7, (2, 2): 0, (4, 2): 12, (6, 2): -3, (3, 3): 2 * INT_MAX}
ALL_NULL_SERIES = (3, 2)

# Deliberately malformed CSV lines, mapped to their expected parsed values.
_DAY = date(2018, 4, 2)
LINES = {
    "2018-04-02,1,1,5": (_DAY, 1, 1, 5),
    "2018-04-02,+1,001,-7": (_DAY, 1, 1, -7),
    '"2018-04-02","2","1","7"': (_DAY, 2, 1, 7),
    "2018-04-02,11,1,3,extra,cells": (_DAY, 11, 1, 3),
    '2018-04-02,1,2,4,"note, with commas ' + "ñ" * 30_000 + '"': (_DAY, 1, 2, 4),
    "2016-02-29,9223372036854775807,1,2147483647": (
        date(2016, 2, 29),
        2**63 - 1,
        1,
        INT_MAX,
    ),
    "2018-04-02,9223372036854775808,1,2147483648": (_DAY, None, 1, None),
    '2018-04-02,"1,204",3,8': (_DAY, None, 3, 8),
    '2018-04-02,"a ""b"", c",3,8': (_DAY, None, 3, 8),
    "2018-04-02, 1,1 ,7.5": (_DAY, None, None, None),
    "2018-04-02,1e3,٣,seven": (_DAY, None, None, None),
    '2018-04-02,,"",-': (_DAY, None, None, None),
    "2018-04-02,1": (_DAY, 1, None, None),
    "2018-02-30,1,1,5": (None, 1, 1, 5),
    "02-04-2018,1,1,5": (None, 1, 1, 5),
    "2018-4-2,1,1,5": (None, 1, 1, 5),
    "2018-04-02T00:00,1,1,5": (None, 1, 1, 5),
    " 2018-04-02,1,1,5": (None, 1, 1, 5),
    "#2018-04-02,1,1,5\\": (None, 1, 1, None),
    "\ufeff2018-04-02,1,1,5": (None, 1, 1, 5),
    "2018-04-02;1;1;5": (None, None, None, None),
    ",,,": (None, None, None, None),
    HEADER: (None, None, None, None),
    HEADER.upper(): (None, None, None, None),
}


def demand(day: date, size: float = 40.0, bend: float = 0.0) -> float:
    """Return trend times weekly and yearly seasonality; ``bend`` is the slope change in mid-2015."""
    t = (day - date(2013, 1, 1)).days
    trend = size * (1 + t / 4000 + bend * max(t - 900, 0) / 1000)
    weekday_effect = [-0.15, -0.1, -0.05, 0.0, 0.05, 0.15, 0.1][day.weekday()]
    return trend * (
        1 + weekday_effect + 0.3 * math.sin(2 * math.pi * (t - 100) / 365.25)
    )


def build_tables() -> dict[str, list[tuple]]:
    rng = np.random.default_rng(7)
    return {
        "daily_sales": _build_sales(rng),
        "sales_feed": _build_feed(rng),
        "sales_csv_lines": _build_csv_lines(),
        "forecast_archive": _build_archive(),
        "forecast_requests": _build_requests(),
        "holidays": _build_holidays(),
    }


def write(data_dir, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to ``data_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def _build_sales(rng) -> list[tuple]:
    rows = []
    for t, day in enumerate(consecutive_dates(date(2013, 1, 1), 1826)):
        shock = 2.2 if date(2016, 3, 7) <= day <= date(2016, 5, 1) else 1
        rows += [
            (day, 1, 1, int(rng.poisson(shock * demand(day, 20)))) for _ in range(3)
        ]
        if day.weekday() != 6 and not 400 <= t < 435:
            rows.append((day, 2, 1, int(rng.poisson(shock * demand(day, bend=1)))))
        if day >= date(2017, 5, 3):
            rows.append((day, 3, 1, int(rng.poisson(demand(day, 60)))))
        if t >= 700 and not 1000 <= t < 1005:
            rows.append((day, 1, 2, 7))
        if rng.random() < 0.1:
            rows.append((day, 1, 3, int(rng.integers(-1, 5))))
        if t < 500:
            rows.append((day, 2, 3, max(20 - t // 20, 0)))
    for t, day in enumerate(consecutive_dates(date(2017, 8, 20), 40)):
        rows += [
            (day, 2, 2, 0),
            (day, 3, 2, None),
            (day, 6, 2, -3),
            (day, 2**40, 2**50, t % 5),
        ]
        rows += [(day, 3, 3, INT_MAX)] * 2
    rows += [
        (day, -1, 0, t % 4)
        for t, day in enumerate(consecutive_dates(date(1969, 12, 10), 45))
    ]
    day = date(2013, 3, 27)
    rows += [
        (day, 4, 2, 12),
        (day, 5, 2, 3),
        (date(2017, 3, 1), 5, 2, 9),
        (day, 2, 3, 9999),
    ]
    rows += [(date(2014, 9, 1), 2, 3, None), (date(2012, 5, 5), 1, 1, None)]
    rows += [(None, 1, 1, 4), (day, None, 1, 5), (day, 1, None, 6), (None, 7, 7, 1)] * 2
    rows.append((None, None, None, None))
    return [rows[index] for index in rng.permutation(len(rows))]


def _build_feed(rng) -> list[tuple]:
    rows = []
    for t, day in enumerate(consecutive_dates(date(2018, 1, 1), 60)):
        shock = 3 if 10 <= t < 16 else 0.1 if 30 <= t < 34 else 1
        rows += [
            (day, 1, 1, int(rng.poisson(shock * demand(day, 30)))) for _ in range(2)
        ]
        if day.weekday() != 6:
            rows.append((day, 2, 1, int(rng.poisson(shock * demand(day, 60)))))
    day = date(2017, 12, 20)
    rows += [
        (day, 1, 1, -4),
        (day, 1, 1, 4),
        (day, 2, 1, 0),
        (day, 8, 8, 5),
        (day, 8, 8, 5),
    ]
    rows += [(None, 1, 2, 1), (day, None, 2, 1), (day, 1, None, 1), (day, 1, 2, None)]
    messages = [
        (
            message_id,
            _start_of_day(row[0] or day)
            + timedelta(hours=int(rng.choice([23, 47, 48, 900]))),
            *row,
        )
        for message_id, row in enumerate(rows)
    ]
    messages += messages[::9]
    return [messages[index] for index in rng.permutation(len(messages))]


def _build_csv_lines() -> list[tuple]:
    max_sales_line = f"2018-04-03,1,1,{INT_MAX}"
    files = {
        "damaged.csv": [HEADER, *LINES, "", "   ", None],
        "Damaged.csv": [
            "\ufeff" + HEADER,
            max_sales_line,
            max_sales_line,
            "2018-04-02,1,1,5",
        ],
        "header only.csv": [HEADER],
    }
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _build_archive() -> list[tuple]:
    def build_predictions(run_date, store, item, start_date, n_days):
        return [
            (_start_of_day(day), store, item, yhat, yhat + 25, yhat - 25, run_date)
            for day in consecutive_dates(start_date, n_days)
            for yhat in [round(demand(day, 60) + run_date.month - 10 * item, 1)]
        ]

    rows = []
    for run_date in RUN_DATES:
        rows += build_predictions(run_date, 1, 1, run_date - timedelta(600), 690)
        rows += build_predictions(run_date, 1, 2, run_date - timedelta(14), 104)
        rows += build_predictions(run_date, 2, 3, date(2014, 5, 1), 104)
    for run_date in RUN_DATES[::2]:
        rows += build_predictions(run_date, 2, 1, run_date - timedelta(14), 104)
    rows += build_predictions(RUN_DATES[-1], 9, 99, RUN_DATES[-1], 100)
    return rows + rows[::7]


def _build_requests() -> list[tuple]:
    day = date(2018, 2, 1)
    rows = [
        (target_date, 1, 1) for target_date in consecutive_dates(date(2017, 9, 1), 200)
    ] + [(day, 1, 1)] * 3
    rows += [(day, *series) for series in (*CONSTANT_SERIES, ALL_NULL_SERIES, (9, 99))]
    rows += [(date(1900, 1, 1), 2, 1), (date(2200, 1, 1), 2, 1)]
    rows += [(None, 1, 1), (day, None, 1), (day, 1, None), (None, None, None)]
    return [(request_id, *row) for request_id, row in enumerate(rows)]


def _build_holidays() -> list[tuple]:
    rows = []
    for year in range(2013, 2019):
        rows.append(
            (" Día Añil" if year % 2 else "DÍA AÑIL  ", date(year, 3, 10), -2, 1)
        )
        rows.append(("Dia Anil", date(year, 3, 11), None, 6))
        rows += [("Hearth Eve", date(year, 12, 24), -4, None)] * 2
    return rows + [(None, date(2017, 11, 11), 0, 0), ("Lost", None, -1, 1)]


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())

"""Synthetic raw tables for a small retail chain, covering edge cases and data quality problems."""

import math
import random
from datetime import UTC, date, datetime, time, timedelta

from tests.helpers import write_tables

# Consecutive IDs this large are indistinguishable when cast to double.
FIRST_ROW_ID = 2**60


def days(start, end, step=1):
    """Return the dates between two ISO date strings, inclusive, at intervals of ``step`` days."""
    start, end = date.fromisoformat(start), date.fromisoformat(end)
    return [
        start + timedelta(offset) for offset in range(0, (end - start).days + 1, step)
    ]


def utc_timestamp(day, hours=0):
    """Return midnight UTC on the given day, offset by ``hours``."""
    return datetime.combine(day, time(), UTC) + timedelta(hours=hours)


def write_edge_case_tables(output_dir):
    """Write the raw tables to a directory and return its path."""
    rng = random.Random(7)
    turnover = _generate_turnover(rng)
    return write_tables(
        output_dir,
        turnover=turnover,
        forecast_requests=_generate_requests(turnover),
        past_forecasts=_generate_past_forecasts(rng, turnover),
        weather_main=_generate_primary_weather(rng),
        weather_second=_generate_secondary_weather(rng),
        festival_days=_generate_festival_days(),
        turnover_files=TURNOVER_FILES,
        weather_files=WEATHER_FILES,
        csv_exports=make_csv_export_rows(EXPORTS),
        holidays=HOLIDAYS,
        weather_codes=[
            (code, f"lokal {code}", f'kind "{code}", or so', "dry", "good")
            for code in range(4)
        ],
    )


def _generate_turnover(rng):
    def make_sampler(base_revenue):
        def sample_revenue(day):
            amount = round(
                base_revenue * (1 + 0.1 * day.weekday()) * rng.uniform(0.8, 1.2), 2
            )
            return rng.choices(
                [amount, None, 0.0, round(amount * 10, 2), -3.5], [93, 3, 2, 1, 1]
            )[0]

        return sample_revenue

    series = [
        (1, 10, 1, days("2013-06-20", "2018-08-03", 3), make_sampler(120)),
        (1, 10, 2, days("2016-01-01", "2018-07-31"), make_sampler(300)),
        (
            1,
            10,
            6,
            days("2016-11-01", "2016-12-31") + days("2017-11-01", "2017-12-31"),
            make_sampler(40),
        ),
        # The same shop in two towns, with overlapping date ranges.
        (1, 11, 3, days("2017-01-01", "2018-03-31", 2), make_sampler(80)),
        (2, 11, 3, days("2017-06-01", "2018-07-31"), make_sampler(90)),
        # Product groups outside 1-6; the lowest group ID first appears after the training period.
        (2, 12, 17, days("2017-05-01", "2018-02-28"), make_sampler(60)),
        (2, 12, 0, days("2018-01-01", "2018-02-28"), make_sampler(25)),
        # A town with no weather or festival data, whose shops have constant, all-zero or all-null revenue.
        (3, 13, 1, days("2017-07-01", "2018-01-31"), lambda day: 10.1),
        (3, 14, 2, days("2017-12-25", "2018-01-10"), lambda day: 0.0),
        (3, 15, 2, days("2018-01-01", "2018-01-10"), lambda day: None),
        # Shops with very little history, or with data that predates the analysis period.
        (4, 16, 5, days("2016-02-29", "2016-02-29"), lambda day: 55.55),
        (4, -17, 4, days("2018-01-01", "2018-01-15", 7), lambda day: 10.0 * day.day),
        (5, 18, 1, days("2009-12-28", "2010-01-05"), make_sampler(30)),
    ]
    sales = [
        (town, shop, day, group, revenue_fn(day))
        for town, shop, group, dates, revenue_fn in series
        for day in dates
    ]
    sales += [(*sale[:4], 7.25) for sale in rng.sample(sales[:1500], 20)]
    # A day whose sales net to zero.
    sales += [
        (2, 12, date(2018, 3, 5), group, amount)
        for group, amount in ((0, 0.1), (17, 0.2), (1, -0.3))
    ]
    rows = [
        (
            FIRST_ROW_ID + index,
            *sale,
            utc_timestamp(
                sale[2], rng.choices([24, 47.99, 48, 3000], [85, 5, 5, 5])[0]
            ),
        )
        for index, sale in enumerate(sales)
    ]
    # Simulate data skew: duplicates of a single row make up a third of the table.
    hot_key_row = (
        FIRST_ROW_ID - 1,
        2,
        12,
        date(2018, 2, 1),
        17,
        0.01,
        utc_timestamp(date(2018, 5, 1)),
    )
    rows += rng.sample(rows, 30) + [hot_key_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_requests(turnover):
    series = [
        (1, 10, 1, days("2018-07-29", "2019-08-04", 2)),
        (1, 10, 2, days("2018-08-01", "2018-09-15") + days("2018-08-05", "2018-08-06")),
        (1, 11, 3, days("2018-08-01", "2018-08-20")),
        (2, 11, 3, days("2018-08-10", "2019-01-05")),
        # An unseen product group, and an unseen shop in an unseen town.
        (2, 12, 9, days("2018-12-20", "2018-12-31")),
        (7, 19, 2, days("2018-08-01", "2018-09-10")),
    ]
    requests = [
        (town, shop, day, group) for town, shop, group, dates in series for day in dates
    ]
    requests_with_actuals = sorted(
        {row[:5] for row in turnover if row[3] >= date(2018, 8, 1)}
    )
    return [
        (row_id, *request) for row_id, request in enumerate(requests)
    ] + requests_with_actuals


def _generate_past_forecasts(rng, turnover):
    def sample_prediction(revenue):
        return rng.choices(
            [round((revenue or 5) * rng.uniform(0.7, 1.3), 2), None, -4.0], [94, 3, 3]
        )[0]

    recent_actuals = sorted(
        {(row[0], row[5]) for row in turnover if row[3].year == 2018}
    )
    rows = [
        (row_id, model, sample_prediction(revenue))
        for row_id, revenue in recent_actuals
        for model in ("linear", "network", "Linear", "bäume/v=1 %", "")
        if rng.random() < 0.9 or row_id < FIRST_ROW_ID
    ]
    rows += [
        (row_id, "perfect", revenue)
        for row_id, revenue in recent_actuals
        if revenue == 10.1
    ][:5]
    rows += [
        (-1, "linear", 3.0),
        (-1, "007", 4.0),
        (-2, "007", 5.0),
        (-3, "silent", None),
    ]
    return rows + rng.sample(rows, 20) + rows[:1] * 500


def _generate_primary_weather(rng):
    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    rows = [
        (
            town,
            day,
            maybe_null(float(rng.randrange(9))) if town != 2 else None,
            (
                maybe_null(_sample_temperature(rng, day))
                if (day.month, day.day) != (2, 29) and day.month != town
                else None
            ),
            maybe_null(float(rng.randrange(3, 30))) if town != 2 else 5.0,
            maybe_null(rng.choice([0, 1, 2, 3, 255])),
        )
        for town, dates in (
            (1, days("2013-06-01", "2019-08-10")),
            (2, days("2016-01-01", "2018-07-15")),
            (6, days("2019-07-25", "2019-08-05")),
            (8, days("2012-01-01", "2012-01-03")),
        )
        for day in dates
        if rng.random() < 0.95
    ]
    return rows + rng.sample(rows, 40) + [(4, date(2018, 1, 8), None, None, None, None)]


def _generate_secondary_weather(rng):
    return [
        (
            1,
            day,
            _sample_temperature(rng, day),
            rng.choice([None, 4.0, 9.0]),
            None,
            rng.choice([0.0, 0.0, 2.5]),
        )
        for day in days("2016-06-01", "2018-12-31")
        for _ in range(rng.choice([0, 1, 1, 1, 3]))
    ]


def _sample_temperature(rng, day):
    return round(
        9
        - 10 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365)
        + rng.gauss(0, 3),
        1,
    )


def _generate_festival_days():
    annual_rows = [
        (1, day, 1)
        for year in (2013, 2016, 2017, 2018)
        for day in days(f"{year}-06-17", f"{year}-06-25")
    ]
    one_off_rows = [
        (2, date(2017, 6, 3), 1),
        (2, date(2017, 6, 7), 1),
        (2, date(2018, 1, 1), 1),
        (9, date(2015, 1, 1), 1),
    ]
    return annual_rows + one_off_rows + annual_rows[-3:]


_INVALID_DATES = ("31.02.2017", "2017-09-14", "1.5.2017", "02.05.2017\n", "", "soon")
HOLIDAYS = [
    *((f"01.01.{year}", None, "New Year", "Neujahr") for year in range(2013, 2020)),
    ("01.01.2018", "Monday", "Ämtertag*", None),
    ("20.06.2017", "Tuesday", "midsummer", "Mittsommer"),
    ("20.06.2017", "Tuesday", "Zenith Day", "Zenit"),
    ("03.10.2017", "Tuesday", None, "Ohne Namen"),
    ("05.05.2017", "Friday", "good friday", "klein"),
    ("05.05.2017", "Friday", "good friday", "klein"),
    *((raw_date, None, "Unreadable", None) for raw_date in _INVALID_DATES),
]

# Synthetic files with deliberately malformed content.
TURNOVER_FILES = [
    (
        1,
        20,
        "a.csv",
        utc_timestamp(date(2018, 1, 5)),
        "Datum,Warengruppe,Umsatz\n2018-01-01,1,10.5\n2018-01-02,1,11\n",
    ),
    (
        2,
        20,
        "a.csv",
        utc_timestamp(date(2018, 3, 5)),
        '\ufeff"Warengruppe", Notiz ,Datum,Umsatz\r\n'
        '1,"one, two",2018-01-01, -3.25 \r\n'
        "\r\n"
        ' "2" ,,"2018-01-02"," 7 "\r\n'
        "   \r\n"
        "Warengruppe,Notiz,Datum,Umsatz\r\n"
        "1,,2018-02-30,1\r\n1,,2018-1-5,1\r\n1,,05.01.2018,1\r\n1,,2018-01-05T00,1\r\n"
        "1234567890,,2018-01-05,1\r\n-1,,2018-01-05,1\r\n,,2018-01-05,x\r\n007,,2018-01-05,\r\n"
        '1,,2018-01-06,"1,5"\r\n1,,2018-01-06,NaN\r\n1,,2018-01-06,1e3\r\n1,,2018-01-06,.5\r\n1,,2018-01-06,\t5\r\n'
        "1,,2018-01-07,1,5\r\n1,2018-01-07\r\n"
        f'3,"{"long, " * 20_000}",2018-01-08,8\r\n3,,2018-01-08,8\r\n3,,2018-01-08,8',
    ),
    (
        3,
        20,
        "A.csv",
        utc_timestamp(date(2018, 1, 5)),
        "id,Datum,Warengruppe\n1,2018-01-01,4\n",
    ),
    (
        4,
        21,
        "a.csv",
        utc_timestamp(date(2018, 1, 5)),
        "datum,Warengruppe,Umsatz\n2018-01-01,1,2\n",
    ),
    (
        5,
        21,
        "b.csv",
        utc_timestamp(date(2018, 2, 1)),
        "Datum,Warengruppe,Umsatz\n2018-01-01,1,2\n",
    ),
    (6, 21, "b.csv", utc_timestamp(date(2018, 2, 1)), None),
    (7, 21, "c.csv", utc_timestamp(date(2018, 2, 1)), ""),
    (
        8,
        21,
        "c.csv",
        utc_timestamp(date(2018, 1, 1)),
        "Datum,Warengruppe,Umsatz\n2018-01-01,1,2\n",
    ),
    (9, 21, "d.csv", utc_timestamp(date(2018, 1, 1)), "Datum,Warengruppe,Umsatz"),
    (
        10,
        21,
        "e.csv",
        utc_timestamp(date(2018, 1, 1)),
        "\nDatum,Warengruppe,Umsatz\n2018-01-01\n",
    ),
]

_PRIMARY_WEATHER_HEADER = "Datum,Bewoelkung,Temperatur,Windgeschwindigkeit,Wettercode\n"
_SECONDARY_WEATHER_HEADER = "\ufeffDate,Wind Speed,Precipitation,Wettercode\r\n"
_DUPLICATE_DATE_ROWS = (
    "2019-08-01,1,2.5,3,4\n2019-08-01,,n/a,-7,4.0\n2019-09-01,1,2,3,4"
)
WEATHER_FILES = [
    (
        1,
        1,
        "m.csv",
        utc_timestamp(date(2019, 9, 2)),
        _PRIMARY_WEATHER_HEADER + _DUPLICATE_DATE_ROWS,
    ),
    (
        2,
        1,
        "m.csv",
        utc_timestamp(date(2019, 9, 1)),
        _PRIMARY_WEATHER_HEADER
        + "2019-08-01,8,8,8,8\n2019-08-02,8,8,8,8\n2019-08-03,8,8,8\n",
    ),
    (
        3,
        1,
        "n.csv",
        utc_timestamp(date(2019, 9, 1)),
        "Temperatur,Datum,Precipitation\n9,2019-08-02,1\n9,2015-02-29,1\n",
    ),
    (
        4,
        9,
        "s.csv",
        utc_timestamp(date(2019, 9, 1)),
        _SECONDARY_WEATHER_HEADER + '2019-08-01,"4", 0.5 ,3\r\n',
    ),
    (5, 9, "t.csv", utc_timestamp(date(2019, 9, 1)), None),
]

VALID_EXPORT = {
    "turnover.csv": "\ufeffUmsatz,Datum,Warengruppe,id\r\n10.5,2018-01-01,1,1801011\r\n7,2018-01-01,1,1801011\r\n",
    "forecast_requests.csv": "id,Datum,Warengruppe,Umsatz\n1808011,2018-08-01,1,5",
    "weather_main.csv": _PRIMARY_WEATHER_HEADER + "2018-01-01,1,2.5,3,61\n",
    "weather_second.csv": "Date,Precipitation\n2018-01-01,1\n2018-01-01,2\n",
    "festival_days.csv": "Datum,Festwoche",
    "holidays.csv": 'Date,Holiday Name (English),Day of Week\n01.01.2018," New Year, first day ",\n',
}
# Shop 2 fails validation in every file, shop 3 sends one file twice, and shop 4 sends only a misnamed file.
EXPORTS = {
    1: VALID_EXPORT.items(),
    2: [
        (
            "turnover.csv",
            "id,Datum,Warengruppe,Umsatz\n123456789012345678,2018-01-01,1,1e3\nx,2018-01-02,1.0,-3.5\n",
        ),
        ("forecast_requests.csv", "datum,Warengruppe\n2018-08-01,1\n"),
        (
            "weather_main.csv",
            "Datum,Temperatur\n2018-01-01,4.5\n\n2018-01-01,4.5\n2018-01-01,NaN\n",
        ),
        ("weather_second.csv", None),
        ("festival_days.csv", "Datum,Festwoche\n2018-02-30,1\n2018-02-28\n"),
        ("holidays.csv", "Date,Holiday Name (English)\n2018-01-01,Wrong form\n"),
    ],
    3: [*VALID_EXPORT.items(), ("holidays.csv", "Date\n")],
    4: [("Turnover.csv", VALID_EXPORT["turnover.csv"])],
}


def make_csv_export_rows(files_by_shop):
    """Build ``csv_exports`` rows from each shop's (file name, content) pairs. The town ID equals the shop ID."""
    files = [
        (shop, name, content)
        for shop, shop_files in files_by_shop.items()
        for name, content in shop_files
    ]
    return [
        (file_id, shop, shop, name, utc_timestamp(date(2018, 8, 1)), content)
        for file_id, (shop, name, content) in enumerate(files)
    ]

"""Small hand-made tables; every value here is made up for the tests."""

import datetime as dt

from tempora import schemas

TEMPERATURE_LINES = """\
1;1949-12-31;12:00:00;24.0;G
1;1950-01-01;06:00:00;-5.0;G
1;2013-07-01;06:00:00;10.0;G
1;2013-07-01;12:00:00;25.0;G
1;2013-07-01;18:00:00;25.0;Y
1;2013-07-02;12:00:00;12.0;G
2;2013-07-01;12:00:00;25.0;G
2;2013-07-05;12:00:00;21.0;G
2;2014-12-31;12:00:00;27.5;G
3;2015-01-01;00:00:00;30.0;G"""

PRECIPITATION_LINES = """\
1;1992-12-31;06:00:00;5.0;G
1;1993-01-01;06:00:00;4.0;G
1;2013-07-01;06:00:00;60.0;G
1;2013-07-01;18:00:00;40.0;G
2;2013-07-01;06:00:00;70.0;G
2;2013-07-01;18:00:00;80.0;Y
2;2016-12-31;06:00:00;0.0;G
2;2017-01-01;06:00:00;9.0;G
3;2013-07-01;06:00:00;200.1;G"""

STATION_LINES = """\
1;Alpha;2.0;58.4274;14.826;1949-01-01;2017-12-31;100.0
2;Beta;2.0;58.4274;15.326;1949-01-01;2017-12-31;90.0
3;Gamma;2.0;68.0;14.826;1949-01-01;2017-12-31;400.0"""

REGION = "Testbygd"


def _reading_rows(text):
    rows = []
    for line in text.splitlines():
        s, d, t, v, q = line.split(";")
        rows.append((s, dt.date.fromisoformat(d), t, float(v), q or None))
    return rows


def _station_rows(text):
    rows = []
    for line in text.splitlines():
        f = line.split(";")
        rows.append((f[0], f[1], f[2], float(f[3]), float(f[4]), f[5], f[6], f[7]))
    return rows


def temperature(spark):
    return spark.createDataFrame(_reading_rows(TEMPERATURE_LINES), schemas.READINGS)


def precipitation(spark):
    return spark.createDataFrame(_reading_rows(PRECIPITATION_LINES), schemas.READINGS)


def stations(spark):
    return spark.createDataFrame(_station_rows(STATION_LINES), schemas.STATIONS)


def regional(spark, repeat_station_2=False):
    rows = [(REGION,) + r for r in _station_rows(STATION_LINES)[:2]]
    if repeat_station_2:
        rows.append(rows[1])
    return spark.createDataFrame(rows, schemas.REGIONAL_STATIONS)

"""Text readers, line splitting and tuple text (all lines are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tempora import schemas
from tempora.plans import climate
from tempora.sources import tables
from tempora.sources.text_table import iso_date, lines_to_table
from tempora.sources.tuple_text import tuple_lines, write_tuple_text
from tests import fixtures as fx


def _write(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text + "\n")
    return str(path)


def test_readings_text_round_trip(spark, tmp_path):
    path = _write(tmp_path, "temps.csv", fx.TEMPERATURE_LINES)
    got = sorted(map(tuple, tables.read_readings_text(spark, path).collect()), key=str)
    want = sorted(map(tuple, fx.temperature(spark).collect()), key=str)
    assert got == want


@pytest.mark.parametrize(
    "line",
    ["1;2013-07-01;12:00:00;x;G", "1;2013-07-01;12:00:00;;G", "1;2013-07-01;12:00:00;NaN;G",
     "1;2013-02-30;12:00:00;1.0;G", "1;2013-07-01;12:00:00;1.0", "1;2013-07-01;12:00:00;1.0;G;X"],
)
def test_readings_text_rejects_malformed_lines(spark, tmp_path, line):
    path = _write(tmp_path, "bad.csv", "1;2013-07-01;06:00:00;2.0;G\n" + line)
    with pytest.raises(Exception):
        tables.read_readings_text(spark, path).collect()


def test_stations_text_and_region(spark, tmp_path):
    path = _write(tmp_path, "stations.csv", fx.STATION_LINES)
    st = tables.read_stations_text(spark, path)
    assert [r.station for r in st.orderBy("station").collect()] == ["1", "2", "3"]
    reg = tables.read_regional_stations_text(spark, path, "Somewhere")
    assert reg.columns[0] == "region" and reg.count() == 3


def test_lines_to_table_types_and_nulls(spark):
    lines = spark.createDataFrame([("1;2013-07-01;12:00:00;25.0;G\r",), ("x;2013-13-01;;bad",)], "line string")
    rows = lines_to_table(lines, schemas.READINGS).collect()
    assert tuple(rows[0]) == ("1", dt.date(2013, 7, 1), "12:00:00", 25.0, "G")
    assert tuple(rows[1]) == ("x", None, None, None, None)


@pytest.mark.parametrize("value", ["", "x", "NaN"])
def test_strict_lines_to_table_stops_at_bad_numbers(spark, value):
    good = "1;2013-07-01;12:00:00;25.0;"
    lines = spark.createDataFrame([(good,), (f"1;2013-07-01;12:00:00;{value};G",)], "line string")
    assert lines_to_table(lines.where(lines.line == good), schemas.READINGS, strict=True).first().value == 25.0
    with pytest.raises(Exception, match="no valid value"):
        lines_to_table(lines, schemas.READINGS, strict=True).collect()


def test_jobs_run_on_loaded_text_files(spark, tmp_path):
    from tempora import jobs

    temps, stations = _write(tmp_path, "temps.csv", fx.TEMPERATURE_LINES), _write(tmp_path, "stations.csv", fx.STATION_LINES)
    folder = str(tmp_path / "tables")
    tables.load_text_files(spark, folder, temps, temps, stations, {"North": stations, "South": stations})
    want = climate.yearly_max_temperature(fx.temperature(spark)).collect()
    assert jobs.yearly_max_temperature(spark, folder).collect() == want
    assert tables.read_regional_stations(spark, folder).groupBy("region").count().count() == 2


def test_tuple_text_format(spark):
    temps = fx.temperature(spark)
    lines = [r.line for r in tuple_lines(climate.monthly_mean_temperature(temps)).collect()]
    assert lines == ["(2014, 12, '2', 27.5)", "(2013, 7, '2', 23.0)", "(2013, 7, '1', 14.75)"]
    big = spark.createDataFrame([(1e7, None, "it's")], "a double, b string, c string")
    assert tuple_lines(big).first().line == "(10000000.0, None, 'it\\'s')"


def test_tuple_text_refuses_existing_folder(spark, tmp_path):
    df = climate.yearly_max_temperature(fx.temperature(spark))
    path = str(tmp_path / "out")
    write_tuple_text(df, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["(1950, -5.0)", "(2013, 25.0)", "(2014, 27.5)"]
    with pytest.raises(Exception):
        write_tuple_text(df, path)


def test_inner_join_multiplies_repeated_listing(spark):
    from tempora.operators.joins import join_listed, semi_join_listed

    precip = fx.precipitation(spark)
    listing = fx.regional(spark, repeat_station_2=True)
    assert semi_join_listed(precip, listing).count() == 8
    assert join_listed(precip, listing).count() == 12


def test_dates_are_read_as_their_pattern_says(spark):
    texts = [
        "2013-07-01", "2012-02-29", "2013-02-29", "2013-13-01", "2013-7-01", "2013-07-1", "2013-07-1 ", "2013-07-1T", " 2013-7-01", "2013-7-1T3",
        "2013-07-01T", "2013-07-01 12:00:00", "2013/07/01", "13-07-2001", "0000-01-01", "+201-07-01", "12013-07-1", "2013-07- 1", "20130701", "", None,
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", iso_date(F.col("t")).cast("string").alias("found"), F.try_to_date("t", "yyyy-MM-dd").cast("string").alias("want")
    ).collect()
    assert [(r.t, r.found) for r in rows] == [(r.t, r.want) for r in rows]


def test_line_is_split_once(spark):
    lines = spark.createDataFrame([("1;2013-07-01;12:00:00;2.5;G\r",)], "line string")
    table = lines_to_table(lines, schemas.READINGS, strict=True)
    assert table._jdf.queryExecution().optimizedPlan().toString().count("split(") <= 2
    assert tuple(table.first()) == ("1", dt.date(2013, 7, 1), "12:00:00", 2.5, "G")

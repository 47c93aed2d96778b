"""Line validation, quarantine and merge on hand-made delivery lines (all made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from tempora import schemas
from tempora.plans import ingest
from tempora.plans.store import ReadingStore
from tempora.schemas import TEMPERATURE
from tempora.workspace import fresh_dir
from tests import fixtures as fx

T = "temperature-readings-test.csv"
P = "precipitation-readings-test.csv"
AT = dt.datetime(2017, 1, 10, 12, 0, 0)

LINES = [
    (T, 1, "1;2017-01-06;06:00:00;-5.2;G", "ok"),
    (T, 2, "1;2017-01-06;12:00:00;-7.7;", "ok"),
    (T, 3, "2;2017-01-06;18:00:00;-3.1;G\r", "ok"),
    (T, 4, "1;2017-01-06;06:00:00;-6.4", "short"),
    (T, 5, "1;2017-01-06;06:00:00;-6.4;G;X", "ok"),
    (T, 6, "1;2017-01-06;06:00:00;x;G", "value"),
    (T, 7, "1;2017-01-06;06:00:00;;G", "value"),
    (T, 8, "1;2017-01-06;06:00:00;NaN;G", "value"),
    (T, 9, " 1 ;2017-01-06;06:00:00;1.0;G", "station"),
    (T, 10, "1;2017-02-31;06:00:00;1.0;G", "date"),
    (T, 11, "1;2017-13-01;06:00:00;1.0;G", "date"),
    (T, 12, "1;20170106;06:00:00;1.0;G", "date"),
    (T, 13, ";;;;", "station"),
    (T, 14, "9;2017-01-06;06:00:00;1.0;G", "unknown"),
    (T, 15, "1;2017-01-06;24:00:00;1.0;G", "time"),
    (T, 16, "#junk;with;no;meaning", "short"),
    (P, 1, "9;2017-01-06;06:00:00;1.5;G", "ok"),
    (P, 2, "1;2017-01-06;06:00:00;+0.5;", "ok"),
    ("other-file.csv", 1, "1;2017-01-06;06:00:00;1.0;G", "kind"),
]


def _lines(spark, rows=LINES, at=AT):
    return spark.createDataFrame([(f, n, line, at) for f, n, line, _ in rows], schemas.READING_LINES)


def test_every_line_is_valid_or_quarantined_once(spark):
    lines = _lines(spark)
    parsed = ingest.parse_lines(lines, fx.stations(spark))
    valid = {(r.file, r.line_no) for r in ingest.valid_readings(parsed).collect()}
    bad = {(r.file, r.line_no): r.reason for r in ingest.quarantined_lines(parsed).collect()}
    expect_ok = {(f, n) for f, n, _, why in LINES if why == "ok"}
    assert valid == expect_ok
    assert set(bad) == {(f, n) for f, n, _, why in LINES if why != "ok"}
    assert all(bad.values())


def test_valid_fields_are_typed_and_kept(spark):
    out = {(r.file, r.line_no): r for r in ingest.ingest_reading_lines(_lines(spark), fx.stations(spark)).collect()}
    r = out[(T, 2)]
    assert (r.kind, r.station, r.date, r.time, r.value, r.quality) == ("temperature", "1", dt.date(2017, 1, 6), "12:00:00", -7.7, None)
    assert out[(T, 3)].quality == "G"
    assert out[(P, 1)].kind == "precipitation" and out[(P, 1)].station == "9"
    assert out[(P, 2)].value == 0.5


def test_quarantine_keeps_carriage_return(spark):
    rows = [(T, 1, "1;2017-01-06;06:00:00;bad;G\r", "value")]
    (r,) = ingest.quarantine_bad_lines(_lines(spark, rows), fx.stations(spark)).collect()
    assert r.line.endswith("\r")


def test_latest_delivery_wins_and_replaces_all_copies(spark):
    base = fx.temperature(spark).select(F.lit("temperature").alias("kind"), "*")
    base = base.unionByName(base.filter("date = '2013-07-01' AND time = '12:00:00' AND station = '1'"))
    early = [(T, 1, "1;2013-07-01;12:00:00;20.0;G", "ok")]
    late = [("temperature-readings-late.csv", 1, "1;2013-07-01;12:00:00;21.0;Y", "ok")]
    lines = _lines(spark, early).unionByName(_lines(spark, late, AT + dt.timedelta(days=1)))
    valid = ingest.ingest_reading_lines(lines, fx.stations(spark))
    merged = ingest.merge_deliveries(base, ingest.latest_deliveries(valid))
    slot = merged.filter("station = '1' AND date = '2013-07-01' AND time = '12:00:00'").collect()
    assert [(r.value, r.quality) for r in slot] == [(21.0, "Y")]
    assert merged.count() == base.count() - 1


def test_write_readings_by_month_round_trip(spark, tmp_path):
    from tempora.plans.quality import with_kind

    rows = with_kind(fx.temperature(spark), fx.precipitation(spark))
    path = str(tmp_path / "store")
    ingest.write_readings_by_month(rows, path)
    back = ingest.read_store(spark, path)
    assert sorted(map(tuple, back.drop("year", "month").collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    assert back.filter("kind = 'temperature' AND year = 2013").count() == 6


def test_one_carriage_return_is_removed_and_no_other_passes(spark):
    """Lines made up for the test: a trailing return, two, and one inside a field."""
    lines = ["1;2017-01-01;06:00:00;1.0;G\r", "1;2017-01-01;06:00:00;1.0;G\r\r", "1;2017-01-01;06:00:00\r;1.0;G", "1;2017-01-01;06:00:00;1.0\r;G", "1;2017-01-01\n;06:00:00;1.0;G"]
    rows = [("temperature-readings-a.csv", i, line, dt.datetime(2017, 1, 2)) for i, line in enumerate(lines)]
    parsed = ingest.parse_lines(spark.createDataFrame(rows, schemas.READING_LINES), fx.stations(spark)).collect()
    assert {r.line_no: r.reason for r in parsed} == {
        0: None, 1: None, 2: "time is not HH:MM:SS", 3: "value is not a decimal number", 4: "date is not a real YYYY-MM-DD date",
    }
    assert {r.line_no: r.quality for r in parsed if r.reason is None} == {0: "G", 1: "G\r"}


def test_store_has_few_files_and_replaces_only_written_months(spark):
    readings = spark.range(6000).selectExpr(
        "'temperature' kind", "string(id % 50) station", "date_add(date'2013-01-01', int(id % 365)) date", "'06:00:00' time", "double(id) value", "'G' quality"
    ).repartition(16, "station")
    path = fresh_dir(spark, "months")
    ingest.write_readings_by_month(readings, path)
    files = set(ingest.read_store(spark, path).inputFiles())
    assert len(files) == 12
    ingest.write_readings_by_month(readings.where("month(date) = 3").limit(5), path)
    after = ingest.read_store(spark, path)
    assert len(files & set(after.inputFiles())) == 11
    assert after.where("month = 3").count() == 5


def test_store_takes_each_file_once_and_rewrites_touched_months_only(spark):
    from tempora.plans.quality import with_kind

    base = with_kind(fx.temperature(spark), fx.precipitation(spark))
    path, stations = fresh_dir(spark, "store"), fx.stations(spark)
    store = ReadingStore(spark, path, base)
    late = [(T, 1, "1;2013-07-01;12:00:00;21.0;Y", "ok"), (T, 2, "1;2016-12-01;12:00:00;3.0;", "ok"), (T, 3, "junk", "short")]
    store.merge(store.ingest(_lines(spark, late, AT + dt.timedelta(days=1)), stations))
    rows, files = sorted(store.readings().collect(), key=str), set(store.readings().inputFiles())
    assert store.quarantine().count() == 1

    again = ReadingStore(spark, path, base)
    run = again.ingest(_lines(spark, late, AT + dt.timedelta(days=1)), stations)
    assert again.valid_lines().count() == 2 and again.touched_months(run).count() == 0
    again.merge(run)
    assert again.refresh_means(run).count() == 0
    assert set(again.readings().inputFiles()) == files and sorted(again.readings().collect(), key=str) == rows

    early = [("temperature-readings-early.csv", 1, "1;2013-07-01;12:00:00;20.0;G", "ok")]
    run = again.ingest(_lines(spark, early), stations)
    again.merge(run)
    slot = again.readings().where("kind = 'temperature' AND station = '1' AND date = '2013-07-01' AND time = '12:00:00'")
    assert [(r.value, r.quality) for r in slot.collect()] == [(21.0, "Y")]
    kept = {f for f in files if "year=2016" in f}
    assert kept and kept <= set(again.readings().inputFiles())
    assert {(r.year, r.month, r.station) for r in again.refresh_means(run).collect()} == {(2013, 7, "1")}


def test_versions_follow_each_change(spark):
    """Sent again, corrected, corrected back, flagged: only changes begin versions, in order of arrival."""

    def sent(line_no, hour, value, quality, file=T):
        return (file, line_no, TEMPERATURE, "1", dt.date(2017, 1, 6), "06:00:00", value, quality, AT + dt.timedelta(hours=hour))

    rows = [sent(1, 0, 1.0, None), sent(9, 1, 1.0, None), sent(3, 2, 2.0, None), sent(2, 2, 7.0, None), sent(4, 3, 1.0, None), sent(5, 4, 1.0, "G")]
    found = ingest.reading_versions(spark.createDataFrame(rows[::-1], schemas.DELIVERED_READINGS)).orderBy("version").collect()
    at = [AT + dt.timedelta(hours=h) for h in (0, 2, 3, 4)]
    assert [(r.version, r.value, r.quality) for r in found] == [(1, 1.0, None), (2, 2.0, None), (3, 1.0, None), (4, 1.0, "G")]
    assert [(r.valid_from, r.valid_to) for r in found] == list(zip(at, [*at[1:], None], strict=True))


def test_versions_taken_again_are_the_same(spark):
    store = ReadingStore(spark, fresh_dir(spark, "versions"), fx.temperature(spark).withColumn("kind", F.lit(TEMPERATURE)))
    first = store.ingest(_lines(spark, LINES[:2]), fx.stations(spark))
    store.extend_versions(first)
    later = [(T.replace("test", "more"), 1, "1;2017-01-06;06:00:00;3.0;G", "ok")]
    second = store.ingest(_lines(spark, later, AT + dt.timedelta(days=1)), fx.stations(spark))
    store.extend_versions(second)
    once = sorted(map(str, store.versions().collect()))
    store.extend_versions(second)
    assert sorted(map(str, store.versions().collect())) == once and len(once) == 3

"""Streaming ingest keeps its tables current and resumes with every line exactly once (lines made up for the test)."""

import datetime as dt

from tempora import schemas
from tempora.streaming import deliveries as d
from tempora.workspace import fresh_dir
from tests import fixtures as fx

T0 = dt.datetime(2017, 1, 10, 0, 0, 0)


def _delivery(spark, name, n, start, first_value):
    rows = [
        (name, i + 1, f"{1 + i % 2};2017-01-0{1 + i % 5};{i % 24:02d}:00:00;{first_value + i}.0;G", start + dt.timedelta(seconds=i))
        for i in range(n)
    ]
    rows.append((name, n + 1, "not;a;line", start + dt.timedelta(seconds=n)))
    return spark.createDataFrame(rows, schemas.READING_LINES).coalesce(1)


def _land(spark, count=4):
    landing = fresh_dir(spark, "landing")
    for k in range(count):
        _delivery(spark, f"temperature-readings-{k}.csv", 6, T0 + dt.timedelta(days=k), 10 * k).coalesce(1).write.mode("append").parquet(landing)
    return landing


def test_stop_and_resume_loses_and_repeats_nothing(spark):
    landing, store, stations = _land(spark), d.DeliveryStore(spark, fresh_dir(spark, "store")), fx.stations(spark)
    d.start_delivery_ingest(store, landing, stations).stop()
    d.run_delivery_ingest(store, landing, stations)
    lines = store.valid_lines()
    keys = [(r.file, r.line_no) for r in lines.collect()]
    assert len(keys) == len(set(keys)) == 4 * 6
    assert store.quarantine().count() == 4
    counts = {r.file: (r.n_lines, r.n_invalid) for r in d.quarantine_counts(lines, store.quarantine()).collect()}
    assert all(v == (7, 1) for v in counts.values())


def test_landing_again_adds_nothing_and_latest_wins(spark):
    landing, store, stations = _land(spark, 2), d.DeliveryStore(spark, fresh_dir(spark, "store")), fx.stations(spark)
    d.run_delivery_ingest(store, landing, stations, max_files_per_trigger=2)
    before = store.valid_lines().count()
    d.run_delivery_ingest(store, landing, stations, max_files_per_trigger=2)
    assert store.valid_lines().count() == before
    current = store.current_readings()
    assert current.count() == current.select("kind", "station", "date", "time").distinct().count()
    # File 1 was received a day after file 0; where both carry a reading, file 1's value wins.
    by_key = {(r.station, r.date, r.time): r.value for r in current.collect()}
    assert by_key[("1", dt.date(2017, 1, 1), "00:00:00")] == 10.0


def _lines(spark, file, day, *lines):
    """One delivery of temperature lines for stations of the registry, received at the start of a day of January."""
    rows = [(f"temperature-readings-{file}.csv", i + 1, line, dt.datetime(2017, 1, day)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.READING_LINES).coalesce(1)


def _tables(store):
    current = {(r.station, str(r.date), r.time): r.value for r in store.current_readings().collect()}
    daily = {(r.station, str(r.date)): (r.min_temp, r.max_temp) for r in store.daily_min_max().collect()}
    return current, daily, {(r.year, r.month): r["count"] for r in store.monthly_warm_readings().collect()}


def test_tables_are_current_between_batches(spark):
    landing, store, stations = fresh_dir(spark, "landing"), d.DeliveryStore(spark, fresh_dir(spark, "store")), fx.stations(spark)
    _lines(spark, "a", 10, "1;2017-01-05;06:00:00;11.0;G", "1;2017-01-05;12:00:00;12.0;G", "2;2016-12-31;12:00:00;10.1;G").write.parquet(landing)
    d.run_delivery_ingest(store, landing, stations)
    current, daily, warm = _tables(store)
    assert len(current) == 3 and daily == {("1", "2017-01-05"): (11.0, 12.0), ("2", "2016-12-31"): (10.1, 10.1)}
    assert warm == {(2017, 1): 2, (2016, 12): 1}
    # A correction to exactly 10 degrees, a late reading, and an older delivery that arrives last and changes nothing.
    _lines(spark, "b", 11, "1;2017-01-05;12:00:00;10.0;G", "2;2016-12-31;06:00:00;-3.0;G").write.mode("append").parquet(landing)
    d.run_delivery_ingest(store, landing, stations)
    _lines(spark, "c", 9, "1;2017-01-05;12:00:00;30.0;G").write.mode("append").parquet(landing)
    d.run_delivery_ingest(store, landing, stations)
    current, daily, warm = _tables(store)
    assert current["1", "2017-01-05", "12:00:00"] == 10.0 and len(current) == 4
    assert daily == {("1", "2017-01-05"): (10.0, 11.0), ("2", "2016-12-31"): (-3.0, 10.1)} and warm == {(2017, 1): 1, (2016, 12): 1}
    updates = {(r.batch, r.year, r.month): r["count"] for r in store.warm_count_updates().collect()}
    assert updates[0, 2017, 1] == 2 and updates[1, 2017, 1] == 1
    # The last warm reading of a month goes: its count is given out as 0 and the month leaves the table.
    _lines(spark, "d", 12, "2;2016-12-31;12:00:00;1.0;G").write.mode("append").parquet(landing)
    d.run_delivery_ingest(store, landing, stations)
    assert _tables(store)[2] == {(2017, 1): 1}


def test_a_batch_taken_again_changes_nothing(spark):
    store, stations = d.DeliveryStore(spark, fresh_dir(spark, "store")), fx.stations(spark)
    first = _lines(spark, "a", 10, "1;2017-01-05;06:00:00;11.0;G", "1;2017-01-05;12:00:00;12.0;G", "not a line")
    second = _lines(spark, "b", 11, "1;2017-01-05;06:00:00;9.0;G")
    for batch, lines in ((0, first), (0, first), (1, second), (1, second)):
        store.take_batch(lines, batch, stations)
    current, daily, warm = _tables(store)
    assert current == {("1", "2017-01-05", "06:00:00"): 9.0, ("1", "2017-01-05", "12:00:00"): 12.0}
    assert daily == {("1", "2017-01-05"): (9.0, 12.0)} and warm == {(2017, 1): 1}
    assert store.valid_lines().count() == 3 and store.quarantine().count() == 1


def test_late_readings_use_utc_arrival_day(spark):
    lines = spark.createDataFrame(
        [("temperature-readings-x.csv", 1, "temperature", "1", dt.date(2017, 1, 1), "00:00:00", 1.0, None, dt.datetime(2017, 1, 5, 23, 0))],
        schemas.DELIVERED_READINGS,
    )
    (r,) = d.late_readings(lines).collect()
    assert r.lag_days == 4


def test_start_after_a_stop_inside_the_first_batch(spark):
    landing, store = _land(spark, 2), d.DeliveryStore(spark, fresh_dir(spark, "store"))
    jvm = spark.sparkContext._jvm
    left = jvm.org.apache.hadoop.fs.Path(f"{store.path}/_checkpoint/offsets/.0.left-over.tmp")
    left.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(left).close()
    d.run_delivery_ingest(store, landing, fx.stations(spark))
    keys = [(r.file, r.line_no) for r in store.valid_lines().collect()]
    assert len(keys) == len(set(keys)) == 2 * 6

"""Kernel temperature forecasts (Nadaraya-Watson regression over history).

For a place, a date and a time of day ("slot"), every history reading gets
three Gaussian weights ``exp(-(x/h)^2)``: by great-circle distance of its
station (h = 30 km), by folded day gap to the date (h = 3 days) and by hours
between its time of day and the slot (h = 1.5 hours).  The forecast is
``sum(w * value) / sum(w)``, with ``w`` the sum of the three weights
(``pred_sum``) or their product (``pred_product``); it is null when the
weight sum is 0.  History is the readings dated before the target date.

These plans compute the same numbers:

* :func:`forecast_place` serves one place and date: a single pass over the
  history folds it into one row per time of day, to which the slots' weights
  are then applied.
* :func:`forecast_targets` and :func:`forecast_moments` serve many places and
  dates (stored requests).  The date weight is exactly 0.0 in double precision
  more than about 82 days (folded) from the target, so each target is weighed
  against the readings of few years, and against totals of all earlier ones.
* :func:`forecast_on_date` serves many places, slots and bandwidths on one
  date (map grids, back-tests, bandwidth searches), from a history reduced
  once by :func:`date_history`.

The last two never pair a target with readings as rows: blocks of readings are
weighed for all their targets at once, by :mod:`tempora.operators.kernel_sums`.

Totals of values are exact decimals; weights are doubles.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tempora.functions.calendar import seconds_of_day, slot_text
from tempora.functions.geo import place_distance_km
from tempora.functions.kernels import (
    H_DATE_DAYS,
    H_DISTANCE_KM,
    H_TIME_HOURS,
    HALF_YEAR_DAYS,
    YEAR_DAYS,
    folded_day_gap,
    gaussian,
    hour_gap,
    nonzero_day_offsets,
    zero_beyond,
)
from tempora.operators import aggregates as agg
from tempora.operators.joins import coordinates_lookup
from tempora.operators.kernel_sums import station_block, sums_by_year, sums_on_date
from tempora.operators.nearby import pairs_within
from tempora.workspace import RunFolder, materialize

# Forecast slots of the original script: 22:00 down to 04:00 in two-hour steps, then 00:00.
DEFAULT_SLOTS = (
    "22:00:00", "20:00:00", "18:00:00", "16:00:00", "14:00:00", "12:00:00",
    "10:00:00", "08:00:00", "06:00:00", "04:00:00", "00:00:00",
)
HOURLY_SLOTS = tuple(slot_text(h * 3600) for h in range(24))
DEFAULT_TARGET_DATE = dt.date(2013, 7, 4)
DEFAULT_LAT, DEFAULT_LON = 58.4274, 14.826
DEFAULT_BANDWIDTHS = (H_DISTANCE_KM, H_DATE_DAYS, H_TIME_HOURS)


def history_cutoff(target_date: Column, legacy: bool = False) -> Column:
    """First day that is no longer history for a target date.

    Normally the target date itself.  ``legacy`` keeps the whole target
    year, later dates included, as the original script's filter does.
    """
    if legacy:
        return F.make_date(F.year(target_date) + 1, F.lit(1), F.lit(1))
    return target_date


def _unknown_station(station: Column) -> Column:
    return F.raise_error(F.concat(F.lit("history reading of a station missing from the registry: "), station))


def _station_weights(stations: DataFrame, lat: float, lon: float, h_dist: float, legacy: bool) -> DataFrame:
    lookup = coordinates_lookup(stations)
    w = gaussian(place_distance_km(lat, lon, F.col("lat"), F.col("lon"), legacy), h_dist)
    return lookup.select("station", w.alias("w_dist"), F.lit(True).alias("_known"))


def _slot_seconds(slot: str, legacy: bool = False) -> int:
    h, m, sec = slot.split(":")
    return int(h) * 3600 + int(m) * 60 + int(sec[:1] if legacy else sec)


def _slot_array(slots: Sequence[str], legacy: bool) -> Column:
    return F.array(
        *[
            F.struct(F.lit(i).alias("slot_idx"), F.lit(s).alias("slot"), F.lit(_slot_seconds(s, legacy)).alias("slot_sec"))
            for i, s in enumerate(slots)
        ]
    )


def history_kernel_weights(
    temps: DataFrame,
    stations: DataFrame,
    lat: float = DEFAULT_LAT,
    lon: float = DEFAULT_LON,
    target_date: dt.date = DEFAULT_TARGET_DATE,
    slots: Sequence[str] = DEFAULT_SLOTS,
    bandwidths: tuple[float, float, float] = DEFAULT_BANDWIDTHS,
    legacy: bool = False,
) -> DataFrame:
    """One row per history reading and slot with its three weights, their sum and product.

    ``legacy`` reproduces the original script: whole-year history, latitude
    and longitude swapped in the distance, one-digit seconds.
    """
    h_dist, h_date, h_time = bandwidths
    target = F.lit(target_date)
    hist = temps.filter(F.col("date") < history_cutoff(target, legacy)).select("station", "date", "time", "value")
    joined = hist.join(_station_weights(stations, lat, lon, h_dist, legacy), "station", "left")
    w_dist = F.when(F.col("_known").isNotNull(), F.col("w_dist")).otherwise(_unknown_station(F.col("station")).cast("double"))
    # What doesn't depend on the slot is worked out before a reading is repeated for each of them.
    weighed = joined.select(
        "station",
        "date",
        "time",
        "value",
        w_dist.alias("w_dist"),
        gaussian(folded_day_gap(F.col("date"), target), h_date).alias("w_date"),
        seconds_of_day("time", legacy).alias("_sec"),
    )
    rows = weighed.select("*", F.explode(_slot_array(slots, legacy)).alias("_slot"))
    w_time = gaussian(hour_gap(F.col("_sec"), F.col("_slot.slot_sec")), h_time)
    return rows.select(
        "station",
        "date",
        "time",
        "value",
        F.col("_slot.slot").alias("slot"),
        F.col("_slot.slot_idx").alias("slot_idx"),
        "w_dist",
        "w_date",
        w_time.alias("w_time"),
    ).withColumns(
        {
            "w_sum": F.col("w_dist") + F.col("w_date") + F.col("w_time"),
            "w_product": F.col("w_dist") * F.col("w_date") * F.col("w_time"),
        }
    )


def forecast_place(
    temps: DataFrame,
    stations: DataFrame,
    lat: float = DEFAULT_LAT,
    lon: float = DEFAULT_LON,
    target_date: dt.date = DEFAULT_TARGET_DATE,
    slots: Sequence[str] = DEFAULT_SLOTS,
    bandwidths: tuple[float, float, float] = DEFAULT_BANDWIDTHS,
    legacy: bool = False,
) -> DataFrame:
    """(slot, pred_sum, pred_product) for one place and date, in slot order.

    One pass over the history.  The distance and date weights depend on
    the reading only, the time weight only on its time of day, so the
    readings are first folded into one row per time of day (a few hundred
    at most, pre-aggregated in every task); the slot weights are then
    applied to that small table.
    """
    h_dist, h_date, h_time = bandwidths
    target = F.lit(target_date)
    hist = temps.filter(F.col("date") < history_cutoff(target, legacy)).select("station", "date", "time", "value")
    joined = hist.join(_station_weights(stations, lat, lon, h_dist, legacy), "station", "left")
    w_dist = F.when(F.col("_known").isNotNull(), F.col("w_dist")).otherwise(_unknown_station(F.col("station")).cast("double"))
    w_date = gaussian(folded_day_gap(F.col("date"), target), h_date)
    v = F.col("value")
    by_time = (
        joined.select(seconds_of_day("time", legacy).alias("sec"), v, w_dist.alias("wd"), w_date.alias("wg"))
        .groupBy("sec")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(v).alias("sv"),
            F.sum((F.col("wd") + F.col("wg")) * v).alias("dg_v"),
            F.sum(F.col("wd") + F.col("wg")).alias("dg"),
            F.sum(F.col("wd") * F.col("wg") * v).alias("p_v"),
            F.sum(F.col("wd") * F.col("wg")).alias("p"),
        )
    )
    per_slot = by_time.select("*", F.explode(_slot_array(slots, legacy)).alias("_slot"))
    wt = gaussian(hour_gap(F.col("sec"), F.col("_slot.slot_sec")), h_time)
    out = per_slot.groupBy(F.col("_slot.slot_idx").alias("slot_idx"), F.col("_slot.slot").alias("slot")).agg(
        F.try_divide(F.sum(F.col("dg_v") + wt * F.col("sv")), F.sum(F.col("dg") + wt * F.col("n"))).alias("pred_sum"),
        F.try_divide(F.sum(F.col("p_v") * wt), F.sum(F.col("p") * wt)).alias("pred_product"),
    )
    return out.orderBy("slot_idx").select("slot", "pred_sum", "pred_product")


def forecast_kernel_sum(temps: DataFrame, stations: DataFrame, **kw) -> DataFrame:
    """Forecast at the default place and date with summed weights."""
    return forecast_place(temps, stations, **kw).select("slot", "pred_sum")


def forecast_kernel_product(temps: DataFrame, stations: DataFrame, **kw) -> DataFrame:
    """Forecast at the default place and date with multiplied weights."""
    return forecast_place(temps, stations, **kw).select("slot", "pred_product")


def forecast_kernel_legacy(temps: DataFrame, stations: DataFrame, **kw) -> DataFrame:
    """Both forecasts exactly as the original script computes them."""
    return forecast_place(temps, stations, legacy=True, **kw)


def forecast_hourly(temps: DataFrame, stations: DataFrame, **kw) -> DataFrame:
    """Both forecasts at every full hour of the default date."""
    return forecast_place(temps, stations, slots=HOURLY_SLOTS, **kw)


# --- Many targets -------------------------------------------------------------

# Stations of one block of readings: those of a year, and those of a history reduced for one date.
YEAR_BLOCK_STATIONS, DATE_BLOCK_STATIONS = 2000, 500


def _placed(readings: DataFrame, stations: DataFrame, legacy: bool) -> DataFrame:
    """``readings`` with their station's ``lat`` and ``lon``; ``legacy`` swaps the axes.

    A history station missing from the registry fails the job.
    """
    lookup = coordinates_lookup(stations).select("station", *_axes(legacy), F.lit(True).alias("_known"))
    known = F.when(F.col("_known").isNotNull(), True).otherwise(_unknown_station(F.col("station")).cast("boolean"))
    return readings.join(lookup, "station", "left").where(known).drop("_known")


def _axes(legacy: bool) -> list[Column]:
    return [F.col("lon" if legacy else "lat").alias("lat"), F.col("lat" if legacy else "lon").alias("lon")]


def _day_number(date: Column) -> Column:
    """Days since the first of January of the year 1, so that no reading's day is negative."""
    return F.unix_date(date) + (dt.date(1970, 1, 1) - dt.date(1, 1, 1)).days


def _years_met(offsets: Sequence[int], own: Column) -> Column:
    """The years up to ``own`` with a day at one of the ascending ``offsets`` from the target date, and ``own``."""
    breaks = [i for i in range(1, len(offsets)) if offsets[i] != offsets[i - 1] + 1]
    runs = [offsets[a:b] for a, b in zip([0, *breaks], [*breaks, len(offsets)]) if a < b]
    years = [F.sequence(F.year(F.date_add("target_date", r[0])), F.year(F.date_add("target_date", r[-1]))) for r in runs]
    return F.filter(F.array_distinct(F.flatten(F.array(F.array(own), *years))), lambda y: y <= own)


def forecast_moments(
    temps: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    bandwidths: tuple[float, float, float] = DEFAULT_BANDWIDTHS,
    legacy: bool = False,
    weight_floor: float = 0.0,
) -> DataFrame:
    """(keys, pred_sum, pred_product) for many places and dates, each at a time of day of its own.

    ``targets`` has the ``keys`` columns plus ``lat``, ``lon``, ``target_date``
    and ``slot`` (``HH:MM:SS``).  The readings are dealt into blocks of a year
    and some stations, and a target goes to the few years whose days have a
    date weight above 0; earlier years enter as totals.  ``weight_floor`` > 0
    skips days whose date weight is below it.  A target without history has nulls.
    """
    _, h_date, h_time = bandwidths
    run = RunFolder(temps.sparkSession, "forecast")
    cut = history_cutoff(F.col("target_date"), legacy)
    asked = run.write(
        targets.select(
            *keys, *_axes(legacy), "target_date", seconds_of_day("slot", legacy).alias("slot_sec"), cut.alias("cut"),
            F.year(F.date_sub(cut, 1)).alias("own_year"),
        ).withColumn("ask", F.monotonically_increasing_id()),
        "targets",
    )
    last_cut = F.lit(asked.agg(F.max("cut")).first()[0]).cast("date")
    history = temps.where(F.col("date") < last_cut).select("station", "date", seconds_of_day("time", legacy).alias("sec"), "value")
    block, blocks = station_block(F.col("station"), stations, YEAR_BLOCK_STATIONS)

    # Years before a target's own: totals per station, and per time of day.
    own_years = asked.select("own_year").distinct()
    totals = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(agg.exact("value")).cast("double").alias("v")]

    def earlier(part: str) -> DataFrame:
        yearly = history.groupBy(part, F.year("date").alias("_y")).agg(*totals)
        return yearly.join(F.broadcast(own_years), F.col("_y") < F.col("own_year")).groupBy("own_year", part).agg(F.sum("n").alias("n"), F.sum("v").alias("v"))

    w_time = gaussian(hour_gap(F.col("sec"), F.col("slot_sec")), h_time)
    timed = asked.select("own_year", "slot_sec").distinct().join(earlier("sec"), "own_year").groupBy("own_year", "slot_sec").agg(
        F.sum(w_time * F.col("n")).alias("time_n"), F.sum(w_time * F.col("v")).alias("time_v")
    )

    dated = history.select(
        "station", F.year("date").alias("year"), _day_number(F.col("date")).alias("day"), "sec", F.lit(1.0).alias("n"), F.col("value").alias("v")
    )
    before = earlier("station").select("station", F.col("own_year").alias("year"), F.lit(-1).alias("day"), F.lit(0).alias("sec"), "n", "v")
    readings = _placed(dated.unionByName(before), stations, legacy).withColumn("block", block).drop("station")
    offsets = [o for o in nonzero_day_offsets(h_date) if _date_weight(o, h_date) >= weight_floor]
    sent = asked.select(
        "ask", "lat", "lon", "slot_sec", _day_number(F.col("target_date")).alias("day"), _day_number(F.col("cut")).alias("cut"), "own_year",
        F.explode(_years_met(offsets, F.col("own_year"))).alias("year"),
    ).select("*", (F.col("year") == F.col("own_year")).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sums = sums_by_year(readings, sent.drop("own_year"), bandwidths, weight_floor)

    def total(*parts: str) -> Column:
        return sum(F.coalesce(F.col(p), F.lit(0.0)) for p in parts)

    return asked.join(sums, "ask", "left").join(timed, ["own_year", "slot_sec"], "left").select(
        *keys, F.try_divide(total("w_v", "time_v"), total("w_n", "time_n")).alias("pred_sum"), F.try_divide("p_v", "p_n").alias("pred_product")
    )


def forecast_targets(
    temps: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    slots: Sequence[str] = DEFAULT_SLOTS,
    bandwidths: tuple[float, float, float] = DEFAULT_BANDWIDTHS,
    legacy: bool = False,
    weight_floor: float = 0.0,
) -> DataFrame:
    """(keys, slot, pred_sum, pred_product) for many places and dates, each at all ``slots``.

    As :func:`forecast_moments`, but a target without history has no row.
    """
    first = F.lit(temps.agg(F.min("date")).first()[0]).cast("date")
    with_history = targets.where(history_cutoff(F.col("target_date"), legacy) > first)
    each = with_history.select(*keys, "lat", "lon", "target_date", F.explode(F.array(*map(F.lit, slots))).alias("slot"))
    return forecast_moments(temps, stations, each, [*keys, "slot"], bandwidths, legacy, weight_floor)


def _date_weight(off: int, h: float) -> float:
    gap = abs(off)
    days = gap if gap <= HALF_YEAR_DAYS else YEAR_DAYS - gap
    return math.exp(-((days / h) ** 2))


def date_history(temps: DataFrame, target_date: dt.date, h_date: float, legacy: bool = False) -> DataFrame:
    """The history of one target date as (station, sec, gap, n, v): counts and value sums.

    ``gap`` is the folded day gap where a date bandwidth of up to ``h_date``
    gives a weight above 0, and null for all other days together.  The rows
    depend on stations, times of day and near days, not on the years read.
    """
    gap = F.abs(folded_day_gap(F.col("date"), F.lit(target_date)))
    reduced = temps.where(F.col("date") < history_cutoff(F.lit(target_date), legacy)).groupBy(
        "station", seconds_of_day("time", legacy).alias("sec"), F.when(gap <= zero_beyond(h_date) + 1.0, gap).alias("gap")
    ).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(agg.exact("value")).cast("double").alias("v"))
    return materialize(reduced, "forecast-date-history")


def forecast_on_date(
    history: DataFrame,
    stations: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    bandwidths: Sequence[tuple[float, float, float]] = (DEFAULT_BANDWIDTHS,),
    legacy: bool = False,
    exclude_col: str | None = None,
) -> DataFrame:
    """Forecasts for many places and slots of the one date that ``history`` was reduced for.

    ``targets`` has the ``keys`` columns plus ``lat``, ``lon`` and ``slot``
    (``HH:MM:SS``); ``exclude_col`` optionally names a column holding a
    station whose readings that target must not use.  Every target is forecast
    with each bandwidth triple (distance km, date days, time hours).

    Returns ``keys``, slot, h_distance, h_date, h_time, pred_sum and
    pred_product; nothing for a target without history.
    """
    left_out = F.col(exclude_col) if exclude_col else F.lit(None).cast("string")
    asked = materialize(
        targets.select(*keys, *_axes(legacy), "slot", seconds_of_day("slot", legacy).alias("slot_sec"), left_out.alias("left_out"))
        .withColumn("ask", F.monotonically_increasing_id()),
        "forecast-targets",
    )
    triples = [tuple(float(h) for h in t) for t in bandwidths]
    dates = F.array(*[F.lit(h) for h in sorted({t[1] for t in triples})])
    w_date = F.coalesce(gaussian(F.col("gap"), F.col("h_date")), F.lit(0.0))
    by_time = history.select("*", F.explode(dates).alias("h_date")).groupBy("station", "sec", "h_date").agg(
        F.sum("n").alias("n"), F.sum("v").alias("v"), F.sum(w_date * F.col("n")).alias("date_n"), F.sum(w_date * F.col("v")).alias("date_v")
    )
    block, blocks = station_block(F.col("station"), stations, DATE_BLOCK_STATIONS)
    sent = asked.select("ask", "lat", "lon", "slot_sec", "left_out", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    sums = sums_on_date(_placed(by_time, stations, legacy).withColumn("block", block), sent, triples).where("n > 0")
    names = ("h_distance", "h_date", "h_time")
    widths = F.array(*[F.struct(*[F.lit(h).alias(name) for h, name in zip(t, names)]) for t in triples])
    return asked.join(sums, "ask").withColumn("_h", widths[F.col("triple")]).select(
        *keys, "slot", *[f"_h.{name}" for name in names],
        F.try_divide("w_v", "w_n").alias("pred_sum"), F.try_divide("p_v", "p_n").alias("pred_product"),
    )


def batch_forecast_requests(
    temps: DataFrame, stations: DataFrame, requests: DataFrame, slots: Sequence[str] = DEFAULT_SLOTS, weight_floor: float = 0.0
) -> DataFrame:
    """(request_id, slot, pred_sum, pred_product) for every stored request and slot."""
    return forecast_targets(temps, stations, requests, ["request_id"], slots, weight_floor=weight_floor)


def approx_forecast_requests(
    temps: DataFrame, stations: DataFrame, requests: DataFrame, slots: Sequence[str] = DEFAULT_SLOTS, weight_floor: float = 1e-60
) -> DataFrame:
    """Batch forecasts that skip days whose date weight is below ``weight_floor``.

    With the default floor the band of days shrinks from about +-82 to
    +-35 days around each target (and around its date a year earlier).
    Each skipped reading has a weight below 1e-60, so a weight sum above
    1e-30 changes by less than 1e-30 of itself per 1e30 readings.
    """
    return batch_forecast_requests(temps, stations, requests, slots, weight_floor=weight_floor)


def forecast_grid_map(
    temps: DataFrame,
    stations: DataFrame,
    target_date: dt.date = DEFAULT_TARGET_DATE,
    slot: str = "12:00:00",
    lat_range=(55.0, 69.0),
    lon_range=(11.0, 24.0),
    step: float = 0.5,
) -> DataFrame:
    """(lat, lon, pred_sum, pred_product) over a regular grid for one date and slot.

    The grid is generated by Spark from its bounds and step.
    """
    spark = temps.sparkSession
    n_lat = int(round((lat_range[1] - lat_range[0]) / step)) + 1
    n_lon = int(round((lon_range[1] - lon_range[0]) / step)) + 1
    grid = spark.range(n_lat * n_lon).select(
        (F.lit(lat_range[0]) + (F.col("id") / n_lon).cast("long") * step).alias("lat"),
        (F.lit(lon_range[0]) + (F.col("id") % n_lon) * step).alias("lon"),
    )
    targets = grid.select("lat", "lon", F.col("lat").alias("g_lat"), F.col("lon").alias("g_lon"), F.lit(slot).alias("slot"))
    out = forecast_on_date(date_history(temps, target_date, H_DATE_DAYS), stations, targets, ["g_lat", "g_lon"])
    return out.select(F.col("g_lat").alias("lat"), F.col("g_lon").alias("lon"), "pred_sum", "pred_product")


# --- Back-tests -----------------------------------------------------------------


def test_cases(temps: DataFrame, stations: DataFrame, test_date: dt.date = DEFAULT_TARGET_DATE) -> DataFrame:
    """(station, time, actual, lat, lon, target_date, slot): one case per station and time read on the test date."""
    day = temps.filter(F.col("date") == F.lit(test_date))
    cases = day.groupBy("station", "time").agg(
        (F.sum(agg.exact("value")).cast("double") / F.count(F.lit(1))).alias("actual")
    )
    lookup = coordinates_lookup(stations).withColumn("_known", F.lit(True))
    cases = cases.join(lookup, "station", "left").withColumns(
        {
            "lat": F.when(F.col("_known").isNotNull(), F.col("lat")).otherwise(_unknown_station(F.col("station")).cast("double")),
            "lon": F.when(F.col("_known").isNotNull(), F.col("lon")).otherwise(_unknown_station(F.col("station")).cast("double")),
        }
    )
    return cases.select(
        "station", "time", "actual", "lat", "lon", F.lit(test_date).alias("target_date"), F.col("time").alias("slot"),
        F.col("station").alias("case_station"), F.col("time").alias("case_time"),
    )


def _backtest(cases: DataFrame, history: DataFrame, stations: DataFrame, bandwidths, leave_out: bool = False) -> DataFrame:
    preds = forecast_on_date(
        history, stations, cases, ["case_station", "case_time"], bandwidths,
        exclude_col="case_station" if leave_out else None,
    )
    keyed = cases.select("case_station", "case_time", "actual")
    out = preds.join(keyed, ["case_station", "case_time"], "right")
    return out.select(
        F.col("case_station").alias("station"), F.col("case_time").alias("time"), "actual",
        "pred_sum", "pred_product", "h_distance", "h_date", "h_time",
    )


def forecast_at_stations(temps: DataFrame, stations: DataFrame, test_date: dt.date = DEFAULT_TARGET_DATE) -> DataFrame:
    """Each station's readings on the test day beside forecasts from earlier days."""
    cases, history = test_cases(temps, stations, test_date), date_history(temps, test_date, H_DATE_DAYS)
    return _backtest(cases, history, stations, (DEFAULT_BANDWIDTHS,)).select(
        "station", "time", "actual", "pred_sum", "pred_product"
    )


def forecast_leave_station_out(temps: DataFrame, stations: DataFrame, test_date: dt.date = DEFAULT_TARGET_DATE) -> DataFrame:
    """As :func:`forecast_at_stations`, each forecast made without its own station's history."""
    cases, history = test_cases(temps, stations, test_date), date_history(temps, test_date, H_DATE_DAYS)
    return _backtest(cases, history, stations, (DEFAULT_BANDWIDTHS,), leave_out=True).select(
        "station", "time", "actual", "pred_sum", "pred_product"
    )


def error_summary(backtest: DataFrame) -> DataFrame:
    """Case count and mean absolute and root-mean-square errors of both forecasts."""
    e_sum = F.col("pred_sum") - F.col("actual")
    e_prod = F.col("pred_product") - F.col("actual")
    return backtest.agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count("pred_sum").alias("n_sum"),
        F.count("pred_product").alias("n_product"),
        F.avg(F.abs(e_sum)).alias("mae_sum"),
        F.avg(F.abs(e_prod)).alias("mae_product"),
        F.sqrt(F.avg(e_sum * e_sum)).alias("rmse_sum"),
        F.sqrt(F.avg(e_prod * e_prod)).alias("rmse_product"),
    )


def forecast_error_summary(temps: DataFrame, stations: DataFrame, test_date: dt.date = DEFAULT_TARGET_DATE) -> DataFrame:
    """Error summary of :func:`forecast_at_stations`."""
    return error_summary(forecast_at_stations(temps, stations, test_date))


def measured_on(temps: DataFrame, days: DataFrame) -> DataFrame:
    """(station, target_date, time, actual): mean readings of the stations and dates in ``days``.

    There are few different dates, however many stations are asked for, so
    readings of other dates are left out before any are shuffled.
    """
    dated = temps.join(F.broadcast(days.select("date").distinct()), "date", "left_semi")
    return dated.join(days, ["station", "date"], "left_semi").groupBy("station", F.col("date").alias("target_date"), "time").agg(
        (F.sum(agg.exact("value")).cast("double") / F.count(F.lit(1))).alias("actual")
    )


def forecast_requests_accuracy(temps: DataFrame, stations: DataFrame, requests: DataFrame, reach_km: float = H_DISTANCE_KM) -> DataFrame:
    """Stored requests forecast at the times when the nearest station measured that day, beside its readings.

    A request is tested if any station within ``reach_km`` has readings of its
    target date; of several, the nearest is taken, and of equally near ones
    that with the smaller id.  Returns request_id, station, distance_km, time,
    actual (the mean of the readings at that time), both forecasts and their
    absolute errors.
    """
    run = RunFolder(temps.sparkSession, "request-accuracy")
    sites = coordinates_lookup(stations).select("station", F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"))
    near = run.write(pairs_within(requests.select("request_id", "lat", "lon", "target_date"), sites, reach_km), "near")
    asked_days = near.select("station", F.col("target_date").alias("date")).distinct()
    measured = run.write(measured_on(temps, asked_days), "measured")
    nearest = near.join(measured, ["station", "target_date"], "left_semi").groupBy("request_id", "lat", "lon", "target_date").agg(
        F.min(F.struct("km", "station")).alias("_s")
    ).select("request_id", "lat", "lon", "target_date", "_s.station", F.col("_s.km").alias("distance_km"))
    cases = run.write(nearest.join(measured, ["station", "target_date"]).withColumn("slot", F.col("time")), "cases")
    forecasts = forecast_moments(temps, stations, cases, ["request_id", "time"])
    errors = [F.abs(F.col(f"pred_{k}") - F.col("actual")).alias(f"error_{k}") for k in ("sum", "product")]
    return cases.join(forecasts, ["request_id", "time"]).select(
        "request_id", "station", "distance_km", "time", "actual", "pred_sum", "pred_product", *errors
    )


# Bandwidth grid of the search: km, days, hours.
GRID_DISTANCE_KM = (10.0, 30.0, 100.0)
GRID_DATE_DAYS = (1.0, 3.0, 10.0)
GRID_TIME_HOURS = (0.75, 1.5, 3.0)


def bandwidth_errors(cases: DataFrame, history: DataFrame, stations: DataFrame, bandwidths) -> DataFrame:
    """(h_distance, h_date, h_time, mae_sum, mae_product) of the back-test, all triples in one plan."""
    bt = _backtest(cases, history, stations, bandwidths)
    return bt.groupBy("h_distance", "h_date", "h_time").agg(
        F.avg(F.abs(F.col("pred_sum") - F.col("actual"))).alias("mae_sum"),
        F.avg(F.abs(F.col("pred_product") - F.col("actual"))).alias("mae_product"),
        F.count("pred_product").alias("n_product"),
        F.count(F.lit(1)).alias("n_cases"),
    )


def bandwidth_search(
    temps: DataFrame,
    stations: DataFrame,
    test_date: dt.date = DEFAULT_TARGET_DATE,
    distances: Sequence[float] = GRID_DISTANCE_KM,
    dates: Sequence[float] = GRID_DATE_DAYS,
    times: Sequence[float] = GRID_TIME_HOURS,
) -> DataFrame:
    """Back-test error of every grid triple; ``best`` marks the smallest mae_product."""
    grid = [(a, b, c) for a in distances for b in dates for c in times]
    cases, history = test_cases(temps, stations, test_date), date_history(temps, test_date, max(dates))
    errs = bandwidth_errors(cases, history, stations, grid).drop("n_product", "n_cases")
    triples = temps.sparkSession.createDataFrame([tuple(map(float, t)) for t in grid], "h_distance double, h_date double, h_time double")
    errs = triples.join(errs, ["h_distance", "h_date", "h_time"], "left")
    order = Window.orderBy(F.col("mae_product").asc_nulls_last(), "h_distance", "h_date", "h_time")
    return errs.withColumn("best", F.row_number().over(order) == 1)


def bandwidth_optimization(
    temps: DataFrame,
    stations: DataFrame,
    test_date: dt.date = DEFAULT_TARGET_DATE,
    start: tuple[float, float, float] = DEFAULT_BANDWIDTHS,
    ratio: float = 2.0,
    tolerance: float = 0.1,
) -> DataFrame:
    """Tune the three bandwidths continuously by a shrinking multiplicative pattern search.

    Each round compares the 27 points ``center * ratio^{-1,0,1}`` per axis,
    evaluates those that no earlier round did in one Spark plan (the back-test
    of :func:`bandwidth_errors`) and moves
    to the point with the smallest mae_product among those that forecast
    every case; when the centre is already best, the ratio shrinks to its
    square root.  The search ends when a step would change a bandwidth by less
    than ``tolerance`` of itself.  All rounds read the same reduced history;
    it is reduced again only when the search reaches wider date bandwidths than
    it covers.  At most 27 error rows per round reach the driver.

    Returns one row per round: round, h_distance, h_date, h_time,
    mae_sum, mae_product, ratio (of that round), final (last row).
    """
    spark = temps.sparkSession
    # Points are exponents of the first ratio: one reached by another way is the same.
    center, step, trace, known = (0.0, 0.0, 0.0), 1.0, [], {}
    cases = materialize(test_cases(temps, stations, test_date), "forecast-cases")
    history, covered = None, 0.0
    while ratio**step >= 1 + tolerance:
        steps = (-step, 0.0, step)
        points = [(center[0] + a, center[1] + b, center[2] + c) for a in steps for b in steps for c in steps]
        new = {tuple(h * ratio**e for h, e in zip(start, p)): p for p in points if p not in known}
        widest = max((h[1] for h in new), default=0.0)
        if widest > covered:
            covered = 4 * widest
            history = date_history(temps, test_date, covered)
        if new:
            errors = bandwidth_errors(cases, history, stations, sorted(new)).collect()
            known.update((new[r.h_distance, r.h_date, r.h_time], r) for r in errors if r.h_distance is not None)
        full = [(p, known[p]) for p in points if p in known and known[p].n_product == known[p].n_cases and known[p].mae_product is not None]
        if not full:
            break
        # Equal errors keep the centre, or the search would shrink a bandwidth without end.
        at, best = min(full, key=lambda f: (round(f[1].mae_product, 9), f[0] != center, f[0]))
        trace.append((len(trace), best.h_distance, best.h_date, best.h_time, best.mae_sum, best.mae_product, ratio**step))
        if at == center:
            step /= 2
        center = at
    schema = "round int, h_distance double, h_date double, h_time double, mae_sum double, mae_product double, ratio double"
    out = spark.createDataFrame(trace, schema)
    return out.withColumn("final", F.col("round") == F.lit(len(trace) - 1))


# --- SQL definitions ------------------------------------------------------------

_SLOT_ROWS = ", ".join(f"('{s}', {int(s[:2]) * 3600 + int(s[3:5]) * 60 + int(s[6:])})" for s in DEFAULT_SLOTS)
_HOURLY_ROWS = ", ".join(f"('{s}', {int(s[:2]) * 3600})" for s in HOURLY_SLOTS)

# Direct definition: every history reading weighed against every slot.
_FORECAST_SQL = """
WITH h AS (
  SELECT t.station, t.date, t.time, t.value, s.lat, s.lon FROM temperature_readings t
  JOIN weather_stations s ON t.station = s.station WHERE {history}),
slots(slot, slot_sec) AS (VALUES {slots}),
w AS (
  SELECT slot, value,
    exp(-pow(2 * 6367.0 * asin(sqrt(least(1.0,
        pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))) / 30.0, 2)) AS wd,
    exp(-pow((CASE WHEN abs(date_diff('day', date, DATE '2013-07-04')) <= 182
                   THEN abs(date_diff('day', date, DATE '2013-07-04'))
                   ELSE 365 - abs(date_diff('day', date, DATE '2013-07-04')) END) / 3.0, 2)) AS wg,
    exp(-pow(abs(CAST(substr(time, 1, 2) AS INTEGER) * 3600 + CAST(substr(time, 4, 2) AS INTEGER) * 60
                 + CAST(substr(time, 7, {sec_digits}) AS INTEGER) - slot_sec) / 3600.0 / 1.5, 2)) AS wt
  FROM h, slots)
SELECT slot,
  CASE WHEN sum(wd + wg + wt) = 0 THEN NULL ELSE sum((wd + wg + wt) * value) / sum(wd + wg + wt) END AS pred_sum,
  CASE WHEN sum(wd * wg * wt) = 0 THEN NULL ELSE sum(wd * wg * wt * value) / sum(wd * wg * wt) END AS pred_product
FROM w GROUP BY slot
"""

_PLACE = dict(lat1="58.4274", lon1="14.826", lat2="lat", lon2="lon")
_LEGACY_PLACE = dict(lat1="14.826", lon1="58.4274", lat2="lon", lon2="lat")

FORECAST_PLACE_SQL = _FORECAST_SQL.format(history="t.date < DATE '2013-07-04'", slots=_SLOT_ROWS, sec_digits=2, **_PLACE)
FORECAST_KERNEL_SUM_SQL = f"SELECT slot, pred_sum FROM ({FORECAST_PLACE_SQL})"
FORECAST_KERNEL_PRODUCT_SQL = f"SELECT slot, pred_product FROM ({FORECAST_PLACE_SQL})"
FORECAST_KERNEL_LEGACY_SQL = _FORECAST_SQL.format(
    history="year(t.date) <= 2013", slots=_SLOT_ROWS, sec_digits=1, **_LEGACY_PLACE
)
FORECAST_HOURLY_SQL = _FORECAST_SQL.format(history="t.date < DATE '2013-07-04'", slots=_HOURLY_ROWS, sec_digits=2, **_PLACE)

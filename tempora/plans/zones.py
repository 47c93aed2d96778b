"""Climate zones: stations grouped by their usual temperature and precipitation through the year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tempora.plans.climate import monthly_temperature_anomaly, station_monthly_precipitation
from tempora.workspace import RunFolder

FIGURES = 24
#: A division is final when no station's move lowers the spread by more than this part of it.
TOLERANCE = 1e-7


def yearly_course(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """(station, course): twelve temperature normals, then twelve mean precipitation totals, January first.

    Stations without readings of either kind in some calendar month are left out.
    """
    normals = monthly_temperature_anomaly(temps).groupBy("station", "month").agg(F.max("normal").alias("figure"))
    totals = station_monthly_precipitation(precip).groupBy("station", (F.col("month") + 12).alias("month")).agg(F.avg("total_preci").alias("figure"))
    figures = normals.unionByName(totals).where(F.col("station").isNotNull() & F.col("figure").isNotNull())
    # At most 24 figures a station.
    course = figures.groupBy("station").agg(F.array_sort(F.collect_list(F.struct("month", "figure"))).alias("course"))
    return course.where(F.size("course") == FIGURES).withColumn("course", F.col("course.figure"))


def standardised(courses: DataFrame) -> DataFrame:
    """``courses`` with ``point``: each figure less its mean, by its standard deviation; 0 where all stations are equal."""
    each = range(FIGURES)
    scale = courses.agg(*[f(F.col("course")[i]) for f in (F.avg, F.stddev_pop, F.min, F.max) for i in each]).first()
    mean, deviation, low, high = (scale[i * FIGURES : (i + 1) * FIGURES] for i in range(4))
    return courses.withColumn("point", F.array(*[(F.col("course")[i] - mean[i]) / deviation[i] if low[i] < high[i] else F.lit(0.0) for i in each]))


def _squared_distance(centre: list[float]) -> Column:
    return F.aggregate(F.zip_with("point", F.lit(centre), lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, x: total + x)


class Division:
    """A division of stations into zones: its spread, and what moving each station alone would take off it."""

    def __init__(self, run: RunFolder, points: DataFrame, name: str):
        self.run, self.name = run, name
        means = F.array(*[F.avg(F.col("point")[i]) for i in range(FIGURES)])
        # One row for each zone.
        zones = {r["zone"]: r for r in points.groupBy("zone").agg(F.count(F.lit(1)).alias("n"), means.alias("centre")).collect()}
        away = {z: _squared_distance(r["centre"]) for z, r in zones.items()}
        own = F.coalesce(*[F.when(F.col("zone") == z, d) for z, d in away.items()])
        leaves = F.coalesce(*[F.when(F.col("zone") == z, away[z] * r["n"] / (r["n"] - 1)) for z, r in zones.items() if r["n"] > 1], F.lit(0.0))
        joins = [F.when(F.col("zone") != z, F.struct((away[z] * r["n"] / (r["n"] + 1)).alias("cost"), F.lit(z).alias("zone"))) for z, r in zones.items()]
        rated = points.select("station", "course", "point", "zone", own.alias("away"), leaves.alias("leaves"), F.array_min(F.array(*joins)).alias("to"))
        self.table = run.write(rated.withColumn("gain", F.col("leaves") - F.col("to.cost")), name)
        self.zones, self.shared = len(zones), [z for z, r in zones.items() if r["n"] > 1]
        order = F.struct("gain", "station")
        self.spread, best = self.table.agg(F.sum("away"), F.max(order)).first()
        self.gain, self.station = best

    def moved(self, which: Column, to: Column, name: str) -> Division:
        """The division in which the stations that fit ``which`` are in zone ``to``."""
        return Division(self.run, self.table.select("station", "course", "point", F.when(which, to).otherwise(F.col("zone")).alias("zone")), name)

    def farthest(self) -> Row:
        """The station farthest from the mean of its zone, among those with company."""
        return self.table.where(F.col("zone").isin(self.shared)).orderBy(F.desc("leaves"), "station").first()


def settle(division: Division) -> DataFrame:
    """Move stations until no single move lowers the spread.

    The moves that gain most are made together.  Where they hinder each other,
    the best is made alone, which always lowers the spread.
    """
    step = 0
    while division.gain > TOLERANCE * division.spread:
        step += 1
        together = division.moved(F.col("gain") >= division.gain / 2, F.col("to.zone"), f"together-{step}")
        if together.zones == division.zones and together.spread < division.spread - division.gain / 2:
            division = together
        else:
            division = division.moved(F.col("station") == division.station, F.col("to.zone"), f"alone-{step}")
    return division.table


def climate_zones(temps: DataFrame, precip: DataFrame, zones: int = 5) -> DataFrame:
    """(station, zone): stations divided so that those of a zone have like temperatures and precipitation all year.

    Stations are compared by :func:`yearly_course`, each figure standardised.
    Moving a single station to another zone would not bring the stations
    closer to the means of their zones.  Zone 1 is the warmest.  With fewer
    stations than ``zones``, each is a zone of its own.
    """
    run = RunFolder(temps.sparkSession, "zones")
    courses = run.write(yearly_course(temps, precip), "courses")
    if courses.count() <= zones:
        divided = courses.withColumn("zone", F.row_number().over(Window.orderBy("station")))
    else:
        points = run.write(standardised(courses), "points")
        # The block solver fails where there are fewer different points than groups.
        groups = KMeans(k=zones, seed=1, featuresCol="features", predictionCol="zone", solver="row")
        featured = points.withColumn("features", array_to_vector("point"))
        start = Division(run, groups.fit(featured).transform(featured).drop("features"), "start")
        # Equal stations can leave groups empty.
        while start.zones < zones:
            used = {r["zone"] for r in start.table.select("zone").distinct().collect()}
            free = min(set(range(zones)) - used)
            start = start.moved(F.col("station") == start.farthest()["station"], F.lit(free), f"start-{start.zones}")
        divided = settle(start)
    warmth = F.aggregate(F.slice("course", 1, 12), F.lit(0.0), lambda total, x: total + x)
    # One row for each zone.
    ranks = divided.groupBy("zone").agg(F.avg(warmth).alias("warmth")).select("zone", F.row_number().over(Window.orderBy(F.desc("warmth"), "zone")).alias("rank"))
    return divided.join(F.broadcast(ranks), "zone").select("station", F.col("rank").alias("zone"))

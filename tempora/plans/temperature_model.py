"""A saved model that predicts temperature from place, date and time of day.

The temperature of a place follows the year and the day as waves whose height
depends on where it is and on the season.  A linear regression on those waves
learns them from all readings in one pass, however many there are, and the
model is a handful of numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.operators.joins import coordinates_lookup

DEFAULT_SPLIT = dt.date(2013, 7, 4)

#: The angles of the year and of the day, from the columns date and time.
YEAR = "2 * pi() * dayofyear(date) / 365.25"
DAY = "2 * pi() * (substr(time, 1, 2) * 3600 + substr(time, 4, 2) * 60 + substr(time, 7, 2)) / 86400"
WAVES = {
    "year_cos": f"cos({YEAR})", "year_sin": f"sin({YEAR})", "half_year_cos": f"cos(2 * {YEAR})", "half_year_sin": f"sin(2 * {YEAR})",
    "day_cos": f"cos({DAY})", "day_sin": f"sin({DAY})", "half_day_cos": f"cos(2 * {DAY})", "half_day_sin": f"sin(2 * {DAY})",
}
#: Waves whose height changes with the place or the season.
PRODUCTS = [
    ("lat", "year_cos"), ("lat", "year_sin"), ("lon", "year_cos"), ("lon", "year_sin"),
    ("day_cos", "year_cos"), ("day_cos", "year_sin"), ("day_sin", "year_cos"), ("day_sin", "year_sin"),
]


def temperature_pipeline() -> Pipeline:
    """The untrained model: from rows with lat, lon, date and time to ``prediction``, learning from ``value``."""
    waves = ", ".join(f"{wave} AS {name}" for name, wave in WAVES.items())
    products = {f"{a}_{b}": f"{a} * {b}" for a, b in PRODUCTS}
    scaled = ", ".join(f"{product} AS {name}" for name, product in products.items())
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {waves} FROM __THIS__"),
        SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__"),
        VectorAssembler(inputCols=["lat", "lon", *WAVES, *products], outputCol="features"),
        # A trace of regularisation keeps the weights definite where all stations lie in one place.
        LinearRegression(labelCol="value", featuresCol="features", solver="normal", regParam=1e-6),
    ])


def with_places(temps: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings with their station's position; those of unregistered stations are left out."""
    return temps.select("station", "date", "time", "value").join(coordinates_lookup(stations), "station")


def train_temperature_model(temps: DataFrame, stations: DataFrame, path: str, before: dt.date = DEFAULT_SPLIT) -> PipelineModel:
    """Learn from all readings dated before ``before``, save the model at the new ``path``, and return it as saved."""
    model = temperature_pipeline().fit(with_places(temps.where(F.col("date") < F.lit(before)), stations))
    model.write().save(path)
    return PipelineModel.load(path)


def predict_temperatures(model: PipelineModel, temps: DataFrame, stations: DataFrame) -> DataFrame:
    """(station, date, time, value, prediction) for every reading of a registered station."""
    return model.transform(with_places(temps, stations)).select("station", "date", "time", "value", "prediction")

"""Climate zones, checked by moving every station by hand; the yearly courses of single tests are made up."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from tempora import jobs, schemas
from tempora.plans import zones
from tempora.sources import tables


def spread_of(points, labels):
    return sum(((points[labels == z] - points[labels == z].mean(axis=0)) ** 2).sum() for z in set(labels))


def assert_right(courses, found, k=5):
    """``courses`` by station, ``found`` zones by station."""
    assert found.keys() == courses.keys()
    names = sorted(courses)
    raw, labels = np.array([courses[s] for s in names]), np.array([found[s] for s in names])
    assert set(labels) == set(range(1, min(k, len(names)) + 1))
    flat = raw.max(axis=0) == raw.min(axis=0)
    points = np.where(flat, 0.0, (raw - raw.mean(axis=0)) / np.where(flat, 1.0, raw.std(axis=0)))
    least = spread_of(points, labels) * (1 - 1e-6)
    for i in range(len(names)):
        if (labels == labels[i]).sum() > 1:
            for z in set(labels) - {labels[i]}:
                moved = labels.copy()
                moved[i] = z
                assert spread_of(points, moved) >= least
    warmth = [raw[labels == z, :12].mean() for z in sorted(set(labels))]
    assert all(a >= b - 1e-9 for a, b in zip(warmth, warmth[1:], strict=False))


def courses_by_hand(temps, precip):
    days, totals = defaultdict(list), defaultdict(float)
    for r in temps.collect():
        if 1960 <= r.date.year <= 2014:
            days[r.station, r.date].append(r.value)
    months = defaultdict(list)
    for (s, d), values in days.items():
        months[s, d.month, d.year].append((min(values) + max(values)) / 2)
    for r in precip.collect():
        totals[r.station, r.date.month + 12, r.date.year] += r.value
    figures = defaultdict(list)
    for (s, m, _), values in months.items():
        figures[s, m].append(sum(values) / len(values))
    for (s, m, _), total in totals.items():
        figures[s, m].append(total)
    stations = {s for s, _ in figures}
    return {s: [np.mean(figures[s, m]) for m in range(1, 25)] for s in stations if all((s, m) in figures for m in range(1, 25))}


def test_zones_of_the_small_tables(spark, sf0001):
    found = {r.station: r.zone for r in jobs.climate_zones(spark, sf0001).collect()}
    assert_right(courses_by_hand(tables.read_temperature(spark, sf0001), tables.read_precipitation(spark, sf0001)), found)


def readings(spark, courses, first):
    rows = [(s, dt.date(2001, m + 1, 5), "12:00:00", float(c[first + m]), None) for s, c in courses.items() for m in range(12) if c[first + m] is not None]
    return spark.createDataFrame(rows, schemas.READINGS)


def course(t, p, wobble=0.0):
    return [t + wobble * m for m in range(12)] + [p] * 12


@pytest.mark.parametrize(
    "courses",
    [
        {},
        {"1": course(5, 10), "2": course(9, 10), "3": course(1, 90)},
        {str(i): course(i, 10) for i in range(5)},
        {str(i): course(4, 10) for i in range(7)},
        {str(i): course(4 + i % 2, 10) for i in range(9)},
        {str(i): course(i % 5 * 10 + i * 0.01, i % 3 * 30, i % 4) for i in range(30)},
    ],
    ids=["none", "three", "five", "equal", "two kinds", "thirty"],
)
def test_zones_of_few_and_equal_stations(spark, courses):
    lacking = {"x": [*course(5, 10)[:23], None]}
    both = {**courses, **lacking}
    found = zones.climate_zones(readings(spark, both, 0), readings(spark, both, 12)).collect()
    assert len(found) == len(courses)
    if courses:
        assert_right(courses, {r.station: r.zone for r in found})

"""Rounding, Student-t values and the classifier."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from deskload.functions.classify import classify_load
from deskload.functions.rounding import round2_exact, round2_scaled
from deskload.functions.student_t import t_critical


@pytest.mark.parametrize(
    "x, scaled, exact",
    [(0.025, 0.02, 0.03), (0.545, 0.55, 0.55), (1.015, 1.01, 1.01), (2.675, 2.68, 2.67)],
)
def test_two_rounding_rules_on_ties(spark, x, scaled, exact):
    df = spark.createDataFrame([(x,)], "x double")
    row = df.select(round2_scaled("x").alias("s"), round2_exact("x").alias("e")).first()
    assert row["s"] == scaled
    assert row["e"] == exact


def test_rounding_matches_numpy_and_python_on_many_values(spark):
    rng = random.Random(7)
    values = [k / 1000 for k in range(0, 20000, 5)]  # many exact-decimal ties
    values += [rng.uniform(0, 500) for _ in range(3000)]
    values += [math.sqrt(k / 100) for k in range(0, 5000)]
    values += [math.sqrt(k / 100) / 3.0 for k in range(0, 2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round2_scaled("x").alias("s"), round2_exact("x").alias("e")).collect()
    for r in got:
        assert r["s"] == float(np.round(r["x"], 2)), r["x"]
        assert r["e"] == round(r["x"], 2), r["x"]


@pytest.mark.parametrize(
    "df, t",
    [
        (1, 12.706204736175),
        (2, 4.302652729749),
        (3, 3.182446305284),
        (4, 2.776445105198),
        (5, 2.570581835636),
        (6, 2.446911851145),
        (7, 2.364624251593),
        (8, 2.306004135204),
    ],
)
def test_student_t_critical_values(df, t):
    assert abs(t_critical(0.05, df) - t) < 1e-11


def test_student_t_rejects_bad_arguments():
    with pytest.raises(ValueError):
        t_critical(0.0, 3)
    with pytest.raises(ValueError):
        t_critical(0.05, 0)


@pytest.mark.parametrize(
    "lo, hi, count, score",
    [
        (187, 206, 196, 1),
        (187, 206, 187, 1),
        (187, 206, 206, 1),
        (187, 206, 186, 0),
        (187, 206, 207, 2),
        (0, 0, 0, 0),
        (0, 0, 1, 2),
        (-1, 1, 0, 1),
        (2, 5, -1, 2),
        (None, None, 3, 2),
    ],
)
def test_classifier(spark, lo, hi, count, score):
    as_float = (lambda v: None if v is None else float(v))
    df = spark.createDataFrame([(as_float(lo), as_float(hi), count)], "lo double, hi double, c long")
    assert df.select(classify_load("c", "lo", "hi")).first()[0] == score

"""Valuation of stored requests: the search for comparables, the model's answers and the outside medians."""

import math

import numpy as np
import pandas as pd

from cadastra.functions.text import place_key
from cadastra.plans.inputs import gold_market

CITIES = ("paris", "marseille", "lyon")


def test_district_names_are_one_place(spark):
    names = ["Paris 15", "PARIS 15e", "Paris 15e Arrondissement", "paris-15ème", "Paris 1er", "Paris", "St-Denis", "Saint Dénis", "Ste Anne", "Lyon 03"]
    found = [r.k for r in spark.createDataFrame([(n,) for n in names], "n string").select(place_key("n").alias("k")).collect()]
    assert found == ["paris 15"] * 4 + ["paris 1", "paris", "saint denis", "saint denis", "sainte anne", "lyon 3"]

"""Cause of change between a property's first and last estimate, on made-up history rows."""

import datetime as dt

from cadastra.plans.history import evolution, latest_simulations

SCHEMA = ("id bigint, user_id bigint, commune string, property_type string, area_m2 double, rooms int, "
          "estimated_price double, dpe_classe string, annee_construction int, resultat string, "
          "simulations string, created_at timestamp")


def res(version, month):
    return f'{{"prix_estime": 1.0, "version_modele": "{version}", "mois_marche": "{month}"}}'


def row(i, user, commune, price, day, dpe="C", year=1990, resultat=None, sims=None, area=50.0):
    # invented estimates, made up for the test
    return (i, user, commune, "Appartement", area, 2, price, dpe, year, resultat or res("v1", "2024-01"), sims,
            dt.datetime(2024, 1, day))


def test_causes_and_odd_json(spark):
    rows = [
        row(1, 7, "Paris", 100.0, 1), row(2, 7, "Paris", 110.0, 5, dpe="D"),                    # input changed
        row(3, 7, "Lyon", 100.0, 1), row(4, 7, "Lyon", 90.0, 5, resultat=res("v2", "2024-01")),  # new model
        row(5, 7, "Nice", 100.0, 1), row(6, 7, "Nice", 120.0, 5, resultat=res("v1", "2024-02")),  # market update
        row(7, 7, "Caen", 0.0, 1), row(8, 7, "Caen", 50.0, 5),                                   # recompute, first 0
        row(9, 8, "Brest", 80.0, 1, resultat='{"prix_estime": 1'),                               # truncated JSON
        row(9, 8, "Brest", 80.0, 1, resultat='{"prix_estime": 1'),                               # stored twice
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.property_key.split("|")[0]: r for r in evolution(df.dropDuplicates(["id"])).collect()}
    assert got["paris"].cause == "saisie" and abs(got["paris"].evolution_pct - 10.0) < 1e-9
    assert got["lyon"].cause == "modele" and got["nice"].cause == "marche"
    assert got["caen"].cause == "recalcul" and got["caen"].evolution_pct is None
    assert got["brest"].n_estimates == 1 and got["brest"].cause is None


def test_latest_simulation_ignores_empty_and_broken(spark):
    sims_a = '{"financement": {"date": "2024-01-04T21:37:41", "valeur": 1.5}}'
    sims_b = '{"financement": {"date": "2024-02-01T00:00:00", "valeur": 2.5}, "location": {"date": "2024-01-01T00:00:00", "valeur": 9.0}}'
    rows = [row(1, 7, "Paris", 1.0, 1, sims=sims_a), row(2, 7, "Paris", 1.0, 2, sims=sims_b),
            row(3, 7, "Paris", 1.0, 3, sims="{}"), row(4, 7, "Paris", 1.0, 4, sims="{broken")]
    got = {r.kind: r for r in latest_simulations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {"financement", "location"}
    assert got["financement"].valeur == 2.5 and got["financement"].source_id == 2

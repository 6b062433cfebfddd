"""Declared column rules of gold: every kind of breach is counted and shown once."""

import pytest
from pyspark.sql import functions as F

from cadastra.plans import gold_build, model, quality

SOUND = {"id_mutation": "m1", "date_mutation": "2024-05-01", "mois": 5, "trimestre": 2, "mois_index": 293, "code_departement": "2A",
         "code_commune": "2A004", "nom_commune": "Ajaccio", "latitude": 41.9, "longitude": 8.7, "code_type_local": "1", "type_local": "Maison",
         "surface_bati": 100.0, "nb_pieces": 4.0, "surface_terrain": None, "valeur_fonciere": 300000.0, "prix_m2": 3000.0,
         "prix_m2_reference_12m": None, "source_reference_prix": "commune", "dpe_classe": None, "zone_part_dpe_fg": 0.2,
         "part_logements_collectifs_iris": None, "part_proprietaires_iris": 1.0}
TYPES = ", ".join(f"{c} {'int' if c in ('mois', 'trimestre', 'mois_index') else 'double' if isinstance(v, float) or v is None and c != 'dpe_classe' else 'string'}"
                  for c, v in SOUND.items())


def _table(spark, changes):
    return spark.createDataFrame([tuple((SOUND | change).values()) for change in changes], TYPES)


def test_breaches_are_counted_with_their_smallest_sale(spark):
    # broken rows made up for the test
    got = quality.column_violations(_table(spark, [
        {}, {"id_mutation": "m2"}, {"id_mutation": "m2"}, {"id_mutation": "m2"}, {"id_mutation": None},
        {"id_mutation": "m9", "mois": 13, "latitude": None}, {"id_mutation": "m3", "mois": 0},
        {"id_mutation": "m4", "nb_pieces": 0.0, "code_departement": "75 ", "code_commune": "7511"},
        {"id_mutation": "m5", "nb_pieces": 13.0}, {"id_mutation": "m6", "prix_m2": 3000.02},
        {"id_mutation": "m7", "valeur_fonciere": 20000000.0, "surface_bati": 100.0, "dpe_classe": "H"},
    ])).collect()
    assert len(got) == 38 and len({(r.regle, r.colonne) for r in got}) == 38
    assert {(r.regle, r.colonne): (r.n_violations, r.exemple_id, r.exemple_valeur) for r in got if r.n_violations} == {
        ("non_nul", "id_mutation"): (1, None, None), ("non_nul", "latitude"): (1, "m9", None), ("unique", "id_mutation"): (2, "m2", "m2"),
        ("valeur", "mois"): (2, "m3", "0"), ("valeur", "code_departement"): (1, "m4", "75 "), ("valeur", "code_commune"): (1, "m4", "7511"),
        ("coherence", "nb_pieces"): (1, "m5", "13.0"), ("coherence", "prix_m2"): (2, "m6", "3000.02"), ("valeur", "dpe_classe"): (1, "m7", "H")}


def test_empty_gold_still_lists_every_rule(spark):
    got = quality.column_violations(_table(spark, [{}]).limit(0)).collect()
    assert len(got) == 38 and all((r.n_violations, r.exemple_id) == (0, None) for r in got)


def test_failed_model_gate_stops_the_run(spark):
    gate = spark.createDataFrame([("mape", 30.0, False), ("r2", 0.9, True)], "criterion string, value double, passed boolean")
    with pytest.raises(model.ModelGateFailed, match="mape"):
        model.enforce_gate(gate)
    model.enforce_gate(gate.where("passed"))


def test_gold_builds_from_deed_lines_alone(spark, sf001, tmp_path):
    whole = gold_build.gold_full(spark, sf001)
    (tmp_path / "deed_lines.parquet").symlink_to(f"{sf001}/deed_lines.parquet")
    alone = gold_build.gold_full(spark, str(tmp_path))
    assert alone.schema == whole.schema and alone.count() == whole.count()
    absent = ["dpe_classe", "zone_part_dpe_fg", "code_iris", "revenu_median_iris", "bdnb_nb_logements", "bdnb_qpv"]
    assert alone.agg(*[F.count(c) for c in absent]).first() == (0,) * len(absent)

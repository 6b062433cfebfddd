"""Hand-made cases with exact expected values."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cadastra.functions.geo import lambert93, ring_contains
from cadastra.functions.text import street_key
from cadastra.plans import gold, silver
from cadastra.plans.tracts import locate_points, tract_stats
from cadastra.sources.tables import DEED_LINE_TYPES


def deed_rows(spark, rows):
    """Register lines from partial dicts; missing columns are NULL."""
    full = [tuple(r.get(c) for c in DEED_LINE_TYPES) for r in rows]
    schema = ", ".join(f"{c} {t.simpleString()}" for c, t in DEED_LINE_TYPES.items())
    return spark.createDataFrame(full, schema)


def flat_line(**kw):
    """A register line of one flat sale; the sale, address and prices are made up for the test."""
    base = dict(id_mutation="S1", date_mutation=dt.date(2023, 5, 10), nature_mutation="Vente",
                valeur_fonciere=300000.0, code_postal="75015", code_commune="75115",
                nom_commune="Paris 15e Arrondissement", code_departement="75", id_parcelle="75115000AB0001",
                code_type_local="2", type_local="Appartement", surface_reelle_bati=60.0,
                nombre_pieces_principales=3.0, longitude=2.29, latitude=48.84, source_file="2023/75.csv.gz",
                adresse_numero="12", adresse_nom_voie="RUE DE LA PAIX", lot1_numero="7")
    base.update(kw)
    return base


def test_one_flat_on_three_identical_lines(spark):
    lines = deed_rows(spark, [flat_line(), flat_line(), flat_line(source_file="2024/75.csv.gz")])
    out = silver.build_silver(lines).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.valeur_fonciere, r.surface_bati, r.nb_logements, r.nb_lignes_source) == (300000.0, 60.0, 1, 1)
    g = gold.price_calendar(silver.build_silver(lines)).first()
    assert g.prix_m2 == 5000.0 and g.mois_index == (2023 - 2000) * 12 + 5


def test_silver_rules_on_odd_rows(spark):
    rows = [
        flat_line(id_mutation="NOPRICE", valeur_fonciere=None),
        flat_line(id_mutation="EXCH", nature_mutation="Echange"),
        flat_line(id_mutation="TINY", surface_reelle_bati=8.0),
        flat_line(id_mutation="NOCOORD", longitude=None),
        flat_line(id_mutation="MULTI"), flat_line(id_mutation="MULTI", id_parcelle="75115000AB0002"),
        flat_line(id_mutation="ROOMS", surface_reelle_bati=20.0, nombre_pieces_principales=20.0),
        flat_line(id_mutation="OK"),
        # a shed line of the same sale is kept for price and land but is no dwelling
        flat_line(id_mutation="OK", code_type_local="3", type_local="Dépendance", surface_reelle_bati=None,
                  surface_terrain=120.0, id_parcelle="75115000AB0009"),
    ]
    st = silver.silver_stages(deed_rows(spark, rows))
    got = {r.id_mutation: r for r in st.silver.collect()}
    assert set(got) == {"ROOMS", "OK"}
    assert got["ROOMS"].nb_pieces is None  # 1 m² per room is impossible: neutralised, row kept
    assert got["OK"].surface_terrain == 120.0 and got["OK"].nb_lignes_source == 2
    multi = {r.id_mutation: r for r in st.multi_dwelling.collect()}
    assert multi["MULTI"].nb_logements == 2 and multi["MULTI"].nb_parcelles == 2
    journal = {r.step: r for r in silver.loss_journal(st).collect()}
    sales = [journal[k].n_sales for k in range(10)]
    assert sales == sorted(sales, reverse=True)
    assert journal[0].n_lines == len(rows) and journal[0].loss_sales is None


@pytest.mark.parametrize("short,full", [
    ("AV DE LA CELLE ST CLOUD", "Avenue de la Celle-Saint-Cloud"),
    ("BD ST GERMAIN", "Boulevard Saint-Germain"),
    ("RUE DE LA ROQUETTE", "Rue de la Roquette"),
    ("AV DU GAL LECLERC", "Avenue du Général Leclerc"),
    ("PL LEON BLUM", "Place Léon Blum"),
    ("RUE STE CROIX", "Rue Sainte-Croix"),
])
def test_street_key_pairs(spark, short, full):
    df = spark.createDataFrame([(short, full)], "a string, b string")
    r = df.select(street_key("a").alias("a"), street_key("b").alias("b")).first()
    assert r.a == r.b
    again = spark.createDataFrame([(r.a,)], "k string").select(street_key("k")).first()[0]
    assert again == r.a


def test_lambert93_control_point(spark):
    x, y = lambert93(F.lit(2.35), F.lit(48.85))
    r = spark.range(1).select(x.alias("x"), y.alias("y")).first()
    assert math.isclose(r.x, 652301.57, abs_tol=0.5) and math.isclose(r.y, 6861302.73, abs_tol=0.5)


def test_point_in_two_separate_squares(spark):
    def square(x0, y0):
        return [(x0, y0), (x0 + 1, y0), (x0 + 1, y0 + 1), (x0, y0 + 1), (x0, y0)]

    shapes = spark.createDataFrame(
        [("A", [{"x": a, "y": b} for a, b in square(0.0, 0.0)]),
         ("B", [{"x": a, "y": b} for a, b in square(10.0, 10.0)])],
        "code_iris string, ring array<struct<x: double, y: double>>")
    pts = spark.createDataFrame([(0.5, 0.5), (10.5, 10.5), (50.0, 50.0)], "x double, y double")
    got = {(r.x, r.y): r.code_iris for r in locate_points(pts, shapes, cell=1.0).collect()}
    assert got == {(0.5, 0.5): "A", (10.5, 10.5): "B"}
    inside = spark.range(1).select(ring_contains(F.array(*[F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"))
                                                          for a, b in square(0.0, 0.0)]),
                                                 F.lit(0.25), F.lit(0.75))).first()[0]
    assert inside is True


def test_tract_statistics_withheld_under_50_households(spark):
    income = spark.createDataFrame([("A", "20000"), ("B", "40000"), ("C", "ns")], "iris string, disp_med21 string")
    housing = spark.createDataFrame(
        [("A", "100,0", "80,0", "90,0", "30,0"), ("B", "100,0", "20,0", "90,0", "70,0"),
         ("C", "10,0", "5,0", "40,0", "10,0")],
        "iris string, p21_log string, p21_appart string, p21_rp string, p21_rp_prop string")
    got = {r.code_iris: r for r in tract_stats(income, housing).collect()}
    assert got["A"].revenu_median_iris == 20000 and got["A"].part_logements_collectifs_iris == 0.8
    assert math.isclose(got["B"].part_proprietaires_iris, 70 / 90) and got["B"].iris_nb_menages == 90
    assert got["C"].revenu_median_iris is None and got["C"].part_proprietaires_iris is None


def test_same_building_index_example(spark):
    rows = [
        ("P1", "2", 281, 8000.0, 8000.0), ("P1", "2", 301, 9900.0, 9000.0), ("P1", "2", 309, 10800.0, 9000.0),
        ("P1", "1", 309, 5000.0, 5000.0), ("P2", "2", 311, 7000.0, 7000.0),
    ]
    g = spark.createDataFrame(
        [(f"S{i}", p, t, m, pm, r) for i, (p, t, m, pm, r) in enumerate(rows)],
        "id_mutation string, id_parcelle string, code_type_local string, mois_index int, prix_m2 double, "
        "prix_m2_reference_12m double")
    out = {r.id_mutation: r for r in gold.same_building_index(g).collect()}
    # sale S2 (month 309, own reference 9000) sees ratios 1.10 (month 301) within 24 months
    assert out["S2"].nb_ventes_immeuble == 1 and math.isclose(out["S2"].prix_m2_immeuble_indexe, 9900.0)
    assert out["S0"].nb_ventes_immeuble == 0 and out["S0"].prix_m2_immeuble_indexe is None
    extra = g.unionByName(spark.createDataFrame([("S9", "P1", "2", 312, 9600.0, 9000.0)], g.schema))
    s9 = [r for r in gold.same_building_index(extra).collect() if r.id_mutation == "S9"][0]
    assert s9.nb_ventes_immeuble == 2 and math.isclose(s9.prix_m2_immeuble_indexe, 10350.0)


def test_settings_validation():
    from cadastra.settings import Settings

    Settings().validate(current_year=2026)
    with pytest.raises(ValueError):
        Settings(departements=("75", "13")).validate(current_year=2026)
    with pytest.raises(ValueError):
        Settings(vintages=(2031,)).validate(current_year=2026)


def test_ring_column_found_by_type(spark):
    from cadastra.sources.tables import rename_with_aliases, ring_column

    df = spark.createDataFrame([("A", [{"x": 0.0, "y": 0.0}])], "code string, contour array<struct<x: double, y: double>>")
    assert ring_column(df) == "contour"
    with pytest.raises(ValueError):
        rename_with_aliases(df, {"code": "code_iris"}, required=["code_iris", "ring"])

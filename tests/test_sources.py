"""Readers of the delimited and XML source formats, on small files written by the test."""

import gzip
import os
import tempfile

from pyspark.sql import functions as F

from cadastra.functions.numeric import comma_decimal
from cadastra.sources.tables import read_index_xml, read_register_csv, read_rent_csv, read_semicolon_text


def _write(path, text, encoding="utf-8", gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode(encoding)
    with (gzip.open(path, "wb") if gz else open(path, "wb")) as f:
        f.write(data)


def test_register_csv_vintages_union_by_name(spark):
    d = tempfile.mkdtemp(prefix="cadastra-src-")
    # two made-up vintages: the older one lacks the address suffix column
    _write(f"{d}/2021/75.csv.gz", "id_mutation,date_mutation,valeur_fonciere,code_postal\nA1,2021-03-01,100000,07500\n",
           gz=True)
    _write(f"{d}/2022/75.csv.gz", "id_mutation,date_mutation,valeur_fonciere,code_postal,adresse_suffixe\n"
           "B1,2022-13-01,abc,75001,B\n", gz=True)
    df = read_register_csv(spark, [f"{d}/2021/75.csv.gz", f"{d}/2022/75.csv.gz"])
    rows = {r.id_mutation: r for r in df.collect()}
    assert rows["A1"].code_postal == "07500" and rows["A1"].valeur_fonciere == 100000.0
    assert rows["A1"].adresse_suffixe is None and rows["B1"].adresse_suffixe == "B"
    assert rows["B1"].date_mutation is None and rows["B1"].valeur_fonciere is None  # malformed -> NULL
    assert rows["A1"].source_file.endswith("2021/75.csv.gz")


def test_semicolon_and_rent_files(spark):
    d = tempfile.mkdtemp(prefix="cadastra-src-")
    _write(f"{d}/income.csv", "IRIS;DISP_MED21\n751010101;35193,5\n751010102;ns\n")
    inc = read_semicolon_text(spark, f"{d}/income.csv").select("IRIS", comma_decimal("DISP_MED21").alias("v"))
    got = {r.IRIS: r.v for r in inc.collect()}
    assert got == {"751010101": 35193.5, "751010102": None}
    # made-up rent rows in Windows-1252 with an accented commune name
    _write(f"{d}/rents.csv", "INSEE_C;DEP;loypredm2;lwr.IPm2;upr.IPm2;TYPPRED;nbobs_com\n"
           "75101;75;32,30;26,63;41,43;commune;764\n", encoding="cp1252")
    r = read_rent_csv(spark, f"{d}/rents.csv").first()
    assert r.insee_c == "75101" and r.lwr_ipm2 == "26,63"


def test_index_xml_feed(spark):
    d = tempfile.mkdtemp(prefix="cadastra-src-")
    # a made-up two-series extract of a quarterly index feed
    _write(f"{d}/index.xml", """<?xml version="1.0" encoding="UTF-8"?>
<DataSet>
  <Series IDBANK="IPL-75-APP" DEP="75" TYPE="appartement">
    <Obs TIME_PERIOD="2024-Q1" OBS_VALUE="135.6"/>
    <Obs TIME_PERIOD="2024-Q2" OBS_VALUE=""/>
  </Series>
  <Series IDBANK="IPL-92-MAI" DEP="92" TYPE="maison">
    <Obs TIME_PERIOD="2023-Q4" OBS_VALUE="120.1"/>
  </Series>
</DataSet>""")
    df = read_index_xml(spark, f"{d}/index.xml")
    rows = sorted((r.IDBANK, r.periode, r.obs_value) for r in df.collect())
    assert rows[0] == ("IPL-75-APP", "2024-Q1", "135.6")
    assert len(rows) == 3 and df.where(F.col("DEP") == "92").count() == 1


def test_register_extracts_to_parcel_rollup(spark):
    from cadastra.plans.register import parcel_rollup, register_tables_from_extracts

    d = tempfile.mkdtemp(prefix="cadastra-src-")
    # made-up register extracts for two départements
    _write(f"{d}/75/rel_batiment_groupe_parcelle.csv", "batiment_groupe_id;parcelle_id\nG1;P1\nG2;P1\nG1;P1\n")
    _write(f"{d}/92/rel_batiment_groupe_parcelle.csv", "batiment_groupe_id;parcelle_id\nG3;P2\n")
    _write(f"{d}/75/batiment_groupe_ffo_bat.csv",
           "batiment_groupe_id;nb_niveau;annee_construction;nb_log;mat_mur_txt\nG1;5;1890;10;PIERRE\nG2;7;9999;30;INDETERMINE\n")
    _write(f"{d}/92/batiment_groupe_ffo_bat.csv",
           "batiment_groupe_id;nb_niveau;annee_construction;nb_log;mat_mur_txt\nG3;2;1975;1;BRIQUES\n")
    _write(f"{d}/75/batiment_groupe_bdtopo_bat.csv", "batiment_groupe_id;max_hauteur\nG1;15.5\n")
    _write(f"{d}/75/batiment_groupe_merimee.csv", "batiment_groupe_id;distance_batiment_historique_plus_proche\nG2;120.4\n")
    _write(f"{d}/75/batiment_groupe_rpls.csv", "batiment_groupe_id;nb_log\nG2;50\n")
    _write(f"{d}/92/batiment_groupe_qpv.csv", "batiment_groupe_id\nG3\n")
    links, groups = register_tables_from_extracts(spark, d)
    got = {r.id_parcelle: r for r in parcel_rollup(links, groups).collect()}
    p1, p2 = got["P1"], got["P2"]
    assert p1.bdnb_nb_niveaux == 7 and p1.bdnb_annee_construction == 1890 and p1.bdnb_nb_logements == 40
    assert p1.bdnb_mat_mur == "PIERRE" and p1.bdnb_part_logement_social == 1.0 and p1.bdnb_qpv == 0
    assert p2.bdnb_qpv == 1 and p2.bdnb_hauteur_max is None


def test_gold_read_back_by_year_and_contour_match(spark):
    from cadastra.plans.market import match_contours
    from cadastra.sources.tables import read_gold

    d = tempfile.mkdtemp(prefix="cadastra-src-")
    rows = spark.createDataFrame([("S1", 2024, "Saint-Denis", 5000.0), ("S2", 2025, "Évry", 3000.0)],
                                 "id_mutation string, annee int, nom_commune string, prix_m2 double")
    rows.write.partitionBy("annee").parquet(f"{d}/gold")
    assert [r.id_mutation for r in read_gold(spark, f"{d}/gold", [2025]).collect()] == ["S2"]
    # made-up contour properties for the map
    contours = spark.createDataFrame([("SAINT DENIS", "93066")], "nom string, code string")
    joined, rate = match_contours(rows, contours)
    assert rate.first().match_rate == 0.5
    assert {r.id_mutation: r.code for r in joined.collect()} == {"S1": "93066", "S2": None}

"""Price model: saved artefacts and the laws of the bands."""

import json
import math
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cadastra.plans import market
from cadastra.plans import model as M


def test_training_artefacts_and_band_laws(spark, sf001):
    out = tempfile.mkdtemp(prefix="cadastra-model-")
    info = M.run_training(spark, sf001, out)
    assert info["n_trees"] >= 1 and len(info["top_features"]) == 8
    assert "code_departement" in info["categories"]
    saved = json.loads(spark.read.text(f"{out}/model_info").first()[0])
    assert saved["n_trees"] == info["n_trees"]
    PipelineModel.load(f"{out}/model")

    bands = M.quantile_band_model(spark, sf001).join(M.price_model_training(spark, sf001), "id_mutation", "left")
    test_rows = bands.where(F.col("prediction_prix_m2").isNotNull())
    assert test_rows.where((F.col("bas") > F.log("prediction_prix_m2") + 1e-9)
                           | (F.col("haut") < F.log("prediction_prix_m2") - 1e-9)).count() == 0

    scored = M.batch_scoring(spark, sf001)
    assert scored.where((F.col("low") > F.col("prediction_prix_m2"))
                        | (F.col("high") < F.col("prediction_prix_m2"))).count() == 0

    # conformal law: with its correction each class of 6 or more rows covers 85 % of validation
    corr = {r.classe: r.correction for r in M.conformal_band_calibration(spark, sf001).collect()}
    val = M.feature_rows(spark, sf001).where(F.col("filtre_ok") & (F.col("split") == "validation"))
    b = M.band_tables(spark, sf001)
    rows = (M.raw_band(M.predict(M.fitted_model(spark, sf001).early, val), b.resid)
            .join(b.classes.select("code_commune", "classe"), "code_commune", "left")
            .fillna({"classe": "donnees_insuffisantes"}).select("classe", "prix_m2", "bas", "haut").collect())
    for classe, c in corr.items():
        mine = [r for r in rows if r.classe == classe]
        if len(mine) >= 6:
            inside = sum(r.bas - c <= math.log(r.prix_m2) <= r.haut + c for r in mine) / len(mine)
            assert inside >= 0.85 - 1e-9


def test_reference_gap_covers_every_month(spark):
    # invented sales, made up for the test: month, commune, commune median and count, département median, reference
    rows = [("a", 1, "c1", None, None, 90.0, 100.0), ("b", 2, "c1", 200.0, 5, 95.0, 200.0), ("c", 3, "c1", None, None, 99.0, 100.0),
            ("d", 3, "c2", 300.0, 4, 99.0, 99.0), ("e", 4, "c2", 310.0, 9, None, 0.0)]
    gold = spark.createDataFrame([(*r, "92", "1") for r in rows], "id_mutation string, mois_index int, code_commune string, "
                                 "prix_m2_median_commune_12m double, nb_ventes_commune_12m long, prix_m2_median_dept_12m double, "
                                 "prix_m2_reference_12m double, code_departement string, code_type_local string")
    months = {m: market.latest_market(gold.where(F.col("mois_index") <= m)).collect() for m in (1, 2, 3, 4)}
    online = {(r.code_commune, m): r.prix_reference for m, found in months.items() for r in found}
    gaps = sorted(abs(online[r[2], r[1]] - r[6]) / r[6] for r in rows if r[6])
    got = M.reference_gap(gold).first()
    assert (got.n, got.median_gap, got.share_under_5pct, got.max_gap) == (4, sum(gaps[1:3]) / 2, 0.5, gaps[-1])

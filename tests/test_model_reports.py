"""Reports on the price model, recomputed in pandas from the scored sales."""

import numpy as np
import pandas as pd
import pytest

from cadastra.plans import market, model
from cadastra.plans.gold_build import gold_full


@pytest.fixture(scope="module")
def features(spark, sf001):
    gold = gold_full(spark, sf001).toPandas()
    last = gold.mois_index.max()
    ratio = gold.prix_m2 / gold.prix_m2_reference_12m
    gold["split"] = np.select([gold.mois_index > last - 3, gold.mois_index > last - 6], ["test", "validation"], "train")
    gold["usable"] = (gold.prix_m2_reference_12m > 0) & ratio.between(0.4, 2.5)
    return gold.assign(ratio=ratio)


@pytest.fixture(scope="module")
def scored(spark, sf001, features):
    """Test sales with the model's answer, whatever their ratio."""
    rows = model.feature_rows(spark, sf001).where("split = 'test' and prix_m2_reference_12m > 0")
    found = model.score_rows(spark, sf001, rows).select("id_mutation", "prediction_prix_m2", "low", "high", "classe").toPandas()
    return features.merge(found, on="id_mutation")


def errors(rows, prediction="prediction_prix_m2"):
    gap = (rows[prediction] - rows.prix_m2).abs()
    share = gap / rows.prix_m2
    return {"n": len(rows), "mae": gap.mean(), "mape": 100 * share.mean(), "rmse": np.sqrt((gap ** 2).mean()),
            "r2": 1 - (gap ** 2).sum() / ((rows.prix_m2 - rows.prix_m2.mean()) ** 2).sum(), "mae_prix": (gap * rows.surface_bati).mean(),
            "mape_prix": 100 * share.mean(), "within_10": (share <= 0.1).mean(), "within_20": (share <= 0.2).mean()}


def agree(got, expected):
    assert {k: pytest.approx(v, rel=1e-9) for k, v in expected.items()} == {k: got[k] for k in expected}


def test_feature_table(spark, sf001, features):
    got = model.model_feature_table(spark, sf001).toPandas().merge(features, on="id_mutation", suffixes=("", "_gold"))
    assert len(got) == features.usable.sum() and (got.split == got.split_gold).all()
    assert np.allclose(got.log_surface, np.log1p(got.surface_bati)) and np.allclose(got.label, np.log(got.prix_m2))
    assert np.allclose(got.ratio_local_dept, got.prix_m2_median_local_12m / got.prix_m2_median_dept_12m, equal_nan=True)
    assert np.allclose(got.densite_ventes, got.nb_ventes_commune_12m / got.nb_ventes_dept_12m, equal_nan=True)
    assert np.allclose(got.densite_pieces, got.nb_pieces / got.surface_bati, equal_nan=True)
    assert (got.is_studio == (got.surface_bati < 35)).all()
    assert got.dpe_score.fillna(-1).tolist() == [-1 if c is None or c != c else "ABCDEFG".index(c) for c in got.dpe_classe]
    assert got.poids.tolist() == [{2021: 0.55, 2022: 0.65, 2023: 0.90, 2024: 1.15, 2025: 1.30}[y] for y in got.annee]


def test_evaluation_with_and_without_the_filter(spark, sf001, scored):
    got = {r.population: r for r in model.model_evaluation_metrics(spark, sf001).collect()}
    agree(got["brut"], errors(scored))
    agree(got["filtre"], errors(scored[scored.usable]))
    assert all(r.ok == (r.within_10 >= 0.5 and r.within_20 >= 0.8) for r in got.values())


def test_baseline_takes_the_zone_median(spark, sf001, features):
    train = features[features.usable & (features.split == "train")]
    zone = train.groupby(["code_commune", "code_type_local"]).prix_m2.median()
    got = model.baseline_zone_median_model(spark, sf001).toPandas().merge(features[["id_mutation", "code_commune", "code_type_local"]], on="id_mutation")
    assert len(got) == (features.usable & (features.split == "test")).sum() and set(got.source) <= {"zone", "global"}
    for r in got.itertuples():
        known = zone.get((r.code_commune, r.code_type_local))
        assert r.prediction_prix_m2 == pytest.approx(train.prix_m2.median() if known is None else known)
        assert r.source == ("global" if known is None else "zone")


def test_reliability_classes(spark):
    # scored sales made up for the test: three large communes and a small one
    rows = [(c, 100.0, 100.0 * (1 + e)) for c, e, n in [("a", 0.08, 30), ("b", -0.2, 40), ("c", 0.3, 30), ("d", 0.0, 29)] for _ in range(n)]
    got = model.reliability_classes(spark.createDataFrame(rows, "code_commune string, prix_m2 double, prediction_prix_m2 double"))
    assert {(r.code_commune, r.n, round(r.mape, 6), r.classe) for r in got.collect()} == {
        ("a", 30, 8.0, "fiable"), ("b", 40, 20.0, "indicative"), ("c", 30, 30.0, "a_completer"), ("d", 29, 0.0, "donnees_insuffisantes")}


def test_band_reports(spark, sf001, scored):
    rows = scored[scored.usable].assign(inside=scored.prix_m2.between(scored.low, scored.high), width=(scored.high - scored.low) / scored.prediction_prix_m2)
    got = {r.classe: r for r in model.band_coverage_report(spark, sf001).collect()}
    assert set(got) == {"ALL", *rows.classe}
    for name, part in [("ALL", rows), *rows.groupby("classe")]:
        agree(got[name], {"n": len(part), "couverture": part.inside.mean(), "largeur_mediane": part.width.median()})
        assert got[name].ok == (part.inside.mean() >= 0.8)
    widths = model.band_width_terciles(spark, sf001).toPandas()
    cuts = [widths.demi_largeur.quantile(q) for q in (1 / 3, 0.5, 2 / 3)]
    assert np.allclose(widths[["t1", "med", "t2"]], [cuts] * len(widths))
    expected = ["etroite" if w <= t1 else "moyenne" if w <= t2 else "large" for w, t1, t2 in zip(widths.demi_largeur, widths.t1, widths.t2)]
    assert widths.label.tolist() == expected


def _segments(r, cuts):
    out = {"departement": r.code_departement, "type": r.code_type_local, "neuf": "neuf" if r.est_vefa else "ancien", "annee": str(r.annee),
           "surface": next((name for top, name in [(30, "<30"), (60, "30-60"), (100, "60-100")] if r.surface_bati < top), "100+"),
           "dpe": "sans_dpe" if r.dpe_classe is None or r.dpe_classe != r.dpe_classe else "avec_dpe",
           "couronne": {"75": "paris", "92": "petite", "93": "petite", "94": "petite"}.get(r.code_departement, "grande"),
           "quartile_prix": next((name for cut, name in zip(cuts, ["Q1", "Q2", "Q3"]) if r.prix_m2 <= cut), "Q4")}
    if r.nb_pieces >= 1:
        out["pieces"] = "5+" if r.nb_pieces > 5 else str(int(r.nb_pieces))
    return out


def test_drift_and_release_gate(spark, sf001, features, scored):
    newest = features[features.usable & (features.annee == features.annee.max())]
    drift = model.drift_check(spark, sf001).first()
    assert (drift.annee, drift.n, drift.alerte) == (newest.annee.max(), len(newest), drift.mape > 20)
    assert drift.status == ("alerte" if drift.alerte else "ok") and model.drift_check(spark, sf001, min_rows=10**6).first().status == "insuffisant"
    gate = {r.criterion: r for r in model.regression_gate(spark, sf001).collect()}
    measured = errors(scored[scored.usable])
    assert [gate[c].value for c in ("mape", "within_20", "r2")] == pytest.approx([measured[c] for c in ("mape", "within_20", "r2")])
    assert [gate[c].passed for c in ("mape", "within_20", "r2")] == [measured["mape"] <= 25, measured["within_20"] >= 0.6, measured["r2"] >= 0.7]
    # cases made up for the test: one of two reference sales is off by more than 35 %
    cases = spark.createDataFrame([(100.0, 134.0, 50.0), (100.0, 136.0, 50.0)], "prix_m2 double, prediction_prix_m2 double, surface_bati double")
    judged = {r.criterion: r for r in model.regression_gate_table(cases, cases).collect()}
    assert (judged["cases"].value, judged["cases"].passed) == (0.5, False)


def test_approximate_quartiles(spark, sf001, features):
    got = market.approx_zone_price_quantiles(spark, sf001).collect()
    zones = features.groupby(["code_commune", "code_type_local"])
    assert len(got) == zones.ngroups
    for r in got:
        zone = zones.get_group((r.code_commune, r.code_type_local))
        prices = np.sort(zone.prix_m2)
        assert r.n == len(prices) and abs(r.n_distinct_parcels - zone.id_parcelle.nunique()) <= max(1, 0.05 * zone.id_parcelle.nunique())
        for value, share in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            ranks = np.flatnonzero(np.isclose(prices, value))
            assert np.abs(ranks - share * (len(prices) - 1)).min() <= max(1, 0.01 * len(prices))

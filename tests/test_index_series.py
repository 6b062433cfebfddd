"""Index series: fallback type, latest correction and rolling growth on made-up observations."""

import math

from cadastra.plans.index_series import clean_series


def _obs(spark, rows):
    return spark.createDataFrame(rows, "series_key string, dep string, type_bien string, periode string, obs_value string")


def test_fallback_and_parsing(spark):
    # made-up index observations: dep 75 has flats only; one empty value
    rows = [("A", "75", "appartement", "2021-Q1", "100.0"), ("A", "75", "appartement", "2021-Q2", ""),
            ("B", "92", "maison", "2021-Q1", "90.5"), ("C", "92", "appartement", "2021-Q1", "80")]
    got = {(r.dep, r.type_bien, r.periode): r for r in clean_series(_obs(spark, rows)).collect()}
    assert got[("75", "maison", "2021-Q1")].source_type == "appartement"  # no house series in 75
    assert ("75", "appartement", "2021-Q2") not in got                    # empty value dropped
    assert got[("92", "maison", "2021-Q1")].valeur == 90.5 and got[("92", "maison", "2021-Q1")].q_index == 2021 * 4


def test_peak_trough_and_rolling_growth(spark, tmp_path):
    from cadastra.plans import index_series as I

    quarters = [f"{y}-Q{q}" for y in range(2005, 2026) for q in range(1, 5)]
    # flats of 75 rise 1 % a quarter until 2022-Q2 then fall; houses of 92 only rise; made up for the test
    rows = []
    v = 100.0
    for p in quarters:
        rows.append(("A", "75", "appartement", p, f"{v:.4f}"))
        v = v * 1.01 if p < "2022-Q2" else v * 0.98
    rows += [("B", "92", "maison", p, f"{100 + i:.1f}") for i, p in enumerate(quarters)]
    base = tmp_path / "tables"
    base.mkdir()
    _obs(spark, rows).write.parquet(str(base / "index_obs.parquet"))
    pt = {(r.dep, r.type_bien): r for r in I.peak_to_trough_correction(spark, str(base)).collect()}
    flat = pt[("75", "appartement")]
    assert flat.de == "2022-T2" and flat.a == "2025-T4" and flat.taux < 0
    assert pt[("92", "maison")].taux is None  # no fall after the peak
    growth = {(r.dep, r.type_bien, r.k): r for r in I.rolling_horizon_growth(spark, str(base)).collect()}
    g5 = growth[("92", "maison", 5)]
    assert g5.n_windows == len(quarters) - 20 and g5.share_ge == 1.0
    # values 100 + i grow ever more slowly: the first window is the best, the last the worst
    assert math.isclose(g5.best_g, (120 / 100) ** (1 / 5) - 1, rel_tol=1e-9) and g5.best_start == quarters[0]
    last = len(quarters) - 21
    assert math.isclose(g5.worst_g, ((120 + last) / (100 + last)) ** (1 / 5) - 1, rel_tol=1e-9)
    assert g5.worst_start == quarters[last]

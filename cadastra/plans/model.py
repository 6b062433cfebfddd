"""Price model: features, training, calibrated bands, evaluation and monitoring.

* Features are Column expressions over gold; the split is chronological (train <
  validation = 3 months < test = last 3 months).
* The model is a gradient-boosted tree regression of ln(price per m²) (MLlib), trained
  on train with early stopping on validation; with the retained number of trees it is
  refit on train + validation, to judge it on the test sales, and on all rows, for use.
* MLlib has no quantile trees: the raw 7.5 %/92.5 % band comes from out-of-sample
  residual quantiles per dwelling type, and per-class conformal corrections calibrate
  it to 85 % coverage.
* Metrics, reliability classes, coverage and segment tables are single aggregates.

The fitted model is kept per Spark application and input folder, so every job of a
run shares one training.
"""

from __future__ import annotations

import json
import math
from functools import cached_property

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_div
from ..operators.quantiles import exact_quantiles
from ..operators.combine import union_all
from ..operators.ranking import hash_sample_per_group, seeded_hash
from ..settings import DEFAULT, Settings
from .gold_build import gold_full

NUMERIC_FEATURES = [
    "surface_bati", "nb_pieces", "surface_moyenne_piece", "prix_m2_reference_12m", "nb_ventes_commune_12m",
    "prix_m2_median_dept_12m", "nb_ventes_dept_12m", "prix_m2_median_local_12m", "latitude", "longitude",
    "mois_index", "mois", "trimestre", "arrondissement", "surface_terrain", "log_surface", "ratio_local_dept",
    "densite_ventes", "zone_part_dpe_fg", "annee_construction", "dpe_score", "densite_pieces",
    "revenu_median_iris", "part_logements_collectifs_iris", "part_proprietaires_iris",
    "dpe_deperdition_enveloppe_m2", "prix_m2_immeuble_indexe", "nb_ventes_immeuble", "prix_m2_precedent_indexe",
    "mois_depuis_vente_precedente", "bdnb_nb_niveaux", "bdnb_hauteur_max", "bdnb_annee_construction",
    "bdnb_nb_logements", "bdnb_distance_monument", "bdnb_part_logement_social", "bdnb_qpv",
]
# Low-cardinality categories go to the trees as indexed categories; the commune enters
# through its market features (its code has too many levels for tree bins).
CATEGORICAL_FEATURES = ["code_type_local", "code_departement", "dpe_classe", "dpe_type_chauffage", "bdnb_mat_mur"]
BOOLEAN_FEATURES = ["a_terrain", "is_studio", "est_vefa"]
ENERGY_SCORE = {c: i for i, c in enumerate("ABCDEFG")}
BAND_QUANTILES = (0.075, 0.925)
TARGET_COVERAGE = 0.85
RELIABILITY = [(10.0, "fiable"), (20.0, "indicative")]
MIN_ZONE_ROWS = 30
GBT_PARAMS = dict(maxIter=200, maxDepth=6, stepSize=0.1, subsamplingRate=0.8, maxBins=64,
                  validationTol=0.0005, seed=42)


# --------------------------------------------------------------- features

def derived_features(g: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    score = F.lit(None).cast("int")
    for c, i in ENERGY_SCORE.items():
        score = F.when(F.col("dpe_classe") == c, F.lit(i)).otherwise(score)
    weight = F.lit(1.0)
    for y, w in s.year_weights.items():
        weight = F.when(F.col("annee") == y, F.lit(w)).otherwise(weight)
    ratio = F.col("prix_m2") / F.col("prix_m2_reference_12m")
    lo, hi = s.model_ratio_bounds
    return g.withColumns({
        "log_surface": F.log1p("surface_bati"),
        "ratio_local_dept": safe_div("prix_m2_median_local_12m", "prix_m2_median_dept_12m"),
        "densite_ventes": safe_div(F.col("nb_ventes_commune_12m").cast("double"), "nb_ventes_dept_12m"),
        "dpe_score": score,
        "is_studio": F.col("surface_bati") < 35,
        "densite_pieces": safe_div("nb_pieces", "surface_bati"),
        "poids": weight,
        "label": F.log("prix_m2"),
        "ratio_reference": ratio,
        "filtre_ok": F.coalesce((F.col("prix_m2_reference_12m") > 0) & ratio.between(lo, hi), F.lit(False)),
    })


def with_split(df: DataFrame, last_month: int, months: int = 3) -> DataFrame:
    """test = the last ``months`` months, validation = the ``months`` before, train = earlier."""
    first_test = last_month - months + 1
    first_val = first_test - months
    return df.withColumn("split", F.when(F.col("mois_index") >= first_test, "test")
                         .when(F.col("mois_index") >= first_val, "validation").otherwise("train"))


def feature_rows(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """All gold rows with derived features, split and the model-side filter flag."""
    from .inputs import _memo

    def build():
        g = derived_features(gold_full(spark, base_dir, s), s)
        last = g.agg(F.max("mois_index")).first()[0]
        return with_split(g, last)

    return _memo(spark, "model_features", base_dir, s, build)


FEATURE_TABLE_COLUMNS = ["id_mutation", "log_surface", "ratio_local_dept", "densite_ventes", "dpe_score",
                         "is_studio", "densite_pieces", "split", "poids", "label"]


def model_feature_table(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Model-ready rows after the model-side outlier filter."""
    return feature_rows(spark, base_dir, s).where(F.col("filtre_ok")).select(*FEATURE_TABLE_COLUMNS)


def removed_shares(gold: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Gold sales per split and département, and how many the model-side filter removes for each reason."""
    last = gold.agg(F.max("mois_index")).first()[0]
    low, high = s.model_ratio_bounds
    ratio = F.when(F.col("prix_m2_reference_12m") > 0, F.col("prix_m2") / F.col("prix_m2_reference_12m"))
    a = with_split(gold, last).groupBy("split", "code_departement").agg(
        F.count(F.lit(1)).alias("n_ventes"), F.count_if(ratio.isNull()).alias("n_sans_reference"),
        F.count_if(ratio < low).alias("n_trop_bas"), F.count_if(ratio > high).alias("n_trop_haut"))
    removed = F.col("n_sans_reference") + F.col("n_trop_bas") + F.col("n_trop_haut")
    return a.withColumn("part_retiree", removed / F.col("n_ventes"))


def filter_share_report(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Share of gold sales that the model-side ratio filter removes, per split and département, by reason."""
    from .inputs import gold_market

    return removed_shares(gold_market(spark, base_dir, s), s)


# --------------------------------------------------------------- training

def _pipeline(**gbt) -> Pipeline:
    # one pass over the rows for the levels of all categories
    idx = StringIndexer(inputCols=[f"{c}__cat" for c in CATEGORICAL_FEATURES], outputCols=[f"{c}__idx" for c in CATEGORICAL_FEATURES],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    bools = [f"{c}__num" for c in BOOLEAN_FEATURES]
    asm = VectorAssembler(inputCols=[f"{c}__f" for c in NUMERIC_FEATURES] + bools
                          + [f"{c}__idx" for c in CATEGORICAL_FEATURES],
                          outputCol="features", handleInvalid="keep")
    reg = GBTRegressor(featuresCol="features", labelCol="label", weightCol="poids", **gbt)
    return Pipeline(stages=[idx, asm, reg])


# Tree learners take no missing values: a missing number becomes this sentinel, below the
# range of every feature, so a split can still isolate it.
MISSING = -1.0


def _prep(df: DataFrame) -> DataFrame:
    """Numbers with the missing sentinel, booleans as numbers, categorical nulls as a level."""
    return df.withColumns({
        **{f"{c}__num": F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in BOOLEAN_FEATURES},
        **{f"{c}__f": F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in NUMERIC_FEATURES},
        **{f"{c}__cat": F.coalesce(F.col(c), F.lit("__null__")) for c in CATEGORICAL_FEATURES}})


class FittedModel:
    """Early-stopped model (train only), the one refit without the test sales and the retained number of trees.

    ``full`` is refit on all rows when it is first asked for.
    """

    def __init__(self, early: PipelineModel, final: PipelineModel, n_trees: int, all_rows: DataFrame):
        self.early, self.final, self.n_trees, self._all_rows = early, final, n_trees, all_rows

    @cached_property
    def full(self) -> PipelineModel:
        return _pipeline(**dict(GBT_PARAMS, maxIter=max(1, self.n_trees))).fit(self._all_rows)

    def categories(self) -> dict:
        return {c: list(labels) for c, labels in zip(CATEGORICAL_FEATURES, self.full.stages[0].labelsArray)}

    def top_features(self, k: int = 8) -> list[tuple[str, float]]:
        names = NUMERIC_FEATURES + [f"{c}" for c in BOOLEAN_FEATURES] + CATEGORICAL_FEATURES
        imp = self.full.stages[-1].featureImportances.toArray()
        return sorted(zip(names, map(float, imp)), key=lambda t: -t[1])[:k]

    def info(self) -> dict:
        return {"n_trees": self.n_trees, "categories": self.categories(), "top_features": self.top_features()}

    def save(self, spark, out_dir: str) -> None:
        """Save the pipeline fitted on all rows (with its category lists) and a JSON summary."""
        out = out_dir.rstrip("/")
        self.full.write().overwrite().save(f"{out}/model")
        text = json.dumps(self.info(), ensure_ascii=False)
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(f"{out}/model_info")


def train(features: DataFrame) -> FittedModel:
    every = _prep(features.where("filtre_ok"))
    rows = every.where(F.col("split") != "test")
    early = _pipeline(validationIndicatorCol="is_val", **GBT_PARAMS).fit(
        rows.withColumn("is_val", F.col("split") == "validation"))
    n_trees = early.stages[-1].getNumTrees
    params = dict(GBT_PARAMS, maxIter=max(1, n_trees))
    final = _pipeline(**params).fit(rows)
    return FittedModel(early, final, n_trees, every)


_MODELS: dict[tuple, FittedModel] = {}


def fitted_model(spark, base_dir: str, s: Settings = DEFAULT) -> FittedModel:
    key = (spark.sparkContext.applicationId, base_dir.rstrip("/"), s.config_hash())
    if key not in _MODELS:
        _MODELS[key] = train(feature_rows(spark, base_dir, s))
    return _MODELS[key]


def run_training(spark, base_dir: str, out_dir: str, s: Settings = DEFAULT) -> dict:
    """Train, save the refit model (with its category lists) and its summary; return the summary."""
    m = fitted_model(spark, base_dir, s)
    m.save(spark, out_dir)
    return m.info()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows + prediction_prix_m2 = exp(predicted ln price)."""
    out = model.transform(_prep(rows)).withColumn("prediction_prix_m2", F.exp("prediction"))
    return out.drop(*[c for c in out.columns if c.endswith(("__idx", "__num", "__f", "__cat"))], "features")


def price_model_training(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Predicted price per m² of every test sale by the refit model."""
    f = feature_rows(spark, base_dir, s)
    m = fitted_model(spark, base_dir, s)
    test = f.where(F.col("filtre_ok") & (F.col("split") == "test"))
    return predict(m.final, test).select("id_mutation", "prediction_prix_m2")


# --------------------------------------------------------------- bands and classes

def _validation_scored(spark, base_dir, s):
    """Validation rows scored out of sample (by the model fitted on train only), once per application."""
    from .inputs import _memo

    f = feature_rows(spark, base_dir, s)
    m = fitted_model(spark, base_dir, s)
    return _memo(spark, "validation_scored", base_dir, s,
                 lambda: predict(m.early, f.where(F.col("filtre_ok") & (F.col("split") == "validation"))))


def residual_quantiles(val_scored: DataFrame) -> DataFrame:
    """Out-of-sample residual quantiles (log scale) per dwelling type."""
    r = val_scored.withColumn("_res", F.col("label") - F.col("prediction"))
    q = exact_quantiles(r, ["code_type_local"], "_res", {"_lo": BAND_QUANTILES[0], "_hi": BAND_QUANTILES[1]})
    return q.select("code_type_local", F.least(F.col("_lo"), F.lit(0.0)).alias("_q_lo"),
                    F.greatest(F.col("_hi"), F.lit(0.0)).alias("_q_hi"))


def raw_band(scored: DataFrame, resid: DataFrame) -> DataFrame:
    return scored.join(F.broadcast(resid), "code_type_local", "left").withColumns({  # one row per type
        "bas": F.col("prediction") + F.coalesce("_q_lo", F.lit(0.0)),
        "haut": F.col("prediction") + F.coalesce("_q_hi", F.lit(0.0))}).drop("_q_lo", "_q_hi")


def reliability_classes(scored_val: DataFrame) -> DataFrame:
    err = F.abs(F.col("prediction_prix_m2") - F.col("prix_m2")) / F.col("prix_m2") * 100
    a = scored_val.groupBy("code_commune").agg(F.count(F.lit(1)).alias("n"), F.avg(err).alias("mape"))
    cls = F.when(F.col("n") < MIN_ZONE_ROWS, "donnees_insuffisantes")
    for limit, name in RELIABILITY:
        cls = cls.when(F.col("mape") <= limit, name)
    return a.withColumn("classe", cls.otherwise("a_completer"))


def conformal_corrections(rows: DataFrame, coverage: float = TARGET_COVERAGE) -> DataFrame:
    """Per class: the ceil((n+1)·coverage)-th smallest nonconformity score (capped at n).

    The order statistic is an exact quantile at position j-1 of the class's sorted
    scores, so a large class is never ranked in a single task. The classes are the four
    reliability levels, so the loop below runs at most four distributed computations.
    """
    sc = rows.withColumn("score", F.greatest(F.col("bas") - F.log("prix_m2"), F.log("prix_m2") - F.col("haut")))
    sizes = sorted((r["classe"], r["count"]) for r in sc.groupBy("classe").count().collect())
    frames = []
    for classe, n in sizes:
        j = min(math.ceil((n + 1) * coverage), n)
        p = 0.0 if n == 1 else (j - 1) / (n - 1)
        q = exact_quantiles(sc.where(F.col("classe") == classe), [], "score", {"c": p})
        frames.append(q.select(F.lit(classe).alias("classe"), F.lit(n).cast("bigint").alias("n"),
                               F.round("c", 5).alias("correction")))
    if not frames:
        return rows.sparkSession.createDataFrame([], "classe string, n bigint, correction double")
    return union_all(frames)


class Bands:
    def __init__(self, resid: DataFrame, classes: DataFrame, corrections: DataFrame):
        self.resid, self.classes, self.corrections = resid, classes, corrections


def band_tables(spark, base_dir: str, s: Settings = DEFAULT) -> Bands:
    val = _validation_scored(spark, base_dir, s)
    resid = residual_quantiles(val)
    classes = reliability_classes(val)
    rows = raw_band(val, resid).join(classes.select("code_commune", "classe"), "code_commune", "left").fillna(
        {"classe": "donnees_insuffisantes"})
    return Bands(resid, classes, conformal_corrections(rows))


def score_rows(spark, base_dir: str, rows: DataFrame, s: Settings = DEFAULT, model: str = "final") -> DataFrame:
    """Scored rows with calibrated band, reliability class and estimated price.

    ``model`` is 'early', 'final' or 'full', as in ``FittedModel``.
    """
    m = fitted_model(spark, base_dir, s)
    b = band_tables(spark, base_dir, s)
    scored = raw_band(predict(getattr(m, model), rows), b.resid)
    j = (scored.join(b.classes.select("code_commune", "classe"), "code_commune", "left")
         .fillna({"classe": "donnees_insuffisantes"})
         .join(F.broadcast(b.corrections.select("classe", "correction")), "classe", "left"))  # one row per class
    pred = F.col("prediction_prix_m2")
    corr = F.coalesce(F.col("correction"), F.lit(0.0))
    margin = F.when(F.col("surface_bati") < 30, 0.20).otherwise(0.03)
    low = F.least(F.exp(F.col("bas") - corr), pred * (1 - margin))
    high = F.greatest(F.exp(F.col("haut") + corr), pred * (1 + margin))
    return j.withColumns({"low": low, "high": high, "prix_estime": pred * F.col("surface_bati")})


def _test_rows(spark, base_dir, s, filtered=True):
    f = feature_rows(spark, base_dir, s).where(F.col("split") == "test")
    return f.where(F.col("filtre_ok")) if filtered else f.where(F.col("prix_m2_reference_12m") > 0)


def zone_reliability_classes(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Reliability class of each commune from out-of-sample validation error and volume."""
    return reliability_classes(_validation_scored(spark, base_dir, s))


def conformal_band_calibration(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Per-class conformal correction reaching 85 % coverage on validation."""
    return band_tables(spark, base_dir, s).corrections


def unseen_predictions(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Validation and test sales, each scored by a model that did not learn from them."""
    f = feature_rows(spark, base_dir, s).where("filtre_ok")
    m = fitted_model(spark, base_dir, s)
    return predict(m.early, f.where(F.col("split") == "validation")).unionByName(predict(m.final, f.where(F.col("split") == "test")))


def quantile_band_model(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Raw 7.5 %/92.5 % band (log price per m²) of every validation and test sale."""
    return raw_band(unseen_predictions(spark, base_dir, s), band_tables(spark, base_dir, s).resid).select("id_mutation", "bas", "haut")


def batch_scoring(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Score every sale of the feature table with the refit model, calibrated band and class."""
    r = score_rows(spark, base_dir, feature_rows(spark, base_dir, s), s)
    return r.select("id_mutation", "prediction_prix_m2", "low", "high", "classe", "prix_estime")


def band_coverage_report(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Coverage and median relative width of the calibrated band by class and overall."""
    r = score_rows(spark, base_dir, _test_rows(spark, base_dir, s), s)
    inside = F.col("prix_m2").between(F.col("low"), F.col("high")).cast("double")
    r = r.withColumns({"_in": inside, "_w": (F.col("high") - F.col("low")) / F.col("prediction_prix_m2")})
    by = r.groupBy("classe").agg(F.count(F.lit(1)).alias("n"), F.avg("_in").alias("couverture")).join(
        exact_quantiles(r, ["classe"], "_w", {"largeur_mediane": 0.5}), "classe", "left")
    al = r.agg(F.lit("ALL").alias("classe"), F.count(F.lit(1)).alias("n"), F.avg("_in").alias("couverture"))
    w_all = exact_quantiles(r, [], "_w", {"m": 0.5}).first()
    al = al.withColumn("largeur_mediane", F.lit(w_all["m"] if w_all else None).cast("double"))
    return by.unionByName(al).withColumn("ok", F.col("couverture") >= 0.80)


def band_width_terciles(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Band half-width of validation sales, its terciles and a width label."""
    f = feature_rows(spark, base_dir, s).where(F.col("filtre_ok") & (F.col("split") == "validation"))
    r = score_rows(spark, base_dir, f, s, model="early").withColumn(
        "demi_largeur", 100 * (F.col("high") - F.col("low")) / (2 * F.col("prediction_prix_m2")))
    t = exact_quantiles(r, [], "demi_largeur", {"t1": 1 / 3, "med": 0.5, "t2": 2 / 3}).first()  # three numbers
    t1, med, t2 = (t["t1"], t["med"], t["t2"]) if t else (None, None, None)
    out = r.select("id_mutation", "demi_largeur", F.lit(t1).cast("double").alias("t1"),
                   F.lit(med).cast("double").alias("med"), F.lit(t2).cast("double").alias("t2"))
    label = F.when(F.col("demi_largeur") <= F.col("t1"), "etroite").when(
        F.col("demi_largeur") <= F.col("t2"), "moyenne").otherwise("large")
    return out.select("id_mutation", "demi_largeur", "t1", "med", "t2", label.alias("label"))


# --------------------------------------------------------------- metrics

def metrics(scored: DataFrame, pred: str = "prediction_prix_m2") -> list[Column]:
    y, p = F.col("prix_m2"), F.col(pred)
    err = p - y
    rel = F.abs(err) / y
    total_err = F.abs(err) * F.col("surface_bati")
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        (100 * F.avg(rel)).alias("mape"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (1 - F.try_divide(F.sum(err * err), F.count(F.lit(1)) * F.var_pop(y))).alias("r2"),
        F.avg(total_err).alias("mae_prix"),
        (100 * F.avg(total_err / (y * F.col("surface_bati")))).alias("mape_prix"),
        F.avg((rel <= 0.10).cast("double")).alias("within_10"),
        F.avg((rel <= 0.20).cast("double")).alias("within_20"),
    ]


def evaluation(scored: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    lo, hi = s.model_ratio_bounds
    f = scored.where(F.col("ratio_reference").between(lo, hi)).agg(F.lit("filtre").alias("population"),
                                                                   *metrics(scored))
    b = scored.agg(F.lit("brut").alias("population"), *metrics(scored))
    return f.unionByName(b).withColumn("ok", (F.col("within_10") >= 0.50) & (F.col("within_20") >= 0.80))


def _scored_test_all(spark, base_dir, s):
    f = _test_rows(spark, base_dir, s, filtered=False)
    return predict(fitted_model(spark, base_dir, s).final, f)


def model_evaluation_metrics(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Error metrics on test sales with and without the model-side filter."""
    return evaluation(_scored_test_all(spark, base_dir, s), s)


def baseline_predictions(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    f = feature_rows(spark, base_dir, s).where(F.col("filtre_ok"))
    train_rows = f.where(F.col("split") == "train")
    zone = exact_quantiles(train_rows, ["code_commune", "code_type_local"], "prix_m2", {"_zone": 0.5})
    g1 = exact_quantiles(train_rows, [], "prix_m2", {"g": 0.5}).first()  # one number
    glob = g1["g"] if g1 else None
    test = f.where(F.col("split") == "test").join(zone, ["code_commune", "code_type_local"], "left")
    test = test.withColumn("_global", F.lit(glob).cast("double"))
    return test.withColumns({
        "prediction_prix_m2": F.coalesce("_zone", "_global"),
        "source": F.when(F.col("_zone").isNotNull(), "zone").otherwise("global")})


def baseline_zone_median_model(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Train-period zone median (commune x type), global median fallback, per test sale."""
    return baseline_predictions(spark, base_dir, s).select("id_mutation", "prix_m2", "prediction_prix_m2", "source")


SEGMENTATIONS = ["departement", "type", "neuf", "surface", "pieces", "dpe", "couronne", "annee", "quartile_prix"]


def surface_band(c: Column) -> Column:
    return F.when(c < 30, "<30").when(c < 60, "30-60").when(c < 100, "60-100").otherwise("100+")


def rooms_band(c: Column) -> Column:
    return F.when(c > 5, "5+").when(c >= 1, F.floor(c).cast("int").cast("string"))


def _seg(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("segmentation"), value.cast("string").alias("segment"))


def segment_performance_table(scored: DataFrame) -> DataFrame:
    """MAPE and within-20 % of models A and B per segment of nine segmentations."""
    cut = exact_quantiles(scored, [], "prix_m2", {"a": 0.25, "b": 0.5, "c": 0.75}).first()  # three cut points
    c = [cut["a"], cut["b"], cut["c"]] if cut else [None] * 3
    j = scored
    y = F.col("prix_m2")
    quart = F.when(y <= F.lit(c[0]), "Q1").when(y <= F.lit(c[1]), "Q2").when(y <= F.lit(c[2]), "Q3") \
        .otherwise("Q4")
    dep = F.col("code_departement")
    segs = F.array(
        _seg("departement", dep),
        _seg("type", F.col("code_type_local")),
        _seg("neuf", F.when(F.col("est_vefa"), "neuf").otherwise("ancien")),
        _seg("surface", surface_band(F.col("surface_bati"))),
        _seg("pieces", rooms_band(F.col("nb_pieces"))),
        _seg("dpe", F.when(F.col("dpe_classe").isNotNull(), "avec_dpe").otherwise("sans_dpe")),
        _seg("couronne", F.when(dep == "75", "paris").when(dep.isin("92", "93", "94"), "petite").otherwise("grande")),
        _seg("annee", F.col("annee").cast("string")),
        _seg("quartile_prix", quart),
    )
    e = j.select("prix_m2", "pred_a", "pred_b", F.explode(segs).alias("s")).where(F.col("s.segment").isNotNull())
    ra = F.abs(F.col("pred_a") - y) / y
    rb = F.abs(F.col("pred_b") - y) / y
    a = e.groupBy(F.col("s.segmentation").alias("segmentation"), F.col("s.segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("n"), (100 * F.avg(ra)).alias("mape_a"), (100 * F.avg(rb)).alias("mape_b"),
        F.avg((ra <= 0.20).cast("double")).alias("within_20_a"), F.avg((rb <= 0.20).cast("double")).alias("within_20_b"))
    return a.where(F.col("n") >= MIN_ZONE_ROWS)


def _two_models(spark, base_dir, s):
    b = baseline_predictions(spark, base_dir, s).select("id_mutation", F.col("prediction_prix_m2").alias("pred_a"))
    m = predict(fitted_model(spark, base_dir, s).final, _test_rows(spark, base_dir, s)).withColumnRenamed(
        "prediction_prix_m2", "pred_b")
    return m.join(b, "id_mutation")


def segment_performance(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Error by segment: A = zone-median baseline, B = the boosted model."""
    return segment_performance_table(_two_models(spark, base_dir, s))


def random_forest_baseline(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """One-hot random forest of total price from surface, rooms, type and commune."""
    f = feature_rows(spark, base_dir, s).where(F.col("surface_bati").between(5, 1000)
                                              & F.col("valeur_fonciere").between(1000, 50_000_000))
    f = f.withColumn("nb_pieces_f", F.coalesce("nb_pieces", F.lit(-1.0)))
    train_ids = feature_rows(spark, base_dir, s).where(F.col("filtre_ok") & (F.col("split") == "train")).select(
        "id_mutation")
    tr = f.join(train_ids, "id_mutation", "left_semi")
    te = f.where(F.col("filtre_ok") & (F.col("split") == "test"))
    cats = ["code_type_local", "code_commune"]
    pipe = Pipeline(stages=[
        *[StringIndexer(inputCol=c, outputCol=f"{c}__i", handleInvalid="keep") for c in cats],
        OneHotEncoder(inputCols=[f"{c}__i" for c in cats], outputCols=[f"{c}__oh" for c in cats],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["surface_bati", "nb_pieces_f"] + [f"{c}__oh" for c in cats], outputCol="fv"),
        RandomForestRegressor(featuresCol="fv", labelCol="valeur_fonciere", numTrees=60, maxDepth=12, seed=42,
                              subsamplingRate=0.8),
    ])
    model = pipe.fit(tr)
    return model.transform(te).select("id_mutation", F.col("prediction").alias("prediction_prix"))


def drift_check(spark, base_dir: str, s: Settings = DEFAULT, sample: int = 5000, seed: int = 42,
                min_rows: int = 50, alert_mape: float = 20.0) -> DataFrame:
    """Model error on a seeded sample of the newest year's sales, with alert."""
    f = feature_rows(spark, base_dir, s)
    newest = f.agg(F.max("annee")).first()[0]
    rows = f.where((F.col("annee") == newest) & F.col("code_departement").isin(list(s.departements))
                   & F.col("filtre_ok"))
    picked = rows.withColumn("_h", seeded_hash("id_mutation", seed)).orderBy("_h", "id_mutation").limit(sample)
    scored = score_rows(spark, base_dir, picked, s)
    a = scored.agg(*metrics(scored))
    enough = F.col("n") >= min_rows
    alert = enough & (F.col("mape") > alert_mape)
    return a.select(F.lit(newest).cast("int").alias("annee"), "n", "mape", "mae", "r2", "within_20",
                    alert.alias("alerte"),
                    F.when(~enough, "insuffisant").when(alert, "alerte").otherwise("ok").alias("status"))


def regression_gate_table(scored: DataFrame, cases: DataFrame) -> DataFrame:
    m = scored.agg(*metrics(scored))
    c = cases.agg(F.avg((F.abs(F.col("prediction_prix_m2") - F.col("prix_m2")) / F.col("prix_m2") <= 0.35)
                        .cast("double")).alias("cases"))
    both = union_all([m.select("mape", "within_20", "r2", F.lit(None).cast("double").alias("cases")),
                      c.select(F.lit(None).cast("double").alias("mape"), F.lit(None).cast("double").alias("within_20"),
                               F.lit(None).cast("double").alias("r2"), "cases")]).agg(
        *[F.max(x).alias(x) for x in ("mape", "within_20", "r2", "cases")])
    def crit(name, ok):
        return F.struct(F.lit(name).alias("criterion"), F.col(name).alias("value"),
                        F.coalesce(ok, F.lit(False)).alias("passed"))

    return both.select(F.inline(F.array(
        crit("mape", F.col("mape") <= 25), crit("within_20", F.col("within_20") >= 0.60),
        crit("r2", F.col("r2") >= 0.70), crit("cases", F.col("cases") == 1.0))))


def regression_gate(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Release gate of the model on test sales and on reference cases."""
    scored = predict(fitted_model(spark, base_dir, s).final, _test_rows(spark, base_dir, s))
    samples = hash_sample_per_group(gold_full(spark, base_dir, s), ["code_departement"], "id_mutation", 20, 42)
    cases = scored.join(samples.select("id_mutation"), "id_mutation", "left_semi")
    return regression_gate_table(scored, cases)


class ModelGateFailed(RuntimeError):
    pass


def enforce_gate(gate: DataFrame) -> None:
    """Raise ``ModelGateFailed`` when any criterion of ``gate`` failed."""
    failed = [r["criterion"] for r in gate.where(~F.col("passed")).collect()]
    if failed:
        raise ModelGateFailed("model release gate failed: " + ", ".join(failed))


def feature_consistency_gap(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Offline reference price (gold) against its request-time recomputation, over all sales.

    The request path reads the latest market row of the sale's commune and type as it stood
    in the month of the sale.
    """
    from .inputs import gold_market

    return reference_gap(gold_market(spark, base_dir, s), s)


def reference_gap(g: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    from . import market as M

    online = M.market_by_month(g, s).withColumnRenamed("prix_reference", "online")
    offline = g.select("id_mutation", "code_commune", "code_type_local", "mois_index",
                       F.col("prix_m2_reference_12m").alias("offline"))
    j = offline.join(online, ["code_commune", "code_type_local", "mois_index"]).where(F.col("offline") != 0)
    j = j.withColumn("_gap", F.abs(F.col("online") - F.col("offline")) / F.col("offline"))
    m = exact_quantiles(j, [], "_gap", {"m": 0.5}).first()  # one number
    return j.agg(F.lit("prix_m2_reference_12m").alias("quantity"), F.count(F.lit(1)).alias("n"),
                 F.lit(m["m"] if m else None).cast("double").alias("median_gap"),
                 F.avg((F.col("_gap") < 0.05).cast("double")).alias("share_under_5pct"),
                 F.max("_gap").alias("max_gap"))


def subject_difficult_segments(spark, base_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Segments of each valid subject where the model is worse than overall, by error."""
    from .subjects import valid_subjects

    seg = segment_performance(spark, base_dir, s).select("segmentation", "segment", "mape_b")
    overall = model_evaluation_metrics(spark, base_dir, s).where(F.col("population") == "filtre").select(
        "mape").first()[0]  # one number
    subj = valid_subjects(spark, base_dir, s)
    segs = F.array(
        _seg("departement", F.col("departement")),
        _seg("type", F.col("type_code")),
        _seg("surface", surface_band(F.col("area_m2"))),
        _seg("pieces", rooms_band(F.col("rooms_norm").cast("double"))),
    )
    e = subj.select("id", F.explode(segs).alias("s")).select("id", "s.segmentation", "s.segment")
    seg = seg.where(F.col("mape_b") > F.lit(overall))
    j = e.join(F.broadcast(seg), ["segmentation", "segment"])  # segment table: at most a few hundred rows
    w = Window.partitionBy("id").orderBy(F.desc("mape_b"), "segmentation")
    return j.select("id", F.row_number().over(w).cast("int").alias("rank"), "segmentation", "segment",
                    F.col("mape_b").alias("mape"))

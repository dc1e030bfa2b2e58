"""Readmission risk: a trained classifier, per-encounter scores, factor ranking, patient clusters.

Features come from the silver encounter and the raw line it was kept from
(stay, visit counts, labs, medication flags, lookup labels). Models are Spark
ML pipelines, so fitting and scoring run distributed over the partitions of
the encounter table. Held-out evaluation uses a hash split on encounter id,
which is the same however the input is partitioned.

The factor ranking needs no model: for each encounter attribute it measures
the mutual information between the attribute's value and 30-day
readmission, from one grouped count over (attribute, value) pairs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.functions import outcomes, text
from cohortlake.operators.joins import lookup_label
from cohortlake.operators.sketches import QUANTILE_ACCURACY, in_hash_sample
from cohortlake.sources.store import materialize
from cohortlake.plans import cohorts

NUMERIC_FEATURES = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)
CATEGORICAL_FEATURES = (
    "age",
    "gender",
    "race",
    "a1c_result",
    "max_glu_serum",
    "insulin",
    "change",
    "diabetes_med",
    "admission_type",
    "discharge_disposition",
    "admission_source",
    "medical_specialty",
)

# Encounter attributes ranked by ``risk_factor_importance``.
RISK_FACTORS = CATEGORICAL_FEATURES + ("los_bucket", "prior_inpatient", "diag_1", "num_diagnoses_band")

HOLDOUT_FRACTION = 0.2
SPLIT_SEED = 17
# Width of the hashed texts; some thousand values share it with few collisions.
HASHED_FEATURES = 1 << 14
CLUSTERS = 4
CLUSTER_SEED = 5


def encounter_features(
    raw: DataFrame, admission_type_dim, discharge_dim, source_dim, broadcast: bool | None = None
) -> DataFrame:
    """Silver encounters with model features and the 30-day label."""
    extra = [F.col(c) for c in NUMERIC_FEATURES if c != "time_in_hospital"]
    extra += [text.trim_spaces(c).alias(c) for c in ("gender", "race", "a1c_result", "max_glu_serum", "insulin", "change", "diabetes_med")]
    extra += [
        text.parse_int("admission_source_id").alias("admission_source_id"),
        F.coalesce(text.clean_text("medical_specialty"), F.lit("Unknown")).alias("medical_specialty"),
    ]
    enc = cohorts.encounters_with(raw, *extra)
    for dim, key, out in (
        (admission_type_dim, "admission_type_id", "admission_type"),
        (discharge_dim, "discharge_disposition_id", "discharge_disposition"),
        (source_dim, "admission_source_id", "admission_source"),
    ):
        enc = lookup_label(enc, dim, key, key, "description", out, broadcast=broadcast)
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC_FEATURES}
    filled.update({c: F.coalesce(F.col(c), F.lit("Unknown")) for c in CATEGORICAL_FEATURES})
    return enc.withColumns(filled).withColumn("label", outcomes.readmitted_30d().cast("double"))


def _pipeline() -> Pipeline:
    """Texts are hashed to a fixed number of features, so the model's size doesn't follow their distinct values."""
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=list(CATEGORICAL_FEATURES), outputCol="hashed", numFeatures=HASHED_FEATURES),
            VectorAssembler(inputCols=[*NUMERIC_FEATURES, "hashed"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def split(features: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED):
    """(train, holdout) by a seeded hash of encounter id."""
    held = in_hash_sample(["encounter_id"], fraction, seed)
    return features.where(~held), features.where(held)


def fit(train: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit the pipeline; with ``model_path`` (a new folder), save it there and return the saved model.

    A reloaded model carries no training summary, so it holds no reference to
    the session and scores on any cluster that can read ``model_path``.
    """
    model = _pipeline().fit(train)
    if model_path is None:
        return model
    model.write().save(model_path)
    return PipelineModel.load(model_path)


def positive_probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def evaluate(model: PipelineModel, train: DataFrame, holdout: DataFrame) -> DataFrame:
    """One row of held-out quality: ROC and PR areas, Brier score, and the base rate."""
    scored = model.transform(holdout)
    scored = scored.withColumn("p", positive_probability(scored))
    roc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(scored)
    pr = BinaryClassificationEvaluator(metricName="areaUnderPR").evaluate(scored)
    stats = scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg("label").alias("holdout_positive_rate"),
        F.avg((F.col("p") - F.col("label")) ** 2).alias("brier_score"),
    )
    return stats.select(
        F.lit("logistic_regression").alias("model"),
        train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
        "holdout_rows",
        F.lit(roc).alias("auc_roc"),
        F.lit(pr).alias("auc_pr"),
        "brier_score",
        "holdout_positive_rate",
    )


def risk_model_report(features: DataFrame, model_path: str | None = None) -> DataFrame:
    train, holdout = split(features)
    return evaluate(fit(train, model_path), train, holdout)


def risk_scores(features: DataFrame, model_path: str | None = None) -> DataFrame:
    """Each encounter's predicted probability of 30-day readmission.

    The model is fit on the training split; every encounter, held-out ones
    included, is scored, and ``in_training`` says which were seen in fitting.
    """
    train, _ = split(features)
    scored = fit(train, model_path).transform(features)
    return scored.select(
        "encounter_id",
        "patient_id",
        positive_probability(scored).alias("risk_score"),
        F.col("label").cast("int").alias("readmitted_30d"),
        (~in_hash_sample(["encounter_id"], HOLDOUT_FRACTION, SPLIT_SEED)).alias("in_training"),
    )


CALIBRATION_BINS = 10


def calibration(features: DataFrame, model_path: str | None = None, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Predicted versus observed 30-day rate per score bin on held-out encounters.

    Bin edges are approximate quantiles of the held-out scores (one sketch
    aggregation); each encounter's bin is the number of edges at or below its
    score, so no global ranking window is needed.
    """
    train, holdout = split(features)
    model = fit(train, model_path)
    scored = model.transform(holdout)
    scored = scored.select(positive_probability(scored).alias("p"), "label")
    probs = [i / bins for i in range(1, bins)]
    edges = scored.select(F.percentile_approx("p", probs, QUANTILE_ACCURACY)).scalar()
    binned = scored.withColumn("__edges", edges).withColumn(
        "score_bin", F.size(F.filter(F.col("__edges"), lambda e: e <= F.col("p"))).cast("int")
    )
    return (
        binned.groupBy("score_bin")
        .agg(
            F.count(F.lit(1)).alias("encounters"),
            F.min("p").alias("min_score"),
            F.max("p").alias("max_score"),
            F.avg("p").alias("predicted_rate"),
            F.avg("label").alias("observed_rate"),
        )
        .orderBy("score_bin")
    )


def _entropy(p: Column) -> Column:
    return F.when(p > 0, -p * F.log(p)).otherwise(F.lit(0.0))


def _lower_bound(rate: Column, n: Column, z: float = 1.96) -> Column:
    """The lower end of the Wilson interval of a rate among ``n`` cases."""
    spread = z * F.sqrt(rate * (1 - rate) / n + z * z / (4 * n * n))
    return (rate + z * z / (2 * n) - spread) / (1 + z * z / n)


def factor_importance(features: DataFrame) -> DataFrame:
    """Encounter attributes ranked by mutual information with 30-day readmission (in nats).

    Attributes with many values share some information with any outcome by
    chance; what is expected of that, ``(values - 1) / 2n``, is taken off. The
    riskiest value is the one whose rate is high even at the lower end of its
    95 % confidence interval, so a rare value doesn't lead by luck.

    One pass unpivots every encounter into (attribute, value) pairs and counts
    cases and events per pair, combining map-side; everything after works on
    that small per-value table.
    """
    attrs = dict((c, F.col(c).cast("string")) for c in CATEGORICAL_FEATURES)
    attrs["los_bucket"] = outcomes.los_bucket()
    attrs["prior_inpatient"] = F.least(F.col("number_inpatient").cast("int"), F.lit(5)).cast("string")
    attrs["diag_1"] = F.coalesce(F.col("diag_1"), F.lit("Unknown"))
    attrs["num_diagnoses_band"] = F.least(F.col("number_diagnoses").cast("int"), F.lit(9)).cast("string")
    pairs = features.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("attribute"), v.alias("value")) for k, v in attrs.items()])).alias("a"),
        "label",
    ).select("a.*", "label")
    per_value = pairs.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("events")
    )
    total = features.select(F.count(F.lit(1)).cast("double")).scalar()
    events = features.select(F.sum("label").cast("double")).scalar()
    p_event = events / total
    # I(X;Y) = H(Y) - H(Y|X)
    cond = per_value.select(
        "attribute",
        "value",
        "n",
        "events",
        (F.col("n") / total * (_entropy(F.col("events") / F.col("n")) + _entropy(1 - F.col("events") / F.col("n")))).alias("h"),
        (F.col("events") / F.col("n")).alias("rate"),
        _lower_bound(F.col("events") / F.col("n"), F.col("n")).alias("sure_rate"),
    )
    summary = cond.groupBy("attribute").agg(
        F.sum("h").alias("h_cond"),
        F.count(F.lit(1)).alias("values"),
        F.max_by("value", F.struct("sure_rate", "value")).alias("riskiest_value"),
        F.max_by("rate", F.struct("sure_rate", "value")).alias("riskiest_rate"),
    )
    h_y = _entropy(p_event) + _entropy(1 - p_event)
    by_chance = (F.col("values") - 1) / (2 * total)
    ranked = summary.select(
        "attribute",
        F.greatest(h_y - F.col("h_cond") - by_chance, F.lit(0.0)).alias("mutual_information"),
        F.col("values").cast("bigint"),
        "riskiest_value",
        "riskiest_rate",
    )
    # One row per attribute, so this window orders a table of a few dozen rows.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("mutual_information").desc(), F.col("attribute"))
    return ranked.withColumn("rank", F.row_number().over(order).cast("int")).select(
        "rank", "attribute", "mutual_information", "values", "riskiest_value", "riskiest_rate"
    )


PATIENT_FEATURES = ("encounters", "total_stay_days", "readmitted_30d", "readmitted_any", "age_bands")


def patient_clusters(enc: DataFrame, k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """Each patient's cluster by standardized visit history, from k-means run to convergence.

    Clusters are numbered from 1, the one with the highest 30-day readmission
    rate. Every row also has its cluster's size and rate.
    """
    history = cohorts.patient_cohort_summary(enc).select("patient_id", *PATIENT_FEATURES)
    patients = materialize(history.withColumns({f"log_{c}": F.log1p(F.col(c).cast("double")) for c in PATIENT_FEATURES}))
    logs = [f"log_{c}" for c in PATIENT_FEATURES]
    assembled = VectorAssembler(inputCols=logs, outputCol="raw_features").transform(patients)
    scaled = StandardScaler(inputCol="raw_features", outputCol="features").fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features", predictionCol="found").fit(scaled)
    assigned = model.transform(scaled).select("patient_id", *PATIENT_FEATURES, "found")
    rates = assigned.groupBy("found").agg(
        F.count(F.lit(1)).alias("cluster_patients"),
        (F.sum("readmitted_30d") / F.sum("encounters")).alias("cluster_rate_30d"),
    )
    # One row per cluster, so this window orders k rows.
    by_risk = Window.partitionBy(F.lit(0)).orderBy(F.col("cluster_rate_30d").desc(), "found")
    numbered = rates.withColumn("cluster", F.row_number().over(by_risk))
    return assigned.join(F.broadcast(numbered), "found").select(
        "patient_id", "cluster", *PATIENT_FEATURES, "cluster_patients", "cluster_rate_30d"
    )

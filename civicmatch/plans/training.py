"""Training, cross-validation, hold-out evaluation and batch scoring of
policy-area classifiers.

All jobs share one modelling population: the kept rows of the class filter
with the exact stratified split and, for training rows, the stratified folds.
Features, vocabularies, label indices and class weights are always fitted on
the rows a model is trained on (other folds in cross-validation, all training
rows for a refit), so test and validation rows never shape a model.

Fitted pipelines are saved under the session's shared work folder
(spark.checkpoint.dir) with a registry table; every run appends its metrics
to a run log there, in the same long layout as the published run log.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
import uuid

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmatch.operators import classifiers as C
from civicmatch.operators import metrics as M
from civicmatch.operators.linear import fit_linear, predicted
from civicmatch.operators.tfidf import fit_vocabulary, tfidf_long, word_terms
from civicmatch.plans import modeling
from civicmatch.plans.grants import combined_text, ingested, labelled_text_column
from civicmatch.session import fresh_output, stage, work_dir
from civicmatch.sources.tables import read_table, saved_table

LABEL = modeling.LABEL
ALL_TEXT = ["name", "geber", "art", "anschrift", "zweck"]
KEEP = ["row_id", LABEL]

# Feature sets of the comparison jobs.
LINEAR_FEATURES = C.FeatureSpec(text=ALL_TEXT)
TREE_FEATURES = C.FeatureSpec(text=["zweck", "name"], categorical=["geber", "art"], numeric=["jahr", "betrag_log"])
SUBWORD_FEATURES = C.FeatureSpec(subword_text=["text"], hash_features=1 << 16)
SCENARIOS = {
    "full": C.FeatureSpec(text=ALL_TEXT, numeric=["jahr", "betrag_log"], numeric_bins=10),
    "text_only": C.FeatureSpec(text=["name", "anschrift", "zweck"]),
    "no_purpose": C.FeatureSpec(text=["name", "geber", "art", "anschrift"], numeric=["jahr", "betrag_log"],
                                numeric_bins=10),
    "purpose_only": C.FeatureSpec(text=["zweck"]),
}
CV_MODELS = [("Complement Naive Bayes", {}), ("SGD Log Loss", {})]
CATALOGUE = ["Complement Naive Bayes", "SGD Log Loss", "Linear SVC"]

_ROWS: dict = {}


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with split, fold (training rows only) and betrag_log, written
    once per session and data folder."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _ROWS:
        split = modeling.split_rows(spark, data_dir)
        folds = modeling.fold_rows_of(split).select("row_id", "fold")
        amount = F.when(F.col("betrag") >= 0, F.log1p("betrag"))
        rows = split.join(folds, "row_id", "left").withColumn("betrag_log", amount)
        _ROWS[key] = stage(rows, "training", "rows")
    return _ROWS[key]


def train_rows(spark, data_dir):
    return model_rows(spark, data_dir).where(F.col("split") == "train")


def test_rows(spark, data_dir):
    return model_rows(spark, data_dir).where(F.col("split") == "test")


def fold_numbers(rows: DataFrame) -> list[int]:
    folds = sorted(r[0] for r in rows.select("fold").distinct().collect() if r[0] is not None)
    if len(folds) < 2:
        raise ValueError(f"need at least two folds, found {len(folds)}")
    return folds


# ------------------------------------------------------------------ metrics

def metrics_of(predictions: DataFrame, group: str = "group") -> DataFrame:
    """classification metrics per group of (group, LABEL, predicted) rows."""
    return M.summary_metrics(M.label_stats(M.confusion_counts(predictions, group, LABEL, "predicted")))


def metric_dicts(predictions: DataFrame, group: str = "group") -> dict:
    return {r["group"]: r.asDict() for r in metrics_of(predictions, group).collect()}


# ------------------------------------------------------------------ run log

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("model", T.StringType()), T.StructField("model_signature", T.StringType()),
    T.StructField("fold", T.IntegerType()), T.StructField("trial", T.IntegerType()),
    T.StructField("metric", T.StringType()), T.StructField("value", T.DoubleType()),
    T.StructField("params_json", T.StringType()), T.StructField("logged_at", T.TimestampType()),
])


def run_log_path(spark: SparkSession) -> str:
    return work_dir(spark, "run_log") + "/entries"


def append_run_log(spark: SparkSession, run_id: str, stage_name: str, model: str, sig: str,
                   metrics: dict, params: dict, fold: int | None = None, trial: int | None = None) -> None:
    """Appends one long row per metric (a handful of rows per call)."""
    write_log(spark, log_entries(run_id, stage_name, model, sig, metrics, params, fold, trial))


def log_entries(run_id: str, stage_name: str, model: str, sig: str, metrics: dict, params: dict,
                fold: int | None = None, trial: int | None = None) -> list[tuple]:
    now = dt.datetime.now(dt.timezone.utc)
    return [(run_id, stage_name, model, sig, fold, trial, k, float(v), json.dumps(params, sort_keys=True), now)
            for k, v in metrics.items() if v is not None]


def write_log(spark: SparkSession, rows: list[tuple]) -> None:
    if rows:
        spark.createDataFrame(rows, RUN_LOG_SCHEMA).write.mode("append").parquet(run_log_path(spark))


def new_run_id() -> str:
    return uuid.uuid4().hex


# ------------------------------------------------------------------ model store

REGISTRY_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("model_type", T.StringType()),
    T.StructField("model_signature", T.StringType()), T.StructField("folder", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("data_dir", T.StringType()),
    T.StructField("params_json", T.StringType()), T.StructField("saved_at", T.TimestampType()),
])


def slug(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def registry_path(spark: SparkSession) -> str:
    return work_dir(spark, "models") + "/registry"


def save_model(spark: SparkSession, fitted: C.Fitted, source: str, data_dir: str, signature: str | None = None) -> str:
    """Saves the pipeline under '<slug>-<signature>-<run>' and registers it."""
    signature = signature or fitted.signature
    folder = f"{work_dir(spark, 'models')}/{slug(fitted.model_name)}-{signature}-{uuid.uuid4().hex[:8]}"
    fitted.pipeline.write().save(folder)
    model_type = "LinearSVCModel" if fitted.model_name in C.MARGIN_MODELS else type(fitted.pipeline.stages[-2]).__name__
    row = [(fitted.model_name, model_type, signature, folder, source, data_dir,
            json.dumps({"params": fitted.params, "features": fitted.spec.as_dict()}, sort_keys=True),
            dt.datetime.now(dt.timezone.utc))]
    spark.createDataFrame(row, REGISTRY_SCHEMA).write.mode("append").parquet(registry_path(spark))
    return folder


def saved_models(spark: SparkSession, data_dir: str) -> list[dict]:
    """Latest saved artefact per model name trained on `data_dir`."""
    reg = saved_table(spark, registry_path(spark), REGISTRY_SCHEMA)
    latest = (reg.where(F.col("data_dir") == data_dir).groupBy("model_name")
              .agg(F.max_by(F.struct(*REGISTRY_SCHEMA.names), "saved_at").alias("m")).select("m.*"))
    return [r.asDict() for r in latest.orderBy("model_name").collect()]


def ensure_saved(spark: SparkSession, data_dir: str, models: list[str]) -> list[dict]:
    """Saved models for `data_dir`, fitting and saving any of `models` that
    has no artefact yet."""
    have = {m["model_name"] for m in saved_models(spark, data_dir)}
    missing = [m for m in models if m not in have]
    if missing:
        feats, labels, matrix = C.fit_features(train_rows(spark, data_dir), LABEL, LINEAR_FEATURES)
        for m in missing:
            save_model(spark, C.fit_on_matrix(feats, labels, matrix, m, LINEAR_FEATURES), "holdout_evaluation", data_dir)
        matrix.unpersist()
    return saved_models(spark, data_dir)


# ------------------------------------------------------------------ training jobs

def _train_and_score(spark, data_dir, models: list[str], spec: C.FeatureSpec, source: str,
                     params: dict | None = None) -> DataFrame:
    """Fits the features once and each model on them, saves it, scores the test rows and
    logs hold-out metrics; returns (model, row_id, predicted, confidence)."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    run_id = new_run_id()
    outs = []
    feats, labels, matrix = C.fit_features(train, LABEL, spec)
    for m, fitted in zip(models, C.fit_all_on_matrix(feats, labels, matrix, [(m, params or {}) for m in models], spec)):
        save_model(spark, fitted, source, data_dir)
        start = time.perf_counter()
        pred = stage(C.predict(fitted.pipeline, test, m, KEEP).withColumn("model", F.lit(m)), source, "predictions")
        score_s = time.perf_counter() - start
        met = metric_dicts(pred, "model")[m]
        append_run_log(spark, run_id, "holdout", m, fitted.signature,
                       {f"test_{k}": met[k] for k in ("accuracy", "macro_f1", "weighted_f1", "balanced_accuracy")}
                       | {"fit_time_seconds": fitted.fit_seconds, "score_time_seconds": score_s}, fitted.params)
        outs.append(pred.select("model", "row_id", "predicted", "confidence"))
    matrix.unpersist()
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def train_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest linear SVMs on per-column TF-IDF, plain and class-balanced."""
    out = _train_and_score(spark, data_dir, ["Linear SVC", "Linear SVC (balanced)"], LINEAR_FEATURES,
                           "train_linear_svm")
    return out.select("model", "row_id", "predicted")


def train_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinge and log-loss linear models, balanced multinomial logistic
    regression and complement naive Bayes on the same features."""
    return _train_and_score(spark, data_dir, ["SGD Hinge", "SGD Log Loss", "Logistic Regression (balanced)",
                                              "Complement Naive Bayes"], LINEAR_FEATURES, "train_linear_models")


def model_inputs(rows: DataFrame) -> DataFrame:
    """Adds the derived inputs some pipelines read (labelled text line, combined
    text, log amount), so any saved model can score plain grant rows."""
    return rows.withColumns({"text": labelled_text_column(), "combined_text": combined_text(),
                             "betrag_log": F.when(F.col("betrag") >= 0, F.log1p("betrag"))})


def train_ngram_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax over hashed word 1-2-grams and character 3-6-grams of the
    labelled text lines. It is fitted on the ASCII label tokens; the saved
    pipeline maps the predicted token back to its policy area."""
    rows = model_inputs(model_rows(spark, data_dir))
    tokens = modeling.label_tokens(rows)
    lines = rows.join(F.broadcast(tokens), LABEL)
    fitted = C.fit(lines.where(F.col("split") == "train"), "label_token", "Ngram Softmax", SUBWORD_FEATURES,
                   {"alpha": 1e-5, "max_iter": 100})
    area_of = {r["label_token"]: r[LABEL] for r in tokens.collect()}  # one row per class
    stages = fitted.pipeline.stages
    back = IndexToString(inputCol="prediction", outputCol="predicted",
                         labels=[area_of[t] for t in stages[-1].getLabels()])
    fitted.pipeline = PipelineModel(stages=stages[:-1] + [back])
    save_model(spark, fitted, "train_ngram_softmax", data_dir)
    return C.predict(fitted.pipeline, lines.where(F.col("split") == "test"), "Ngram Softmax", ["row_id"])


def fit_forest(train: DataFrame, spec: C.FeatureSpec, trees: int = 60, slice_size: int = 4096,
               seed: int = 42) -> tuple[C.Fitted, dict[str, float]]:
    """A random forest over all features, and the importance of each by name.

    A forest keeps a number per row and feature in memory. So the terms are dealt at random over slices of at most
    `slice_size`, every slice gets the other features too and grows its part of the trees, and all trees vote.
    """
    name, start = "Random Forest (balanced)", time.perf_counter()
    feats, labels, matrix = C.fit_features(train, LABEL, spec)
    names = C.feature_names(feats, spec)
    terms = [i for i, n in enumerate(names) if n.startswith(tuple(f"{c}:" for c in spec.text))]
    slices = np.array_split(np.random.default_rng(seed).permutation(terms), max(1, -(-len(terms) // slice_size)))
    stages, weights = [], np.zeros(len(names))
    for i, part in enumerate(slices):
        used = sorted({*part.tolist(), *range(len(names))} - ({*terms} - {*part.tolist()}))
        cut = VectorSlicer(inputCol="features", outputCol=f"slice{i}", indices=used)
        forest = C.estimator(name, {"trees": -(-trees // len(slices)), "seed": seed + i}, 0).setFeaturesCol(f"slice{i}").setLabelCol(
            C.LABEL_INDEX).setPredictionCol(f"vote{i}").setRawPredictionCol(f"raw{i}").setProbabilityCol(f"share{i}")
        stages += [cut, forest.fit(cut.transform(matrix))]
        weights[used] += stages[-1].featureImportances.toArray()
    matrix.unpersist()
    votes = C.linear_model(train.sparkSession, np.hstack([np.eye(len(labels))] * len(slices)), np.zeros(len(labels)))
    stages += [VectorAssembler(inputCols=[f"share{i}" for i in range(len(slices))], outputCol="shares"), votes.setFeaturesCol("shares"),
               IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)]
    fitted = C.Fitted(name, spec, {"trees": trees}, PipelineModel(feats.stages + stages), time.perf_counter() - start)
    return fitted, dict(zip(names, (weights / (weights.sum() or 1.0)).tolist()))


def train_tree_ensemble(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Class-balanced random forest on purpose and name TF-IDF, one-hot giver
    and kind, year and log amount; writes the feature-importance table."""
    train, test = train_rows(spark, data_dir), test_rows(spark, data_dir)
    fitted, importance = fit_forest(train, TREE_FEATURES)
    save_model(spark, fitted, "train_tree_ensemble", data_dir)
    table = spark.createDataFrame([(n, v) for n, v in importance.items() if v > 0], "feature STRING, importance DOUBLE")
    path = fresh_output(spark, "train_tree_ensemble", "feature_importance")
    table.write.parquet(path)
    for r in spark.read.parquet(path).orderBy(F.desc("importance"), "feature").limit(top).collect():
        print(f"train_tree_ensemble: {r['feature']}\t{r['importance']:.4f}")
    return C.predict(fitted.pipeline, test, fitted.model_name, ["row_id"]).select("row_id", "predicted")


# ------------------------------------------------------------------ cross-validation

def cross_validated(spark, rows: DataFrame, models: list[tuple[str, dict]],
                    spec: C.FeatureSpec, terms: C.FoldTerms | None = None) -> tuple[list[dict], DataFrame]:
    """For each fold: fit features on the other folds, fit every model (name and
    parameters) on the same matrix, score the fold and the training folds. The
    text of a row is split into terms once for all folds; `terms` hands on those
    of an earlier call to C.count_terms with the same rows.
    Returns metric dicts, fold by fold in the order of the models, and the
    out-of-fold predictions (written)."""
    results, oof, folds = [], [], fold_numbers(rows)
    terms = terms or C.count_terms(rows, LABEL, spec, folds)
    for f in folds:
        fit_part, val_part = terms.rows.where(F.col("fold") != f), terms.rows.where(F.col("fold") == f)
        feats, labels, matrix = C.fit_features(fit_part, LABEL, spec, terms.without(f, spec.text))
        start = time.perf_counter()
        unseen = stage(feats.transform(val_part).select(*KEEP, "fold", "features"), "cross_validate", "features")
        features_s = time.perf_counter() - start
        seen = IndexToString(inputCol=C.LABEL_INDEX, outputCol=LABEL, labels=labels).transform(matrix)
        for fitted in C.fit_all_on_matrix(feats, labels, matrix, models, spec):
            m, scorer = fitted.model_name, PipelineModel(fitted.pipeline.stages[len(feats.stages):])
            start = time.perf_counter()
            val = stage(C.predict(scorer, unseen, m, KEEP + ["fold"]).withColumn("model", F.lit(m)), "cross_validate", "oof")
            score_s = features_s + time.perf_counter() - start
            tr = C.predict(scorer, seen, m, [LABEL])
            both = val.select(F.lit("val").alias("group"), LABEL, "predicted").unionByName(
                tr.select(F.lit("train").alias("group"), LABEL, "predicted"))
            met = metric_dicts(both)
            row = {"model": m, "fold": f, "signature": fitted.signature, "params": fitted.params,
                   "fit_time_seconds": fitted.fit_seconds, "score_time_seconds": score_s}
            for part in ("val", "train"):
                for k in ("accuracy", "macro_f1", "weighted_f1", "balanced_accuracy"):
                    row[f"{part}_{k}"] = met[part][k]
            results.append(row)
            oof.append(val.select("model", "row_id", "fold", "predicted", LABEL))
        matrix.unpersist()
    out = oof[0]
    for o in oof[1:]:
        out = out.unionByName(o)
    return results, out


CV_COLUMNS = ["val_accuracy", "val_macro_f1", "val_weighted_f1", "val_balanced_accuracy", "train_accuracy",
              "train_macro_f1", "train_weighted_f1", "train_balanced_accuracy", "fit_time_seconds",
              "score_time_seconds"]
CV_SCHEMA = "model STRING, fold INT, " + ", ".join(f"{c} DOUBLE" for c in CV_COLUMNS)


def _log_folds(spark, results: list[dict], stage_name: str, extra: dict | None = None) -> None:
    run_id = new_run_id()
    for r in results:
        append_run_log(spark, run_id, stage_name, r["model"], r["signature"], {c: r[c] for c in CV_COLUMNS},
                       r["params"] | (extra or {}), fold=r["fold"])


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (model, fold) validation and training metrics with fit and score
    times; fold rows are appended to the run log."""
    results, _ = cross_validated(spark, train_rows(spark, data_dir), CV_MODELS, LINEAR_FEATURES)
    _log_folds(spark, results, "cv")
    return spark.createDataFrame([tuple([r["model"], r["fold"]] + [float(r[c]) for c in CV_COLUMNS])
                                  for r in results], CV_SCHEMA)


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row predicted once per model by the fit that did not
    see its fold; fails if any row is missing or repeated."""
    train = train_rows(spark, data_dir)
    _, oof = cross_validated(spark, train, CV_MODELS, LINEAR_FEATURES)
    per = oof.groupBy("model", "row_id").agg(F.count(F.lit(1)).alias("n"))
    expected = train.count()
    bad = per.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), F.max("n").alias("most")).where(
        (F.col("rows") != expected) | (F.col("most") != 1)).collect()
    if bad:
        raise ValueError(f"out-of-fold coverage broken: {[r.asDict() for r in bad]}")
    return oof.select("model", "row_id", "fold", "predicted")


def feature_set_ablation(spark: SparkSession, data_dir: str, model: str = "Complement Naive Bayes") -> DataFrame:
    """Mean validation macro-F1 of one model over the folds for each named
    feature set, and its difference to the full set."""
    rows = train_rows(spark, data_dir)
    terms = C.count_terms(rows, LABEL, C.FeatureSpec(text=ALL_TEXT), fold_numbers(rows))
    means = {}
    for name, spec in SCENARIOS.items():
        results, _ = cross_validated(spark, rows, [(model, {})], spec, terms)
        _log_folds(spark, results, "feature_ablation", {"feature_set": name})
        means[name] = sum(r["val_macro_f1"] for r in results) / len(results)
    return spark.createDataFrame([(n, v, v - means["full"]) for n, v in means.items()],
                                 "scenario STRING, val_macro_f1_mean DOUBLE, delta DOUBLE")


# ------------------------------------------------------------------ end-to-end job

def labels_of(numbers: Column, labels: list[str]) -> Column:
    """The labels of an array of class numbers."""
    return F.transform(numbers, lambda i: F.get(F.array(*map(F.lit, labels)), i))


def fold_predictions(terms: C.FoldTerms, fold: int, spec: C.FeatureSpec, models: list[tuple[str, dict]],
                     steps: int = 15) -> DataFrame:
    """Rows of one fold with `votes`, the label that each margin model predicts after a fit on the other folds.

    `terms` comes from C.count_terms with the same text columns and vocabulary rule."""
    rows = terms.rows
    feats, labels, matrix = C.fit_features(rows.where(F.col("fold") != fold), LABEL, spec, terms.without(fold, spec.text))
    n = matrix.count()
    fits = fit_linear(matrix, C.LABEL_INDEX, C.WEIGHT, len(labels), [C.estimator(m, p, n) for m, p in models], steps)
    matrix.unpersist()
    scored = predicted(feats.transform(rows.where(F.col("fold") == fold)), fits)
    return scored.select("row_id", "fold", LABEL, labels_of(F.col("predictions"), labels).alias("votes"))


def macro_f1_by_fold(votes: DataFrame) -> dict[tuple[int, int], float]:
    """{(model number, fold): macro-F1} of rows with an array of predicted labels."""
    each = votes.select("fold", LABEL, F.posexplode("votes").alias("model", "predicted")).select(
        F.struct("model", "fold").alias("group"), LABEL, "predicted")
    found = M.summary_metrics(M.label_stats(M.confusion_counts(each, "group", LABEL, "predicted")))
    return {(r["group"]["model"], r["group"]["fold"]): r["macro_f1"] for r in found.collect()}

POLICY_FEATURES = C.FeatureSpec(text=["combined_text"])
POLICY_TRIALS = [{"C": c} for c in (0.1, 0.3, 1.0, 3.0)]
RECORDED = f"run_id STRING, data_dir STRING, row_id BIGINT, {LABEL} STRING, predicted STRING"


def train_policy_classifier(spark: SparkSession, data_dir: str, model: str = "Linear SVC (balanced)",
                            trials: list[dict] | None = None) -> DataFrame:
    """Whole training job: class filter, split and folds, trials chosen by
    mean fold macro-F1 on training rows only, refit, test evaluation, saved
    model, run record, report and confusion tables and a JSON summary."""
    trials = trials or POLICY_TRIALS
    if len(trials) > 20:
        raise ValueError("at most 20 trials")
    modeling.check_classes(modeling.class_counts(ingested(spark, data_dir)))
    rows = model_inputs(model_rows(spark, data_dir))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    run_id = new_run_id()
    scores, folds = {}, fold_numbers(train)
    terms = C.count_terms(train, LABEL, POLICY_FEATURES, folds)
    for fold in folds:
        scores |= macro_f1_by_fold(fold_predictions(terms, fold, POLICY_FEATURES, [(model, p) for p in trials]))
    means = [sum(scores[i, f] for f in folds) / len(folds) for i in range(len(trials))]
    write_log(spark, [entry for i, params in enumerate(trials) for entry in log_entries(
        run_id, "trial", model, C.signature(model, POLICY_FEATURES, params), {"objective_value": means[i]}, params, trial=i + 1)])
    best_mean = max(means)
    best = trials[means.index(best_mean)]
    fitted = C.fit_together(train, LABEL, model, POLICY_FEATURES, best)
    folder = save_model(spark, fitted, "train_policy_classifier", data_dir)
    pred = stage(C.predict(fitted.pipeline, test, model, KEEP).withColumn("model", F.lit(model)),
                 "train_policy_classifier", "predictions")
    stats = M.label_stats(M.confusion_counts(pred, "model", LABEL, "predicted"))
    M.report(stats).write.parquet(fresh_output(spark, "train_policy_classifier", "classification_report"))
    M.confusion_long(M.confusion_counts(pred, "model", LABEL, "predicted")).write.parquet(
        fresh_output(spark, "train_policy_classifier", "confusion_matrix"))
    met = metric_dicts(pred, "model")[model]
    test_metrics = {f"test_{k}": met[k] for k in ("accuracy", "macro_f1", "weighted_f1", "balanced_accuracy")}
    append_run_log(spark, run_id, "holdout", model, fitted.signature, test_metrics, best)
    summary = {"run_id": run_id, "model": model, "signature": fitted.signature, "params": best,
               "cv_macro_f1": best_mean, "model_folder": folder, "trials": len(trials)} | test_metrics
    spark.createDataFrame([(json.dumps(summary, sort_keys=True),)], "value STRING").write.text(
        fresh_output(spark, "train_policy_classifier", "run_summary"))
    pred.select(F.lit(run_id).alias("run_id"), F.lit(data_dir).alias("data_dir"), "row_id", LABEL, "predicted").write.mode(
        "append").parquet(work_dir(spark, "train_policy_classifier") + "/runs")
    return pred.select("row_id", "predicted")


def recorded_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of every recorded run of train_policy_classifier on this folder; without any, the job runs first."""
    path = work_dir(spark, "train_policy_classifier") + "/runs"
    runs = lambda: saved_table(spark, path, RECORDED).where(F.col("data_dir") == data_dir)
    if runs().isEmpty():
        train_policy_classifier(spark, data_dir)
    return M.confusion_counts(runs(), "run_id", LABEL, "predicted")


def train_policy_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per policy area of every recorded run, with accuracy and averages."""
    return M.report(M.label_stats(recorded_confusion(spark, data_dir))).withColumnRenamed("group", "run_id")


def train_policy_classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted policy areas of every recorded run."""
    return M.confusion_long(recorded_confusion(spark, data_dir)).withColumnRenamed("group", "run_id")


# ------------------------------------------------------------------ saved models

def holdout_evaluation(spark: SparkSession, data_dir: str, models: list[str] | None = None) -> DataFrame:
    """Loads every saved model of this data folder (fitting the default set
    when missing) and scores the test rows; a failing model gets status
    'failed' and NULL metrics without stopping the others."""
    saved = ensure_saved(spark, data_dir, models or CATALOGUE)
    test = model_inputs(test_rows(spark, data_dir))
    n = test.count()
    run_id = new_run_id()
    out = []
    for m in saved:
        start = time.perf_counter()
        try:
            pipe = PipelineModel.load(m["folder"])
            pred = C.predict(pipe, test, m["model_name"], KEEP).withColumn("model", F.lit(m["model_name"]))
            met = metric_dicts(pred, "model")[m["model_name"]]
            seconds = time.perf_counter() - start
            out.append((m["model_name"], m["model_type"], n, met["accuracy"], met["macro_f1"], met["weighted_f1"],
                        met["balanced_accuracy"], seconds, "ok"))
            append_run_log(spark, run_id, "holdout", m["model_name"], m["model_signature"],
                           {f"test_{k}": met[k] for k in ("accuracy", "macro_f1", "weighted_f1", "balanced_accuracy")}
                           | {"prediction_time_seconds": seconds}, json.loads(m["params_json"])["params"])
        except Exception as exc:
            print(f"holdout_evaluation: {m['model_name']} failed: {exc!r}")
            out.append((m["model_name"], m["model_type"], n, None, None, None, None,
                        time.perf_counter() - start, "failed"))
    return spark.createDataFrame(out, "model_name STRING, model_type STRING, test_rows BIGINT, "
                                      "test_accuracy DOUBLE, test_macro_f1 DOUBLE, test_weighted_f1 DOUBLE, "
                                      "test_balanced_accuracy DOUBLE, prediction_time_seconds DOUBLE, "
                                      "status STRING")


def score_grants(spark: SparkSession, data_dir: str, model: str = "Complement Naive Bayes") -> DataFrame:
    """Scores every grant row (repeats kept, empty text included) with a saved
    model and writes the predictions table."""
    saved = {m["model_name"]: m for m in ensure_saved(spark, data_dir, [model])}
    pipe = PipelineModel.load(saved[model]["folder"])
    rows = model_inputs(ingested(spark, data_dir))
    path = fresh_output(spark, "score_grants", "predictions")
    C.predict(pipe, rows, model, ["row_id"]).write.parquet(path)
    return spark.read.parquet(path)


def model_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved artefacts (folder, type, source job) next to the latest hold-out
    results per model from the published run log and this library's own."""
    logs = read_table(spark, data_dir, "run_log").select(*RUN_LOG_SCHEMA.names).withColumn("log", F.lit("input"))
    logs = logs.unionByName(saved_table(spark, run_log_path(spark), RUN_LOG_SCHEMA).withColumn("log", F.lit("own")))
    holdout = logs.where((F.col("stage") == "holdout") & F.col("metric").isin("test_accuracy", "test_macro_f1"))
    latest = holdout.groupBy(F.lower(F.trim("model")).alias("model_key"), "metric").agg(
        F.max_by("value", "logged_at").alias("value"), F.max("logged_at").alias("evaluated_at"),
        F.first("model").alias("logged_model"))
    wide = latest.groupBy("model_key").agg(
        F.first("logged_model").alias("logged_model"), F.max("evaluated_at").alias("evaluated_at"),
        F.max(F.when(F.col("metric") == "test_accuracy", F.col("value"))).alias("test_accuracy"),
        F.max(F.when(F.col("metric") == "test_macro_f1", F.col("value"))).alias("test_macro_f1"))
    saved = saved_models(spark, data_dir)
    reg = spark.createDataFrame([(s["model_name"], s["model_type"], s["folder"], s["source"], s["saved_at"])
                                 for s in saved],
                                "model_name STRING, model_type STRING, folder STRING, source STRING, "
                                "saved_at TIMESTAMP").withColumn("model_key", F.lower(F.trim("model_name")))
    return reg.join(wide, "model_key", "full").select(
        F.coalesce("model_name", "logged_model").alias("model_name"), "model_type", "folder", "source", "saved_at",
        "test_accuracy", "test_macro_f1", "evaluated_at")


# ------------------------------------------------------------------ class affinity

def small_class_affinity(spark: SparkSession, data_dir: str, max_share: float = 0.01, k: int = 5,
                         min_df: int = 2, max_df: float = 0.9) -> DataFrame:
    """For each small policy area (under max_share of the rows), the k larger
    areas whose mean TF-IDF vector (centroid) is most similar by cosine.

    Centroids are sums per (area, term), so the work is one aggregation and
    one join on term whose fan-out is bounded by the number of areas."""
    rows = model_rows(spark, data_dir).select("row_id", LABEL, combined_text(ALL_TEXT).alias("text"))
    terms = stage(word_terms(rows, "text"), "small_class_affinity", "terms")
    n = rows.count()
    vocab = fit_vocabulary(terms, n, min_df, max_df, None)
    weights = tfidf_long(terms.select("row_id", "term", "tf"), vocab, bounded=False)
    sizes = rows.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.withColumn("small", F.col("rows") < F.lit(max_share * n))
    cent = (weights.join(rows.select("row_id", LABEL), "row_id").groupBy(LABEL, "term")
            .agg(F.sum("weight").alias("w")).join(F.broadcast(sizes), LABEL)
            .withColumn("w", F.col("w") / F.col("rows")))
    cent = stage(cent, "small_class_affinity", "centroids")
    norms = cent.groupBy(LABEL).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    small = cent.where("small").select(F.col(LABEL).alias("small_area"), "term", F.col("w").alias("ws"))
    large = cent.where(~F.col("small")).select(F.col(LABEL).alias("similar_area"), "term", F.col("w").alias("wl"))
    dots = small.join(large, "term").groupBy("small_area", "similar_area").agg(
        F.sum(F.col("ws") * F.col("wl")).alias("dot"))
    sims = (dots.join(norms.select(F.col(LABEL).alias("small_area"), F.col("norm").alias("ns")), "small_area")
            .join(norms.select(F.col(LABEL).alias("similar_area"), F.col("norm").alias("nl")), "similar_area")
            .withColumn("cosine", F.col("dot") / (F.col("ns") * F.col("nl"))))
    from pyspark.sql import Window
    w = Window.partitionBy("small_area").orderBy(F.desc("cosine"), F.asc("similar_area"))
    small_sizes = sizes.where("small").select(F.col(LABEL).alias("small_area"), F.col("rows").alias("small_rows"))
    return (sims.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .join(small_sizes, "small_area")
            .select("small_area", "small_rows", F.col("rank").cast("int"), "similar_area", "cosine"))

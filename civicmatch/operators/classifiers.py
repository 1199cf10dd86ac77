"""Policy-area classifiers as Spark ML pipelines.

A pipeline is: label indexing, feature blocks, one estimator, and a stage that
maps the predicted index back to the label string. Feature blocks are

- text: per column, lower-cased runs of two or more word characters plus
  adjacent word pairs, with the TF-IDF weights of operators/tfidf.py against a
  vocabulary fitted on the training rows, so each column has its own vocabulary;
- subword text: hashed word 1-2-grams plus character 3-6-grams of every word
  framed as <word> (fixed feature space, nothing fitted);
- categorical: string index + one-hot, values unseen in training all zero,
  NULL and blank values one '(missing)' category;
- numeric: median imputation fitted on the training rows; optionally quantile
  bins (edges fitted on the training rows, outer bins open-ended) one-hot
  encoded, which keeps every value non-negative and bounded for the linear and
  naive Bayes models whatever the column's scale.

Every fitted part (vocabularies, IDF, medians, label index, weights) comes
from the rows passed to `fit` only, so a test or validation row never shapes a
model. Models are Spark ML estimators: their gradients and split statistics
are tree-aggregated across partitions, the model itself (bounded by vocabulary
size x classes) is the only thing held by the driver.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel, NaiveBayes, RandomForestClassifier
from pyspark.ml.common import _py2java
from pyspark.ml.feature import (CountVectorizerModel, HashingTF, Imputer, IndexToString, NGram, OneHotEncoder,
                                QuantileDiscretizer, RegexTokenizer, SQLTransformer, StringIndexer, VectorAssembler,
                                VectorSizeHint)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmatch.operators.linear import Linear, fit_linear
from civicmatch.operators.tfidf import CountWeights, FoldTerms, TermWeights, fold_terms
from civicmatch.session import stage

WORD_PATTERN = "(?U)\\w\\w+"
LABEL_INDEX = "label_index"
WEIGHT = "weight"

# Model names and what kind of score they give.
MARGIN_MODELS = {"Linear SVC", "Linear SVC (balanced)", "SGD Hinge"}
PROBABILISTIC_MODELS = {"SGD Log Loss", "Logistic Regression (balanced)", "Complement Naive Bayes",
                        "Ngram Softmax", "Random Forest (balanced)"}


@dataclass
class FeatureSpec:
    """Which columns go into which feature block, and the text block settings."""
    text: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)
    subword_text: list[str] = field(default_factory=list)
    ngram_max: int = 2
    min_df: int = 3
    max_df: float = 0.9
    numeric_bins: int = 0
    vocab_size: int | None = 30_000
    hash_features: int = 1 << 16

    def as_dict(self) -> dict:
        return {"text": self.text, "categorical": self.categorical, "numeric": self.numeric,
                "subword_text": self.subword_text, "ngram_max": self.ngram_max, "min_df": self.min_df,
                "max_df": self.max_df,
                "vocab_size": self.vocab_size, "hash_features": self.hash_features,
                "numeric_bins": self.numeric_bins}


def _term_stages(col: str, spec: FeatureSpec) -> tuple[list, str]:
    tok = RegexTokenizer(inputCol=f"{col}__s", outputCol=f"{col}__w", pattern=WORD_PATTERN, gaps=False,
                         minTokenLength=2)
    stages: list = [tok]
    terms = f"{col}__w"
    if spec.ngram_max >= 2:
        stages.append(NGram(n=2, inputCol=f"{col}__w", outputCol=f"{col}__b"))
        stages.append(SQLTransformer(statement=f"SELECT *, concat(`{col}__w`, `{col}__b`) AS `{col}__t` "
                                               f"FROM __THIS__"))
        terms = f"{col}__t"
    return stages, terms


def _text_stages(col: str, spec: FeatureSpec) -> tuple[list, str]:
    stages, terms = _term_stages(col, spec)
    return stages + [TermWeights(terms, f"{col}__v", spec.min_df, spec.max_df, spec.vocab_size)], f"{col}__v"


def _cleaned(texts: list[str]) -> SQLTransformer:
    cleaned = ", ".join(f"coalesce(cast(`{c}` AS STRING), '') AS `{c}__s`" for c in texts)
    return SQLTransformer(statement=f"SELECT *, {cleaned} FROM __THIS__")


def count_terms(rows: DataFrame, label: str, spec: FeatureSpec, folds: list[int]) -> FoldTerms:
    """The terms of the spec's text columns, counted once for fits on all but one fold (column `fold`)."""
    stages, terms = [_cleaned(spec.text)], {}
    for c in spec.text:
        more, terms[c] = _term_stages(c, spec)
        stages += more
    listed = PipelineModel(stages).transform(rows).select(*rows.columns, *terms.values())
    return fold_terms(listed, terms, folds, spec.min_df, spec.max_df, spec.vocab_size, F.col(label).isNotNull())


def subword_terms_sql(col: str) -> str:
    """SQL for word 1-2-grams plus character 3-6-grams of each <word>."""
    words = f"`{col}__w`"
    pieces = [words,
              f"transform(sequence(1, greatest(size({words}) - 1, 1)), "
              f"i -> concat(try_element_at({words}, i), ' ', try_element_at({words}, i + 1)))"]
    for n in range(3, 7):
        pieces.append(
            f"flatten(transform({words}, w -> filter(transform(sequence(1, length(w) + 2), "
            f"i -> substring(concat('<', w, '>'), i, {n})), s -> length(s) = {n})))")
    return f"filter(concat({', '.join(pieces)}), t -> t IS NOT NULL)"


def _subword_stages(col: str, spec: FeatureSpec) -> tuple[list, str]:
    tok = RegexTokenizer(inputCol=f"{col}__s", outputCol=f"{col}__w", pattern=WORD_PATTERN, gaps=False,
                         minTokenLength=2)
    sub = SQLTransformer(statement=f"SELECT *, {subword_terms_sql(col)} AS `{col}__t` FROM __THIS__")
    hashed = HashingTF(inputCol=f"{col}__t", outputCol=f"{col}__v", numFeatures=spec.hash_features)
    return [tok, sub, hashed], f"{col}__v"


def feature_stages(spec: FeatureSpec, known: CountWeights | None = None) -> list:
    """Stages that turn the spec's columns into one `features` vector; `known` gives the text features if they are learnt already."""
    text = [] if known else spec.text
    stages: list = [known, VectorSizeHint(inputCol=known.getOutputCol(), size=sum(known.widths), handleInvalid="optimistic")] if known else []
    if text + spec.subword_text:
        stages.append(_cleaned(text + spec.subword_text))
    vectors = [known.getOutputCol()] if known else []
    for c in text:
        s, out = _text_stages(c, spec)
        stages += s
        vectors.append(out)
    for c in spec.subword_text:
        s, out = _subword_stages(c, spec)
        stages += s
        vectors.append(out)
    if spec.categorical:
        cats = ", ".join(f"CASE WHEN trim(cast(`{c}` AS STRING)) = '' OR `{c}` IS NULL THEN '(missing)' "
                         f"ELSE cast(`{c}` AS STRING) END AS `{c}__s`" for c in spec.categorical)
        stages.append(SQLTransformer(statement=f"SELECT *, {cats} FROM __THIS__"))
        # Unseen values get the index after the last seen one, which is the
        # category the encoder drops, so their one-hot block is all zero.
        stages.append(StringIndexer(inputCols=[f"{c}__s" for c in spec.categorical],
                                    outputCols=[f"{c}__i" for c in spec.categorical], handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=[f"{c}__i" for c in spec.categorical],
                                    outputCols=[f"{c}__v" for c in spec.categorical], dropLast=True))
        vectors += [f"{c}__v" for c in spec.categorical]
    if spec.numeric:
        nums = ", ".join(f"cast(`{c}` AS DOUBLE) AS `{c}__d`" for c in spec.numeric)
        stages.append(SQLTransformer(statement=f"SELECT *, {nums} FROM __THIS__"))
        stages.append(Imputer(inputCols=[f"{c}__d" for c in spec.numeric],
                              outputCols=[f"{c}__m" for c in spec.numeric], strategy="median"))
        if spec.numeric_bins:
            stages.append(QuantileDiscretizer(inputCols=[f"{c}__m" for c in spec.numeric],
                                              outputCols=[f"{c}__q" for c in spec.numeric],
                                              numBuckets=spec.numeric_bins, handleInvalid="keep"))
            stages.append(OneHotEncoder(inputCols=[f"{c}__q" for c in spec.numeric],
                                        outputCols=[f"{c}__b1" for c in spec.numeric], dropLast=False))
            vectors += [f"{c}__b1" for c in spec.numeric]
        else:
            vectors += [f"{c}__m" for c in spec.numeric]
    stages.append(VectorAssembler(inputCols=vectors, outputCol="features", handleInvalid="keep"))
    return stages


def fitted_features(train: DataFrame, spec: FeatureSpec, known: CountWeights | None = None) -> PipelineModel:
    """The feature stages, fitted on `train`, without pipelines inside the pipeline."""
    fitted = Pipeline(stages=feature_stages(spec, known)).fit(train).stages
    return PipelineModel([part for st in fitted for part in (st.stages if isinstance(st, PipelineModel) else [st])])


def feature_names(model: PipelineModel, spec: FeatureSpec) -> list[str]:
    """Names of the assembled feature slots, in vector order."""
    names: list[str] = []
    vocabularies = {st.getOutputCol(): st.vocabulary for st in model.stages if isinstance(st, CountVectorizerModel)}
    for c in spec.text:
        names += [f"{c}:{t}" for t in vocabularies[f"{c}__v_counts"]]
    for c in spec.subword_text:
        names += [f"{c}:hash{i}" for i in range(spec.hash_features)]
    for st in model.stages:
        if hasattr(st, "labelsArray") and st.hasParam("inputCols") and spec.categorical \
                and st.getInputCols() == [f"{c}__s" for c in spec.categorical]:
            for c, labels in zip(spec.categorical, st.labelsArray):
                names += [f"{c}={v}" for v in labels]
    names += list(spec.numeric)
    return names


# ------------------------------------------------------------------ estimators

def estimator(model: str, params: dict, n_train: int):
    """The Spark ML estimator behind a model name, or the setting of a margin model.

    C follows the usual SVM convention (objective C * sum of losses + |w|^2 / 2),
    which is regParam = 1 / (n * C) in Spark's mean-loss form; alpha is the
    per-example penalty of a stochastic-gradient linear model and maps to
    regParam directly. Softmax models are penalised as Spark's own, on standardised features."""
    weighted = model.endswith("(balanced)")
    weight = {"weightCol": WEIGHT} if weighted else {}
    iters = int(params.get("max_iter", 50))
    if model in ("Linear SVC", "Linear SVC (balanced)"):
        return Linear("squared hinge", 1.0 / (n_train * float(params.get("C", 1.0))), balanced=weighted)
    if model == "SGD Hinge":
        return Linear("hinge", float(params.get("alpha", 1e-4)))
    if model == "SGD Log Loss":
        return Linear("softmax", float(params.get("alpha", 1e-4)), standardised=True)
    if model == "Logistic Regression (balanced)":
        return Linear("softmax", 1.0 / (n_train * float(params.get("C", 1.0))), balanced=True, standardised=True)
    if model == "Complement Naive Bayes":
        return NaiveBayes(modelType="complement", smoothing=float(params.get("alpha", 1.0)))
    if model == "Ngram Softmax":
        return LogisticRegression(family="multinomial", regParam=float(params.get("alpha", 1e-5)),
                                  maxIter=iters, tol=1e-5)
    if model == "Random Forest (balanced)":
        return RandomForestClassifier(numTrees=int(params.get("trees", 60)),
                                      maxDepth=int(params.get("max_depth", 14)),
                                      featureSubsetStrategy="sqrt", seed=int(params.get("seed", 42)),
                                      minInstancesPerNode=1, subsamplingRate=0.9, **weight)
    raise ValueError(f"unknown model {model!r}")


def linear_model(spark: SparkSession, weights: np.ndarray, intercepts: np.ndarray) -> LogisticRegressionModel:
    """One-vs-rest weights as a model that Spark can save: the class with the largest score is predicted, as softmax
    orders the scores alike."""
    context = spark.sparkContext
    model = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel", f"linear_{uuid.uuid4().hex[:12]}",
        _py2java(context, DenseMatrix(*weights.shape, weights.ravel(), True)),
        _py2java(context, Vectors.dense(intercepts)), len(intercepts), True)
    return model.setFeaturesCol("features")


def steps_for(models: list[tuple[str, dict]]) -> int:
    """Steps of a common fit: 30 for margin models; softmax models take `max_iter`, 50 if not given."""
    return max([30, *(int(params.get("max_iter", 50)) for name, params in models if name in PROBABILISTIC_MODELS)])


def fit_estimator(est, matrix: DataFrame, classes: int, steps: int = 30):
    """Fit an estimator, or a margin model in `steps` steps, on the columns features, label index and weight."""
    if isinstance(est, Linear):
        return linear_model(matrix.sparkSession, *fit_linear(matrix, LABEL_INDEX, WEIGHT, classes, [est], steps)[0])
    return est.setFeaturesCol("features").setLabelCol(LABEL_INDEX).fit(matrix)


def signature(model: str, spec: FeatureSpec, params: dict) -> str:
    """Short stable hash of everything that defines a fitted configuration."""
    text = json.dumps({"model": model, "features": spec.as_dict(), "params": params}, sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def with_balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """Adds weight = n / (k * n_c) computed from `train` itself (a small
    per-class table, broadcast back)."""
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = per.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = per.crossJoin(tot).select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias(WEIGHT))
    return train.join(F.broadcast(w), label)


@dataclass
class Fitted:
    model_name: str
    spec: FeatureSpec
    params: dict
    pipeline: PipelineModel
    fit_seconds: float

    @property
    def signature(self) -> str:
        return signature(self.model_name, self.spec, self.params)


def fit(train: DataFrame, label: str, model: str, spec: FeatureSpec, params: dict | None = None) -> Fitted:
    """Fit label index, features and estimator on `train` only. The returned
    pipeline needs no label column, so it scores any row.

    The feature matrix is written once and cached, so the estimator's many
    passes (one per optimiser iteration and class) read vectors instead of
    re-tokenising the text."""
    params = dict(params or {})
    train = train.where(F.col(label).isNotNull())
    train = with_balanced_weights(train, label)
    start = time.perf_counter()
    label_model = StringIndexer(inputCol=label, outputCol=LABEL_INDEX, stringOrderType="alphabetAsc").fit(train)
    feats = fitted_features(train, spec)
    matrix = stage(feats.transform(label_model.transform(train)).select("features", LABEL_INDEX, WEIGHT), "classifiers", "matrix").cache()
    n_train = matrix.count()
    fitted = fit_estimator(estimator(model, params, n_train), matrix, len(label_model.labels), steps_for([(model, params)]))
    matrix.unpersist()
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=label_model.labels)
    pipe = PipelineModel(stages=feats.stages + [fitted, back])
    return Fitted(model, spec, params, pipe, time.perf_counter() - start)


def fit_features(train: DataFrame, label: str, spec: FeatureSpec,
                 known: CountWeights | None = None) -> tuple[PipelineModel, list[str], DataFrame]:
    """Features and label index fitted on `train`; returns the feature model,
    the labels and the written, cached training matrix (features, label
    index, weight), for fitting several estimators on the same features.
    `known` gives the text features if they are learnt already."""
    train = train.where(F.col(label).isNotNull())
    label_model = StringIndexer(inputCol=label, outputCol=LABEL_INDEX, stringOrderType="alphabetAsc").fit(train)
    feats = fitted_features(train, spec, known)
    matrix = stage(feats.transform(label_model.transform(with_balanced_weights(train, label))).select("features", LABEL_INDEX, WEIGHT),
                   "classifiers", "matrix")
    # Every optimiser step is a job over the matrix, and each of its tasks hands on a gradient as large as the model. So
    # there are as many tasks of equal size as run at once, and more only for many rows.
    rows, cores = matrix.count(), train.sparkSession.sparkContext.defaultParallelism
    matrix = (matrix.repartition(cores * min(4, max(1, round(rows / 100_000 / cores)))) if rows >= 100_000 else matrix.coalesce(4)).cache()
    return feats, list(label_model.labels), matrix


def fit_on_matrix(feats: PipelineModel, labels: list[str], matrix: DataFrame, model: str, spec: FeatureSpec,
                  params: dict | None = None) -> Fitted:
    return fit_all_on_matrix(feats, labels, matrix, [(model, params or {})], spec)[0]


def fit_all_on_matrix(feats: PipelineModel, labels: list[str], matrix: DataFrame, models: list[tuple[str, dict]],
                      spec: FeatureSpec) -> list[Fitted]:
    """Each model fitted on the same features. All margin models share their passes over the matrix, so each of them
    reports the seconds of all."""
    n, spark = matrix.count(), matrix.sparkSession
    settings = [estimator(m, p, n) for m, p in models]
    linear = [i for i, est in enumerate(settings) if isinstance(est, Linear)]
    found, seconds = {}, {}
    start = time.perf_counter()
    if linear:
        fits = fit_linear(matrix, LABEL_INDEX, WEIGHT, len(labels), [settings[i] for i in linear], steps_for([models[i] for i in linear]))
        found = {i: linear_model(spark, *fit) for i, fit in zip(linear, fits)}
        seconds = dict.fromkeys(linear, time.perf_counter() - start)
    for i, est in enumerate(settings):
        if i not in found:
            start = time.perf_counter()
            found[i] = fit_estimator(est, matrix, len(labels))
            seconds[i] = time.perf_counter() - start
    back = lambda: IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return [Fitted(m, spec, dict(p), PipelineModel(stages=feats.stages + [found[i], back()]), seconds[i])
            for i, (m, p) in enumerate(models)]


def fit_together(train: DataFrame, label: str, model: str, spec: FeatureSpec, params: dict | None = None) -> Fitted:
    """fit_features and fit_on_matrix for a single model."""
    feats, labels, matrix = fit_features(train, label, spec)
    fitted = fit_on_matrix(feats, labels, matrix, model, spec, params)
    matrix.unpersist()
    return fitted


def predict(pipeline: PipelineModel | Transformer, rows: DataFrame, model_name: str, keep: list[str]) -> DataFrame:
    """keep columns + predicted + confidence (highest class probability for
    probabilistic models, NULL for margin models)."""
    scored = pipeline.transform(rows.drop(LABEL_INDEX, WEIGHT))
    if model_name in PROBABILISTIC_MODELS and "probability" in scored.columns:
        conf = F.array_max(vector_to_array("probability"))
    else:
        conf = F.lit(None).cast("double")
    return scored.select(*keep, "predicted", conf.alias("confidence"))


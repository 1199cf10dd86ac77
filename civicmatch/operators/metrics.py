"""Multi-class metrics from confusion counts: accuracy, macro / weighted F1,
balanced accuracy, per-class report, long confusion matrix, weighted voting.

Everything is computed from (group, true, predicted) counts, so a model's
predictions are aggregated map-side once and never gathered in one task.
Macro-F1 averages over labels in true ∪ predicted; balanced accuracy averages
recall over true labels only; a zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, group: str, truth: str, pred: str) -> DataFrame:
    """(group, true_label, predicted_label, count) over labelled rows."""
    return (df.groupBy(F.col(group).alias("group"), F.col(truth).alias("true_label"),
                       F.col(pred).alias("predicted_label"))
            .agg(F.count(F.lit(1)).alias("count")))


def label_stats(conf: DataFrame) -> DataFrame:
    """Per (group, label in true ∪ predicted): tp, predicted, support, precision,
    recall, f1."""
    true_side = conf.groupBy("group", F.col("true_label").alias("label")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("true_label") == F.col("predicted_label"), F.col("count")).otherwise(0)).alias("tp"))
    pred_side = conf.groupBy("group", F.col("predicted_label").alias("label")).agg(
        F.sum("count").alias("predicted"))
    s = true_side.join(pred_side, ["group", "label"], "full").select(
        "group", "label",
        F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("predicted", F.lit(0)).alias("predicted"),
        F.coalesce("support", F.lit(0)).alias("support"))
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    s = s.withColumns({"precision": precision, "recall": recall})
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return s.withColumn("f1", f1)


def summary_metrics(stats: DataFrame) -> DataFrame:
    """Per group: n, accuracy, macro_f1, weighted_f1, balanced_accuracy."""
    return stats.groupBy("group").agg(
        F.sum("support").cast("bigint").alias("n"),
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
        F.avg(F.when(F.col("support") > 0, F.col("recall"))).alias("balanced_accuracy"),
    )


class MacroF1Evaluator(Evaluator):
    """Macro-F1 of a model's predictions, by which Spark's own cross-validation can choose models.

    Rows without a label don't count; without any other row the value is 0.
    """

    def __init__(self, label: str = "label", prediction: str = "prediction"):
        super().__init__()
        self.label, self.prediction = label, prediction

    def _evaluate(self, dataset: DataFrame) -> float:
        rows = dataset.where(F.col(self.label).isNotNull()).select(F.lit("").alias("group"), self.label, self.prediction)
        found = summary_metrics(label_stats(confusion_counts(rows, "group", self.label, self.prediction))).first()
        return found["macro_f1"] if found else 0.0


def report(stats: DataFrame) -> DataFrame:
    """Per-label rows plus 'accuracy', 'macro avg' and 'weighted avg' rows."""
    per_label = stats.select("group", "label", "precision", "recall", F.col("f1").alias("f1_score"),
                             F.col("support").cast("double").alias("support"))
    agg = stats.groupBy("group").agg(
        F.sum("support").alias("n"), F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.col("tp") / F.col("n")
    rows = agg.select("group", F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1_score"), F.col("n").cast("double").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1_score"), F.col("n").cast("double").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), (F.col("wp") / F.col("n")).alias("precision"),
                 (F.col("wr") / F.col("n")).alias("recall"), (F.col("wf") / F.col("n")).alias("f1_score"),
                 F.col("n").cast("double").alias("support")),
    )).alias("r")).select("group", "r.*")
    return per_label.unionByName(rows)


def confusion_long(conf: DataFrame) -> DataFrame:
    """Every (true, predicted) pair of a group's label set with its count, 0
    included. The label set of a group is bounded by the number of classes,
    so its k x k grid is built from one sorted array per group."""
    labels = (conf.select("group", F.explode(F.array("true_label", "predicted_label")).alias("label"))
              .groupBy("group").agg(F.array_sort(F.collect_set("label")).alias("labels")))
    grid = labels.select("group", F.explode("labels").alias("true_label"), "labels") \
        .select("group", "true_label", F.explode("labels").alias("predicted_label"))
    return (grid.join(conf, ["group", "true_label", "predicted_label"], "left")
            .select("group", "true_label", "predicted_label",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def worst(report_rows: DataFrame, k: int = 10) -> DataFrame:
    per_label = report_rows.where(~F.col("label").isin("accuracy", "macro avg", "weighted avg"))
    w = Window.partitionBy("group").orderBy(F.asc("f1_score"), F.asc("support"), F.asc("label"))
    return (per_label.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("group", F.col("position").cast("int").alias("position"), "label", "f1_score", "support"))


def weighted_vote(units: DataFrame, weights: dict[str, float], key: str, voter: str, pred: str) -> DataFrame:
    """Per key: label with the largest summed voter weight (ties to the
    smallest label), its score and the number of voters present."""
    spark = units.sparkSession
    w = spark.createDataFrame([(m, float(x)) for m, x in weights.items()], f"{voter} string, weight double")
    voted = units.join(F.broadcast(w), voter)
    scores = voted.groupBy(key, pred).agg(F.sum("weight").alias("score"))
    best = scores.groupBy(key).agg(
        F.min_by(F.struct(F.col(pred).alias("voted"), F.col("score").alias("votes")),
                 F.struct((-F.col("score")).alias("s"), F.col(pred).alias("p"))).alias("b"))
    voters = voted.groupBy(key).agg(F.count_distinct(voter).cast("int").alias("voters"))
    return best.join(voters, key).select(key, "b.voted", "b.votes", "voters")


def label_union(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    return a.select(*columns).unionByName(b.select(*columns)).distinct()

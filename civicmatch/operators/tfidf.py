"""Word 1-2-gram TF-IDF, as (doc, term, weight) rows and as stages of a Spark ML pipeline.

weight = (1 + ln tf) * (ln((1 + n) / (1 + df)) + 1), L2-normalised per doc;
tokens are lower-cased runs of two or more Unicode word characters. The
vocabulary is capped (max_terms), so it is a table of bounded size that the
document side can be joined against by broadcast. Both forms give the same weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmatch.session import stage

TOKEN_RE = "(?U)\\w\\w+"


def word_terms(docs: DataFrame, text: str, doc: str = "row_id") -> DataFrame:
    """(doc, other columns..., term, tf) for unigrams and adjacent bigrams."""
    tokens = F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_RE), 0)
    bigrams = F.transform(F.sequence(F.lit(1), F.size("_t") - 1),
                          lambda i: F.concat(F.element_at("_t", i), F.lit(" "), F.element_at("_t", i + 1)))
    keep = [c for c in docs.columns if c != text]
    with_t = docs.select(*keep, tokens.alias("_t"))
    terms = with_t.select(*keep, F.explode(F.concat(
        "_t", F.when(F.size("_t") > 1, bigrams).otherwise(F.array().cast("array<string>")))).alias("term"))
    return terms.groupBy(*keep, "term").agg(F.count(F.lit(1)).alias("tf"))


def pick_terms(stats: DataFrame, n: int, min_df: int, max_df: float, max_terms: int | None) -> DataFrame:
    """Terms of (term, df, total) with min_df <= df <= max_df * n (n = training documents, empty ones included), at
    most max_terms by total count (ties by term), None for all; columns term, df, idf, n."""
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= max_df * n))
    if max_terms is not None:
        kept = kept.orderBy(F.desc("total"), F.asc("term")).limit(max_terms)
    return kept.select("term", "df", (F.log(F.lit(1.0 + n) / (1 + F.col("df"))) + 1).alias("idf"), F.lit(n).alias("n"))


def fit_vocabulary(train_terms: DataFrame, n: int, min_df: int, max_df: float, max_terms: int | None) -> DataFrame:
    """pick_terms over (doc, term, tf) rows."""
    stats = train_terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    return pick_terms(stats, n, min_df, max_df, max_terms)


def tfidf_long(terms: DataFrame, vocab: DataFrame, doc: str = "row_id", bounded: bool = True) -> DataFrame:
    """(doc, term, weight) with non-zero weight, unit length per doc. A vocabulary without a bound isn't broadcast by force."""
    known = vocab.select("term", "idf")
    w = terms.join(F.broadcast(known) if bounded else known, "term") \
        .select(doc, "term", ((1 + F.log("tf")) * F.col("idf")).alias("raw"))
    norms = w.groupBy(doc).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("_norm"))
    return w.join(norms, doc).where(F.col("_norm") > 0) \
        .select(doc, "term", (F.col("raw") / F.col("_norm")).alias("weight"))


class LogCounts(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each term count in a sparse vector by one plus its natural logarithm."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        @F.arrow_udf(VectorUDT())
        def damped(counts: pa.Array) -> pa.Array:
            fields = {f.name: counts.field(f.name) for f in counts.type}
            sizes = fields["values"].value_lengths().to_numpy(zero_copy_only=False)
            logs = pa.array(1 + np.log(fields["values"].flatten().to_numpy()))
            fields["values"] = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), logs)
            return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

        return dataset.withColumn(self.getOutputCol(), damped(self.getInputCol()))


class TermWeights(Estimator):
    """Learns the vocabulary of a column of term lists, and gives each list its TF-IDF weights at unit length."""

    def __init__(self, terms: str, output: str, min_df: int, max_df: float, max_terms: int | None):
        super().__init__()
        self.terms, self.output = terms, output
        self.rule = min_df, max_df, max_terms

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        seen = lambda terms, df, total: F.transform(terms, lambda t: F.struct(
            t.alias("term"), F.lit(df).alias("df"), F.lit(total).alias("total")))
        each = F.explode(F.concat(seen(F.array_distinct(self.terms), 1, 0), seen(F.col(self.terms), 0, 1))).alias("s")
        stats = dataset.select(each).groupBy("s.term").agg(F.sum("s.df").alias("df"), F.sum("s.total").alias("total"))
        # Without any term, one that no text holds keeps the vector from being empty.
        found = pick_terms(stats, dataset.count(), *self.rule).select("term", "idf").orderBy("term").collect() or [("", 1.0)]
        counts, logs, raw = (f"{self.output}_{step}" for step in ("counts", "logs", "raw"))
        return PipelineModel([
            CountVectorizerModel.from_vocabulary([r[0] for r in found], inputCol=self.terms, outputCol=counts),
            LogCounts()._set(inputCol=counts, outputCol=logs),
            ElementwiseProduct(scalingVec=Vectors.dense([r[1] for r in found]), inputCol=logs, outputCol=raw),
            Normalizer(inputCol=raw, outputCol=self.output, p=2.0)])


class CountWeights(Transformer, HasInputCols, HasOutputCol):
    """TF-IDF weights from columns of term counts, each at unit length, side by side in one vector.

    `scales` has the inverse document frequency of every counted term for each column. Terms with 0 get no place.
    """

    def __init__(self, columns: list[str], scales: list[np.ndarray], output: str):
        super().__init__()
        self._set(inputCols=columns, outputCol=output)
        self.scales = scales
        # Without any term, an empty place keeps the vector from being empty.
        self.widths = [max(1, np.count_nonzero(scale)) for scale in scales]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scales, starts = self.scales, np.r_[0, np.cumsum(self.widths)]

        @F.arrow_udf(VectorUDT())
        def weighted(columns: pa.Array) -> pa.Array:
            n, parts = len(columns), []
            for i, scale in enumerate(scales):
                counts = columns.field(i)
                sizes = counts.field("values").value_lengths().to_numpy(zero_copy_only=False)
                row, term = np.repeat(np.arange(n), sizes), counts.field("indices").flatten().to_numpy()
                known = scale[term] > 0
                row, term = row[known], term[known]
                weight = (1 + np.log(counts.field("values").flatten().to_numpy()[known])) * scale[term]
                weight /= np.sqrt(np.bincount(row, weight ** 2, n))[row]
                parts.append((row, (np.cumsum(scale > 0) - 1)[term] + starts[i], weight))
            row, place, weight = map(np.concatenate, zip(*parts))
            order = np.argsort(row, kind="stable")
            ends = pa.array(np.r_[0, np.cumsum(np.bincount(row, minlength=n))], pa.int32())
            return pa.StructArray.from_arrays(
                [pa.array(np.zeros(n), pa.int8()), pa.array(np.full(n, starts[-1]), pa.int32()),
                 pa.ListArray.from_arrays(ends, pa.array(place[order], pa.int32())), pa.ListArray.from_arrays(ends, pa.array(weight[order]))],
                names=["type", "size", "indices", "values"])

        return dataset.withColumn(self.getOutputCol(), weighted(F.struct(*self.getInputCols())))


@dataclass
class FoldTerms:
    """Rows with the term counts of their texts, and what the vocabulary of each column is without each fold."""
    rows: DataFrame
    scales: dict[tuple[int, str], np.ndarray]

    def without(self, fold: int, columns: list[str]) -> CountWeights:
        """The weights that TermWeights learns from the rows of all other folds."""
        return CountWeights([f"{c}__n" for c in columns], [self.scales[fold, c] for c in columns], "texts__v")


def fold_terms(rows: DataFrame, terms: dict[str, str], folds: list[int], min_df: int, max_df: float, max_terms: int | None,
               learnt: Column) -> FoldTerms:
    """Counts the terms of every row once for all folds.

    `terms` names the column of term lists of each text column. The statistics of all rows but those of one fold are the sums
    over the other folds, of rows where `learnt` is true.
    """
    listed = lambda c, values, df, total: F.transform(values, lambda t: F.struct(
        F.lit(c).alias("text"), t.alias("term"), F.lit(df).alias("df"), F.lit(total).alias("total")))
    each = F.explode(F.concat(*(part for c, found in terms.items() for part in (
        listed(c, F.array_distinct(found), 1, 0), listed(c, F.col(found), 0, 1)))))
    used = rows.where(learnt & F.col("fold").isin(folds))
    sums = [F.sum(F.when(F.col("fold") != f, F.col(f"s.{part}")).otherwise(0)).alias(f"{part}{f}") for f in folds for part in ("df", "total")]
    stats = used.select("fold", each.alias("s")).groupBy("s.text", "s.term").agg(*sums)
    stats = stage(stats.where(F.greatest(*(F.col(f"df{f}") for f in folds)) >= min_df), "fold_terms", "statistics")
    sizes = {r["fold"]: r["count"] for r in used.groupBy("fold").count().collect()}
    found = {}
    for c in terms:
        for f in folds:
            mine = stats.where(F.col("text") == c).select("term", F.col(f"df{f}").alias("df"), F.col(f"total{f}").alias("total"))
            picked = pick_terms(mine, sum(n for g, n in sizes.items() if g != f), min_df, max_df, max_terms).select("term", "idf").toArrow()
            found[f, c] = dict(zip(picked["term"].to_pylist(), picked["idf"].to_pylist()))
    scales, counters = {}, []
    for c, column in terms.items():
        vocabulary = sorted(set().union(*(found[f, c] for f in folds))) or [""]
        scales |= {(f, c): np.array([found[f, c].get(t, 0.0) for t in vocabulary]) for f in folds}
        counters.append(CountVectorizerModel.from_vocabulary(vocabulary, inputCol=column, outputCol=f"{c}__n"))
    counted = PipelineModel(counters).transform(rows).drop(*terms.values())
    return FoldTerms(stage(counted, "fold_terms", "counts"), scales)

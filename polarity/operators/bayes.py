"""Multinomial Naive Bayes over hashed features, with models stored as tables.

Fitting is one aggregation per class and bucket with map-side combine, so the
shuffle is bounded by classes x buckets whatever the corpus size. The model
is two tables:

* classes: label, n_docs, log_prior = ln((N_c + l) / (N + K l))
* weights: label, bucket, log_prob = ln((S_cj + l) / (T_c + V l)), one row for
  every bucket 0..V-1, used or not.

For scoring, a model with an array of log likelihoods per class is packed once
into array constants (:class:`PackedModel`). Scoring is then a map-only pass:
every row looks up its bucket occurrences in the arrays, so no shuffle and no
join is needed, in batch and on streams alike. Models of 2^20 word buckets are
stored sparsely and scored by :func:`score_sparse`, a join on bucket.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fit_weighted_nb(docs: DataFrame, weights: DataFrame, num_features: int,
                    smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Fit from per-document weights (e.g. TF-IDF).

    ``docs`` has one row per training document with ``label``; ``weights`` has
    label, bucket, weight rows. Returns classes (label, n_docs, log_prior,
    log_unseen) and a *sparse* weights table holding only observed buckets.
    """
    class_docs = docs.groupBy("label").agg(F.count("*").alias("n_docs"))
    sums = weights.groupBy("label", "bucket").agg(F.sum("weight").cast("double").alias("s"))
    return weighted_nb_from_sums(class_docs, sums, num_features, smoothing)


def weighted_nb_from_sums(class_docs: DataFrame, sums: DataFrame, num_features: int,
                          smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """The model tables from class document counts and per-class bucket sums (label, bucket, s)."""
    lam = float(smoothing)
    classes = _classes_table(class_docs, sums, num_features, lam)
    observed = (sums.join(F.broadcast(classes.select("label", "t")), "label")
                .withColumn("log_prob", F.log((F.col("s") + lam) / (F.col("t") + num_features * lam)))
                .select("label", F.col("bucket").cast("int"), "log_prob"))
    return classes.drop("t"), observed


def _classes_table(class_docs: DataFrame, sums: DataFrame, num_features: int, lam: float) -> DataFrame:
    totals = sums.groupBy("label").agg(F.sum("s").alias("t"))
    every = Window.partitionBy()
    # classes has one row per label, so this window runs over K rows.
    return (class_docs.join(totals, "label", "left")
            .withColumn("t", F.coalesce(F.col("t"), F.lit(0.0)))
            .withColumn("n_all", F.sum("n_docs").over(every))
            .withColumn("k", F.count("*").over(every))
            .withColumn("log_prior", F.log((F.col("n_docs") + lam) / (F.col("n_all") + F.col("k") * lam)))
            .withColumn("log_unseen", F.log(F.lit(lam) / (F.col("t") + num_features * lam)))
            .select("label", F.col("n_docs").cast("bigint"), "log_prior", "log_unseen", "t"))


def best_label(scores: Column, labels: list[float]) -> Column:
    """The label of the highest score; ties go to the first."""
    return F.element_at(F.array(*[F.lit(float(x)) for x in labels]),
                        F.array_position(scores, F.array_max(scores)).cast("int"))


def _lookup_sum(table: Column):
    return lambda acc, b: acc + F.element_at(table, b + 1)


@dataclass
class PackedModel:
    """A bounded hashed Naive Bayes model held as constants for map-only scoring.

    ``labels`` ascend, so the first maximum is the lowest label.
    """

    labels: list[float]
    n_docs: list[int]
    log_priors: list[float]
    log_probs: list[list[float]]
    num_features: int
    smoothing: float
    feature_kind: str = "char_bigram"

    @classmethod
    def from_saved(cls, saved: DataFrame, model_id: int) -> "PackedModel":
        """Load and validate one model of a saved-models table.

        Fails when the model has no rows, two rows share a label, the settings
        differ between rows, or an array's length differs from num_features.
        """
        rows = saved.where(F.col("model_id") == F.lit(int(model_id))).collect()
        if not rows:
            raise ValueError(f"model {model_id} not found")
        labels = [r["label"] for r in rows]
        if len(set(labels)) != len(labels):
            raise ValueError(f"model {model_id} has two rows for one label")
        widths = {r["num_features"] for r in rows}
        kinds = {r["feature_kind"] for r in rows}
        smooth = {r["smoothing"] for r in rows}
        if len(widths) != 1 or len(kinds) != 1 or len(smooth) != 1:
            raise ValueError(f"model {model_id} has inconsistent settings")
        width = widths.pop()
        for r in rows:
            if r["log_likelihood"] is None or len(r["log_likelihood"]) != width:
                raise ValueError(f"model {model_id}: array length differs from num_features {width}")
        rows = sorted(rows, key=lambda r: r["label"])
        return cls([float(r["label"]) for r in rows], [int(r["n_docs"]) for r in rows],
                   [float(r["log_prior"]) for r in rows], [list(r["log_likelihood"]) for r in rows],
                   int(width), float(smooth.pop()), kinds.pop())

    def _array(self, values: list[float]) -> Column:
        # from_json of a literal is constant-folded into one array literal.
        return F.from_json(F.lit(json.dumps([float(v) for v in values])), "array<double>")

    def class_scores(self, buckets: Column) -> list[Column]:
        """Per class: log prior plus the log likelihood of every bucket occurrence."""
        out = []
        for prior, probs in zip(self.log_priors, self.log_probs):
            table = self._array(probs)
            out.append(F.lit(prior) + F.aggregate(buckets, F.lit(0.0), _lookup_sum(table)))
        return out

    def score(self, df: DataFrame, buckets_col: str = "buckets", with_posterior: bool = False) -> DataFrame:
        """Add ``scores`` (one per class, in label order) and ``prediction``.

        The highest score wins and ties go to the lowest label. With
        ``with_posterior`` also add ``probability``, the posterior of the
        predicted class, computed as 1 / sum(exp(s_k - s_max)) to avoid underflow.
        A model without classes predicts NULL.
        """
        if not self.labels:
            nothing = F.lit(None).cast("double")
            df = df.withColumn("scores", F.array().cast("array<double>")).withColumn("prediction", nothing)
            return df.withColumn("probability", nothing) if with_posterior else df
        scores = self.class_scores(F.col(buckets_col))
        df = df.withColumn("scores", F.array(*scores))
        df = df.withColumn("prediction", best_label(F.col("scores"), self.labels))
        if with_posterior:
            best = F.array_max("scores")
            total = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.exp(s - best))
            df = df.withColumn("probability", F.lit(1.0) / total)
        return df

    def to_rows(self) -> list[tuple]:
        """The model in saved-models layout, one tuple per class."""
        return [(lab, n, lp, probs, self.feature_kind, self.num_features, self.smoothing)
                for lab, n, lp, probs in zip(self.labels, self.n_docs, self.log_priors, self.log_probs)]


# Most log probabilities (buckets times classes) of a model that is sent to every executor: 64 MB.
BROADCAST_CELLS = 1 << 23


def score_sparse(rows: DataFrame, features: DataFrame, classes: DataFrame, weights: DataFrame,
                 key_cols: list[str], num_features: int) -> DataFrame:
    """Score rows against a wide model stored sparsely.

    ``features``: key_cols, bucket, weight (x_j). ``classes``: label, log_prior,
    log_unseen. ``weights``: label, bucket, log_prob for observed buckets only.
    Score_c = log_prior_c + sum_j x_j * log_prob_cj, where an unobserved bucket
    uses log_unseen_c. Rows without features score their priors. Adds
    ``prediction`` (ties to the lowest label) to ``rows``, whose keys must be
    unique; without classes it is NULL.

    The classes table (one row per class) is brought to the driver to shape
    one column per class. The weights are broadcast if buckets times classes
    are few enough, so that only one row per scored row is shuffled; wider
    models are joined on bucket.
    """
    cls_rows = sorted(classes.select("label", "log_prior", "log_unseen").collect(), key=lambda r: r["label"])
    if not cls_rows:
        return rows.withColumn("scores", F.array().cast("array<double>")).withColumn("prediction", F.lit(None).cast("double"))
    labels = [float(r["label"]) for r in cls_rows]
    wide = weights.groupBy("bucket").agg(*[
        F.max(F.when(F.col("label") == F.lit(lab), F.col("log_prob"))).alias(f"_lp{i}")
        for i, lab in enumerate(labels)])
    if num_features * len(labels) <= BROADCAST_CELLS:
        wide = F.broadcast(wide)
    others = [c for c in rows.columns if c not in key_cols]
    # The rows themselves come along without a bucket, so that rows without features count.
    marked = features.select(*key_cols, "bucket", "weight").unionByName(rows, allowMissingColumns=True)
    scored = marked.join(wide, "bucket", "left").groupBy(*key_cols).agg(*[F.max(c).alias(c) for c in others], *[
        F.sum(F.col("weight") * F.coalesce(F.col(f"_lp{i}"), F.lit(cls_rows[i]["log_unseen"]))).alias(f"_s{i}")
        for i in range(len(labels))])
    s = [F.lit(cls_rows[i]["log_prior"]) + F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) for i in range(len(labels))]
    scored = scored.withColumn("scores", F.array(*s))
    return (scored.withColumn("prediction", best_label(F.col("scores"), labels))
            .drop(*[f"_s{i}" for i in range(len(labels))]))


def log_or_neg_inf(x: Column) -> Column:
    """Natural log, with ln(0) as -infinity rather than NULL."""
    return F.when(x > 0, F.log(x)).otherwise(F.lit(-math.inf))


DOC_MARKER = -1


def hashed_nb_stats(train: DataFrame, buckets_col: str = "buckets", group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Sufficient statistics of a hashed Naive Bayes model, or of one per group, in one aggregation.

    Returns ``group_cols``, label, bucket, s: the occurrences of every bucket per class, plus
    one row per class with bucket -1 whose s is the number of documents (each
    document contributes one marker, so documents without buckets count).
    Partial aggregation bounds the shuffle by classes x buckets.
    """
    marked = F.concat(F.array(F.lit(DOC_MARKER)), F.col(buckets_col))
    return (train.select(*group_cols, "label", F.explode_outer(marked).alias("bucket"))
            .groupBy(*group_cols, "label", "bucket").agg(F.count("*").alias("s")))


def collect_stats(stats: DataFrame, group_cols: tuple[str, ...] = ()) -> dict:
    """Fetch statistics grouped per class (and ``group_cols``); bounded by classes x buckets.

    Returns {(group values..., label): {bucket: s}}.
    """
    keys = [*group_cols, "label"]
    # One row per class (and group), each holding at most one cell per bucket.
    rows = stats.groupBy(*keys).agg(F.collect_list(F.struct("bucket", "s")).alias("cells")).collect()
    return {tuple(r[c] for c in keys): {int(c["bucket"]): float(c["s"]) for c in r["cells"]} for r in rows}


def pack_models(stats: dict, num_features: int, smoothings: list[float],
                feature_kind: str = "char_bigram", group: tuple = ()) -> list[PackedModel]:
    """One packed model per smoothing value from collected statistics of one group."""
    labels = sorted(k[-1] for k in stats if k[:-1] == group)
    counts, n_docs = [], []
    for lab in labels:
        cells = stats[(*group, lab)]
        n_docs.append(int(cells.get(DOC_MARKER, 0)))
        row = [0.0] * num_features
        for b, c in cells.items():
            if b != DOC_MARKER:
                row[b] += c
        counts.append(row)
    n_all = float(sum(n_docs))
    k = len(labels)
    models: list[PackedModel] = []
    for lam in smoothings:
        lam = float(lam)
        priors = [math.log((n + lam) / (n_all + k * lam)) for n in n_docs]
        probs = []
        for row in counts:
            denom = sum(row) + num_features * lam
            probs.append([math.log((c + lam) / denom) if (c + lam) > 0 else -math.inf for c in row])
        models.append(PackedModel([float(x) for x in labels], n_docs, priors, probs, num_features, lam,
                                  feature_kind))
    return models

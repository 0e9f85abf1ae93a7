"""Naive Bayes with term counts and a per-class unknown-term probability.

For class c: S_ct = occurrences of term t in c's training documents,
T_c = all of c's term occurrences and V_c = distinct terms seen in c (the
vocabulary is per class). Then

* prior_c = N_c / N, unsmoothed;
* p_ct = (S_ct + 1) / (T_c + V_c + 1) for a seen term;
* unknown_c = 1 / (T_c + V_c + 1) for a term c never saw;
* score_c(d) = ln prior_c + sum over d's distinct terms of n_t ln p_ct.

A document is judged correct only when its own class scores strictly higher
than the other class; ties are wrong.

Everything is keyed by ``iteration`` so that all cross-validation rounds run
as one plan. The two classes are the folders: 0.0 (neg) and 1.0 (pos).
Scores are computed as ln prior_c + ln unknown_c * |d| + sum over seen terms
of n_t (ln p_ct - ln unknown_c), so the join to the model only touches terms
a class has seen and an empty document scores its prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.operators.bayes import log_or_neg_inf

CLASSES = (0.0, 1.0)


def class_grid(keys: DataFrame) -> DataFrame:
    """Every (iteration, label) pair for the two classes."""
    return keys.select("iteration", F.explode(F.array(*[F.lit(c) for c in CLASSES])).alias("label"))


def fit(train_hist: DataFrame, train_docs: DataFrame, rounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit per-round class tables and term probabilities.

    ``train_hist``: iteration, label, term, n (one row per training document
    and term, or pre-summed). ``train_docs``: iteration, label, one row per
    training document (empty ones included). ``rounds``: one row per iteration.

    Returns (classes: iteration, label, n_docs, prior, total_terms,
    distinct_terms, unknown_prob, log_prior, log_unknown) and
    (terms: iteration, label, term, s, prob).
    """
    term_sums = train_hist.groupBy("iteration", "label", "term").agg(F.sum("n").alias("s"))
    totals = term_sums.groupBy("iteration", "label").agg(
        F.sum("s").alias("total_terms"), F.count("*").alias("distinct_terms"))
    docs = train_docs.groupBy("iteration", "label").agg(F.count("*").alias("n_docs"))
    per_round = Window.partitionBy("iteration")
    # classes has two rows per round; the window runs over them.
    classes = (class_grid(rounds).join(docs, ["iteration", "label"], "left")
               .join(totals, ["iteration", "label"], "left")
               .fillna(0, ["n_docs", "total_terms", "distinct_terms"])
               .withColumn("n_all", F.sum("n_docs").over(per_round))
               .withColumn("prior", F.try_divide(F.col("n_docs").cast("double"), F.col("n_all")))
               .withColumn("unknown_prob", F.lit(1.0) / (F.col("total_terms") + F.col("distinct_terms") + 1))
               .withColumn("log_prior", log_or_neg_inf(F.coalesce(F.col("prior"), F.lit(0.0))))
               .withColumn("log_unknown", F.log("unknown_prob"))
               .drop("n_all"))
    terms = (term_sums.join(F.broadcast(classes.select("iteration", "label", "total_terms", "distinct_terms")),
                            ["iteration", "label"])
             .withColumn("prob", (F.col("s") + 1) / (F.col("total_terms") + F.col("distinct_terms") + 1))
             .select("iteration", "label", "term", "s", "prob"))
    return classes, terms


def scores(test_docs: DataFrame, test_hist: DataFrame, classes: DataFrame, terms: DataFrame,
           bounded_terms: bool = True) -> DataFrame:
    """Both class scores of every test document.

    ``test_docs``: iteration, path, label, length (bytes = term count).
    ``test_hist``: iteration, path, term, n. Returns test_docs plus score_0,
    score_1 (score of class 0.0 and 1.0).
    """
    cls = classes.groupBy("iteration").agg(*[
        F.max(F.when(F.col("label") == c, F.col(name))).alias(f"{name}_{i}")
        for i, c in enumerate(CLASSES) for name in ("log_prior", "log_unknown")])
    seen = (terms.join(F.broadcast(classes.select("iteration", "label", "log_unknown")), ["iteration", "label"])
            .withColumn("delta", F.log("prob") - F.col("log_unknown"))
            .groupBy("iteration", "term").agg(*[
                F.max(F.when(F.col("label") == c, F.col("delta"))).alias(f"delta_{i}")
                for i, c in enumerate(CLASSES)]))
    if bounded_terms:
        seen = F.broadcast(seen)
    contrib = (test_hist.join(seen, ["iteration", "term"])
               .groupBy("iteration", "path").agg(*[
                   F.sum(F.col("n") * F.coalesce(F.col(f"delta_{i}"), F.lit(0.0))).alias(f"c_{i}")
                   for i in range(len(CLASSES))]))
    out = test_docs.join(F.broadcast(cls), "iteration").join(contrib, ["iteration", "path"], "left")
    for i in range(len(CLASSES)):
        out = out.withColumn(f"score_{i}", F.col(f"log_prior_{i}") + F.col(f"log_unknown_{i}") * F.col("length")
                             + F.coalesce(F.col(f"c_{i}"), F.lit(0.0)))
    return out.drop(*[f"c_{i}" for i in range(len(CLASSES))],
                    *[f"{n}_{i}" for i in range(len(CLASSES)) for n in ("log_prior", "log_unknown")])


def strict_correct(scored: DataFrame) -> DataFrame:
    """Add own_score, best_other and correct (own strictly higher than the other class)."""
    own = F.when(F.col("label") == CLASSES[1], F.col("score_1")).otherwise(F.col("score_0"))
    other = F.when(F.col("label") == CLASSES[1], F.col("score_0")).otherwise(F.col("score_1"))
    return (scored.withColumn("own_score", own).withColumn("best_other", other)
            .withColumn("correct", F.coalesce(F.col("own_score") > F.col("best_other"), F.lit(False))))


def round_report(assignments: DataFrame, judged: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per round and class: n_train, n_test, n_correct (zeros for empty classes)."""
    train = (assignments.where(F.col("is_train")).groupBy("iteration", "label")
             .agg(F.count("*").alias("n_train")))
    test = (judged.groupBy("iteration", "label")
            .agg(F.count("*").alias("n_test"), F.count_if("correct").alias("n_correct")))
    return (class_grid(rounds).join(train, ["iteration", "label"], "left")
            .join(test, ["iteration", "label"], "left")
            .fillna(0, ["n_train", "n_test", "n_correct"])
            .select(F.col("iteration").cast("int"), "label", F.col("n_train").cast("bigint"),
                    F.col("n_test").cast("bigint"), F.col("n_correct").cast("bigint")))


def round_accuracy(report: DataFrame, round_col: str = "iteration") -> DataFrame:
    """Per round: totals and accuracy in percent, plus the unweighted mean accuracy.

    n_correct and accuracy are NULL when a class has no training document;
    accuracy is NULL without test documents. The mean skips NULL rounds.
    """
    per = (report.groupBy("iteration")
           .agg(F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"),
                F.sum("n_correct").alias("n_correct"), F.min("n_train").alias("_min_train")))
    n_correct = F.when(F.col("_min_train") > 0, F.col("n_correct"))
    acc = F.when(F.col("n_test") > 0, F.lit(100.0) * F.col("n_correct") / F.col("n_test"))
    # One row per round, so this window spans a handful of rows.
    return (per.withColumn("n_correct", n_correct).withColumn("accuracy", acc)
            .withColumn("mean_accuracy", F.avg("accuracy").over(Window.partitionBy()))
            .select(F.col("iteration").cast("int").alias(round_col), F.col("n_train").cast("bigint"),
                    F.col("n_test").cast("bigint"), F.col("n_correct").cast("bigint"),
                    "accuracy", "mean_accuracy"))

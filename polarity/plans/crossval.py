"""Pipeline C: byte-count Naive Bayes on the pos/neg folder corpus.

Documents are files directly under ``pos/`` and ``neg/``; every content byte
is a term. Byte histograms are computed once per document and reused by all
rounds; training sums, models and test scores are keyed by ``iteration`` so
the three (or k) rounds run as one plan rather than a driver loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polarity.operators import count_model
from polarity.operators.features import doc_term_counts as _doc_term_counts
from polarity.operators.features import byte_terms, exploded_counts, with_byte_counts
from polarity.operators.splits import contiguous_split as _contiguous_split
from polarity.operators.splits import fold_rotation as _fold_rotation
from polarity.operators.splits import kfold_assignments
from polarity.session import cut_lineage
from polarity.sources.folders import DEFAULT_ROOT, scan_labeled_folders as _scan
from polarity.sources.tables import read_review_files

ROUNDS = 3


def documents(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """The labeled documents of the folder corpus table."""
    return _scan(read_review_files(spark, data_dir), root)


def scan_labeled_folders(spark: SparkSession, data_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Documents directly under pos/ or neg/: path, label, length, content."""
    return documents(spark, data_dir, root)


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per content byte: path, pos, byte (two upper-case hex digits)."""
    return (byte_terms(documents(spark, data_dir))
            .select("path", F.posexplode_outer("terms").alias("pos", "byte"))
            .where(F.col("byte").isNotNull())
            .select("path", F.col("pos").cast("bigint"), "byte"))


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte histogram per document: path, label, term, n."""
    return _doc_term_counts(documents(spark, data_dir)).select(
        "path", "label", "term", F.col("n").cast("bigint"))


def fold_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash folds rotated over three rounds."""
    return _fold_rotation(documents(spark, data_dir), ROUNDS)


def contiguous_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded contiguous segments per class and round."""
    return _contiguous_split(documents(spark, data_dir), ROUNDS)


def _rounds(spark: SparkSession, n: int) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("int").alias("iteration"))


def byte_histograms(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Byte histograms and byte lengths per document, written once and shared.

    The written table has one row per document. Returns (hist: path, term, n)
    and (lengths: path, length); documents without content have length 0 and
    no histogram rows.
    """
    counted = cut_lineage(with_byte_counts(docs).select(
        "path", F.octet_length("content").cast("bigint").alias("length"), "counts"))
    return exploded_counts(counted, ["path"], "counts"), counted.select("path", "length")


def training_sums(train: DataFrame, hist: DataFrame) -> DataFrame:
    """Term counts per round and class: iteration, label, term, n.

    Documents that train in the same rounds are summed together first, so a
    histogram is read once and not copied for every round.
    """
    rounds = train.groupBy("path", "label").agg(F.sort_array(F.collect_set("iteration")).alias("rounds"))
    sums = rounds.join(hist, "path").groupBy("label", "rounds", "term").agg(F.sum("n").alias("n"))
    return sums.select(F.explode("rounds").alias("iteration"), "label", "term", "n")


def evaluate_rounds(spark: SparkSession, docs: DataFrame, assignments: DataFrame,
                    n_rounds: int) -> tuple[DataFrame, DataFrame]:
    """Fit and judge every round; returns (per-class report, judged test documents).

    The byte histograms, the round assignments and the small per-round model
    tables are each computed once and written to the shared folder; training
    sums and test scores then read them, so no branch recomputes another.
    """
    hist, lengths = byte_histograms(docs)
    assignments = cut_lineage(assignments.select("iteration", "path", "label", "is_train"))
    rounds = _rounds(spark, n_rounds)
    train = assignments.where(F.col("is_train"))
    test = assignments.where(~F.col("is_train"))
    classes, terms = count_model.fit(training_sums(train, hist), train.select("iteration", "label"), rounds)
    classes, terms = cut_lineage(classes), cut_lineage(terms)
    test_docs = test.select("iteration", "path", "label").join(lengths, "path")
    test_hist = test.select("iteration", "path").join(hist, "path")
    judged = count_model.strict_correct(count_model.scores(test_docs, test_hist, classes, terms))
    return count_model.round_report(assignments, judged, rounds), judged


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per round and class: training, test and correct counts (contiguous cuts)."""
    docs = documents(spark, data_dir)
    report, _ = evaluate_rounds(spark, docs, _contiguous_split(docs, ROUNDS), ROUNDS)
    return report


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three rounds with seeded contiguous cuts; per-round and mean accuracy in percent."""
    return count_model.round_accuracy(class_report(spark, data_dir))


def hash_fold_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three rounds over disjoint hash folds; every document is tested once."""
    docs = documents(spark, data_dir)
    report, _ = evaluate_rounds(spark, docs, _fold_rotation(docs, ROUNDS), ROUNDS)
    return count_model.round_accuracy(report)


def kfold_cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k rounds over k disjoint hash folds; round i tests fold i."""
    docs = documents(spark, data_dir)
    report, _ = evaluate_rounds(spark, docs, kfold_assignments(docs, k), k)
    return count_model.round_accuracy(report, round_col="fold")


def _all_documents_model(spark: SparkSession, data_dir: str):
    docs = documents(spark, data_dir)
    everything = docs.select(F.lit(0).alias("iteration"), "path", "label")
    hist, lengths = byte_histograms(docs)
    train_hist = everything.join(hist, "path").drop("path")
    classes, terms = count_model.fit(train_hist, everything.select("iteration", "label"), _rounds(spark, 1))
    return everything, hist, lengths, cut_lineage(classes), cut_lineage(terms)


def _fold_train(spark: SparkSession, data_dir: str, iteration: int):
    docs = documents(spark, data_dir)
    train = (_fold_rotation(docs, ROUNDS)
             .where((F.col("iteration") == iteration) & F.col("is_train")))
    hist = _doc_term_counts(docs).select("path", "term", "n")
    return train, hist


def class_term_counts(spark: SparkSession, data_dir: str, iteration: int = 0) -> DataFrame:
    """Term counts per class over one hash-fold round's training documents."""
    train, hist = _fold_train(spark, data_dir, iteration)
    return (train.select("path", "label").join(hist, "path")
            .groupBy("label", "term").agg(F.sum("n").cast("bigint").alias("n")))


def class_totals(spark: SparkSession, data_dir: str, iteration: int = 0) -> DataFrame:
    """Per class: training documents, total and distinct terms of one hash-fold round."""
    train, hist = _fold_train(spark, data_dir, iteration)
    rounds = _rounds(spark, 1)
    train = train.withColumn("iteration", F.lit(0))
    classes, _ = count_model.fit(train.select("iteration", "path", "label").join(hist, "path").drop("path"),
                                 train.select("iteration", "label"), rounds)
    return classes.select("label", F.col("n_docs").cast("bigint"), F.col("total_terms").cast("bigint"),
                          F.col("distinct_terms").cast("bigint"))


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed share of documents per label present."""
    counts = scan_labeled_folders(spark, data_dir).groupBy("label").agg(F.count("*").alias("n_docs"))
    share = F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy())  # one row per label
    return counts.select("label", "n_docs", share.alias("prior"))


def smoothed_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add-one probabilities per class and seen term, plus one unknown-term row per class."""
    _, _, _, classes, terms = _all_documents_model(spark, data_dir)
    seen = terms.select("label", "term", "prob")
    unknown = (classes.where(F.col("n_docs") > 0)
               .select("label", F.lit(None).cast("string").alias("term"), F.col("unknown_prob").alias("prob")))
    return seen.unionByName(unknown)


def lookup_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, distinct term and class: the probability, or the class's unknown one."""
    everything, hist, _, classes, terms = _all_documents_model(spark, data_dir)
    present = (classes.where(F.col("n_docs") > 0)
               .groupBy("iteration").agg(F.collect_list(F.struct("label", "unknown_prob")).alias("cls")))
    doc_terms = everything.select("iteration", "path").join(hist, "path")
    # One row per fitted model (iteration) holding its two classes at most.
    per_class = doc_terms.join(F.broadcast(present), "iteration")
    expanded = per_class.select("path", "term", F.explode("cls").alias("c")).select(
        "path", "term", F.col("c.label").alias("label"), F.col("c.unknown_prob").alias("unknown_prob"))
    looked = expanded.join(F.broadcast(terms.select("label", "term", "prob")), ["label", "term"], "left")
    return looked.select("path", "term", "label",
                         F.coalesce(F.col("prob"), F.col("unknown_prob")).alias("prob"),
                         F.col("prob").isNull().alias("is_unknown"))


def _all_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    everything, hist, lengths, classes, terms = _all_documents_model(spark, data_dir)
    test_docs = everything.join(lengths, "path")
    test_hist = everything.select("iteration", "path").join(hist, "path")
    return count_model.scores(test_docs, test_hist, classes, terms), classes


def log_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document and present class: log prior plus count-weighted log likelihoods."""
    scored, classes = _all_scores(spark, data_dir)
    present = [r["label"] for r in classes.where(F.col("n_docs") > 0).select("label").limit(2).collect()]
    parts = []
    for i, c in enumerate(count_model.CLASSES):
        if c in present:
            parts.append(scored.select("path", "label", F.lit(c).alias("class_label"),
                                       F.col(f"score_{i}").alias("score")))
    out = scored.select("path", "label", F.lit(None).cast("double").alias("class_label"), F.lit(None).cast("double").alias("score")).limit(0)
    for p in parts:
        out = out.unionByName(p)
    return out


def strict_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: own score, best other score and whether own is strictly higher."""
    scored, classes = _all_scores(spark, data_dir)
    present = {r["label"] for r in classes.where(F.col("n_docs") > 0).select("label").limit(2).collect()}
    judged = count_model.strict_correct(scored)
    if len(present) < 2:
        judged = judged.withColumn("best_other", F.lit(None).cast("double")).withColumn("correct", F.lit(False))
    return judged.select("path", "label", "own_score", "best_other", "correct")

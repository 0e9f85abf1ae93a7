"""Sentences, and the abbreviations whose full stops do not end one.

A sentence ends at a line break, and at white space after a full stop, an
exclamation or question mark or an ellipsis, with closing quotes or brackets
in between. A single full stop after an abbreviation ends none. Which words are
abbreviations is learned from the texts: they nearly always take a full stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polarity.functions.wordseg import uax29_words, words_with_stops

ABBREVIATION_SHARE = 0.99
THRESHOLD = 10.0
COPIES = 32  #: of the abbreviations, each for a part of the texts
_BREAK = r"""(?U)(?<=[.!?…]["'”’»)\]]{0,2})\s+|(?<!\s)\s*?[\r\n\u2028\u2029]\s*"""
_STOPPED = r"""(?U)(?<![\p{L}\p{M}\p{Nd}_])([\p{L}\p{Nd}](?:[\p{L}\p{M}\p{Nd}_.'’]*[\p{L}\p{M}\p{Nd}_])?)\.\z"""


def learn_abbreviations(messages: DataFrame, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """How strongly each stopped word looks like an abbreviation: word, n, n_stopped, score, is_abbreviation.

    Words are lower-cased. The score is twice the log-likelihood ratio between
    "99% of the occurrences are stopped" and "it is stopped like any word".
    """
    words = messages.select(F.explode_outer(words_with_stops(F.col(text_col))).alias("w")).where(F.col("w").isNotNull())
    counts = words.groupBy(F.lower("w.word").alias("word")).agg(F.count("*").alias("n"), F.count_if("w.stopped").alias("n_stopped"))
    total = counts.agg(F.sum("n").alias("all"), F.sum("n_stopped").alias("stopped")).select((F.col("stopped") / F.col("all")).alias("p"))
    others = F.col("n") - F.col("n_stopped")

    def part(count: F.Column, own: float, usual: F.Column) -> F.Column:
        return F.when(count > 0, count * F.log(F.lit(own) / usual)).otherwise(0.0)

    score = 2 * (part(F.col("n_stopped"), ABBREVIATION_SHARE, F.col("p")) + part(others, 1 - ABBREVIATION_SHARE, 1 - F.col("p")))
    # The total is a single row.
    return (counts.where("n_stopped > 0").join(F.broadcast(total)).withColumn("score", score)
            .select("word", "n", "n_stopped", "score", (F.col("score") >= threshold).alias("is_abbreviation")))


def _mark_abbreviations(pieces: DataFrame, abbreviations: DataFrame, id_col: str) -> DataFrame:
    """Add ``_open``: true if the piece (id, pos, piece) ends in an abbreviation, else null.

    Most pieces end in no stopped word and a few abbreviations are frequent, so
    both are spread: pieces without such a word by their place, and the others
    over COPIES copies of the abbreviations.
    """
    copies = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("_copy")
    known = abbreviations.select(F.col("word").alias("_last")).distinct().select("_last", F.lit(True).alias("_open"), copies)
    last, place = F.nullif(F.lower(F.regexp_extract("piece", _STOPPED, 1)), F.lit("")), F.hash(id_col, "pos")
    return (pieces.withColumn("_last", last).withColumn("_copy", F.when(F.col("_last").isNull(), place).otherwise(F.pmod(place, F.lit(COPIES))))
            .join(known, ["_last", "_copy"], "left").drop("_last", "_copy"))


def split_sentences(messages: DataFrame, abbreviations: DataFrame, id_col: str = "status_id", text_col: str = "text") -> DataFrame:
    """One row per sentence: id, sentence (from 0) and text, trimmed; single spaces follow abbreviations.

    ``abbreviations`` has lower-case words without their full stop in ``word``.
    A null text and one of white space alone have no sentence.
    """
    trimmed = F.regexp_replace(text_col, r"(?U)\A\s+", "")
    pieces = (messages.select(id_col, F.posexplode_outer(F.split(trimmed, _BREAK, -1)).alias("pos", "piece"))
              .where(F.col("piece") != ""))
    marked = _mark_abbreviations(pieces, abbreviations, id_col)
    before = Window.partitionBy(id_col).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    numbered = marked.withColumn("sentence", F.coalesce(F.count_if(F.col("_open").isNull()).over(before), F.lit(0)).cast("int"))
    joined = numbered.groupBy(id_col, "sentence").agg(F.sort_array(F.collect_list(F.struct("pos", "piece"))).alias("_p"))
    return joined.select(id_col, "sentence", F.array_join(F.col("_p")["piece"], " ").alias("text"))


def sentence_words(sentences: DataFrame, id_col: str = "status_id") -> DataFrame:
    """The words of each sentence: id, sentence, pos (from 0), token."""
    return (sentences.select(id_col, "sentence", F.posexplode_outer(uax29_words(F.col("text"))).alias("pos", "token"))
            .where(F.col("token").isNotNull()).select(id_col, "sentence", F.col("pos").cast("int"), "token"))

"""Labeled CSV lines: header removal, parsing, rejects and per-file validation.

Lines come as ``file_name, line_no, value``. Each file's first line is a
header ``doc_id,label,source,text``; fields are picked by position.

Two parsers are offered:

* ``parse_labeled_rows`` splits at every comma and ignores quotes, so a text
  is cut at its first comma and keeps an opening quote. This reproduces the
  classic behaviour the trained models were built with.
* ``parse_quoted_rows`` honours CSV quoting, so texts with commas stay whole.

Both are pure column expressions: no shuffle, and every line is judged on its
own, so they scale with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polarity.functions.text import strip_one_cr, trim_unicode

DECIMAL_LABEL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
REASON_TOO_FEW = "too_few_fields"
REASON_BAD_LABEL = "bad_label"
REASON_BAD_QUOTES = "bad_quotes"


def header_value(lines: DataFrame) -> str | None:
    """The header: the value (carriage return removed) of line 1 of the first file.

    Files are ordered by name in binary order. The first name is found without
    reading any text; the filter on that name then skips the other files' text.
    """
    first_lines = lines.where(F.col("line_no") == 1)
    name = first_lines.agg(F.min("file_name")).first()[0]
    if name is None:
        return None
    return first_lines.where(F.col("file_name") == name).agg(F.min(strip_one_cr(F.col("value")))).first()[0]


def drop_header(lines: DataFrame, drop: bool = True, header: str | None = None) -> DataFrame:
    """Remove every line equal to the header, wherever it appears.

    Values lose one trailing carriage return first. Repeated headers mid-file
    go too; a file whose first line is not the header loses nothing; blank
    lines stay. With ``drop=False`` all lines are returned (still without the
    carriage return). ``header`` is looked up in ``lines`` unless given.
    """
    clean = lines.select("file_name", "line_no", strip_one_cr(F.col("value")).alias("value"))
    if not drop:
        return clean
    header = header_value(lines) if header is None else header
    if header is None:
        return clean
    return clean.where(F.col("value") != F.lit(header))


def with_reference_fields(lines: DataFrame) -> DataFrame:
    """Add the comma-split fields and the parse verdict of each line.

    Adds ``fields`` (every comma splits, quotes ignored), ``status`` (``ok``,
    ``too_few_fields`` or ``bad_label``) and the parsed columns ``doc_key``,
    ``label``, ``source``, ``text`` (NULL unless ``status = 'ok'``).
    """
    fields = F.split(F.col("value"), ",", -1)
    label_text = trim_unicode(F.get(F.col("fields"), 1))
    status = (F.when(F.size("fields") < 4, F.lit(REASON_TOO_FEW))
              .when(~label_text.rlike(DECIMAL_LABEL), F.lit(REASON_BAD_LABEL))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == "ok"
    return (lines.withColumn("fields", fields)
            .withColumn("status", status)
            .withColumn("doc_key", F.when(ok, F.get(F.col("fields"), 0)))
            .withColumn("label", F.when(ok, label_text.cast("double")))
            .withColumn("source", F.when(ok, F.get(F.col("fields"), 2)))
            .withColumn("text", F.when(ok, F.get(F.col("fields"), 3))))


def judged_lines(kept_lines: DataFrame) -> DataFrame:
    """Every line with its status: parsed columns if it is ``ok``, else its value.

    Jobs that need both rows and rejects write this once and read it for each.
    """
    value = F.when(F.col("status") != "ok", F.col("value")).alias("value")
    return with_reference_fields(kept_lines).select(*PARSED_COLUMNS, "status", value)


PARSED_COLUMNS = ["file_name", "line_no", "doc_key", "label", "source", "text"]


def parse_labeled_rows(kept_lines: DataFrame) -> DataFrame:
    """Accepted lines parsed the reference way (split at every comma).

    Input is the output of ``drop_header``. A line is accepted when it has at
    least 4 fields and field 1, trimmed, is a decimal number. Output:
    file_name, line_no, doc_key (field 0 as written), label, source, text.
    """
    return (with_reference_fields(kept_lines)
            .where(F.col("status") == "ok")
            .select(*PARSED_COLUMNS))


def parse_rejects(kept_lines: DataFrame) -> DataFrame:
    """Lines the reference parser cannot turn into rows, with the reason.

    ``too_few_fields`` when fewer than 4 fields (a blank line has one),
    otherwise ``bad_label``. Together with ``parse_labeled_rows`` this holds
    every non-header line exactly once.
    """
    return (with_reference_fields(kept_lines)
            .where(F.col("status") != "ok")
            .select("file_name", "line_no", "value", F.col("status").alias("reason")))


# One CSV field after a leading comma: a quoted field ("" stands for one quote,
# commas are text) or an unquoted field that does not start with a quote. The
# lookahead makes every field end at a comma or at the end of the line.
_QUOTED_FIELD = r'\G,("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)(?=,|\z)'


def quoted_fields(value: Column) -> Column:
    """Raw CSV fields of a line (still quoted); a malformed line yields a short list."""
    return F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(_QUOTED_FIELD), 1)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return (F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"'))
            .otherwise(field))


def parse_quoted_rows(kept_lines: DataFrame) -> DataFrame:
    """Accepted lines parsed with CSV quoting honoured.

    A field that begins with a double quote ends at the next quote not
    followed by another; inside it ``""`` is one quote and commas are text.
    Lines with an unterminated quote, fewer than 4 fields or a non-numeric
    label are rejected. For a line without quotes the row equals
    ``parse_labeled_rows``' row.
    """
    return (with_quoted_fields(kept_lines)
            .where(F.col("status") == "ok")
            .select(*PARSED_COLUMNS))


def with_quoted_fields(kept_lines: DataFrame) -> DataFrame:
    """Add quoted-CSV ``fields``, ``status`` and parsed columns to each line."""
    raw = F.col("raw_fields")
    consumed = F.aggregate(raw, F.lit(0), lambda acc, f: acc + F.length(f) + 1)
    well_formed = consumed == F.length(F.col("value")) + 1
    label_text = trim_unicode(F.get(F.col("fields"), 1))
    status = (F.when(~well_formed, F.lit(REASON_BAD_QUOTES))
              .when(F.size("fields") < 4, F.lit(REASON_TOO_FEW))
              .when(~label_text.rlike(DECIMAL_LABEL), F.lit(REASON_BAD_LABEL))
              .otherwise(F.lit("ok")))
    ok = F.col("status") == "ok"
    return (kept_lines.withColumn("raw_fields", quoted_fields(F.col("value")))
            .withColumn("fields", F.transform(raw, _unquote))
            .withColumn("status", status)
            .withColumn("doc_key", F.when(ok, F.get(F.col("fields"), 0)))
            .withColumn("label", F.when(ok, label_text.cast("double")))
            .withColumn("source", F.when(ok, F.get(F.col("fields"), 2)))
            .withColumn("text", F.when(ok, F.get(F.col("fields"), 3)))
            .drop("raw_fields"))


def label_names(parsed: DataFrame, label_col: str = "label", out_col: str = "label_name") -> DataFrame:
    """Name labels for display: 1 is ``positive``, every other value ``negative``."""
    return parsed.withColumn(out_col, label_name(F.col(label_col)))


def label_name(label: Column) -> Column:
    """``positive`` when the label equals 1, else ``negative``."""
    return F.when(label == 1.0, F.lit("positive")).otherwise(F.lit("negative"))


def corpus_validation_report(lines: DataFrame) -> DataFrame:
    """Per file: header, rejected, accepted, per-label and repeated line counts.

    Laws: n_lines = n_header + n_too_few_fields + n_bad_label + n_accepted and
    n_accepted = n_positive + n_negative + n_other_label. A repeated line is a
    non-header line whose value equals that of an earlier line of the same
    file; it is found by grouping on (file_name, SHA-256 of value), which
    spreads the work over all values rather than one task per file and
    shuffles a 32-byte digest instead of the whole line.
    """
    header = header_value(lines)
    clean = lines.select("file_name", "line_no", strip_one_cr(F.col("value")).alias("value"))
    is_header = (F.col("value") == F.lit(header)) if header is not None else F.lit(False)
    judged = with_reference_fields(clean.withColumn("is_header", is_header))
    per_value = (judged.withColumn("_digest", F.unhex(F.sha2(F.col("value"), 256)))
                 .groupBy("file_name", "_digest")
                 .agg(F.count("*").alias("n"),
                      F.max("is_header").alias("is_header"),
                      F.sum(F.when(F.col("status") == REASON_TOO_FEW, 1).otherwise(0)).alias("too_few"),
                      F.sum(F.when(F.col("status") == REASON_BAD_LABEL, 1).otherwise(0)).alias("bad"),
                      F.sum(F.when(F.col("status") == "ok", 1).otherwise(0)).alias("ok"),
                      F.sum(F.when((F.col("status") == "ok") & (F.col("label") == 1.0), 1)
                            .otherwise(0)).alias("pos"),
                      F.sum(F.when((F.col("status") == "ok") & (F.col("label") == 0.0), 1)
                            .otherwise(0)).alias("neg")))
    hdr = F.col("is_header")
    return (per_value.groupBy("file_name")
            .agg(F.sum("n").alias("n_lines"),
                 F.sum(F.when(hdr, F.col("n")).otherwise(0)).alias("n_header"),
                 F.sum(F.when(hdr, 0).otherwise(F.col("too_few"))).alias("n_too_few_fields"),
                 F.sum(F.when(hdr, 0).otherwise(F.col("bad"))).alias("n_bad_label"),
                 F.sum(F.when(hdr, 0).otherwise(F.col("ok"))).alias("n_accepted"),
                 F.sum(F.when(hdr, 0).otherwise(F.col("pos"))).alias("n_positive"),
                 F.sum(F.when(hdr, 0).otherwise(F.col("neg"))).alias("n_negative"),
                 F.sum(F.when(hdr, 0).otherwise(F.col("n") - 1)).alias("n_repeated"))
            .withColumn("n_other_label", F.col("n_accepted") - F.col("n_positive") - F.col("n_negative"))
            .select("file_name", *[F.col(c).cast("bigint") for c in [
                "n_lines", "n_header", "n_too_few_fields", "n_bad_label", "n_accepted",
                "n_positive", "n_negative", "n_other_label", "n_repeated"]]))

"""Retraining, emoticon labels, the labeling queue and suspect labels, against SQL and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from polarity.plans import labeling, labeling_sql, retraining
from polarity.plans.bigram import bigram_classifier
from polarity.plans.corpus import parse_quoted
from polarity.sources.models import load_packed_model
from polarity.sources.tables import POST_LINES_SCHEMA, SAVED_MODELS_SCHEMA
from polarity.sources.versions import add_version, undo_switch, use_version, version_in_use
from tests.compare import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (retraining.retrain_and_promote, labeling_sql.RETRAIN_AND_PROMOTE_SQL), (retraining.train_from_emoticons, labeling_sql.TRAIN_FROM_EMOTICONS_SQL),
    (labeling.suspect_labels, labeling_sql.SUSPECT_LABELS_SQL)], ids=["retrain", "emoticons", "suspects"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, query, sql, folder):
    assert_same_rows(query(spark, f"{data_root}/{folder}"), sql, f"{data_root}/{folder}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labeling_queue_matches_sql(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    parse_quoted(spark, data).select("text").write.parquet(f"{tmp_path}/quoted")
    queue = labeling.labeling_queue(spark, data)
    assert_same_rows(queue, labeling_sql.LABELING_QUEUE_SQL.replace("quoted_rows", f"read_parquet('{tmp_path}/quoted/*.parquet')"), data)
    assert labeling.labeling_queue(spark, data, k=7).collect() == queue.where("rank <= 7").orderBy("rank").collect()


def _tables(spark, folder, lines: list[str], models: list[tuple] = ()) -> str:
    """Made-up labeled lines in one file, and saved models."""
    rows = [("f.csv", k, line) for k, line in enumerate(["doc_id,label,source,text", *lines], 1)]
    spark.createDataFrame(rows, POST_LINES_SCHEMA).write.parquet(f"{folder}/post_lines.parquet")
    spark.createDataFrame(list(models), SAVED_MODELS_SCHEMA).write.parquet(f"{folder}/saved_models.parquet")
    return str(folder)


MADE_UP_LINES = [f"{k},{k % 2},s,{'good day' if k % 2 else 'bad night'}" for k in range(60)]


def _always(label: float, model_id: int, day: int) -> list[tuple]:
    """A saved model that gives every text the same label."""
    return [(model_id, dt.datetime(2026, 2, day), "char_bigram", 1000, 1.0, other, 5, -0.1 if other == label else -9.0, [-1.0] * 1000) for other in (0.0, 1.0)]


def test_a_better_model_replaces_the_newest_and_can_be_undone(spark, tmp_path):
    data, store = _tables(spark, tmp_path, MADE_UP_LINES, _always(1.0, 9, 3) + _always(0.0, 4, 5)), f"{tmp_path}/store"
    old, new = retraining.retrain_and_promote(spark, data, store).orderBy("is_new").collect()
    assert (old.model_id, old.in_use, new.model_id, new.in_use, new.accuracy) == (4, False, 10, True, 1.0) and old.n_correct < new.n_correct
    assert new.n_correct == bigram_classifier(spark, data, preview=False).first().n_correct
    assert version_in_use(spark, store) == 10
    assert (undo_switch(spark, store), version_in_use(spark, store)) == (4, 4)
    assert (undo_switch(spark, store), version_in_use(spark, store)) == (10, 10)


def test_a_tie_keeps_the_model_in_use(spark, tmp_path):
    data, store = _tables(spark, tmp_path, [f"{k},1,s,fine" for k in range(40)], _always(1.0, 4, 5)), f"{tmp_path}/store"
    assert {r.model_id: r.in_use for r in retraining.retrain_and_promote(spark, data, store).collect()} == {4: True, 5: False}
    assert version_in_use(spark, store) == 4
    with pytest.raises(ValueError, match="no switch to undo"):
        undo_switch(spark, store)


def test_retraining_without_a_saved_model_or_lines(spark, tmp_path):
    first = retraining.retrain_and_promote(spark, _tables(spark, tmp_path / "a", MADE_UP_LINES)).collect()
    assert [(r.model_id, r.is_new, r.in_use) for r in first] == [(1, True, True)]
    kept = retraining.retrain_and_promote(spark, _tables(spark, tmp_path / "b", [], _always(1.0, 4, 5))).collect()
    assert [tuple(r) for r in kept] == [(4, False, 0, 0, None, True)]
    assert retraining.retrain_and_promote(spark, _tables(spark, tmp_path / "c", [])).count() == 0


def test_a_missing_version_is_never_used(spark, tmp_path):
    store = str(tmp_path / "store")
    data = _tables(spark, tmp_path, MADE_UP_LINES)
    retraining.retrain_and_promote(spark, data, store)
    with pytest.raises(Exception):
        use_version(spark, store, 77)
    assert version_in_use(spark, store) == 1
    with pytest.raises(FileExistsError):
        add_version(spark, store, 1, load_packed_model(spark, f"{store}/versions/1"))


def test_emoticons_give_the_label_and_leave_the_text(spark):
    # Made-up messages.
    rows = [(1, "a :) b:D"), (2, ":("), (3, "both :) :("), (4, "none :d"), (5, "tears :'( "), (6, "::))"), (7, None), (8, "<3:')")]
    found = retraining.emoticon_labels(spark.createDataFrame(rows, "status_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 1.0, "a  b"), (2, 0.0, ""), (5, 0.0, "tears  "), (6, 1.0, ":)"), (8, 1.0, ":')")}
    own = retraining.emoticon_labels(spark.createDataFrame([(1, "x^^_y"), (2, "$.")], "status_id long, text string"), ("^^", "^^_"), ("$.",))
    assert {tuple(r) for r in own.collect()} == {(1, 1.0, "xy"), (2, 0.0, "")}


def test_no_emoticons_no_model(spark, sf001):
    row = retraining.train_from_emoticons(spark, sf001, ("no such emoticon",), ()).first()
    assert (row.n_positive, row.n_negative, row.n_correct, row.accuracy) == (0, 0, None, None) and row.n_test > 0


def test_wrong_labels_are_found(spark, tmp_path):
    """Three lines of sixty say the opposite of what their text says everywhere else."""
    wrong = {5, 20, 41}
    lines = [f"{k},{(k + (k in wrong)) % 2},s,{'what a good sunny day' if k % 2 else 'cold bad rotten night'}" for k in range(60)]
    data = _tables(spark, tmp_path, lines)
    assert {r.line_no - 2 for r in labeling.suspect_labels(spark, data).collect()} == wrong
    assert labeling.suspect_labels(spark, data, threshold=1.1).count() == 0
    assert labeling.suspect_labels(spark, _tables(spark, tmp_path / "one", ["7,1,s,alone"])).count() == 0

"""The corpus pipeline on a few documents with one case for each stage. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from polarity.llm.packing import default_vocabulary

WORDS = """the of and to in is was that it for on as with his they at be this from have or by one had not but what all were when we there can an your which their said if do will each
about how up out them then she many some so these would other into has more her two like him see time could no make than first been its who now people my made over did down only way find use
may water long little very after words called just where most know river mill stone hill bread winter garden letter music window forest market bridge summer morning village""".split()  # fmt: skip
ITEM = "Where do the twelve old rivers meet below the northern hill?\nNear Karvo mill"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    pick = random.Random(9)
    prose = [" ".join(pick.choice(WORDS) for _ in range(90)) for _ in range(5)]
    near = prose[0].split()
    near[40] = "changed"
    texts = {1: prose[0], 2: " ".join(near), 3: prose[0], 4: prose[1], 5: f"{prose[2]} {ITEM} {prose[2][:40]}", 6: f"{prose[3]} write to ann@example.org", 7: "too short", 8: "spam again now " * 40, 9: None, 10: ""}
    root = f"file:{tmp_path_factory.mktemp('corpus')}"
    for name, rows, schema in (("documents", [(k, text, "en") for k, text in texts.items()], "doc_id long, text string, lang string"), ("benchmark", [(1, ITEM)], "item_id long, text string"), ("labels", [(4, 1, 0)], "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root, texts


def test_each_stage_takes_effect(spark, corpus):
    from tokenizers import Tokenizer

    root, texts = corpus
    packed = corpus_pipeline.run(spark, root).orderBy("doc_id", "start").collect()
    ids = {}
    for piece in packed:
        ids.setdefault(piece.doc_id, []).extend(int.from_bytes(piece.ids[k : k + 4], "little") for k in range(0, len(piece.ids), 4))
    encode = Tokenizer.from_file(default_vocabulary()).encode
    want = {1: texts[1], 4: texts[4], 6: texts[6].replace("ann@example.org", "[EMAIL]")}
    assert ids == {k: encode(text, add_special_tokens=False).ids + [1] for k, text in want.items()}


def test_stages_keep_columns_and_take_empty_tables(spark, corpus):
    root, _ = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet").selectExpr("*", "1 as n_chars", "'mine' as block").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, root)
        assert found.columns == docs.columns and found.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, root).count() == 0

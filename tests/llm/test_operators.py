"""Each operator against a plain version on small rows, with nulls, repeats, long texts and extra columns.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from polarity.llm import decontamination, html_text, language_model, near_dedup, packing, pii, quality, sharding, substring_dedup, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(text):
    return WORD.findall(text or "")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice(["ka", "lo", "mi", "Re", "tu", "é"]) for _ in range(pick.randint(1, 4))) for _ in range(300)]
    prose = [" ".join(pick.choice(vocabulary) for _ in range(n)) for n in (120, 130, 90, 60, 3000)]
    near = prose[0].split()
    near[50] = "changed"
    return [*prose, prose[0], " ".join(near), f"{prose[3]}\n{prose[2]}", None, "", "  \t", "one two", "One two", "x " * 80, "a<|endoftext|>b 12"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names an operator might use itself."""
    rows = [(k, text, "en" if k % 2 else None, 7, "mine") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, block int, bucket string").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def _by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_packing_round_trip(docs, texts, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_vocabulary())
    pieces = sorted(packing.pack(docs, packing.default_vocabulary(), 256).collect(), key=lambda p: (p.doc_id, p.start))
    for k, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == k]
        ids = [int.from_bytes(p.ids[i : i + 4], "little") for p in own for i in range(0, len(p.ids), 4)]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
    assert all(p.length & (p.length - 1) == 0 and p.length <= 256 for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert packing.pack(no_docs, packing.default_vocabulary()).count() == 0


def test_sequences_are_bucketed_by_length(spark, docs, tmp_path):
    packed = packing.pack(docs, packing.default_vocabulary(), 64)
    packing.write_buckets(packed, f"file:{tmp_path}/out")
    for folder in (tmp_path / "out").glob("bucket=*"):
        assert {r.length for r in spark.read.parquet(f"file:{folder}").select("length").distinct().collect()} == {int(folder.name.removeprefix("bucket="))}
    assert spark.read.parquet(f"file:{tmp_path}/out").count() == packed.count()


def test_token_counts_are_best_segmentations(docs, texts):
    scores = {"▁": -2.0, "▁a": -1.0, "a": -1.5, "b": -1.5, "ab": -1.8, "aba": -4.0, "▁ab": -3.1}

    def plain(word):
        marked, best = "▁" + word, []
        for size in range(len(marked)):
            for cuts in combinations(range(1, len(marked)), size):
                parts = [marked[a:b] for a, b in zip((0, *cuts), (*cuts, len(marked)))]
                cost = [(scores[p], 1) if p in scores else (-9.0 * len(p.encode()), len(p.encode())) if len(p) == 1 else (-1e9, 1) for p in parts]
                best.append((round(sum(c[0] for c in cost), 6), -sum(c[1] for c in cost)))
        return -max(best)[1]

    words = ["a", "ab", "aba", "abab", "é", "abé", "ba", "bbab"]
    assert token_counts.count_tokens(words, scores, 3, -9.0) == [plain(word) for word in words]
    found = _by_id(token_counts.token_counts(docs, packing.default_vocabulary(token_counts.PIECES)))
    assert [found[k].n_words for k in range(len(texts))] == [len(_words(t)) for t in texts]
    assert found[0].n_tokens == found[5].n_tokens > found[0].n_words


def test_quality_base_measures(docs, texts, no_docs):
    vocabulary = packing.default_vocabulary(token_counts.PIECES)
    found = _by_id(quality.judge(docs, vocabulary))
    for k, text in enumerate(texts):
        words = _words(text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {i + j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words, found[k].base_failed) == (len(words), sum(map(len, words)), len(covered), failed)
    assert {row.doc_id for row in quality.keep(docs, vocabulary).collect()} == {k for k, row in found.items() if row.kept} >= {0, 1, 5}
    assert quality.judge(no_docs, vocabulary).count() == 0


def test_bands_are_fitted_on_all_clean_documents(spark):
    pick = random.Random(3)
    syllables = ["ka", "lo", "mi", "re", "tu", "son", "der", "ing"]
    rows = [(k, " ".join(pick.choice(syllables) + pick.choice(syllables) for _ in range(60)), "xx" if k < quality.MIN_CLEAN else "en") for k in range(6_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    bands = quality.fitted_bands(docs, docs.select("doc_id", F.lit(1).alias("quality")), packing.default_vocabulary(token_counts.PIECES))
    assert isinstance(bands["en"].min_entropy, tuple) and isinstance(bands["xx"].min_entropy, tuple)


def test_fitted_bands_tell_junk_from_prose(spark, sf001):
    """Most documents labelled as junk go, at any length, and the clean ones stay."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality.document_quality(spark, sf001).where("not base_failed").join(labels, "doc_id")
    kept = {row.quality: row.share for row in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.3 and kept[1] > 0.99


def test_personal_data():
    text = "Write to ann.b@mail.example.org or +44 (20) 5550 1234, host 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 not 4111 1111 1111 1112"
    assert [(kind, text[a:b]) for kind, a, b, _ in pii.find_spans(text)] == [
        ("email", "ann.b@mail.example.org"), ("phone", "+44 (20) 5550 1234"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")]
    assert pii.redacted("é a@b.cc@d.e!") == "é [EMAIL]@d.e!"
    assert [s[0] for s in pii.find_spans("account GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33")] == ["iban"]
    assert pii.find_spans("order 123-45-6789") == [] and [s[0] for s in pii.find_spans("SSN 123-45-6789")] == ["national_id"]


def test_account_numbers_and_secrets_of_any_surroundings():
    # the account numbers are published examples, the key is made up
    assert pii.redacted("DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX") == "[IBAN] BIC COBADEFFXXX"
    assert pii.redacted("NO93 8601 1117 947 2024 A, GB82WEST12345698765432 7") == "[IBAN] 2024 A, [IBAN] 7"
    assert pii.redacted(f"secret: {'aB3dE5gH7jK9' * 50}.") == "secret: [SECRET]."


def test_personal_data_frames(docs, texts):
    assert all(row.spans == [] for row in pii.detect(docs).collect())
    assert pii.redact(docs).columns == docs.columns and {r.text for r in pii.redact(docs).collect()} == set(texts)


def test_personal_data_counts(spark, tmp_path):
    text = "a@b.cc, x@y.zz 10.0.0.1"
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = _by_id(pii.personal_data(spark, str(tmp_path)))
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (2, 1, 0, 0)
    assert found[1].spans == "email:0:6,email:8:14,ip:15:23" and found[2].spans == ""
    assert found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()


def test_substring_dedup(docs, texts, no_docs):
    found, seen = _by_id(substring_dedup.remove_repeats(docs)), set()
    for k, text in enumerate(texts):
        words, removed = _words(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                removed.update(range(i, i + 20))
            seen.add(window)
        assert (found[k].n_removed, found[k].text) == (len(removed), " ".join(w for i, w in enumerate(words) if i not in removed))
    assert found[5].text == "" and substring_dedup.remove_repeats(no_docs).count() == 0


def test_near_duplicates(docs, no_docs):
    found = _by_id(near_dedup.near_duplicates(docs))
    groups = {k: row.component_id for k, row in found.items()}
    assert {k for k, group in groups.items() if group != k} == {5, 6, 12}
    assert groups[5] == groups[6] == 0 and groups[12] == 11 and found[8].n_shingles == 0
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_leaks(spark, docs, no_docs):
    items = [(1, "Where do the twelve old rivers meet below the hill?\nNear Karvo mill"), (2, "the a of"), (3, None), (1, "Where do the twelve old rivers meet below the hill?\nNear Karvo mill")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    told = spark.createDataFrame([(90, "so: WHERE do the twelve old rivers meet below the hill? near karvo mill, said"), (91, "twelve old rivers meet"), (92, None)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(told)
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(rows, benchmark).collect()] == [(90, 1)]
    assert decontamination.find_leaks(no_docs, benchmark).count() == decontamination.find_leaks(rows, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("index_bytes", [1_000_000, 60])
def test_short_items_leak_only_as_a_whole(spark, index_bytes):
    """Also over several indexes, which must not change the result."""
    items = [(1, "Who built the old mill?"), (2, "水车什么时候停止转动?春天"), (3, "mill"), (4, "Where do the twelve old rivers meet below the hill?\nNear Karvo mill"), (5, " ?!")]
    rows = ["and who built the OLD mill, he asked", "the old mill: who built it", "说:水车什么时候停止转动? 春天。", "春天水车停止", "Mill!", "the mill stood", None,
            "Where do the twelve old rivers meet below the hill? Near Karvo mill"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), index_bytes)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (2, 2), (4, 3), (7, 4)]


def test_index_finds_what_a_full_scan_finds():
    pick = random.Random(3)
    words = [f"w{k}" for k in range(60)]
    items = [(k, " ".join(pick.choice(words) for _ in range(12))) for k in range(70)]
    holders = {word[0]: pick.randint(1, 90) for word in decontamination.hashed(words)}
    index = decontamination.Index(items, holders, 100, 0.5)
    weights = {}
    for (word, _), found in index.postings.items():
        for number, weight in found:
            weights[number, word] = weight
    for _ in range(50):
        query = set(decontamination.hashed([" ".join(pick.sample(words, 30))])[0])
        full = Counter()
        for (number, word), weight in weights.items():
            full[number] += weight * (word in query)
        assert {n for n, _ in index.search(query)} == {n for n, score in full.items() if score >= 0.5}


def test_page_text(spark):
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies, and more cookies, on this long notice.</div>
    <article><h1>Old   mills</h1><p>The mill stood by the river, and &amp; it turned, slowly, for years.<p>It <b>stopped</b> in spring,<br>they say.</p>
    <div class="comments"><p>Great article, thanks, really, very much, I liked it.</p></div></article><aside><p>More, more, more to read here today.</p></aside><footer>(c)</footer>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p>cut <a hre")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert found == {1: "Old mills\nThe mill stood by the river, and & it turned, slowly, for years.\nIt stopped in spring, they say.", 2: "", 3: "", 4: "cut"}


@pytest.mark.parametrize("around", ["<form id=aspnetForm>{}</form>", "<div class='content with-sidebar'>{}</div>", "<div class='elementor-widget-container'>{}</div>"])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>"])
def test_page_text_keeps_the_whole_article(around, article):
    long, short = "The mill stood by the river, and it turned, slowly, for years. " * 9, "It closed in spring."
    body = article.format(f"<section><p>{long}</p><p>{long}</p></section><section><p>{short}</p></section>")
    page = f"<body><nav><a href=x>Home</a></nav>{around.format(body)}<div class=comments><p>{'Nice, thanks, all. ' * 99}</p></div><footer><p>All rights reserved.</p></footer></body>"
    assert html_text.main_text(page) == "\n".join([long.strip(), long.strip(), short])
    assert html_text.main_text("<div>The mill is closed, for now.</div><div class=cookies><p>We use cookies.</p></div>") == "The mill is closed, for now."
    assert html_text.main_text("<nav><p>Home</p></nav><footer><p>All rights reserved.</p></footer>") == ""


_STORY = "<p>" + "The mill stood by the river, and it turned, slowly, for years. " * 9 + "</p>"


@pytest.mark.parametrize("page,kept,lost", [
    (f"<article><header class='entry-header'><h1>Old mills</h1></header>{_STORY}</article>", ["Old mills"], []),
    (f"<article><div class='post-header'><h1>Old mills</h1></div>{_STORY}</article>", ["Old mills"], []),
    (f"<div class='site-header'><p>The daily paper</p></div><div><div class='post-header'><h1>Old mills</h1></div>{_STORY}</div>", ["Old mills"], ["daily"]),
    (f"<article>{_STORY}<p>Sources:</p><ul><li><a href=a>River board</a></li><li><a href=b>Town records</a></li></ul></article>", ["River board", "Town records"], []),
    (f"<article>{_STORY}<p class='share-price'>Shares fell to 12.</p><p class='advert'>Buy flour now.</p></article>", ["Shares fell to 12."], ["flour"]),
    (f"<div><article>{_STORY}</article><article><p>It closed in spring.</p></article></div>", ["It closed in spring."], []),
    (f"<div><article>{_STORY}</article><article><h3><a href=c>The dam opens</a></h3><p>Water, at last, for all.</p></article></div>", [], ["dam", "Water"]),
    (f"<div><div>{_STORY}</div><div><p>It closed in spring.</p></div><div><h2>More stories</h2><p>The dam, at last, opens.</p></div></div>", ["It closed in spring."], ["More stories", "dam"]),
], ids=["header", "named header", "no article element", "sources", "share price", "second part", "teaser", "more stories"])
def test_page_text_tells_parts_of_the_story_from_others(page, kept, lost):
    found = html_text.main_text(f"<body><nav><a href=x>Home</a></nav>{page}<footer><p>All rights reserved.</p></footer></body>")
    assert "it turned, slowly" in found and "rights" not in found
    assert all(part in found.split("\n") for part in kept) and not any(part in found for part in lost)


def test_shards(docs, texts, no_docs):
    rows = sharding.balanced_shards(docs, 4).collect()
    sizes = Counter(row.shard for row in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 4
    assert all(sorted(r.slot for r in rows if r.shard == shard) == list(range(n)) for shard, n in sizes.items())
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 1, zlib.crc32((texts[r.doc_id] or "").encode())) for r in rows)
    assert sharding.balanced_shards(no_docs).count() == 0


def test_propagation_joins_neighbours(spark):
    nodes = spark.range(400).withColumnRenamed("id", "node")
    links = nodes.selectExpr("node", "node % 40 as key").union(nodes.selectExpr("node", "1000 + (node % 40) div 2 as key"))
    shard = {row.node: row.shard for row in sharding.propagate(nodes, links, 4).collect()}
    together = sum(shard[k] == shard[k ^ 1] for k in range(400))
    assert len(shard) == 400 and together > 250


def test_propagation_gathers_equal_texts(spark):
    """Copies start apart, come together over the rounds, and split only where they outgrow a shard."""
    copies = [(k, f"text {k % 100}" if k < 300 else "common" if k < 600 else f"single {k}") for k in range(1000)]
    rows = spark.createDataFrame(copies, "doc_id long, text string").repartition(3)

    def spread(rounds):
        shard = {row.doc_id: row.shard for row in sharding.balanced_shards(rows, 8, rounds).collect()}
        assert set(Counter(shard.values()).values()) == {125}
        return sum(len({shard[k], shard[k + 100], shard[k + 200]}) > 1 for k in range(100)), len({shard[k] for k in range(300, 600)})

    assert spread(0)[0] > 80
    apart, common = spread(sharding.ROUNDS)
    assert apart <= 7 and common <= 6


def test_language_model(docs, texts, no_docs):
    found = _by_id(language_model.score(docs))
    tokens = {k: [*map(lambda w: re.sub("[A-Z]", lambda m: m[0].lower(), w), _words(text)), "\n"] for k, text in enumerate(texts)}
    held = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in tokens}
    counts = Counter(t for k, own in tokens.items() if not held[k] for t in own)
    total, types = sum(counts.values()), len(counts)
    for k, own in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in own)
        assert (found[k].held_out, found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (held[k], len(own), sum(counts[t] > 0 for t in own), total)
        assert found[k].base_score == pytest.approx(base) and found[k].score < 0
    prose = [found[k] for k in range(5)]
    uniform = sum(len(" ".join(tokens[k][:-1]).encode()) + 1 for k in range(5)) * math.log10(1 / 256)
    assert sum(r.score for r in prose) > 0.4 * uniform
    assert language_model.score(no_docs).count() == 0


def _plain_tables(customers, base, sweeps):
    """Mean tables per dish in one restaurant whose customers are removed and seated again one at a time."""
    pick, d, theta = random.Random(1), language_model.DISCOUNT, language_model.STRENGTH
    seats, means = [[n] for n in customers], [0.0] * len(customers)
    for sweep in range(sweeps):
        for dish, tables in enumerate(seats):
            for _ in range(sum(tables)):
                at = pick.choices(range(len(tables)), tables)[0]
                tables[at] -= 1
                if not tables[at]:
                    del tables[at]
                opening = (theta + d * sum(map(len, seats))) * base[dish]
                at = pick.choices(range(len(tables) + 1), [*(n - d for n in tables), opening])[0]
                tables[at : at + 1] = [tables[at] + 1] if at < len(tables) else [1]
        if sweep >= sweeps // 5:
            means = [m + len(tables) for m, tables in zip(means, seats)]
    return [m / (sweeps - sweeps // 5) for m in means]


@pytest.mark.parametrize("most,spread", [(100, 0.05), (300, 0.2)])
def test_seating_matches_a_plain_sampler(most, spread):
    """Closely for up to 128 customers, which are drawn exactly, and roughly beyond."""
    customers, base = [1, 2, 5, 12, 30, most], [0.05, 0.1, 0.05, 0.2, 0.3, 0.3]
    plain = _plain_tables(customers, base, 3000)
    one = np.zeros(6, np.int64)
    found = np.mean([language_model.seat(np.array(customers), one, np.arange(6), np.array([1]), np.array(base), np.random.default_rng(k)) for k in range(400)], axis=0)
    assert found[0] == 1 and np.allclose(found, plain, rtol=spread)


def test_spelling_probabilities_add_up():
    """Over all bytes that may follow, spaces included, in a model of a few words."""
    words = language_model.split_words(pa.array(["mill mill miller milk Mild"]), fold_case=True)
    counts = np.zeros(language_model.SPELLING_SLOTS)
    sequences, contexts, _ = language_model._spelling_slots(words, np.arange(5))
    np.add.at(counts, np.concatenate([sequences, contexts]).ravel(), 1)
    score = lambda word: math.exp(language_model.log_spelling(language_model.split_words(pa.array([word])), np.array([0]), counts)[0])
    assert score("mill") > score("mild") > score("mull") > score("xqzv") > 0
    ends = [score("mil" + chr(k)) for k in range(33, 127)]
    assert sum(ends) < score("mi") + 1 and max(ends) == score("mill")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_documents_are_likelier_than_by_single_words(spark, data_root, folder):
    found = language_model.document_scores(spark, f"{data_root}/{folder}").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 0.97 * found[1]


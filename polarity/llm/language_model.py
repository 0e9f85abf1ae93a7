"""Text probabilities under a hierarchical Pitman-Yor model of words.

A text is its lower-cased words, closed by an end token. Every word is a
restaurant in which the words that follow it are seated at tables. Each table
sends a customer to the restaurant of single words, which all of them share;
its new tables take a word by its spelling, from a model of bytes. Gibbs sweeps
reseat the customers, the first sweeps are left out, and the predictive
probabilities use the average over the others.

Blocks of documents send their distinct words and word pairs, with the counts
from training documents, to buckets, and get back the seating. The pairs of a
very frequent word are dealt over all buckets, each of which then sees an even
share of its tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polarity.llm.routing import column, in_order, into_blocks, received, sent
from polarity.llm.words import Words, blocks, mix, ragged, split_words, sums_per_text
from polarity.session import table_path

DISCOUNT = 0.8
STRENGTH = 1.0
FIRST_SWEEPS, KEPT_SWEEPS = 8, 4
EXACT = 128
BLOCK_BYTES = 5_000_000
BUCKET_BYTES = 12_000_000
FOLDS, HELD_OUT = 7, 2
FREQUENT = 2000
SPELLING_SLOTS = 1 << 20
SPELLING_CONTEXT = 3
SPELLING_STRENGTH = 3.0
_END_HASH = np.uint64(1)
_WORDS, _PAIRS = 0, 1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def log_seatings() -> np.ndarray:
    """Log weight of all ways to seat n customers at t tables, up to EXACT of each (generalized Stirling numbers)."""
    out = np.full((EXACT + 1, EXACT + 1), -np.inf)
    out[1, 1] = 0
    with np.errstate(divide="ignore"):
        for n in range(1, EXACT):
            t = np.arange(1, EXACT + 1)
            out[n + 1, 1:] = np.logaddexp(out[n, :-1], out[n, 1:] + np.log(np.maximum(n - DISCOUNT * t, 0)))
    return out


def _table_growth(customers_per_table: np.ndarray) -> np.ndarray:
    """For many customers, (t + 1) times the ratio of the seatings at t + 1 and at t tables, by a saddle point."""
    low, high = np.full(len(customers_per_table), -300.0), np.zeros(len(customers_per_table))
    for _ in range(40):
        middle = (low + high) / 2
        found = -np.expm1(middle) * DISCOUNT * np.exp((DISCOUNT - 1) * middle) / -np.expm1(DISCOUNT * middle)
        low, high = np.where(found > customers_per_table, middle, low), np.where(found > customers_per_table, high, middle)
    return -np.expm1(DISCOUNT * low) / DISCOUNT


def draw_tables(customers: np.ndarray, before: np.ndarray, others: np.ndarray, base: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """New numbers of tables for dishes with some customers each, given all other seating.

    `before` are the dishes' tables so far, `others` the restaurant's tables
    with other dishes, and `base` is the parent's probability of the dish. For
    up to EXACT customers the draw is from the exact conditional distribution,
    beyond from the negative binomial one that has its slope at `before`.
    """
    tables = np.ones(len(customers), np.int64)
    order = np.argsort(customers, kind="stable")
    cuts = np.searchsorted(customers[order], np.arange(2, EXACT + 2))
    for n, (a, b) in enumerate(zip(cuts, cuts[1:]), 2):
        for part in np.array_split(order[a:b], max(1, (b - a) * n // 2_000_000)):
            if len(part):
                opened = np.log((STRENGTH + DISCOUNT * (others[part, None] + np.arange(n))) * base[part, None])
                weights = np.cumsum(opened, axis=1) + log_seatings()[n, 1 : n + 1]
                shares = np.cumsum(np.exp(weights - weights.max(axis=1, keepdims=True)), axis=1)
                tables[part] = 1 + (random.random((len(part), 1)) * shares[:, -1:] > shares).sum(axis=1)
    many = np.flatnonzero(customers > EXACT)
    if len(many):
        n, rest = customers[many], others[many]
        again = DISCOUNT * base[many] * _table_growth(n / np.clip(before[many], 1, n - 1))
        tables[many] = np.clip(random.negative_binomial(STRENGTH / DISCOUNT + rest, 1 - again), 1, n)
    return tables


def seat(customers: np.ndarray, room: np.ndarray, dish: np.ndarray, scale: np.ndarray, spelled: np.ndarray | None, random: np.random.Generator) -> np.ndarray:
    """Average number of tables for each pair of a room and a dish, over the kept Gibbs sweeps.

    Tables of a room count `scale` times, if the other dishes are elsewhere.
    Without `spelled`, the base of each dish is its share of all tables at hand.
    """
    tables, total = np.minimum(customers, 1), np.zeros(len(customers))
    several = np.flatnonzero(customers > 1)
    for sweep in range(FIRST_SWEEPS + KEPT_SWEEPS):
        first = random.random(len(several)) < 0.5
        for part in (several[first], several[~first]):
            others = (np.bincount(room, tables) * scale)[room[part]] - tables[part]
            shared = np.bincount(dish, tables) + 1.0 if spelled is None else spelled
            base = shared[dish[part]] / (shared.sum() if spelled is None else 1.0)
            tables[part] = draw_tables(customers[part], tables[part], np.maximum(others, 0), base, random)
        if sweep >= FIRST_SWEEPS:
            total += tables
    return total / KEPT_SWEEPS


def _spelling_slots(words: Words, index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of each byte after its context and of the context alone, for no to three bytes of context; and where each word begins.

    A space closes each word.
    """
    sizes = words.ends[index] - words.starts[index]
    firsts = np.cumsum(sizes + 1) - sizes - 1
    padded = np.full(int((sizes + 1 + SPELLING_CONTEXT).sum()), 32, np.uint64)
    places = ragged(firsts + SPELLING_CONTEXT * np.arange(1, len(index) + 1), sizes + 1)
    inner = ragged(firsts, sizes)
    letters = words.data[ragged(words.starts[index], sizes)].astype(np.uint64)
    padded[places[inner]] = letters + np.uint64(32) * ((letters >= 65) & (letters <= 90))
    before, sequences, contexts = np.zeros(len(places), np.uint64), [], []
    for k in range(SPELLING_CONTEXT + 1):
        if k:
            before = before << np.uint64(8) | padded[places - k]
        key = (before << np.uint64(8) | padded[places]) * np.uint64(16) + np.uint64(2 * k)
        sequences.append(mix(key + _SPREAD) % np.uint64(SPELLING_SLOTS))
        contexts.append(mix(before * np.uint64(16) + np.uint64(2 * k + 1) + _SPREAD) % np.uint64(SPELLING_SLOTS))
    return np.stack(sequences).astype(np.int64), np.stack(contexts).astype(np.int64), firsts


def log_spelling(words: Words, index: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log probability of some words' bytes, each byte given up to three before it."""
    if not len(index):
        return np.zeros(0)
    chance = 1 / 256
    sequences, contexts, firsts = _spelling_slots(words, index)
    for seen, among in zip(counts[sequences], counts[contexts]):
        chance = (np.minimum(seen, among) + SPELLING_STRENGTH * chance) / (among + SPELLING_STRENGTH)
    return np.add.reduceat(np.log(chance), firsts)


def _training() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS != HELD_OUT


def learn_spelling(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of byte sequences in the distinct words of each part of the corpus, and the hashes of very frequent words.

    Both are bounded: a million counts, and words that make up at least one in
    FREQUENT tokens of some task and of all.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, common, tokens = np.zeros(SPELLING_SLOTS, np.int64), {}, 0
        for batch in batches:
            for block in blocks(batch):
                words = split_words(block.column("text"), fold_case=True)
                distinct, sample, times = np.unique(words.hashes, return_index=True, return_counts=True)
                sequences, contexts, _ = _spelling_slots(words, sample)
                counts += np.bincount(np.concatenate([sequences, contexts]).ravel(), minlength=SPELLING_SLOTS)
                tokens += len(words.hashes)
                for k in np.flatnonzero(times * FREQUENT >= len(words.hashes)).tolist():
                    common[distinct[k]] = common.get(distinct[k], 0) + int(times[k])
        slots = np.flatnonzero(counts)
        kinds = np.repeat([0, 1, 2], [len(slots), len(common), 1]).astype(np.int32)
        keys = np.concatenate([slots.astype(np.uint64), np.array(list(common), np.uint64), np.zeros(1, np.uint64)]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(keys), pa.array(np.concatenate([counts[slots], np.array(list(common.values()), np.int64), [tokens]]))], names=["kind", "key", "n"])

    rows = docs.where(_training()).select("text").mapInArrow(run, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")).toArrow()
    kind, key, n = (rows.column(name).to_numpy() for name in ("kind", "key", "n"))
    counts = np.zeros(SPELLING_SLOTS, np.float32)
    counts[key[kind == 0]] = n[kind == 0]
    frequent = key[(kind == 1) & (n * FREQUENT >= n[kind == 2].sum())].view(np.uint64)
    return counts, np.sort(np.append(frequent[frequent != _END_HASH], _END_HASH))


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by an end token, and the texts' bounds."""
    ends = words.bounds[1:] + np.arange(len(words.per_text))
    out = np.full(len(words.hashes) + len(ends), _END_HASH, np.uint64)
    inner = np.ones(len(out), bool)
    inner[ends] = False
    out[inner] = words.hashes
    return out, np.concatenate([[0], ends + 1])


class Contents:
    """The distinct tokens and pairs of a block of documents, and the buckets that know them."""

    def __init__(self, rows: pa.Table, buckets: int, frequent: np.ndarray):
        self.words = split_words(column(rows, "text"), fold_case=True)
        tokens, self.bounds = _tokens(self.words)
        self.distinct, self.sample, self.number = np.unique(tokens, return_index=True, return_inverse=True)
        self.end = int(np.searchsorted(self.distinct, _END_HASH))
        before = np.concatenate([[self.end], self.number[:-1]])  # every text ends, so the next one follows an end
        pairs, self.pair = np.unique(before * len(self.distinct) + self.number, return_inverse=True)
        self.context, self.follower = pairs // len(self.distinct), pairs % len(self.distinct)
        self.word_bucket = (self.distinct % np.uint64(buckets)).astype(np.int64)
        first, second = self.distinct[self.context], self.distinct[self.follower]
        keys = np.where(np.isin(first, frequent), mix(first ^ mix(second)), mix(first))
        self.pair_bucket = (keys % np.uint64(buckets)).astype(np.int64)
        self.order = np.argsort(self.pair_bucket, kind="stable")  # of the pairs, as they are sent; contexts stay together
        bucket, context = self.pair_bucket[self.order], self.context[self.order]
        new = np.ones(len(context), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (context[1:] != context[:-1])
        self.run = np.flatnonzero(new)  # places of a context's first pair in a bucket

    def spelling(self, counts: np.ndarray) -> np.ndarray:
        """Log probability of each distinct token's spelling; the end has none."""
        out = np.full(len(self.distinct), -1.0)
        known = np.delete(np.arange(len(out)), self.end)
        at = self.sample[known]
        out[known] = log_spelling(self.words, at - (np.searchsorted(self.bounds, at, "right") - 1), counts)
        return np.maximum(out, -250.0)


ASKED = "bucket long, block long, kind int, values binary, counts binary, extra binary, sizes binary"
ANSWERED = "block long, bucket long, kind int, own binary, extra binary, tokens long, types long, customers long, tables double"


def _asked(found: Contents, training: np.ndarray, block: int, spelling: np.ndarray) -> pa.Table:
    """What a block tells the buckets: its words with their spelling and contexts, and its pairs by context."""
    lengths = np.diff(found.bounds)
    weight = np.repeat(training, lengths)
    counts = np.bincount(found.number, weight, len(found.distinct)).astype(np.uint32)
    together = np.bincount(found.pair, weight, len(found.context)).astype(np.uint32)
    before = np.bincount(found.follower[together > 0], minlength=len(found.distinct)).astype(np.uint32)
    spelled = np.round(-found.spelling(spelling) * 256).astype(np.uint32)
    words = sent(found.word_bucket, "bucket", block, values=found.distinct, counts=counts, extra=before, sizes=spelled)
    order, run = found.order, found.run
    low = found.distinct.astype(np.uint32)
    pairs = sent(found.pair_bucket[order], "bucket", block, values=low[found.follower[order]], counts=together[order])
    contexts = sent(found.pair_bucket[order][run], "bucket", block, extra=low[found.context[order][run]], sizes=np.diff(np.append(run, len(order))).astype(np.uint32))
    for name in ("extra", "sizes"):
        pairs = pairs.append_column(name, contexts.column(name))
    parts = [(words, _WORDS), (pairs, _PAIRS)]
    out = pa.concat_tables([part.append_column("kind", pa.array(np.full(len(part), kind), pa.int32())).select([c.split()[0] for c in ASKED.split(", ")]) for part, kind in parts])
    return _by_byte(out, ("counts", "extra", "sizes"), True)


def _by_byte(rows: pa.Table, names: tuple[str, ...], apart: bool) -> pa.Table:
    """Columns of packed 32-bit numbers with all their first bytes, then all second ones and so on, or back.

    Small numbers then leave long runs of equal bytes, which shuffles compress well.
    """
    for name in names:
        shape = (-1, 4) if apart else (4, -1)
        moved = [np.ascontiguousarray(np.frombuffer(x, np.uint8).reshape(shape).T).tobytes() if x else x for x in rows.column(name).to_pylist()]
        rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(moved, pa.binary()))
    return rows


def _split(values: np.ndarray, like: pa.ChunkedArray, size: int) -> pa.Array:
    """Values as one binary per row, as many as the row had elements of `size` bytes."""
    ends = np.cumsum([len(x) // size for x in like.to_pylist()])
    return pa.array([values[a:b].tobytes() for a, b in zip([0, *ends], ends)], pa.binary())


def _seated_words(rows: pa.Table, buckets: int, random: np.random.Generator) -> dict:
    _, values, counts, contexts, spelled = received(rows, "block", values=np.uint64, counts=np.uint32, extra=np.uint32, sizes=np.uint32)
    distinct, sample, inverse = np.unique(values, return_index=True, return_inverse=True)
    totals, customers = (np.bincount(inverse, x, len(distinct)).astype(np.int64) for x in (counts, contexts))
    base = np.exp(spelled[sample] / -256.0)
    tables = seat(customers, np.zeros(len(distinct), np.int64), np.arange(len(distinct)), np.array([buckets]), base, random)
    own = (customers - DISCOUNT * tables).astype(np.float32)
    return {
        "own": _split(own[inverse], rows.column("values"), 8), "extra": _split(totals.astype(np.uint32)[inverse], rows.column("values"), 8),
        "tokens": int(totals.sum()), "types": int((totals > 0).sum()), "customers": int(customers.sum()), "tables": float(tables.sum())}


def _seated_pairs(rows: pa.Table, buckets: int, frequent: np.ndarray, random: np.random.Generator) -> dict:
    _, followers, counts, contexts, sizes = received(rows, "block", values=np.uint32, counts=np.uint32, extra=np.uint32, sizes=np.uint32)
    names, run_room = np.unique(contexts, return_inverse=True)
    distinct, inverse = np.unique(np.repeat(run_room.astype(np.uint64), sizes) << np.uint64(32) | followers, return_inverse=True)
    customers = np.bincount(inverse, counts, len(distinct)).astype(np.int64)
    room, dish = (distinct >> np.uint64(32)).astype(np.int64), np.unique(distinct.astype(np.uint32), return_inverse=True)[1]
    scale = np.where(np.isin(names, frequent.astype(np.uint32)), buckets, 1)
    tables = seat(customers, room, dish, scale, None, random)
    rooms = (np.bincount(room, tables, len(names)) * scale).astype(np.float32)
    own = (customers - DISCOUNT * tables).astype(np.float32)
    return {"own": _split(own[inverse], rows.column("values"), 4), "extra": _split(rooms[run_room], rows.column("extra"), 4), "tokens": 0, "types": 0, "customers": 0, "tables": 0.0}


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document (doc_id, text), learned from six sevenths of them.

    Documents whose CRC-32 of doc_id leaves 2 modulo 7 are held out of
    training. Returns one row per row: doc_id, held_out, n_tokens (words and
    one end), n_known (tokens seen in training), train_tokens, base_score (an
    add-one unigram model) and score. A null or empty text is the end alone.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    spelling, frequent = learn_spelling(rows)
    dealt, buckets = into_blocks(rows, BLOCK_BYTES, BUCKET_BYTES)
    by_block = dealt.withColumn("training", F.coalesce(_training(), F.lit(True))).groupBy("block")

    def ask(rows: pa.Table) -> pa.Table:
        rows = in_order(rows)
        block, found = rows.column("block")[0].as_py(), Contents(rows, buckets, frequent)
        out = _asked(found, column(rows, "training").to_numpy(zero_copy_only=False), block, spelling)
        silent = np.setdiff1d(np.arange(buckets), found.word_bucket)  # every bucket is asked, so that its totals reach every block
        nothing = pa.array([b""] * len(silent), pa.binary())
        return pa.concat_tables([out, pa.table({"bucket": silent, "block": np.full(len(silent), block), "kind": pa.array([_WORDS] * len(silent), pa.int32()), **dict.fromkeys(("values", "counts", "extra", "sizes"), nothing)})])

    def answer(rows: pa.Table) -> pa.Table:
        rows = _by_byte(rows.sort_by("block"), ("counts", "extra", "sizes"), False)
        kind, bucket = rows.column("kind")[0].as_py(), rows.column("bucket")[0].as_py()
        random = np.random.default_rng([kind, bucket])
        found = _seated_words(rows, buckets, random) if kind == _WORDS else _seated_pairs(rows, buckets, frequent, random)
        same = {name: np.full(len(rows), found[name]) for name in ("tokens", "types", "customers", "tables")}
        out = pa.table({"block": rows.column("block"), "bucket": rows.column("bucket"), "kind": rows.column("kind"), "own": found["own"], "extra": found["extra"], **same})
        return _by_byte(out, ("own", "extra"), True)

    def add_up(rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = in_order(rows)
        found, answers = Contents(rows, buckets, frequent), _by_byte(answers, ("own", "extra"), False)
        words, pairs = (answers.filter(pc.equal(answers.column("kind"), kind)).sort_by("bucket") for kind in (_WORDS, _PAIRS))
        tokens, types, customers, tables = (pc.sum(words.column(name)).as_py() for name in ("tokens", "types", "customers", "tables"))
        known, own = np.empty(len(found.distinct)), np.empty(len(found.distinct))
        order = np.argsort(found.word_bucket, kind="stable")
        known[order] = np.frombuffer(b"".join(words.column("extra").to_pylist()), np.uint32)
        own[order] = np.frombuffer(b"".join(words.column("own").to_pylist()), np.float32)
        single = (own + (STRENGTH + DISCOUNT * tables) * np.exp(found.spelling(spelling))) / (STRENGTH + customers)
        seated = np.frombuffer(b"".join(pairs.column("own").to_pylist()), np.float32)
        rooms = np.repeat(np.frombuffer(b"".join(pairs.column("extra").to_pylist()), np.float32), np.diff(np.append(found.run, len(found.order))))
        chance = np.empty(len(found.order))
        context, follower = found.context[found.order], found.follower[found.order]
        chance[found.order] = (seated + (STRENGTH + DISCOUNT * rooms) * single[follower]) / (STRENGTH + known[context])
        return pa.table({
            "doc_id": column(rows, "doc_id"), "held_out": pa.array(~column(rows, "training").to_numpy(zero_copy_only=False)),
            "n_tokens": pa.array(np.diff(found.bounds), pa.int64()), "n_known": pa.array(sums_per_text(known[found.number] > 0, found.bounds), pa.int64()),
            "train_tokens": pa.array(np.full(len(rows), tokens), pa.int64()),
            "base_score": pa.array(sums_per_text(np.log10((known + 1) / (tokens + types + 1))[found.number], found.bounds)),
            "score": pa.array(sums_per_text(np.log10(chance)[found.pair], found.bounds))})

    answers = by_block.applyInArrow(ask, ASKED).groupBy("kind", "bucket").applyInArrow(answer, ANSWERED)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(add_up, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents."""
    return score(spark.read.parquet(table_path(data_dir, "documents")))

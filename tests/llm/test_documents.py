"""Corpus operators against brute force, on small made-up rows that include odd ones."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chalut.llm import (domain_mixing, exact_copies, interpolated_lm, language_id, near_copies, quality_classifier, quality_rules, repeats,
                        retrieval_packing, token_counts)
from chalut.llm.kneser_ney import discounts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node long"
WORDS = {"en": "the and of house river water stone light under walking thinker", "de": "der und das haus fluss wasser stein licht unter straße größer"}


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text: str | None) -> list[bytes]:
    return [w for w in re.split(rb"[\x20\x09-\x0D]+", (text or "").encode()) if w]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts made up for the tests: prose in two languages, copies, near copies, shared passages and odd texts."""
    draw = random.Random(7)

    def prose(lang: str, n: int) -> str:
        return " ".join(draw.choice(WORDS[lang].split()) + draw.choice(["", "", "er", "ing", "."]) for _ in range(n))

    texts = [(prose(lang, draw.randint(20, 160)), lang) for lang in ("en", "de") * 30]
    shared = prose("en", 40)
    texts += [(prose("en", 30) + " " + shared + "\n" + prose("en", 30), "en") for _ in range(5)]
    texts += [texts[0], (texts[0][0].replace(" ", "  \n"), "en"), texts[0]]
    for i in (2, 3):  # near copies with one and two words changed
        parts = texts[i][0].split()
        texts += [(" ".join([*parts[:5], "new", *parts[6:]]), texts[i][1]), (" ".join([*parts[:-1], "last"]), texts[i][1])]
    texts += [(None, "en"), ("", "de"), ("  \t", None), ("one", None), ("One two", "en"), ("1234 !!", "en"), ("ab " * 900, "en"), ("same line\n" * 30, "en"),
              (" ".join(texts[i][0] for i in range(20)), None), ("漢字 é 😀 <|endoftext|> don't", None), ("x" * 3000, None)]
    return [(i * 3 + 1, t, lang, "s", None, 0.5, 1) for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copies.mark_copies(docs).collect()}
    assert got == want


def test_exact_copies_continue(spark, rows, tmp_path):
    """Later rows are compared with those of an earlier call."""
    home = str(tmp_path / "state")
    exact_copies.mark_copies(spark.createDataFrame(rows[:1], SCHEMA), home)
    later = spark.createDataFrame([(9999, *rows[0][1:])], SCHEMA)
    assert [tuple(r)[:4] for r in exact_copies.mark_copies(later, home).collect()] == [(9999, rows[0][0], 2, False)]


def test_near_copies(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(lower(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:  # links carry the smallest id on
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.link_near_copies(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}
    assert any(i != r for i, r in root.items())


def test_box_pairs_lose_nothing():
    draw = np.random.default_rng(3)
    sizes = np.sort(draw.integers(20, 60, 300))
    points = np.stack([draw.multinomial(n, np.full(8, 1 / 8)) for n in sizes])
    found = {(i, j) for a, b in near_copies.box_pairs(points, sizes) for i, j in zip(a, b)}
    assert found == {(i, j) for i in range(300) for j in range(i + 1, 300)
                     if 180 * np.minimum(points[i], points[j]).sum() >= 80 * (sizes[i] + sizes[j])}


@pytest.mark.parametrize("n", [60, 192, 384, 900])
def test_unrelated_texts_that_share_a_line_are_no_candidates(n):
    draw, many = np.random.default_rng(n), 3000
    sets = [np.unique(draw.integers(0, 1 << 62, n).astype(np.uint64)) for _ in range(many)]
    sets[1] = np.unique(np.append(sets[0][n // 12:], sets[1][:n // 12]))  # the only similar pair
    table = pa.table({"key": np.zeros(many, np.int64), "tile": np.zeros(many, np.int32), "size_class": np.full(many, near_copies.size_class(n)),
                      "node": np.arange(many), "n": [len(s) for s in sets], "point": [near_copies.packed_point(s) for s in sets]})
    assert near_copies.candidate_links(table).to_pydict() == {"a": [1], "b": [0]}


@pytest.mark.parametrize("most_around", [repeats.MOST_AROUND, 1])
def test_repeats(docs, rows, most_around):
    seen, want = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(docs, most_around).collect()}
    assert got == want


def test_buckets_follow_the_corpus(docs, monkeypatch):
    """More text gives more buckets, not larger ones, and the same result."""
    few = repeats.remove_repeats(docs).collect()
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 512)
    assert sorted(repeats.remove_repeats(docs).collect(), key=str) == sorted(few, key=str)
    assert repeats.bucket_count(1 << 34, 8) == 2 * repeats.bucket_count(1 << 33, 8) and repeats.bucket_count(0, 8) == 16


def test_common_line_is_compared_in_many_buckets():
    """The surroundings of a line that all texts (made up) have do not meet in one bucket."""
    draw = random.Random(2)
    line = "This line of seventy bytes stands in each and every one of the texts.\n"
    texts = [draw.randbytes(40).hex() + line + draw.randbytes(40).hex() for _ in range(20_000)]
    table = pa.table({"doc_id": range(20_000), "text": texts, "chunk": [0] * 20_000})
    seeds = repeats.file_seeds(table, 16)
    places = pa.concat_tables([repeats.compare_seeds(seeds.slice(i, 1)) for i in range(len(seeds))])
    sizes = collections.Counter()
    for row in repeats.cut_out(table, places, 16).to_pylist():
        sizes[row["bucket"]] += len(row["places"]) + len(row["passages"])
    assert max(sizes.values()) < 0.2 * sizes.total()


def test_language(docs, rows):
    model = language_id.train(docs.where("doc_id % 2 = 0"))
    got = {r.doc_id: r for r in language_id.predict(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    held_out = [r for r in rows[:60] if r[0] % 2]
    assert sum(got[i].lang_pred == lang for i, _, lang, *_ in held_out) >= 0.95 * len(held_out)
    assert {got[i].lang_pred for i, text, *_ in rows if not re.search(r"[^\W\d_]", text or "")} == {"und"}


def test_word_statistics(docs, rows):
    want = {}
    for i, text, *_ in rows:
        w = words(text)
        windows = collections.Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        repeated = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        want[i] = (len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated),
                   len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    found = quality_rules.judge(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found} == want
    assert not any(r.kept for r in found if r.base_failed)


@pytest.mark.parametrize("changed", [0, 1])
def test_copies_do_not_narrow_the_band(spark, changed):
    """One text, alike or with a word changed, on most rows of a language leaves its other texts (all made up) in place."""
    draw = random.Random(11)
    plain = ["".join(draw.choices("aaeeeinrstlo", k=draw.randint(2, 7))) for _ in range(400)]
    texts = [draw.choices(plain, k=400) for _ in range(60)]
    copies = [[*texts[0][:i], *draw.choices(plain, k=changed), *texts[0][i + changed:]] for i in range(300)]
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate(texts + copies)], "doc_id long, text string, lang string")
    assert sum(r.kept for r in quality_rules.judge(docs).collect() if r.doc_id < 60) >= 58


def test_quality_classifier(docs, spark):
    junk = spark.createDataFrame([(100_000, "#$% XX!! " * 60, "en")], "doc_id long, text string, lang string")
    found = quality_classifier.classify(docs.select("doc_id", "text", "lang").union(junk), docs.where("doc_id < 150").select("doc_id")).collect()
    kept = {r.doc_id: r.kept for r in found}
    assert len(found) == len(kept) == docs.count() + 1 and not kept[100_000]
    assert sum(kept[r.doc_id] for r in docs.where("doc_id < 150").collect()) >= 48


def test_shuffled_prose_is_no_prose(spark):
    """Made-up texts in which few words may follow each word, and new ones with the same words in any order."""
    draw = random.Random(5)
    following = {w: draw.sample(range(300), 4) for w in range(300)}

    def prose() -> list[str]:
        found = [draw.randrange(300)]
        while len(found) < 200:
            found.append(draw.choice(following[found[-1]]))
        return [f"w{w}" for w in found]

    texts = [prose() for _ in range(240)]
    mixed = [draw.sample(t, len(t)) for t in texts[200:]]
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate(texts + mixed)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in quality_classifier.classify(docs, docs.where("doc_id < 200").select("doc_id")).collect()}
    assert sum(found[i].kept for i in range(200, 240)) >= 38 and not any(found[i].kept for i in range(240, 280))
    assert min(found[i].perplexity for i in range(240, 280)) > 5 * max(found[i].perplexity for i in range(240))


def test_perplexity_by_hand(spark):
    """Made-up texts whose pairs and words are counted here one by one; a trusted text is left out of its own counts."""
    draw = random.Random(2)
    texts = [[draw.choice("abcdefgh") for _ in range(draw.randint(1, 12))] for _ in range(30)]
    docs = spark.createDataFrame([(i, " ".join(t), "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(3)
    tokens = [list(zip([None, *t], [*t, None])) for t in texts]
    every = collections.Counter(p for t in tokens[:20] for p in t)
    preceded = collections.Counter(w for _, w in every)
    cut, low = (discounts(np.array([sum(n == k for n in c.values()) for k in range(1, 5)], float)) for c in (every, preceded))
    freed = sum(low[min(n, 3)] for n in preceded.values())
    for r in quality_classifier.classify(docs, docs.where("doc_id < 20").select("doc_id")).collect():
        pairs = every - collections.Counter(tokens[r.doc_id] if r.doc_id < 20 else [])
        cost = 0.0
        for before, word in tokens[r.doc_id]:
            others = [n for (b, _), n in pairs.items() if b == before]
            after = sum(w == word for _, w in pairs)
            p = (after - low[min(after, 3)] + freed / (len(preceded) + 1)) / len(every)
            if others:
                n = pairs[before, word]
                p = (n - cut[min(n, 3)] + sum(cut[min(o, 3)] for o in others) * p) / sum(others)
            cost -= math.log(p)
        assert r.perplexity == pytest.approx(math.exp(cost / len(tokens[r.doc_id])))


def test_every_trusted_text_sets_limits(spark):
    """Each of many texts, made up for the test, is the only one of its language, so its own perplexity sets the limit."""
    docs = spark.range(21_000).selectExpr("id as doc_id", "concat('text ', sha2(string(id), 256)) as text", "string(id) as lang")
    found = quality_classifier.classify(docs, docs.select("doc_id"), slack=2.0)
    assert found.where("abs(limit - 2 * perplexity) < 1e-9").count() == 21_000


def test_token_counts_of_every_prefix(docs, rows):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 400)
    for r in token_counts.prefix_counts(short, path).join(short.select("doc_id", "text"), "doc_id").collect():
        text = r.text or ""
        assert r.counts == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
    texts = {i: text or "" for i, text, *_ in rows}
    for r in token_counts.count_tokens(docs, path, 20).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert len(library.encode(texts[r.doc_id][:r.n_fitting], add_special_tokens=False).ids) <= 20


def test_long_pieces():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    draw = random.Random(5)
    for _ in range(20):
        piece = "".join(draw.choice("abcdeinrst") for _ in range(70))
        assert counter._long_piece(piece) == [len(counter.merge(piece[:i].encode())) for i in range(1, 71)]


def test_text_scores(docs, rows):
    tokens = {i: [*words(lower(text)), None] for i, text, *_ in rows}
    held_out = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = collections.Counter(w for i, t in tokens.items() if i not in held_out for w in t)
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    got = {r.doc_id: r for r in interpolated_lm.score_texts(docs, learn).collect()}
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(counts[w] > 0 for w in t), counts.total())
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out)


def test_packing(docs, rows):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in retrieval_packing.pack_documents(docs, path, end=2, window=256).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text, *_ in rows:
        own = sorted(pieces[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        total = sum(r.length for r in own)
        assert [r.offset for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert total <= 256 and total & (total - 1) == 0


def test_domain_mixing(docs, spark):
    labels = docs.where("doc_id < 120 and lang is not null").select("doc_id", F.col("lang").alias("domain"))
    found = domain_mixing.mix_domains(docs, labels, {"en": 0.8, "de": 0.2}).collect()
    tokens = collections.Counter()
    for r in found:
        tokens[r.domain] += r.n_tokens * r.rate * r.domain_share
        tokens["de" if r.domain == "en" else "en"] += r.n_tokens * r.rate * (1 - r.domain_share)
        assert r.rate >= 0 and abs(r.copies - r.rate) <= 1
    assert len(found) == docs.count() and tokens["de"] / tokens.total() == pytest.approx(0.2, abs=0.01)


def test_empty_tables(none):
    """Every operator returns no rows for no documents."""
    labels = none.select("doc_id", F.col("lang").alias("domain"))
    for found in (exact_copies.mark_copies(none), near_copies.link_near_copies(none), repeats.remove_repeats(none),
                  language_id.predict(none, language_id.train(none)), quality_rules.judge(none), quality_classifier.classify(none, none),
                  token_counts.count_tokens(none, tokenizer("byte_bpe_50k.json"), 5), interpolated_lm.score_texts(none, F.lit(True)),
                  retrieval_packing.pack_documents(none, tokenizer("word_bpe_49k.json"), 2), domain_mixing.mix_domains(none, labels, {"en": 1.0})):
        assert found.count() == 0


def test_domain_classifier_on_unseen_texts(spark):
    """A few telling words decide, in texts made up for the test; rare words and the length of a text do not."""
    draw = random.Random(3)
    plain = ["".join(draw.choices("aeinrst", k=draw.randint(2, 6))) for _ in range(3000)]

    def text(domain: str) -> str:
        return " ".join(draw.choices(plain, k=draw.randint(30, 600)) + draw.choices(["zork", "blarg", "quux"], k=4 * (domain == "rude")))

    rows = [(i, text(d), d) for i, d in enumerate(["rude"] + ["calm"] * 6, 0) for i in range(i, 700, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    domains, weights = domain_mixing.train(docs, docs.where("doc_id < 350").select("doc_id", "domain"))
    truth = {r[0]: r[2] for r in rows}
    found = domain_mixing.posteriors(docs.where("doc_id >= 350"), domains, weights).collect()
    right = [truth[r.doc_id] == domains[max(range(2), key=r.shares.__getitem__)] for r in found]
    assert len(right) == 350 and sum(right) >= 343


def test_classifier_fit_holds_few_rows_at_once(spark):
    """Fitting on 4.5 million made-up words takes less than 100 MB of the calling process."""
    draw = np.random.default_rng(6)
    docs = spark.createDataFrame([(i, " ".join(map(str, draw.integers(0, 200_000, 1500))), "ab"[i % 2]) for i in range(3000)], "doc_id long, text string, domain string")
    docs = docs.repartition(8).cache()
    docs.count()
    domain_mixing.train(docs.limit(10), docs.select("doc_id", "domain"))
    tracemalloc.start()
    domain_mixing.train(docs, docs.select("doc_id", "domain"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6, peak

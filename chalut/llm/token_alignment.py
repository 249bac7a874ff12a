"""Alignment of two tokenizers: which tokens of one stand where those of the other do.

A text's two token sequences are cut into groups wherever tokens of both end at the
same byte. Most links join a token to the one that has the same bytes; which that
is follows from the vocabularies, so these are counted in an array with one entry
for each token. Only the other links are counted by pairs of tokens, and only
these pairs are shuffled.

Neither tokenizer has tokens across the beginning of a word. Each distinct word is
encoded and aligned once in a worker, and a text is the sum of its words. Texts are
read once: what they hold of other pairs is stored in chunks, which get back the
corpus counts of just their own pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalut.llm.textblocks import sums
from chalut.llm.token_counts import PIECES, byte_symbols
from chalut.llm.worker_memory import held
from chalut.session import scratch_dir

#: A word begins at a space or line end that follows another character.
WORDS = re.compile(r"(?<=\S)(?=[ \n])")
MOST_WORDS = 150_000
CHUNK_CHARACTERS = 1 << 20


class Vocabularies:
    """A byte-level BPE tokenizer (the text of its JSON file) and a SentencePiece BPE model (the bytes of its file)."""

    def __init__(self, byte_level: str, pieces: bytes):
        parts, symbol = json.loads(byte_level), byte_symbols()
        special = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(symbol[c] for c in token): rank for token, rank in parts["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(re.search("[^▁]▁|\n", name) for name in names):
            raise ValueError("the SentencePiece model has pieces across words or lines")
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for data, a in ranks.items():
            self.a_bytes[a] = data
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        #: For each token of the first tokenizer the second one's with the same bytes, or -1; a piece goes before the byte that it spells.
        spelt = {self.b_bytes[b]: b for b in sorted(range(len(names)), key=lambda b: not self.b.is_byte(b))}
        self.same = np.array([spelt.get(data, -1) if data else -1 for data in self.a_bytes])
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in y]) for y in (self.a_bytes, self.b_bytes))
        #: Each token's number as text, followed by what stands behind it within its side of a group, and at that side's end.
        self.written = [f"{i}{mark}".encode() for marks, size in ((",|", len(self.a_bytes)), (",;", len(names))) for mark in marks for i in range(size)]

    def encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' tokens of words that begin with a space or line end; none where they do not spell the word."""
        # the model puts a space before each text but an empty one; it stands for the word's own or is left out again
        b = self.b.encode([w[1:] or "\n" if w[0] == " " else w for w in words], num_threads=1)
        a = [self.a.encode_ordinary(w) for w in words]
        b = [own[:1] if w == " " else own if w[0] == " " else own[1:] for w, own in zip(words, b)]
        for i, word in enumerate(words):
            data = word.encode()
            if b"".join(map(self.a_bytes.__getitem__, a[i])) != data or b"".join(map(self.b_bytes.__getitem__, b[i])) != data:
                a[i], b[i] = [], []
        return a, b


def joined(parts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one array, and where each part begins (one more at the end)."""
    cuts = np.append(0, np.cumsum([len(p) for p in parts], dtype=np.int64))
    return np.fromiter(chain.from_iterable(parts), np.int64, cuts[-1]), cuts


class Ragged:
    """Lists of numbers as one array; list i lies from ``cuts[i]`` to ``cuts[i + 1]``."""

    def __init__(self, values: np.ndarray | None = None, cuts: np.ndarray | None = None):
        self.values, self.cuts = (np.zeros(0, np.int64), np.zeros(1, np.int64)) if values is None else (values, cuts)

    def extended(self, values: np.ndarray, sizes: np.ndarray) -> Ragged:
        return Ragged(np.append(self.values, values), np.append(self.cuts, self.cuts[-1] + np.cumsum(sizes)))

    def chosen(self, which: np.ndarray) -> Ragged:
        sizes = np.diff(self.cuts)[which]
        cuts = np.append(0, np.cumsum(sizes))
        return Ragged(self.values[np.arange(cuts[-1]) + np.repeat(self.cuts[which] - cuts[:-1], sizes)], cuts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum over each list of one value for each of its numbers."""
        return sums(values, self.cuts[:-1], self.cuts[1:])


class Words:
    """Aligned words, each under a number: its counts, its groups as text, and its links, usual and other ones."""

    def __init__(self, vocabularies: Vocabularies):
        self.vocabularies = vocabularies
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[bytes] = []
        self.counts = np.zeros((0, 4), np.int64)
        self.usual, self.others = Ragged(), Ragged()

    def learn(self, words: list[str]) -> None:
        """Align new words, all in one go: their bytes lie one after the other, so equal ends are common ends."""
        v, count = self.vocabularies, len(words)
        (a, a_cuts), (b, b_cuts) = map(joined, v.encode(words))
        a_ends, b_ends = np.cumsum(v.a_sizes[a]), np.cumsum(v.b_sizes[b])
        ends = np.sort(np.append(a_ends, b_ends), kind="stable")
        twice = np.append(False, ends[1:] == ends[:-1])[:len(ends)]
        common, ends = ends[twice], ends[~twice]
        word_of = np.repeat(np.arange(count), np.diff(a_cuts))
        # between neighbouring ends lies the overlap of one token with one other
        at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
        word = word_of[at_a]
        usual = v.same[a[at_a]] == b[at_b]  # also where the two only overlap, for a pair has one count
        groups = np.bincount(word_of[np.searchsorted(a_ends, common)], minlength=count)
        self.counts = np.concatenate([self.counts, np.stack([np.diff(a_cuts), np.diff(b_cuts), groups, np.bincount(word, minlength=count)], 1)])
        self.usual = self.usual.extended(a[at_a[usual]], np.bincount(word[usual], minlength=count))
        self.others = self.others.extended((a[at_a] * len(v.b_bytes) + b[at_b])[~usual], np.bincount(word[~usual], minlength=count))
        # a group's tokens as text: those of the first side, then those of the second
        size_a, size_b = len(v.a_bytes), len(v.b_bytes)
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        a_last, b_last = np.append(np.diff(a_group), 1)[:len(a)], np.append(np.diff(b_group), 1)[:len(b)]
        written = np.append(a + size_a * a_last, 2 * size_a + b + size_b * b_last)
        order = np.argsort(np.append(2 * a_group, 2 * b_group + 1), kind="stable")
        parts, cuts = [v.written[i] for i in written[order].tolist()], (a_cuts + b_cuts).tolist()
        self.known.update(zip(words, range(len(self.texts), len(self.texts) + count)))
        self.texts += [b"".join(parts[s:e]) for s, e in pairwise(cuts)]


def aligned_words(byte_level: str, pieces: bytes) -> Words:
    return held(("aligned words", byte_level, pieces), lambda: Words(Vocabularies(byte_level, pieces)))


def packed(numbers: np.ndarray) -> bytes:
    """Numbers in as few bytes each as the largest needs; the first byte says how many."""
    kind = np.min_scalar_type(int(numbers.max(initial=0)))
    return bytes([kind.itemsize]) + numbers.astype(kind).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def align_texts(words: Words, texts: list[str | None]) -> tuple[dict[str, list], dict]:
    """Counts and groups of each text; and of all of them together the usual tokens and the other pairs, with
    what it takes to add up corpus counts by text."""
    split = [WORDS.split(" " + text) if text else [] for text in texts]
    if len(words.known) > MOST_WORDS:
        words.clear()
    words.learn(list(set().union(*split) - words.known.keys()))
    numbers, cuts = joined([list(map(words.known.__getitem__, own)) for own in split])
    spelt = sums((words.counts[numbers, 0] == 0).astype(np.int64), cuts[:-1], cuts[1:]) == 0
    lengths = np.where(spelt, np.diff(cuts), 0)
    numbers = numbers[np.repeat(spelt, np.diff(cuts))]
    cuts = np.append(0, np.cumsum(lengths))
    counts = sums(words.counts[numbers], cuts[:-1], cuts[1:])
    groups = [hashlib.sha256(b"".join([words.texts[i] for i in numbers[s:e].tolist()])[:-1]).hexdigest() if e > s else "" for s, e in pairwise(cuts.tolist())]
    used, place, times = np.unique(numbers, return_inverse=True, return_counts=True)
    usual, others = words.usual.chosen(used), words.others.chosen(used)
    pairs, which = np.unique(others.values, return_inverse=True)
    rows = {"n_a": counts[:, 0], "n_b": counts[:, 1], "n_groups": counts[:, 2], "n_links": counts[:, 3], "groups_sha256": groups}
    chunk = {"usual_counts": np.bincount(usual.values, np.repeat(times, np.diff(usual.cuts)), len(words.vocabularies.same)).astype(np.int64),
             "pairs": pairs, "pair_counts": np.bincount(which, np.repeat(times, np.diff(others.cuts)), len(pairs)).astype(np.int64),
             "links": [packed(x) for x in (usual.values, np.diff(usual.cuts), which, np.diff(others.cuts), place, lengths)]}
    return rows, chunk


def add_up(links: list[bytes], usual_counts: np.ndarray, usual_best: np.ndarray, counts: np.ndarray, best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text of a chunk, its links whose count is the highest of their second token, and the sum of its links' counts."""
    usual, usual_sizes, others, other_sizes, place, lengths = map(unpacked, links)
    usual, others, texts = (Ragged().extended(values, sizes) for values, sizes in ((usual, usual_sizes), (others, other_sizes), (place, lengths)))
    return tuple(texts.sums((usual.sums(u[usual.values]) + others.sums(o[others.values]))[place]) for u, o in ((usual_best, best), (usual_counts, counts)))


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How two tokenizers' tokens of each text meet: (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).

    ``byte_level`` is the path of a byte-level BPE tokenizer's JSON file (A),
    ``pieces`` that of a SentencePiece BPE model (B). Both encode the text after one
    space; strings of special tokens are ordinary text. A link is an occurrence of an
    A and a B token that share a byte, and its count is how many links of all texts
    have the same two tokens. ``n_best`` are the links whose count no other A token
    reaches with their B token. ``groups_sha256`` is the digest of the groups, written
    as ``a1,a2|b1;a3|b2,b3``.

    A NULL or empty text, and one that either tokenizer's tokens do not spell, has
    no tokens: zeros and an empty string. Each row counts, repeated ones too; an
    empty table gives no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    same, width = (lambda v: (v.same, len(v.b_bytes)))(Vocabularies(*files.value))
    home = scratch_dir(spark, "alignment")
    kind = docs.schema["doc_id"].dataType
    numbers = ("n_a", "n_b", "n_groups", "n_links")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, chunk = aligned_words(*files.value), TaskContext.get().partitionId() << 32
        for doc_ids, texts in by_size(batches):
            rows, found = align_texts(words, texts)
            chunk += 1
            yield pa.RecordBatch.from_pydict({
                "chunk": pa.array([chunk], pa.int64()), "doc_ids": pa.array([doc_ids.to_pylist()], pa.list_(doc_ids.type)),
                **{n: pa.array([rows[n]], pa.list_(pa.int64())) for n in numbers}, "groups_sha256": pa.array([rows["groups_sha256"]], pa.list_(pa.string())),
                "usual_counts": pa.array([found["usual_counts"].tobytes()], pa.binary()), "pairs": pa.array([found["pairs"]], pa.list_(pa.int64())),
                "pair_counts": pa.array([found["pair_counts"]], pa.list_(pa.int64())), "links": pa.array([found["links"]], pa.list_(pa.binary()))})
        words.clear()  # later stages need the memory more than the next task needs the words
        pa.default_memory_pool().release_unused()

    docs.select("doc_id", "text").mapInArrow(read, f"chunk long, doc_ids array<{kind.simpleString()}>, " + ", ".join(f"{n} array<long>" for n in numbers)
                                             + ", groups_sha256 array<string>, usual_counts binary, pairs array<long>, pair_counts array<long>, links array<binary>"
                                             ).write.parquet(os.path.join(home, "chunks"))
    chunks = spark.read.parquet(os.path.join(home, "chunks"))

    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(same), np.int64)
        for batch in batches:
            for vector in batch.column(0):
                total += np.frombuffer(vector.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["token", "n"])

    usual_counts = np.zeros(len(same), np.int64)  # one number for each token of the vocabulary, as is ``best``
    for r in chunks.select("usual_counts").mapInArrow(add_vectors, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        usual_counts[r.token] = r.n

    pairs = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "pair_counts")).alias("p")).select("chunk", F.col("p.pairs").alias("pair"), F.col("p.pair_counts").alias("n"))
    pairs.groupBy("pair").agg(F.sum("n").alias("n")).write.parquet(os.path.join(home, "pairs"))
    totals = spark.read.parquet(os.path.join(home, "pairs"))
    best = np.zeros(width, np.int64)
    known = same >= 0
    best[same[known]] = usual_counts[known]
    for r in totals.groupBy((F.col("pair") % width).alias("b")).agg(F.max("n").alias("n")).collect():
        best[r.b] = max(best[r.b], r.n)
    usual_best = np.where(known, usual_counts == best[same], False).astype(np.int64)
    shared = spark.sparkContext.broadcast((usual_counts, usual_best, best))

    def finish(chunk: pa.Table, found: pa.Table) -> pa.Table:
        usual_counts, usual_best, best = shared.value
        found = found.sort_by("pair")
        pair, counts = (found.column(c).to_numpy() for c in ("pair", "n"))
        n_best, count_sum = add_up(chunk.column("links")[0].as_py(), usual_counts, usual_best, counts, (counts == best[pair % width]).astype(np.int64))
        flat = {c: chunk.column(c).combine_chunks().flatten() for c in ("doc_ids", *numbers, "groups_sha256")}
        return pa.table({"doc_id": flat["doc_ids"], **{n: flat[n] for n in numbers}, "n_best": n_best, "count_sum": count_sum, "groups_sha256": flat["groups_sha256"]})

    returned = pairs.join(totals.withColumnRenamed("n", "total"), "pair").select(F.col("chunk").alias("of"), "pair", F.col("total").alias("n"))
    return (chunks.select("chunk", "doc_ids", *numbers, "groups_sha256", "links").groupBy("chunk").cogroup(returned.groupBy("of"))
            .applyInArrow(finish, f"doc_id {kind.simpleString()}, " + ", ".join(f"{n} long" for n in (*numbers, "n_best", "count_sum")) + ", groups_sha256 string"))


def by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Consecutive documents with about CHUNK_CHARACTERS of text: their ids and texts."""
    ids, texts, size = [], [], 0
    for batch in batches:
        start = 0
        for end, text in enumerate(batch.column(1), 1):
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= CHUNK_CHARACTERS:
                yield pa.concat_arrays([*ids, batch.column(0).slice(start, end - start)]), texts
                ids, texts, size, start = [], [], 0, end
        ids.append(batch.column(0).slice(start))
    if texts:
        yield pa.concat_arrays(ids), texts

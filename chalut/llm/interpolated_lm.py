"""Scores of texts under an interpolated word model learned from the corpus itself.

A word's probability mixes how often it follows the word before it, how often it
occurs at all, and a uniform share. The weights depend on how frequent the word
before is. They are fitted by expectation-maximisation on deleted counts: each
training token is predicted from the counts without itself.

Counts are exact and cover the whole corpus, and no task needs all of them:
texts are dealt into chunks, a chunk sends its distinct words and word pairs to
buckets, and gets back the totals of just these.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalut.llm.textblocks import blocks, mix

CHUNK_BYTES = 4 << 20
#: Stands after each text's last word, and so before its first.
END = np.uint64(1)
#: Words before are told apart by the binary logarithm of their count, up to this.
LEVELS = 24
STEPS = 2
PAIR_BYTES = 5
ROUNDS = 60


def planes(numbers: np.ndarray) -> bytes:
    """The numbers' lowest bytes, then their next ones: rows of a matrix of bytes by column, which shuffles compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes() if len(numbers) else b""


def from_planes(data: bytes, width: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T)


class Chunk:
    """Tokens of a chunk's texts, its distinct words and pairs, and where their totals belong."""

    def __init__(self, texts: pa.Table, buckets: int):
        self.texts = texts.sort_by([("doc_id", "ascending"), ("learn", "ascending"), ("text", "ascending")])
        tokens, lengths = [], []
        for block in blocks(self.texts.column("text")):
            words, firsts = block.word_hashes()
            tokens.append(np.insert(words, firsts[1:], END))
            lengths.append(np.diff(firsts) + 1)
        self.lengths, tokens = np.concatenate(lengths), np.concatenate(tokens)
        self.learn = np.repeat(self.texts.column("learn").to_numpy(), self.lengths)
        pairs = mix(tokens + mix(np.append(END, tokens[:-1])))
        self.words, self.word = np.unique(tokens, return_inverse=True)
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)
        self.before = np.append(np.searchsorted(self.words, END), self.word[:-1])
        self.word_order, self.word_cuts = self._dealt(self.words, buckets)
        self.pair_order, self.pair_cuts = self._dealt(self.pairs, buckets)

    @staticmethod
    def _dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        bucket = (keys % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        return order, np.searchsorted(bucket[order], np.arange(buckets + 1))

    def totals(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts of each distinct word and pair."""
        words, pairs = np.zeros(len(self.words), np.int64), np.zeros(len(self.pairs), np.int64)
        for bucket, w, p in zip(*(rows.column(c).to_pylist() for c in ("bucket", "words", "pairs"))):
            if bucket >= 0:
                words[self.word_order[self.word_cuts[bucket]:self.word_cuts[bucket + 1]]] = from_planes(w, 8).view(np.uint64)[:, 0]
                pairs[self.pair_order[self.pair_cuts[bucket]:self.pair_cuts[bucket + 1]]] = from_planes(p, 8).view(np.uint64)[:, 0]
        return words, pairs


def count_chunk(texts: pa.Table, buckets: int) -> pa.Table:
    """The chunk's distinct words and pairs by bucket, each with its count in training texts."""
    chunk = Chunk(texts, buckets)
    words = np.bincount(chunk.word[chunk.learn], minlength=len(chunk.words)).astype(np.uint32)
    pairs = np.bincount(chunk.pair[chunk.learn], minlength=len(chunk.pairs)).astype(np.uint32)
    short = (chunk.pairs // np.uint64(buckets)).view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES]
    rows = []
    for b in range(buckets):
        w = chunk.word_order[chunk.word_cuts[b]:chunk.word_cuts[b + 1]]
        p = chunk.pair_order[chunk.pair_cuts[b]:chunk.pair_cuts[b + 1]]
        rows.append((b, planes(chunk.words[w]), planes(words[w]), planes(np.ascontiguousarray(short[p])), planes(pairs[p])))
    number = texts.column("chunk")[0].as_py()
    names = ("words", "word_counts", "pairs", "pair_counts")
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()), "chunk": pa.array([number] * len(rows), pa.int32())}
                    | {n: pa.array([r[i + 1] for r in rows], pa.binary()) for i, n in enumerate(names)})


def total_bucket(table: pa.Table) -> pa.Table:
    """Corpus totals of a bucket's words and pairs, in the order each chunk sent them; in chunk -1 how many
    tokens and distinct words of the training texts the bucket holds."""
    out = []
    for name, width in (("word", 8), ("pair", PAIR_BYTES)):
        sent = table.column(f"{name}s").to_pylist()
        keys = np.zeros((sum(map(len, sent)) // width, 8), np.uint8)
        keys[:, :width] = np.concatenate([from_planes(part, width) for part in sent])
        counts = np.concatenate([from_planes(part, 4) for part in table.column(f"{name}_counts").to_pylist()]).view(np.uint32)[:, 0]
        _, place = np.unique(keys.view(np.uint64)[:, 0], return_inverse=True)
        total = np.bincount(place, counts).astype(np.uint64) if len(place) else counts.astype(np.uint64)
        if name == "word":
            size = np.array([total.sum(dtype=np.int64), np.count_nonzero(total)], np.int64).tobytes()
        out.append([planes(part) for part in np.split(total[place], np.cumsum([len(s) // width for s in sent])[:-1])])
    return pa.table({"chunk": pa.array([*table.column("chunk").to_pylist(), -1], pa.int32()), "bucket": pa.array([*table.column("bucket").to_pylist(), -1], pa.int32()),
                     "words": pa.array([*out[0], size], pa.binary()), "pairs": pa.array([*out[1], b""], pa.binary())})


def level(count: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(count, 1)).astype(np.int64), LEVELS - 1)


def step(values: np.ndarray) -> np.ndarray:
    """Position on a logarithmic scale; 0 stays apart."""
    with np.errstate(divide="ignore"):
        return np.where(values > 0, np.round(STEPS * np.log2(np.maximum(values, 1e-15))), -1000).astype(np.int64)


def deleted_counts(texts: pa.Table, rows: pa.Table, buckets: int) -> pa.Table:
    """How often training tokens have each (level, share after the word before, count), all without the token itself."""
    if not len(texts):
        return pa.table({c: pa.array([], pa.int64()) for c in ("level", "after", "alone", "n")})
    chunk = Chunk(texts, buckets)
    words, pairs = chunk.totals(rows)
    word, pair, before = words[chunk.word[chunk.learn]] - 1, pairs[chunk.pair[chunk.learn]] - 1, words[chunk.before[chunk.learn]] - 1
    cells = np.stack([level(before), step(pair / np.maximum(before, 1)), step(word.astype(float))])
    code, n = np.unique((cells[0] * 4000 + cells[1] + 2000) * 4000 + cells[2] + 2000, return_counts=True)
    return pa.table({"level": code // 16_000_000, "after": code // 4000 % 4000 - 2000, "alone": code % 4000 - 2000, "n": n})


def fit(cells: pd.DataFrame) -> pd.DataFrame:
    """Weights by expectation-maximisation. Level -1 holds the corpus size: tokens in ``after``, distinct words in ``alone``."""
    size = cells[cells.level < 0]
    tokens, distinct = int(size.after.sum()), int(size.alone.sum())
    cells = cells[cells.level >= 0]

    def value(steps: pd.Series) -> np.ndarray:
        return np.where(steps == -1000, 0, np.exp2(steps.clip(-100) / STEPS))

    shares = np.stack([value(cells.after), value(cells.alone) / max(tokens - 1, 1), np.full(len(cells), 1 / (distinct + 1))], 1)
    weights = np.full((LEVELS, 3), 1 / 3)
    n, at = cells.n.to_numpy(float), cells.level.to_numpy()
    for _ in range(ROUNDS):
        parts = weights[at] * shares
        parts *= (n / parts.sum(1))[:, None]
        new = np.stack([np.bincount(at, p, minlength=LEVELS) for p in parts.T], 1) + 1e-3
        weights = new / new.sum(1, keepdims=True)
    return pd.DataFrame({"model": [np.append([tokens, distinct], weights.ravel()).astype(float).tobytes()]})


def score_chunk(texts: pa.Table, rows: pa.Table, buckets: int) -> pa.Table:
    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    if not len(texts):
        return pa.table({"doc_id": texts.column("doc_id")} | {n: pa.array([], pa.float64() if "score" in n else pa.int64()) for n in names})
    chunk = Chunk(texts, buckets)
    words, pairs = chunk.totals(rows)
    model = np.frombuffer(next(w for b, w in zip(rows.column("bucket").to_pylist(), rows.column("words").to_pylist()) if b == -2), float)
    tokens, distinct, weights = model[0], model[1], model[2:].reshape(-1, 3)
    word, before = words[chunk.word], words[chunk.before]
    w = weights[level(before)]
    alone = w[:, 1] * word / max(tokens, 1) + w[:, 2] / (distinct + 1)
    # nothing is known to follow a word that no training text has, so the other two terms share its weight
    p = np.where(before > 0, w[:, 0] * pairs[chunk.pair] / np.maximum(before, 1) + alone, alone / (1 - w[:, 0]))
    starts = np.cumsum(chunk.lengths) - chunk.lengths
    base = np.add.reduceat(np.log10(word + 1.0), starts) - chunk.lengths * np.log10(tokens + distinct + 1)
    return pa.table({"doc_id": chunk.texts.column("doc_id"), "n_tokens": chunk.lengths, "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
                     "train_tokens": np.full(len(starts), int(tokens)), "base_score": base, "score": np.add.reduceat(np.log10(p), starts)})


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of each document.

    The model learns from the rows where ``learn`` is true. Tokens are words, A-Z
    lower-cased, and one end for each text; a NULL text has only its end. n_known
    counts tokens that training texts have, train_tokens all of theirs. Scores are
    base-10 logarithms of a text's probability: ``base_score`` with one added to
    each word's count, ``score`` by the interpolated model. Without training texts
    every word has the same probability.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = 1 + size // CHUNK_BYTES
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 2 * partitions
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = (docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"), F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int").alias("chunk"))
             .repartition(partitions, "chunk"))
    counts = texts.groupBy("chunk").applyInArrow(lambda t: count_chunk(t, buckets), "bucket int, chunk int, words binary, word_counts binary, pairs binary, pair_counts binary")
    totals = counts.groupBy("bucket").applyInArrow(total_bucket, "chunk int, bucket int, words binary, pairs binary")
    cells = (texts.groupBy("chunk").cogroup(totals.where("chunk >= 0").groupBy("chunk"))
             .applyInArrow(lambda t, r: deleted_counts(t, r, buckets), "level long, after long, alone long, n long"))

    def sizes(batches):
        for batch in batches:
            found = [np.frombuffer(w, np.int64) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([-1] * len(found), pa.int64()), pa.array([int(f[0]) for f in found], pa.int64()),
                                              pa.array([int(f[1]) for f in found], pa.int64()), pa.array([0] * len(found), pa.int64())], ["level", "after", "alone", "n"])

    sizes = totals.where("chunk = -1").select("words").mapInArrow(sizes, "level long, after long, alone long, n long")
    summed = cells.groupBy("level", "after", "alone").agg(F.sum("n").alias("n")).unionByName(sizes)
    model = (summed.groupBy(F.lit(0).alias("all")).applyInPandas(fit, "model binary")
             .select(F.explode(F.sequence(F.lit(0), F.lit(int(chunks) - 1))).alias("chunk"), F.lit(-2).alias("bucket"), F.col("model").alias("words"), F.lit(b"").alias("pairs")))
    return (texts.groupBy("chunk").cogroup(totals.where("chunk >= 0").unionByName(model).groupBy("chunk"))
            .applyInArrow(lambda t, r: score_chunk(t, r, buckets), f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"))

"""Mixing documents to target domain weights.

A classifier fitted on labelled documents gives each document's share in every
domain. Projected gradient descent then finds how often to take each document,
never below zero, so that the expected tokens of the domains meet the targets.
A step needs only the domains' totals, so a document's rate is kept where the
document is and nothing but these few sums travels.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalut.llm.textblocks import Block, blocks
from chalut.session import scratch_dir

FEATURES = 1 << 18
#: Squared deviation over the expected count from which a word enters the classifier.
TELLING = 4.0


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A number below FEATURES for each word, and each text's first word."""
    words, firsts = block.word_hashes()
    return (words % np.uint64(FEATURES)).astype(np.int64), firsts


def distinct_words(words: np.ndarray, firsts: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) once for each word of a text that ``wanted`` marks."""
    chosen = np.flatnonzero(wanted[words])
    text = np.searchsorted(firsts, chosen, side="right") - 1
    return np.divmod(np.unique(text * FEATURES + words[chosen]), FEATURES)


def softmax(odds: np.ndarray) -> np.ndarray:
    odds = np.exp(odds - odds.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def regression(row: np.ndarray, column: np.ndarray, truth: np.ndarray, columns: int, steps: int = 100) -> np.ndarray:
    """Weights (columns + 1, domains) of a sparse logistic regression; the last row is the intercept.

    (row, column) are the features present, ``truth`` each row's domain as 0 or 1. An
    absolute penalty leaves out words that only go along with telling ones.
    """
    n, k = truth.shape
    row, column = np.append(row, np.arange(n)), np.append(column, np.full(n, columns))

    def times(w: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(row, w[column, i], n) for i in range(w.shape[1])], 1)

    def back(r: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(column, r[row, i], columns + 1) for i in range(r.shape[1])], 1) / n

    top = np.ones((columns + 1, 1))
    for _ in range(15):
        top = back(times(top / np.linalg.norm(top)))
    size, penalty = 1.8 / np.linalg.norm(top), np.append(np.full(columns, 0.03 / np.sqrt(n)), 0.0)[:, None]
    w = ahead = np.zeros((columns + 1, k))
    for step in range(steps):
        moved = ahead - size * back(softmax(times(ahead)) - truth)
        moved = np.sign(moved) * np.maximum(np.abs(moved) - size * penalty, 0)
        w, ahead = moved, moved + step / (step + 3) * (moved - w)
    return w


def train(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000) -> tuple[list[str], np.ndarray]:
    """Domains, and for each what a word's presence adds to its log-odds (last row: the domain's own).

    At most ``labelled_rows`` rows of ``labels`` (doc_id, domain) are used, chosen
    by a hash of the id; the classifier is fitted on their distinct words.
    """
    chosen = (labels.select("doc_id", "domain").dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in blocks(batch.column("text")):
                words, firsts = word_features(block)
                found += [np.unique(words[a:b]).astype(np.int32).tobytes() for a, b in zip(firsts[:-1], firsts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(found, pa.binary())], ["domain", "words"])

    one = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = one.select("text", F.col("domain").cast("string")).mapInArrow(describe, "domain string, words binary").toArrow()
    domains, domain = np.unique(np.array(rows.column("domain").to_pylist(), str), return_inverse=True)
    if not len(domains):
        return [], np.zeros((FEATURES + 1, 0), np.float32)
    truth = np.eye(len(domains))[domain]

    def parts(size: int = 1000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(row, word) of some rows at a time: those of all would fill the memory several times over."""
        for start in range(0, len(truth), size):
            words = [np.frombuffer(w, np.int32) for w in rows.column("words").slice(start, size).to_pylist()]
            yield np.repeat(np.arange(start, start + len(words)), [len(w) for w in words]), np.concatenate(words)

    seen = np.zeros((FEATURES, len(domains)))
    for row, word in parts():
        for i in range(len(domains)):
            seen[:, i] += np.bincount(word, truth[row, i], FEATURES)
    expected = seen.sum(1, keepdims=True) * truth.mean(0)  # if all domains had the word alike
    telling = np.flatnonzero(((seen - expected) ** 2 / np.maximum(expected, 1.0)).max(1) >= TELLING)
    place = np.full(FEATURES, -1)
    place[telling] = np.arange(len(telling))
    row, column = map(np.concatenate, zip(*((row[place[word] >= 0], place[word][place[word] >= 0]) for row, word in parts())))
    weights = np.zeros((FEATURES + 1, len(domains)), np.float32)
    weights[np.append(telling, FEATURES)] = regression(row, column, truth, len(telling))
    return domains.tolist(), weights


def posteriors(docs: DataFrame, domains: list[str], weights: np.ndarray) -> DataFrame:
    """(doc_id, n_tokens, shares) of each document: its words, and its probability in each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        telling = weights[:-1].any(1)
        for batch in batches:
            n, shares = [np.zeros(0, np.int64)], [np.zeros((0, len(domains)))]
            for block in blocks(batch.column("text")):
                words, firsts = word_features(block)
                text, word = distinct_words(words, firsts, telling)
                odds = np.stack([np.bincount(text, weights[word, i], len(firsts) - 1) for i in range(len(domains))], 1)
                n.append(np.diff(firsts))
                shares.append(softmax(odds + weights[-1]))
            shares = np.concatenate(shares)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(n)), pa.array(list(shares), pa.list_(pa.float64()))], ["doc_id", "n_tokens", "shares"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_tokens long, shares array<double>")


def fit_rates(members: DataFrame, targets: np.ndarray, most: float | None = None, steps: int = 40) -> list[np.ndarray]:
    """Gradients by step, which give each document's rate (see ``rate``).

    Minimises the squared gaps between each domain's expected tokens and
    ``targets``, relative to the target (at least a thousandth of all), over rates
    from 0 to ``most``, starting at 1. Ends when the gaps are closed or stay as they are.
    """
    k = len(targets)
    scale = np.maximum(targets, max(1.0, targets.sum() / 1000))
    last = np.full(k, np.inf)
    pushes: list[np.ndarray] = []
    totals = [F.sum(F.col("n_tokens") * F.col("shares")[i] * F.col("rate")) for i in range(k)]
    size = [F.sum(F.col("n_tokens") * F.col("shares")[i]) for i in range(k)]
    have = np.array([x or 0.0 for x in members.agg(*size).first()], float)
    for _ in range(steps):
        got = np.array([x or 0.0 for x in members.withColumn("rate", rate(pushes, most)).agg(*totals).first()], float)
        gap = (got - targets) / scale
        if np.abs(gap).max() < 1e-3 or np.abs(gap - last).max() < 1e-4:
            break
        last = gap
        pushes.append(gap * scale / np.maximum(have, 1.0))
    return pushes


def rate(pushes: list[np.ndarray], most: float | None) -> Column:
    """A document's rate after the steps ``pushes``: each moves it by its shares, and back into the allowed range."""
    steps = F.array(*(F.array(*(F.lit(float(x)) for x in p)) for p in pushes)) if pushes else F.array().cast("array<array<double>>")

    def move(now: Column, push: Column) -> Column:
        change = F.aggregate(F.zip_with("shares", push, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        moved = F.greatest(F.lit(0.0), now - change)
        return F.least(F.lit(float(most)), moved) if most is not None else moved

    return F.aggregate(steps, F.lit(1.0), move)


def mix_domains(docs: DataFrame, labels: DataFrame, targets: dict[str, float], total: int | None = None, most: float | None = None) -> DataFrame:
    """(doc_id, n_tokens, domain, domain_share, rate, copies) of each document.

    ``labels`` (doc_id, domain) teach the classifier; ``targets`` gives each
    domain's weight in the mixture, 0 where it is missing. ``total`` is the number of
    tokens wanted; by default it takes the domain with the largest weight once.
    ``rate`` is how often to take the document, ``copies`` that number rounded up or
    down by a hash of the id so that sums stay true. A text without words has
    rate 1 and its domain by frequency. Without labels all is one domain, ``all``.
    """
    spark = docs.sparkSession
    domains, weights = train(docs, labels)
    if not domains:
        domains, weights, targets = ["all"], np.zeros((FEATURES + 1, 1), np.float32), {"all": 1.0}
    to = os.path.join(scratch_dir(spark, "domains"), "members")
    posteriors(docs, domains, weights).write.parquet(to)
    members = spark.read.parquet(to)
    have = np.array([x or 0.0 for x in members.agg(*(F.sum(F.col("n_tokens") * F.col("shares")[i]) for i in range(len(domains)))).first()], float)
    wanted = np.array([targets.get(d, 0.0) for d in domains], float)
    wanted /= wanted.sum() or 1.0
    main = int(wanted.argmax())
    total = total if total is not None else have[main] / (wanted[main] or 1.0)
    pushes = fit_rates(members, wanted * total, most)
    best = F.array_max("shares")
    taken = F.when(F.col("n_tokens") > 0, rate(pushes, most)).otherwise(F.lit(1.0))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(9)), F.lit(1 << 30)) / float(1 << 30)
    return (members.withColumn("rate", taken)
            .select("doc_id", "n_tokens", F.array(*map(F.lit, domains))[F.array_position("shares", best).cast("int") - 1].alias("domain"),
                    best.alias("domain_share"), "rate", F.floor(F.col("rate") + chance).cast("long").alias("copies")))

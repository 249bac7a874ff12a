"""Quality rules: word statistics of each text, and language-specific bands of perplexity.

The perplexity comes from a Kneser-Ney model per language, counted by Spark
over the whole corpus. Junk is too surprising, and text that repeats itself or
a template not surprising enough; both fall outside the band.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalut.llm.kneser_ney import surprise
from chalut.llm.symbols import Alphabet, Scorer, count_runs, written
from chalut.llm.textblocks import Block, blocks, mix, sums
from chalut.session import scratch_dir

SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
PASSAGE_WORDS = 5


def seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an earlier one equals it, and whether any other one does."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, any_other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    any_other[order[1:]] = same
    any_other[order[:-1]] |= same
    return earlier, any_other


def word_statistics(block: Block) -> list[np.ndarray]:
    """``STATISTICS`` of each text of the block."""
    begins, stops, firsts = block.words()
    running = block.prefix_hashes()
    words = block.substring_hashes(running, begins, stops)
    texts = np.arange(len(block.starts))
    n_words = np.diff(firsts)
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    in_words = characters[stops] - characters[begins]

    text_of = np.repeat(texts, n_words)
    repeated = np.zeros(len(words), bool)
    if len(words) > 2:
        windows = mix(words[:-2] + mix(words[1:-1] + mix(words[2:] + text_of[2:].astype(np.uint64))))
        whole = np.flatnonzero(text_of[:-2] == text_of[2:])
        again = whole[seen_before(windows[whole])[1]]
        for k in range(3):
            repeated[again + k] = True

    cuts = np.flatnonzero(block.data == 10)
    line_starts = np.unique(np.concatenate([block.starts, cuts + 1]))
    line_starts = line_starts[line_starts < len(block.data)]
    line_ends = np.append(line_starts[1:], len(block.data))
    line_ends = line_ends - (block.data[line_ends - 1] == 10) if len(line_ends) else line_ends
    owner = np.searchsorted(block.starts, line_starts, "right") - 1
    first_word = np.searchsorted(begins, line_starts)
    with_word = (first_word < len(begins)) & (np.append(begins, 0)[np.minimum(first_word, len(begins))] < line_ends)
    lines = mix(block.substring_hashes(running, line_starts, line_ends) + mix(owner.astype(np.uint64)))[with_word]
    n_dup_lines = np.bincount(owner[with_word][seen_before(lines)[0]], minlength=len(texts))
    return [n_words, sums(in_words, firsts[:-1], firsts[1:]), sums(SYMBOLS[block.data].astype(np.int64), block.starts, block.ends),
            n_dup_lines, sums(repeated.astype(np.int64), firsts[:-1], firsts[1:])]


def families(block: Block) -> np.ndarray:
    """Least hash among the passages of ``PASSAGE_WORDS`` words in each text, which copies and nearly all near copies share."""
    words, firsts = block.word_hashes()
    sizes = np.diff(firsts)
    ahead = np.append(words, np.zeros(PASSAGE_WORDS, np.uint64))
    passages = np.zeros(len(words), np.uint64)
    for k in range(PASSAGE_WORDS):
        passages = mix(passages + ahead[k:k + len(words)])
    out = sums(words, firsts[:-1], firsts[1:])  # a text without a whole passage counts by all its words
    whole = np.arange(len(words)) + PASSAGE_WORDS <= np.repeat(firsts[1:], sizes)
    long = sizes >= PASSAGE_WORDS
    if long.any():
        passages[~whole] = np.uint64(2**64 - 1)
        out[sizes > 0] = np.where(long[sizes > 0], np.minimum.reduceat(passages, firsts[:-1][sizes > 0]), out[sizes > 0])
    return out.view(np.int64)


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, text, the word statistics, family) of each document."""
    names = (*STATISTICS, "family")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [[*word_statistics(b), families(b)] for b in blocks(batch.column("text"))]
            columns = [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*parts)] or [pa.array([], pa.int64())] * len(names)
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.col("lang").cast("string"), "text")
            .mapInArrow(run, f"doc_id {kind}, lang string, text string, " + ", ".join(f"{s} long" for s in names)))


def perplexities(docs: DataFrame, model: Scorer, keep: list[str]) -> DataFrame:
    """The columns ``keep``, with perplexity: the model's for the language in ``model_name``, else its first.

    Perplexity is per byte. An empty text has perplexity 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        place = {name: i for i, name in enumerate(model.names)}
        for batch in batches:
            out = np.ones(len(batch))
            which = np.array([place.get(x, 0) for x in batch.column(1).to_pylist()], np.int64)
            if place:
                for block in blocks(batch.column(0)):
                    rows = np.arange(block.first, block.first + len(block.starts))
                    cost = model.text_costs(block)[np.arange(len(rows)), which[rows]]
                    out[rows] = np.exp(cost / np.maximum(block.ends - block.starts, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(out)], [*batch.schema.names[2:], "perplexity"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(F.col("text").alias("_text"), F.col("model_name").alias("_model"), *keep).mapInArrow(score, f"{schema}, perplexity double")


def judge(docs: DataFrame, fewest_words: int = 50, most_repeated_percent: int = 50, reach: float = 4.0,
          least_spread: float = 0.02, alphabet: Alphabet | None = None) -> DataFrame:
    """Statistics, perplexity and verdict of each document.

    ``base_failed``: fewer than ``fewest_words`` words, or more than
    ``most_repeated_percent`` % of them in three-word windows that the text has
    more than once. Of the others, ``kept`` are those whose log-perplexity lies
    within ``reach`` interquartile ranges of its language's quartiles. A
    text counts once for the quartiles, however many copies and near copies it
    has, and the range counts as ``least_spread`` at least, so that a few texts
    much alike do not shut out the others. NULL text counts as empty; documents
    without a language form a group of their own.
    """
    spark, alphabet = docs.sparkSession, alphabet or written()
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    rows = docs.withColumn("model_name", F.coalesce(F.col("lang").cast("string"), F.lit("")))
    model = Scorer(count_runs(rows, "model_name", alphabet), alphabet, surprise, uuid.uuid4().hex)
    measured = measure(docs).withColumn("model_name", F.coalesce("lang", F.lit(""))).withColumn("base_failed", failed)
    to = scratch_dir(spark, "quality")
    perplexities(measured, model, ["doc_id", "model_name", *STATISTICS, "base_failed", "family"]).write.parquet(to)
    scored = spark.read.parquet(to).withColumn("level", F.log("perplexity"))
    distinct = (scored.where("not base_failed").groupBy("model_name", "family")
                .agg(F.min_by("level", F.xxhash64("doc_id", "level")).alias("level")))
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(least_spread))
    quartiles = (distinct.groupBy("model_name").agg(F.percentile_approx("level", [0.25, 0.75], 10_000).alias("q"))
                 .select("model_name", (F.col("q")[0] - reach * spread).alias("low"), (F.col("q")[1] + reach * spread).alias("high")))
    return (scored.join(quartiles, "model_name", "left")
            .select("doc_id", *STATISTICS, "base_failed",
                    (~F.col("base_failed") & F.coalesce(F.col("level").between(F.col("low"), F.col("high")), F.lit(True))).alias("kept"),
                    "perplexity", F.exp("low").alias("least_perplexity"), F.exp("high").alias("most_perplexity")))

"""Quality classifier: does a text read like the trusted ones?

A Kneser-Ney model of words and word pairs is trained on trusted texts. Each document
gets its perplexity under that model, and a document stays when that is no
higher than nearly all trusted texts of its language show. A trusted text is judged
by the counts of all others, or it would look better than any new text can.

No task needs the whole model: texts are dealt into chunks, and a chunk joins the
corpus counts of just its own pairs and words, which are added up in buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalut.llm.interpolated_lm import PAIR_BYTES, Chunk, from_planes, planes
from chalut.llm.kneser_ney import discounts
from chalut.session import scratch_dir

CHUNK_BYTES = 8 << 20
#: Text whose pairs and words are counted in one bucket.
BUCKET_BYTES = 32 << 20
#: A word's figures: how often a word follows it, how many different ones do once, twice and more often, and how many precede it.
FIGURES = 5
SENT = "chunk int, bucket int, keys binary, counts binary"
TOTALS = "chunk int, bucket int, kind string, data binary"


def read_chunk(rows: pa.Table, buckets: int) -> Chunk | None:
    """The chunk's texts; those named by its ``listed`` rows are learnt from. None without texts."""
    texts = rows.filter(pc.invert(rows.column("listed")))
    if not len(texts):
        return None
    named = pc.is_in(texts.column("doc_id"), value_set=rows.filter(rows.column("listed")).column("doc_id").combine_chunks())
    filled = pc.fill_null(pc.greater(pc.binary_length(texts.column("text")), 0), False)
    return Chunk(texts.append_column("learn", pc.and_(named, filled)), buckets)


def sent(chunk: int, parts: list[tuple[int, bytes, bytes]]) -> pa.Table:
    buckets, keys, counts = zip(*parts) if parts else ((), (), ())
    return pa.table({"chunk": pa.array([chunk] * len(parts), pa.int32()), "bucket": pa.array(buckets, pa.int32()),
                     "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary())})


def returned(table: pa.Table, kind: str, values: np.ndarray, width: int, summary: np.ndarray | None = None) -> pa.Table:
    """``values`` of all keys of a bucket, back to the chunks that sent them; a summary goes to chunk -1."""
    cuts = np.cumsum([len(k) // width for k in table.column("keys").to_pylist()])[:-1]
    data, chunks = [planes(part) for part in np.split(values, cuts)], table.column("chunk").to_pylist()
    if summary is not None:
        data, chunks = [*data, summary.tobytes()], [*chunks, -1]
    return pa.table({"chunk": pa.array(chunks, pa.int32()), "bucket": pa.array([table.column("bucket")[0].as_py()] * len(chunks), pa.int32()),
                     "kind": [kind] * len(chunks), "data": pa.array(data, pa.binary())})


def keys_of(table: pa.Table, width: int) -> np.ndarray:
    """For each key sent to a bucket, its place among the distinct ones."""
    parts = table.column("keys").to_pylist()
    keys = np.zeros((sum(map(len, parts)) // width, 8), np.uint8)
    keys[:, :width] = np.concatenate([from_planes(part, width) for part in parts])
    return np.unique(keys.view(np.uint64)[:, 0], return_inverse=True)[1]


def counts_of(table: pa.Table, numbers: int) -> np.ndarray:
    return np.concatenate([from_planes(part, 4 * numbers).view(np.uint32) for part in table.column("counts").to_pylist()])


def count_pairs(rows: pa.Table, buckets: int) -> pa.Table:
    """The chunk's distinct word pairs by bucket, each with its count in trusted texts."""
    chunk, number = read_chunk(rows, buckets), rows.column("chunk")[0].as_py()
    if chunk is None:
        return sent(number, [])
    counts = np.bincount(chunk.pair[chunk.learn], minlength=len(chunk.pairs)).astype(np.uint32)
    short = (chunk.pairs // np.uint64(buckets)).view(np.uint8).reshape(-1, 8)[:, :PAIR_BYTES]
    own = [chunk.pair_order[a:b] for a, b in zip(chunk.pair_cuts[:-1], chunk.pair_cuts[1:])]
    return sent(number, [(b, planes(np.ascontiguousarray(short[p])), planes(counts[p])) for b, p in enumerate(own) if len(p)])


def total_pairs(table: pa.Table) -> pa.Table:
    """Twice the corpus count of each pair, plus one for a single chunk that has it in a trusted text."""
    place, counts = keys_of(table, PAIR_BYTES), counts_of(table, 1)[:, 0]
    total = np.bincount(place, counts).astype(np.uint64)[place] * np.uint64(2)
    counted = np.flatnonzero(counts)
    total[counted[np.unique(place[counted], return_index=True)[1]]] += np.uint64(1)
    return returned(table, "pair", total, PAIR_BYTES)


def joined(totals: pa.Table, kind: str, order: np.ndarray, cuts: np.ndarray, numbers: int) -> np.ndarray:
    """Corpus figures of a chunk's distinct pairs or words."""
    out = np.zeros((len(order), numbers), np.int64)
    for bucket, its, data in zip(*(totals.column(c).to_pylist() for c in ("bucket", "kind", "data"))):
        if its == kind:
            out[order[cuts[bucket]:cuts[bucket + 1]]] = from_planes(data, 8 * numbers).view(np.int64)
    return out


def ends_of_pairs(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """First and second word of each distinct pair."""
    at = np.zeros(len(chunk.pairs), np.int64)
    at[chunk.pair] = np.arange(len(chunk.pair))
    return chunk.before[at], chunk.word[at]


def count_words(rows: pa.Table, totals: pa.Table, buckets: int) -> pa.Table:
    """The chunk's part of its words' figures, by bucket; in bucket -1 how many pairs occur once to four times."""
    chunk = read_chunk(rows, buckets) if len(rows) else None
    if chunk is None:
        return sent(0, [])
    pairs = joined(totals, "pair", chunk.pair_order, chunk.pair_cuts, 1)[:, 0]
    mine, count = (pairs & 1).astype(bool), pairs >> 1
    first, second = ends_of_pairs(chunk)
    followed = [first[mine & (np.minimum(count, 3) == k)] for k in (1, 2, 3)]
    figures = np.stack([np.bincount(x, minlength=len(chunk.words)) for x in (chunk.before[chunk.learn], *followed, second[mine])], 1).astype(np.uint32)
    own = [chunk.word_order[a:b] for a, b in zip(chunk.word_cuts[:-1], chunk.word_cuts[1:])]
    rare = np.array([(count[mine] == k).sum() for k in range(1, 5)], np.int64)
    return sent(rows.column("chunk")[0].as_py(), [(b, planes(chunk.words[w]), planes(figures[w])) for b, w in enumerate(own) if len(w)] + [(-1, b"", rare.tobytes())])


def total_words(table: pa.Table) -> pa.Table:
    """Corpus figures of each word; in chunk -1 the bucket's distinct pairs and words, and how many words follow one to four others."""
    place, counts = keys_of(table, 8), counts_of(table, FIGURES)
    total = np.stack([np.bincount(place, counts[:, k]) for k in range(FIGURES)], 1).astype(np.int64)
    after = total[:, -1]
    return returned(table, "word", total[place], 8, np.array([after.sum(), (after > 0).sum(), *((after == k).sum() for k in range(1, 5))], np.int64))


def fit(table: pa.Table) -> pa.Table:
    """Discounts of pairs and of words, number of distinct pairs and words, and what the words' discounts free."""
    parts = [np.frombuffer(x, np.int64) for x in table.column("data").to_pylist()]
    rare = sum((p for p in parts if len(p) == 4), np.zeros(4, np.int64))
    pairs, words, *few = sum((p for p in parts if len(p) == 6), np.zeros(6, np.int64))
    cut = discounts(np.array(few, float))
    freed = cut[1] * few[0] + cut[2] * few[1] + cut[3] * (words - few[0] - few[1])
    return pa.table({"data": pa.array([np.array([*discounts(rare.astype(float)), *cut, pairs, words, freed], float).tobytes()], pa.binary())})


def without_own(chunk: Chunk, text: np.ndarray, count: np.ndarray, figures: np.ndarray, after: np.ndarray, pairs: np.ndarray) -> None:
    """Take each trusted text's own share out of what its tokens know: the pair's count, the first word's figures and
    how many words come before the second."""
    first, second = ends_of_pairs(chunk)
    code, place, times = np.unique(text[chunk.learn] * len(chunk.pairs) + chunk.pair[chunk.learn], return_inverse=True, return_counts=True)
    doc, pair = np.divmod(code, len(chunk.pairs))
    had, left = pairs[pair], pairs[pair] - times
    count[chunk.learn] = left[place]
    _, same = np.unique(doc * len(chunk.words) + first[pair], return_inverse=True)
    for k, change in enumerate([-times, *((np.minimum(left, 3) == k).astype(int) - (np.minimum(had, 3) == k) for k in (1, 2, 3))]):
        figures[chunk.learn, k] += np.bincount(same, change).astype(np.int64)[same][place]
    _, same = np.unique(doc * len(chunk.words) + second[pair], return_inverse=True)
    after[chunk.learn] -= np.bincount(same, left == 0).astype(np.int64)[same][place]


def score(rows: pa.Table, totals: pa.Table, buckets: int) -> pa.Table:
    """Perplexity of each text of a chunk."""
    chunk = read_chunk(rows, buckets) if len(rows) else None
    if chunk is None:
        texts, perplexity = rows.slice(0, 0).append_column("learn", pa.array([], pa.bool_())), np.zeros(0)
    else:
        pairs = joined(totals, "pair", chunk.pair_order, chunk.pair_cuts, 1)[:, 0] >> 1
        words = joined(totals, "word", chunk.word_order, chunk.word_cuts, FIGURES)
        model = np.frombuffer(totals.filter(pc.equal(totals.column("kind"), "model")).column("data")[0].as_py(), float)
        pair_cut, word_cut, (distinct, known, freed) = model[:4], model[4:8], model[8:]
        texts, text = chunk.texts, np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
        count, figures, after = pairs[chunk.pair], words[chunk.before], words[chunk.word, -1]
        without_own(chunk, text, count, figures, after, pairs)
        alone = (after - word_cut[np.minimum(after, 3)] + freed / (known + 1)) / distinct if distinct else np.ones(len(after))
        paired = (count - pair_cut[np.minimum(count, 3)] + figures[:, 1:4] @ pair_cut[1:] * alone) / np.maximum(figures[:, 0], 1)
        cost = -np.log(np.where(figures[:, 0] > 0, paired, alone))
        perplexity = np.exp(np.bincount(text, cost) / chunk.lengths)
    filled = pc.fill_null(pc.greater(pc.binary_length(texts.column("text")), 0), False)
    return pa.table({"doc_id": texts.column("doc_id"), "lang": texts.column("lang"), "filled": filled, "trusted": texts.column("learn"),
                     "perplexity": pc.if_else(filled, pa.array(perplexity), 1.0)})


def perplexities(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, lang, filled, trusted, perplexity) of each document, by a model of those that ``ids`` names.

    Perplexity is per token: words, A-Z lower-cased, and each text's end. That of an empty text is 1.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks, buckets = int(1 + size // CHUNK_BYTES), int(1 + size // BUCKET_BYTES)
    kind = docs.schema["doc_id"].dataType.simpleString()
    listed = ids.select(F.col("doc_id").cast(kind), F.lit(None).cast("string").alias("text"), F.lit("").alias("lang"), F.lit(True).alias("listed"))
    rows = (docs.select("doc_id", "text", "lang", F.lit(False).alias("listed")).unionByName(listed)
            .withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
            .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "chunk").groupBy("chunk"))
    pairs = rows.applyInArrow(lambda t: count_pairs(t, buckets), SENT).groupBy("bucket").applyInArrow(total_pairs, TOTALS)
    counted = rows.cogroup(pairs.groupBy("chunk")).applyInArrow(lambda t, p: count_words(t, p, buckets), SENT)
    words = counted.where("bucket >= 0").groupBy("bucket").applyInArrow(total_words, TOTALS)
    sizes = counted.where("bucket < 0").select(F.col("counts").alias("data")).unionByName(words.where("chunk < 0").select("data"))
    model = (sizes.groupBy(F.lit(0).alias("all")).applyInArrow(fit, "data binary")
             .select(F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), F.lit(-1).alias("bucket"), F.lit("model").alias("kind"), "data"))
    totals = pairs.unionByName(words.where("chunk >= 0")).unionByName(model)
    return (rows.cogroup(totals.groupBy("chunk"))
            .applyInArrow(lambda t, p: score(t, p, buckets), f"doc_id {kind}, lang string, filled boolean, trusted boolean, perplexity double"))


def classify(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, slack: float = 1.1) -> DataFrame:
    """(doc_id, lang, perplexity, limit, kept) of each document.

    ``trusted`` names trusted documents by doc_id; all of them train the model
    and set the limits. A language's limit is ``slack`` times that quantile of
    its trusted texts. A language without
    trusted texts, NULL among them, takes the limit over all trusted texts;
    without any trusted text every document stays. A NULL or empty text is not kept.
    """
    ids = trusted.select("doc_id").dropna().distinct()
    to = scratch_dir(docs.sparkSession, "perplexities")
    perplexities(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang")), ids).write.parquet(to)
    scored = docs.sparkSession.read.parquet(to)
    known = scored.where("trusted")
    at = F.percentile_approx("perplexity", quantile, 10_000) * slack
    limits = known.groupBy("lang").agg(at.alias("own"))
    return (scored.join(limits, "lang", "left").join(F.broadcast(known.agg(at.alias("overall"))))
            .withColumn("limit", F.coalesce("own", "overall"))
            .select("doc_id", F.nullif("lang", F.lit("")).alias("lang"), "perplexity", "limit",
                    (F.col("filled") & F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True))).alias("kept")))

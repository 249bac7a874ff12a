"""Token counts of every prefix of a text, for a byte-level BPE tokenizer.

A text is cut where a space meets the next word; no token crosses such a cut.
Each distinct piece is counted once in a worker: how the number of tokens changes
with every further character. Joining the pieces' changes and adding them up
gives the exact count at every prefix of the text, which answers how long it is,
where a budget ends, and what a truncation costs, without encoding it again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from operator import sub

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalut.llm.worker_memory import held

#: How byte-level BPE cuts a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BEFORE_WORD = re.compile(r"(?= \S)")
BLANKS = regex.compile(r"\s{2,}(?=\S)")
LONG_PIECE = 48
SHORT = 6
CACHED_WORDS = 600_000


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: printable Latin-1 for itself, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Counts tokens as the tokenizer in ``definition`` (the text of a tokenizer JSON file) does.

    Its special strings count as one token where a text contains them; none is added.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        symbol = byte_symbols()
        self.ranks = {bytes(symbol[c] for c in token): rank for token, rank in parts["model"]["vocab"].items()
                      if all(c in symbol for c in token)}
        special = [t["content"] for t in parts["added_tokens"]]
        self.ranks = {k: v for k, v in self.ranks.items() if v < 256 or k.decode("utf-8", "ignore") not in special}
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.encoding = tiktoken.Encoding("counts", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens={})
        self.merge = self.encoding._encode_single_piece
        self.longest = max(map(len, self.ranks))
        self.pieces = regex.compile(PIECES)
        self.short = _Short(self.merge)
        self.odd: set[str] = set()
        self.after_space, self.at_start = _Changes(self, " "), _Changes(self, "")
        self.fits: dict[tuple[bytes, bytes], bool] = {}

    def _adjacent(self, left: bytes, right: bytes) -> bool:
        """Whether the merges leave these two tokens apart when they meet."""
        key = (left, right)
        if key not in self.fits:
            if len(self.fits) > CACHED_WORDS:
                self.fits.clear()
            self.fits[key] = self.merge(left + right) == ([self.ranks[left]] if left else []) + [self.ranks[right]]
        return self.fits[key]

    def _long_piece(self, piece: str) -> list[int]:
        """Counts at every prefix of one piece: each prefix ends in the one token that fits its shorter prefix's last."""
        data = piece.encode()
        last, count = [b""], [0]
        for end in range(1, len(data) + 1):
            for start in range(max(0, end - self.longest), end):
                token = data[start:end]
                if token in self.ranks and self._adjacent(last[start], token):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        ends = np.cumsum([len(c.encode()) for c in piece])
        return [count[e] for e in ends]

    def _piece(self, piece: str) -> list[int]:
        if len(piece) > LONG_PIECE:
            return self._long_piece(piece)
        if piece[0] == "'":  # a part of 've or 'll is cut differently
            return [len(self.encoding.encode_ordinary(piece[:i])) for i in range(1, len(piece) + 1)]
        shared = [self.short[piece[:i]] for i in range(1, min(len(piece), SHORT) + 1)]
        return shared + [len(self.merge(piece[:i].encode())) for i in range(SHORT + 1, len(piece) + 1)]

    def part_counts(self, part: str) -> list[int]:
        """Counts at every prefix of a part that stands between two cuts."""
        counts, total, blank, before = [], 0, "", 0
        for piece in [part] if part[1:].isalpha() and part[0] == " " else self.pieces.findall(part):
            own = self._piece(piece)
            counts += [total + n for n in own]
            if blank and piece[0].isspace():  # a text that ends here has this character in the run before it
                counts[-len(own)] = before + self._piece(blank + piece[0])[-1]
            blank, before = (piece, total) if piece.isspace() else ("", 0)
            total += own[-1]
        return counts

    def _ordinary(self, text: str) -> np.ndarray:
        words = text.split(" ")
        if len(self.after_space) > CACHED_WORDS:
            self.after_space.clear()
            self.odd.clear()
        first = self.at_start[words[0]]
        if len(self.at_start) > CACHED_WORDS // 10:
            self.at_start.clear()
        parts = [first, *map(self.after_space.__getitem__, words[1:])]
        if self.odd.isdisjoint(words):
            return np.cumsum(np.frombuffer(b"".join(parts), np.int16), dtype=np.int32)
        parts = [changes(self.part_counts(part)) for part in BEFORE_WORD.split(text) if part]
        counts = np.cumsum(np.frombuffer(b"".join(parts), np.int16), dtype=np.int32)
        for run in BLANKS.finditer(text):  # a text that ends with such a run has it as one piece
            if text[run.end() - 1] == " ":
                counts[run.end() - 1] = (counts[run.start() - 1] if run.start() else 0) + self._piece(run[0])[-1]
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Number of tokens of ``text[:i]`` for i from 1 to its length."""
        if not self.special or not self.special.search(text):
            return self._ordinary(text) if text else np.zeros(0, np.int32)
        out, total, at = [], 0, 0
        for found in [*self.special.finditer(text), None]:
            start, end = (found.start(), found.end()) if found else (len(text), len(text))
            if found:  # until its last character a special string is ordinary text
                plain = self._ordinary(text[at:end - 1]) + total
                total = (int(self._ordinary(text[at:start])[-1]) if start > at else 0) + total + 1
                out += [plain, np.array([total], np.int32)]
            elif start > at:
                out.append(self._ordinary(text[at:]) + total)
            at = end
        return np.concatenate(out)


def changes(counts: list[int]) -> bytes:
    return array("h", map(sub, counts, [0, *counts])).tobytes()


class _Short(dict):
    """Token counts of short beginnings, which many words share."""

    def __init__(self, merge):
        self.merge = merge

    def __missing__(self, start: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[start] = n = len(self.merge(start.encode()))
        return n


class _Changes(dict):
    """Changes in the count for each word seen after ``lead``; ``odd`` gathers words at which the cut is not certain."""

    def __init__(self, counter: PrefixCounter, lead: str):
        self.counter, self.lead = counter, lead

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            self.counter.odd.add(word)
            return b""
        self[word] = out = changes(self.counter.part_counts(self.lead + word))
        return out


def counter(definition: str) -> PrefixCounter:
    return held(("token counts", definition), lambda: PrefixCounter(definition))


def _over_texts(docs: DataFrame, tokenizer: str, name: str, kind: str, pa_type: pa.DataType, answer) -> DataFrame:
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(shared.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [answer(tokens.counts(text.as_py() or "")) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(found, pa_type)], ["doc_id", "n_bytes", name])

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_bytes long, {name} {kind}")


def prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_bytes, counts) where counts[i] is the number of tokens of the text's first i + 1 characters.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file. A NULL
    or empty text has no counts.
    """
    return _over_texts(docs, tokenizer, "counts", "array<int>", pa.list_(pa.int32()), lambda counts: counts)


def count_tokens(docs: DataFrame, tokenizer: str, budget: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, n_fitting) of each text: its tokens, and the characters of its longest
    prefix with at most ``budget`` tokens. A NULL or empty text has none."""
    def answer(counts: np.ndarray) -> tuple[int, int]:
        if not len(counts):
            return 0, 0
        if counts[-1] <= budget:
            return int(counts[-1]), len(counts)
        fitting = np.flatnonzero(counts <= budget)
        return int(counts[-1]), int(fitting[-1]) + 1 if len(fitting) else 0

    answers = pa.struct([("n_tokens", pa.int64()), ("n_fitting", pa.int64())])
    found = _over_texts(docs, tokenizer, "found", "struct<n_tokens: long, n_fitting: long>", answers,
                        lambda counts: dict(zip(("n_tokens", "n_fitting"), answer(counts))))
    return found.select("doc_id", "n_bytes", "found.*")

"""Token alignment against the tokenizers' own libraries, with all links counted one by one. All texts are made up."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chalut.llm import token_alignment
from chalut.llm.token_counts import byte_symbols


def reference(rows: list[tuple]) -> list[tuple]:
    """Each row's result from whole encoded texts."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    symbol = byte_symbols()

    def ends(tokens: list[bytes]) -> list[tuple[int, int]]:
        at, out = 0, []
        for token in tokens:
            out.append((at, at + len(token)))
            at += len(token)
        return out

    texts, links = [], []
    for _, text in rows:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelt_a = [bytes(symbol[c] for c in first.id_to_token(i)) for i in a]
        spelt_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
            a = b = spelt_a = spelt_b = []
        ends_a, ends_b = ends(spelt_a), ends(spelt_b)
        common = sorted({e for _, e in ends_a} & {e for _, e in ends_b})
        groups = [",".join(str(i) for i, (_, e) in zip(a, ends_a) if low < e <= high) + "|" + ",".join(str(i) for i, (_, e) in zip(b, ends_b) if low < e <= high)
                  for low, high in zip([0, *common], common)]
        links.append([(i, j) for i, (s, e) in zip(a, ends_a) for j, (t, f) in zip(b, ends_b) if s < f and t < e])
        texts.append((len(a), len(b), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = collections.Counter(pair for own in links for pair in own)
    best = collections.defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(i, *t[:4], sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), t[4]) for (i, _), t, own in zip(rows, texts, links)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(6)
    odd = ["", None, " ", "\n", "a", " a", "a ", "two  spaces", "end \n\n  start", "a\n b", "a\n  b", "a \n", "tab\tand\r\nline", "漢字かな交じり文 😀😀", "don't <|endoftext|> <s> </s>",
           "under▁score", "\x00 zero", "non breaking space", "\x1c \x1fa", "ﬁ ligature", "x" * 2000, "é" * 300, "é", "1234567890 3.14", "  lead", "the the the", "\u0085 next", "#$%&/()=?!!"]
    plain = ["".join(draw.choices("aeinrstöé", k=draw.randint(1, 9))) + draw.choice(["", "", ".", ",", "!"]) for _ in range(300)]
    texts = odd + [draw.choice([" ", "\n", "  "]).join(draw.choices(plain, k=draw.randint(1, 60))) for _ in range(60)]
    texts += ["".join(draw.choices(" \n\t\r.a1é漢-'", k=30)) for _ in range(300)]
    return [*enumerate(texts), (3, texts[40])]


@pytest.mark.parametrize("size", [token_alignment.CHUNK_CHARACTERS, 500])
def test_alignment(spark, rows, size, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARACTERS", size)
    folder = os.environ["TOKENIZER_DIR"]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, chunk int, links string").repartition(3)
    found = token_alignment.align(table, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(reference(rows))
    none = token_alignment.align(table.limit(0), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert none.count() == 0


def test_equal_tokens_that_only_overlap_have_one_count(spark):
    """Both tokenizers have the token "inging". In the first text theirs only overlap, in the second they are in one place."""
    folder = os.environ["TOKENIZER_DIR"]
    rows = list(enumerate(["é'singinging's", ">inging"]))
    found = token_alignment.align(spark.createDataFrame(rows, "doc_id long, text string"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert sorted(tuple(r) for r in found.collect()) == reference(rows)

"""Every stage of the corpus pipeline on odd rows, all made up: NULLs, repeated rows, clashing columns, very long texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

PLAIN = {"en": "the and of house river water stone light under walking", "de": "der und das haus fluss wasser stein licht unter größer"}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, _text string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    draw = random.Random(8)

    def prose(lang: str, n: int) -> str:
        return " ".join(draw.choice(PLAIN[lang].split()) + draw.choice(["", "er", "ing", "."]) for _ in range(n))

    texts = [(prose(lang, draw.randint(40, 120)), lang) for lang in ("en", "de") * 20]
    texts += [texts[0], (texts[1][0] + " ende", "de"), (None, "en"), ("", None), ("12 34 !!", "en"), (prose("en", 400_000), None)]
    rows = [(i, t, lang, "s", 1, 0.5, "x", None) for i, (t, lang) in enumerate(texts)]
    home = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([*rows, *rows[:10]], SCHEMA).write.parquet(home + "/documents.parquet")
    spark.createDataFrame([(i, int(i != 3), int(i == 5)) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(home + "/labels.parquet")
    return home


def test_stages(spark, folder):
    docs = spark.read.parquet(folder + "/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, name
        ids = sorted(r.doc_id for r in left.select("doc_id").collect())
        if name == "identify_language":
            assert ids == sorted([*range(42), 45, *range(10)])
            assert left.where("doc_id = 45").select("lang").first().lang == "en"
        elif name == "drop_exact_copies":  # the NULL text is the first of the empty ones
            assert ids == [*range(40), 41, 42, 44, 45]
        elif name == "drop_near_copies":
            assert ids == [*range(40), 42, 43, 44, 45]
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    sizes = packed.groupBy("doc_id").agg(F.sum("length").alias("n"), F.first("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in sizes} <= {*range(40), 45} and len(sizes) > 30
    assert all(r.n == r["all"] for r in sizes)

"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame;
``run`` stores every stage's result as Parquet and hands it to the next. Stages keep
all columns of the documents, whatever further ones there are, and texts of any
length whole. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalut.llm import domain_mixing, exact_copies, language_id, near_copies, queries, retrieval_packing
from chalut.session import scratch_dir


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``chosen``; of rows that repeat an id and its text one stays.

    Ids that occur once, nearly always all of them, cost no shuffle of their texts.
    """
    ids = chosen.select(F.col("doc_id").alias("_chosen"))
    again = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_again"))
    kept = docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_chosen")), "left_semi")
    repeated = F.col("doc_id").eqNullSafe(F.col("_again"))
    return kept.join(again, repeated, "left_anti").unionByName(kept.join(again, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts in no recognisable language; ``lang`` becomes the language found.

    NULL and empty texts, and those without a letter, go. If no row has a language to learn from, all go.
    """
    found = language_id.predict(docs, language_id.train(docs), [F.struct(*docs.columns).alias("_row")])
    columns = [F.col("lang_pred").alias("lang") if c == "lang" else F.col(f"_row.`{c}`") for c in docs.columns]
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= 0.5)).select(columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of those with equal texts, white space aside; NULL counts as empty text."""
    return only(docs, exact_copies.mark_copies(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; texts without words are copies of none."""
    return only(docs, near_copies.link_near_copies(docs).where(F.col("component_id").eqNullSafe(F.col("doc_id"))))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mixture takes more often than not; toxic texts go, poor ones become few.

    A text without words stays, and without labels all do.
    """
    rates = domain_mixing.mix_domains(docs, queries.labelled_domains(spark, sf_dir), queries.MIXTURE, most=1.0)
    return only(docs, rates.where("rate >= 0.5"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 4096 tokens, as pieces of documents with their ids; a NULL or empty text is its end token alone."""
    return retrieval_packing.pack_documents(docs, queries.tokenizer("word_bpe_49k.json"), end=2)


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_domains", mix_domains),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; return the last one's result."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    home = scratch_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        to = os.path.join(home, f"{number}-{name}")
        stage(spark, docs, sf_dir).write.parquet(to)
        docs = spark.read.parquet(to)
    return docs

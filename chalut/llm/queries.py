"""The corpus operators applied to a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalut.llm import domain_mixing, exact_copies, interpolated_lm, language_id, near_copies, quality_classifier, quality_rules, repeats, retrieval_packing, token_alignment, token_counts


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source, f"{name}.parquet"))


def fold(n: int) -> Column:
    """A document's fold, 0 to n - 1, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def predict_language(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, by models that never saw fold 0 of 5."""
    docs = table(spark, source, "documents")
    model = language_id.train(docs.where(fold(5) != 0))
    return language_id.predict(docs, model, ["doc_id", (fold(5) == 0).alias("held_out")])


def classify_quality(spark: SparkSession, source: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled good, and whether it stays."""
    trusted = table(spark, source, "labels").where("quality = 1 and toxic = 0")
    return quality_classifier.classify(table(spark, source, "documents"), trusted)


def apply_quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Word statistics of every document, and whether rules and perplexity bands keep it."""
    return quality_rules.judge(table(spark, source, "documents"))


def mark_exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_copies.mark_copies(table(spark, source, "documents")).drop("locator")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, source: str) -> DataFrame:
    """Tokens of every document, and how much of it fits into 1024."""
    counts = token_counts.count_tokens(table(spark, source, "documents"), tokenizer("byte_bpe_50k.json"), 1024)
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"), "n_fitting")


def link_near_copies(spark: SparkSession, source: str) -> DataFrame:
    """For every document, its number of shingles and its group of near copies."""
    return near_copies.link_near_copies(table(spark, source, "documents"))


def remove_repeats(spark: SparkSession, source: str) -> DataFrame:
    """What each document keeps when passages of 100 bytes that came earlier are removed."""
    left = repeats.remove_repeats(table(spark, source, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_texts(spark: SparkSession, source: str) -> DataFrame:
    """Probability of every document under a word model that never saw fold 2 of 7."""
    docs = table(spark, source, "documents")
    scores = interpolated_lm.score_texts(docs, fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


#: What the mixture should hold: sound texts nearly alone, and nothing toxic.
MIXTURE = {"sound": 0.98, "poor": 0.02, "toxic": 0.0}


def labelled_domains(spark: SparkSession, source: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents: toxic, else poor or sound."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "sound")
    return table(spark, source, "labels").select("doc_id", domain.alias("domain"))


def mix_domains(spark: SparkSession, source: str) -> DataFrame:
    """How often to take each document for the mixture."""
    return domain_mixing.mix_domains(table(spark, source, "documents"), labelled_domains(spark, source), MIXTURE)


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pieces of every document in sequences of 4096 tokens, with a CRC-32 of each piece's ids."""
    pieces = retrieval_packing.pack_documents(table(spark, source, "documents"), tokenizer("word_bpe_49k.json"), end=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def align_tokens(spark: SparkSession, source: str) -> DataFrame:
    """How a byte-level tokenizer's tokens and a SentencePiece model's meet in every document."""
    return token_alignment.align(table(spark, source, "documents"), tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))

"""Corpus jobs: each reads the tables it needs from ``data_dir`` and returns a DataFrame.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Vocabulary files are looked up in ``tokenizers``, by default the folder that
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import (bpe, language, mixing, phrases, quality, secrets, simhash, spelling, subwords, token_counts, topk, toxicity,
                           warc)
from patronage.llm.common import join_measured, labelled_sample
from patronage.session import work_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
TOXIC_SCORE = 0.7
GOOD_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str, tokenizers: str | None = None) -> str:
    """Contents of a vocabulary file."""
    return bpe.load_definition(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name))


def fold(id_column: str, folds: int) -> Column:
    """Fold number of a row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of half as much again as the corpus takes from each document."""
    return mixing.mixing_report(table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_BUDGET)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near copies."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, look every URL up in its index and report the records read back."""
    records = warc.archive_and_read(spark, table(spark, data_dir, "pages"), work_path(spark, "warc"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def encoded_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Ids of every document, with digests of the ids and of the text they decode to."""
    rows = bpe.round_trip(documents.select("doc_id", "text"), definition).select("doc_id", "tokens.*")
    return rows.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"), "ids")


def token_digests(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and digests of both results."""
    return encoded_documents(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json", tokenizers)).drop("ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the basic kinds, and all spans."""
    found = secrets.find_secrets(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    basic = tuple(rule.kind for rule in secrets.BASE_RULES)

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, basic), F.sha2(secrets.joined_spans("secrets", basic).cast("binary"), 256).alias("base_sha256"),
                        secrets.joined_spans("secrets").alias("spans"))


def vector_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, over all vectors, of every vector whose id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return topk.top_matches(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never sees the held-out third of the labels."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1).select(F.col("doc_id").alias("_id"), "toxic")
    labelled = join_measured(documents, toxicity.sample_labels(labels, "_id"), F.col("doc_id") == F.col("_id"), "inner")
    scored = toxicity.score_toxicity(documents, toxicity.fit(labelled)).drop("text")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, its source's record included."""
    return quality.quality_verdicts(table(spark, data_dir, "documents"))


def fit_language(documents: DataFrame) -> language.LanguageModel | None:
    """Language model from four fifths of the documents."""
    return language.fit(documents.where(fold("doc_id", 5) != 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that never sees the held-out fifth."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_language(documents, fit_language(documents)).drop("text", "lang")
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def word_piece_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Words and greedy word pieces of every document."""
    pieces = token_counts.vocabulary_pieces(vocabulary("byte_bpe_50k.json", tokenizers))
    counted = token_counts.count_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), pieces).drop("text")
    return counted.select("doc_id", F.col("counts.words").alias("n_words"), F.col("counts.pieces").alias("n_pieces"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model that never sees the held-out fifth of the labels."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0).select(F.col("doc_id").alias("_id"), "quality")
    sample = labelled_sample(labels, "quality", subwords.SAMPLE_SIZE, "_id")
    labelled = join_measured(documents, sample, F.col("doc_id") == F.col("_id"), "inner")
    scored = subwords.score_quality(documents, subwords.fit(labelled)).drop("text")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of the documents' texts with their near words, common form and root."""
    return spelling.spelling_groups(spelling.vocabulary(documents))

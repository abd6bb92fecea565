"""From raw documents to training tokens: languages, near copies, secrets, source mix, encoding.

Each stage takes the documents its predecessor kept and returns them with its
decisions applied; the last returns token ids. Stages are written as Parquet
under the session's shared checkpoint folder, so a lost executor costs at most
one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm import jobs, language, mixing, secrets, simhash
from patronage.session import work_path


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; the others carry the language found, or their own if there is none to learn from."""
    model = jobs.fit_language(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, model, to="_language")
    return found.where(F.col("_language.lang") != language.UNDETERMINED) \
        .withColumn("lang", F.col("_language.lang")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the mix."""
    return mixing.mixed(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_BUDGET)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with digests of the ids and of what they decode to."""
    return jobs.encoded_documents(docs, jobs.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        folder = work_path(spark, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

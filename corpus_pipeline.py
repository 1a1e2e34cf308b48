"""From raw documents to token ids for training, in five stages.

Each stage takes a session, the documents that the stage before has kept, and
the folder of the delivery. ``run`` writes what each returns as Parquet below
the shared folder and reads it again for the next, so a run that loses
executors repeats at most one stage's lost tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelscope.llm import exact_dedup, jobs, language, mixing, pieces, simhash
from parcelscope.llm.scratch import emptied, new_folder, numbered, written


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language; those without letters go."""
    plain, name = numbered(docs)
    found = language.identify(plain, jobs.learn_languages(docs), name["text"])
    return (found.filter(found["lang_pred"] != language.UNDETERMINED)
            .select(*name.values()).toDF(*docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose SimHashes are linked."""
    return simhash.keep_one_each(docs, jobs.SHINGLE, jobs.RADIUS)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that their sources meet their weights."""
    return mixing.mix(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MAX_REPEATS, jobs.MIX_SEED)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode(docs, pieces.load_pieces(jobs.tokenizer_path(jobs.PIECES)))


STAGES = [
    ("known language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a delivery."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = new_folder(spark, "stage")
        with emptied(spark):
            docs = written(stage(spark, docs, folder), "stage", path)
    return docs

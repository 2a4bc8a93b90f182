"""Preparation of a document corpus for training: from raw documents to packed sequences."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from painel.llm.decontamination import benchmark_hits
from painel.llm.languages import UNDETERMINED, identify_languages, learn_languages
from painel.llm.packing import pack, token_pieces
from painel.llm.simhash import near_duplicates
from painel.llm.surrogates import replace_entities, secret_key
from painel.session import fresh_dir, remove_folder
from painel.sources.parquet import read_table


def _whole(documents: DataFrame) -> DataFrame:
    """The text beside the whole document, whose columns then clash with no result column."""
    return documents.select("text", F.struct("*").alias("document"))


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters; those without, whose language cannot be told, go."""
    model = learn_languages(documents)
    known = F.col("lang_pred") != UNDETERMINED if model else F.col("text").rlike(r"\p{L}")
    return identify_languages(_whole(documents), model).where(known).select("document.*")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group.

    Documents go by a key of id and text here, since different texts may share an id.
    """
    keyed = _whole(documents).withColumn("key", F.xxhash64("document.doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), shingle_words=3, max_distance=3)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return keyed.join(first, "key").withColumn("copy", copy).where("copy = 1").select("document.*")


def drop_contaminated(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a window of any benchmark item."""
    found = benchmark_hits(_whole(documents), read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("hit_words") == 0).select("document.*")


def replace_personal_data(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and credentials in their text."""
    replaced = replace_entities(_whole(documents), key=secret_key())
    return replaced.select(F.col("document").withField("text", F.col("text")).alias("document")).select("document.*")


def pack_documents(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The token pieces of all documents, each with its sequence and its place there."""
    return pack(token_pieces(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data replacement", replace_personal_data),
    ("sequence packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the stored documents, each written before the next one reads it.

    Only the last stage's files stay; the others are removed once the next stage is written.
    """
    current, last = read_table(spark, data_dir, "documents"), None
    for number, (_, stage) in enumerate(STAGES, 1):
        path = fresh_dir(spark, f"corpus-stage-{number}")
        stage(spark, current, data_dir).write.parquet(path)
        current = spark.read.parquet(path)
        if last:
            remove_folder(spark, last)
        last = path
    return current

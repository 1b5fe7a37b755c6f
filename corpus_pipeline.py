"""Turn raw documents into packed training sequences: quality rules, deduplication, privacy, packing.

Each stage takes (spark, docs, data_dir) and returns a table that is written as Parquet and read again as the next
stage's docs. All but the last keep the columns of documents. Stages that choose rows number those of docs, so missing or repeated
ids do no harm. The numbers are written with the rows: another scan could split the files, and so number them, otherwise.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.encoder import vocabulary_path
from txrisk.llm.frames import only_result_stays, read_documents, stored
from txrisk.llm.near_copies import near_duplicates
from txrisk.llm.packing import pack_corpus
from txrisk.llm.quality import judge_quality
from txrisk.llm.substrings import cut_repeated_words
from txrisk.llm.surrogates import replace_personal_data


#: The row number's column while a stage runs.
ROW = "_row_number"


def _numbered(docs: DataFrame) -> DataFrame:
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def _only(rows: DataFrame, good: DataFrame) -> DataFrame:
    """The numbered ``rows`` whose number is a doc_id of ``good``."""
    good = good.select(F.col("doc_id").alias(ROW))
    return rows.join(good.hint("shuffle_hash"), ROW, "left_semi").drop(ROW)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows = _numbered(docs)
    return _only(rows, judge_quality(rows.withColumn("doc_id", F.col(ROW)), vocabulary_path("piece_bpe_32k.model")).where("kept"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    rows = _numbered(docs)
    return _only(rows, near_duplicates(rows.withColumn("doc_id", F.col(ROW))).where("stays"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words that an earlier one has too; those with no words left go."""
    return (cut_repeated_words(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data, keyed anew in each run."""
    return replace_personal_data(docs, token_hex(32)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack_corpus(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_copy),
    ("repeated substrings", cut_repeats),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; of each stage, only the result stays stored."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        with only_result_stays(spark):
            docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

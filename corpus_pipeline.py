"""Turn a table of documents into a training corpus, in stages.

Each stage takes the session, the documents that the stage before kept, and the folder of
the other tables. Its result is written as Parquet and read again before the next stage.
The last stage writes the token file and returns what it holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverwise.llm import decontamination, mixing, near_duplicates, quality, token_files
from coverwise.session import run_dir, stored
from coverwise.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    field = quality.train_quality(docs, read_table(spark, folder, "labels"))
    return quality.accepted(docs, field)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs, run_dir(spark, "near"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def in_mixed_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in the order in which their sources are interleaved."""
    return mixing.mixed_documents(docs, run_dir(spark, "mix"))


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token file of the documents in the order of their Parquet files, and where each one lies in it."""
    file = F.col("_metadata.file_name")
    part = F.regexp_extract(file, r"part-(\d+)", 1).try_cast("long")
    placed = docs.select("doc_id", "text", part.alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
    out = run_dir(spark, "corpus")
    token_files.write_token_file(placed, out, token_files.default_tokenizer(), ["part", "file", "row"])
    return token_files.token_digests(spark, out)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", free_of_benchmarks),
    ("mixing", in_mixed_order),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    out = run_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"{out}/{name}")
    return docs

"""From raw documents to packed training sequences, one stage after another.

Each stage takes what the one before kept, written as Parquet in between, so a
stage that fails is repeated from stored files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm import line_runs, packing, queries, repeated_text, simhash, toxicity
from reelcat.llm.vocabularies import vocabulary_path
from reelcat.session import new_table_path


def _with_text(documents: DataFrame, text, like: DataFrame) -> DataFrame:
    """The columns of ``like`` with a new text, and its length where the table has one."""
    columns = {"text": text}
    if "n_chars" in like.columns:
        columns["n_chars"] = F.length(text).cast(like.schema["n_chars"].dataType)
    return documents.select(*[columns.get(c, F.col(c)).alias(c) for c in like.columns])


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.remove_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Runs of three lines or more, or of 50 words or more, that stand earlier in the corpus go."""
    return _with_text(line_runs.drop_repeated_runs(docs, run=3), F.col("text"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints differ in at most two bits the first stays."""
    return simhash.keep_one(docs, shingle=3)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strings of 100 bytes that stand earlier in the corpus go."""
    cut = repeated_text.cut_repeats(docs, length=100, whole_characters=True)
    unchanged = (F.col("n_removed") == 0) & F.col("document.text").isNull()
    text = F.when(~unchanged, F.col("kept").cast("string"))
    return _with_text(cut.select("document.*", text.alias("_kept")), F.col("_kept"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, each piece with its token ids."""
    return packing.pack(docs, vocabulary_path("byte_bpe_50k.json"), size=1024, with_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_dedup", cut_repeated_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = new_table_path(spark, f"pipeline_{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

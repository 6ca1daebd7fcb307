"""One job per corpus operation over the stored tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm import centroid_clusters, fertility, line_runs, neighbours, packing, prefix_bpe, repeated_text, simhash, toxicity, url_filter, wrappers
from reelcat.llm.vectors import finite, scaled_floor
from reelcat.llm.vocabularies import vocabulary_path
from reelcat.sources.tables import table_path

# The URL list of the crawl: host, beginning of the path, verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def judge_fertility(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return fertility.judge(table(spark, root, "documents"), vocabulary_path("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return simhash.near_groups(table(spark, root, "documents"), shingle=3)


def cut_repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of the rest."""
    cut = repeated_text.cut_repeats(table(spark, root, "documents"), length=100)
    return cut.select("document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    return line_runs.drop_repeated_runs(documents, run=3, count="n_deleted_lines")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The twenty vectors with the largest inner product for every twentieth vector."""
    vectors = table(spark, root, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def toxicity_model(spark: SparkSession, documents: DataFrame, root: str) -> toxicity.Model:
    """A model fitted on a sample of the labelled documents that are not held out."""
    labels = table(spark, root, "labels").where(~held_out())
    return toxicity.fit(toxicity.labelled_sample(documents, labels))


def held_out():
    """A fifth of all documents, by the CRC-32 of the id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = table(spark, root, "documents")
    scored = toxicity.score(documents, toxicity_model(spark, documents, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return wrappers.extract_main_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether the URL list allows or blocks every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(table(spark, root, "pages"), rules)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = vocabulary_path("word_bpe_49k.json")
    coded = prefix_bpe.decode(prefix_bpe.encode(table(spark, root, "documents"), vocabulary), vocabulary)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack(table(spark, root, "documents"), vocabulary_path("byte_bpe_50k.json"), size=1024)


def cluster_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The centroid of every vector of 64 components, with its distance and a digest of the centroid."""
    rows = table(spark, root, "embeddings").where(finite(F.col("embedding")) & (F.size("embedding") == 64))
    found = centroid_clusters.cluster(rows.select("vec_id", scaled_floor(F.col("embedding"), 64).alias("vector")))
    name = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", name.alias("centroid_sha256"))

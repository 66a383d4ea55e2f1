"""A training corpus from raw documents, one stage after the other.

Each stage takes all documents that the one before kept, and its result is
written as a table before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.decontaminate import contaminated
from geopanel.llm.jaccard_join import jaccard_components
from geopanel.llm.jobs import pack_documents
from geopanel.llm.language import learn_profiles, predict_language
from geopanel.llm.tables import stored
from geopanel.llm.toxicity import score_toxicity, train
from geopanel.tables import read_table

LEAST_LIKE = 0.2  # texts less like every known language are rejected
MOST_TOXIC = 0.7


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or unlike every language of the corpus."""
    found = predict_language(docs, learn_profiles(docs.select("doc_id", "text", "lang")))
    return found.where(F.col("score") >= LEAST_LIKE).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = train(docs, labels)
    return score_toxicity(docs, model).where(F.col("toxicity") < MOST_TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and one row of each doc_id.

    Rows are compared under a number of their own, so that repeated rows and
    rows without a doc_id count as copies too.
    """
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "rows")
    groups = jaccard_components(rows, "row").select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = (rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(first).select("first.*")
            .groupBy("doc_id", F.when(F.col("unnamed"), F.col("row"))).agg(F.min("row").alias("row")))
    return rows.join(kept, "row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Texts are searched under a hash of their own, as a doc_id may be null or on several rows.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = contaminated(texts, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

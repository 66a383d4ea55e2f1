"""The text operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, reads the Parquet tables it needs
from ``folder`` and returns a DataFrame with one result for all of their rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.llm.collocations import collocations
from geopanel.llm.decontaminate import contaminated
from geopanel.llm.fingerprints import fingerprint_edits
from geopanel.llm.html_text import page_texts
from geopanel.llm.jaccard_join import jaccard_components
from geopanel.llm.language import learn_profiles, predict_language
from geopanel.llm.lexical_search import ranked_documents
from geopanel.llm.licences import licences
from geopanel.llm.packing import pack
from geopanel.llm.sharding import balanced_shards
from geopanel.llm.simhash import simhash_components
from geopanel.llm.tables import stored
from geopanel.llm.token_counts import token_counts
from geopanel.llm.toxicity import score_toxicity, train
from geopanel.tables import read_table


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by shared five-word shingles, at a similarity of 0.8."""
    return jaccard_components(read_table(spark, folder, "documents"))


def _fold(folds: int) -> Column:
    """The fold of a document: a checksum of its doc_id modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; fold 0 of 5 is held out of training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _fold(5) == 0)
    profiles = learn_profiles(docs.where("not held_out").select("doc_id", "text", "lang"))
    return predict_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; fold 1 of 3 is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _fold(3) == 1)
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = train(docs.where("not held_out"), labels)
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def _vocabulary(name: str, tokenizers: str | None) -> str:
    """A vocabulary file's content, from the folder ``tokenizers`` or TOKENIZER_DIR."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed 2048."""
    return token_counts(read_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json", tokenizers))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy with its last quarter replaced."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """The tokens of ``docs`` in sequences of up to 1024, one row per piece."""
    return pack(docs, _vocabulary("byte_bpe_50k.json", tokenizers))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in packed sequences, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of equal count, equal texts together where the counts allow."""
    text = F.coalesce("text", F.lit(""))
    docs = stored(read_table(spark, folder, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("link")), "sizes")
    # Rows are placed by a number of their own, as a doc_id may be null or on several rows.
    row = F.col("row").alias("doc_id")
    placed = balanced_shards(docs.select(row), docs.select(row, "link")).withColumnRenamed("doc_id", "row")
    return docs.join(placed, "row").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices and texts that documents contain."""
    return licences(read_table(spark, folder, "documents"))


def visible_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return page_texts(read_table(spark, folder, "pages"))


def near_fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints that differ in at most four bits."""
    return simhash_components(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest phrases of each language in the documents."""
    return collocations(read_table(spark, folder, "documents"))

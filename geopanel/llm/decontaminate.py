"""Documents that contain test items, found by containment search.

A short item inside a long document makes the two sets of word shingles very
unlike, so the search asks for containment: the share of the item's shingles
that the document has.  An item of ``n`` shingles is represented by its
``n - needed + 1`` smallest shingle hashes, where ``needed`` is the number that
a match must contain.  Whichever shingles
a matching document lacks, it has one of these; every document's shingles are
looked up among them, and each candidate is verified on all shingles of the
item.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.llm.tables import stored

WIDTH = 5  # words in a shingle
BROADCAST_ROWS = 1_000_000  # larger lookup tables are joined by shuffling


def _words() -> Column:
    """The words of ``text``: runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")


def _with_shingles(df: DataFrame, widths: Iterable[int]) -> DataFrame:
    """``df`` with the hashes of each run of as many words as one of ``widths``
    in place of its text.

    A text with fewer words is one run; one without words has none.
    """
    def runs(words: Column, width: int) -> Column:
        return F.slice(F.transform(words, lambda w, k: F.xxhash64(w, *(F.get(words, k + j) for j in range(1, width)))),
                       F.lit(1), F.greatest(F.size(words) - (width - 1), F.lit(1)))

    # A lambda's variable holds the words, so that they are split once for each row.
    runs_of_all = F.transform(F.array(F.transform(_words(), lambda w: F.xxhash64(w))),
                              lambda words: F.concat(*(runs(words, width) for width in widths)))
    return df.withColumn("shingles", F.get(runs_of_all, F.lit(0))).drop("text")


def _small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcast if it has few rows."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def contaminated(docs: DataFrame, items: DataFrame, width: int = WIDTH, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, containment) of each document that has at least
    ``percent`` of an item's distinct shingles.

    Reads doc_id and text of ``docs``, item_id and text of ``items``.  An item
    shorter than ``width`` words is one shingle of its own length, so it matches
    documents that have these words in a row; items without words match nothing.  Of items that share an item_id
    the best containment counts.
    """
    docs = docs.select("doc_id", "text").where("text is not null and doc_id is not null")
    length = F.least(F.size(_words()), F.lit(width))
    items = stored(_with_shingles(items.select("item_id", "text").distinct().withColumn("width", length), [width])
                   .select("item_id", "width", F.array_sort(F.array_distinct("shingles")).alias("shingles"))
                   .where("size(shingles) > 0").withColumn("item", F.monotonically_increasing_id()), "items")
    widths = sorted({width, *(r["width"] for r in items.select("width").distinct().collect())})
    needed = F.ceil(F.size("shingles") * percent / F.lit(100))
    lowest = F.slice("shingles", 1, (F.size("shingles") - needed + 1).cast("int"))
    sketches = items.select("item", F.explode(lowest).alias("shingle"))

    candidates = stored(_with_shingles(docs, widths).select("doc_id", F.explode("shingles").alias("shingle"))
                        .join(_small(sketches), "shingle").select("doc_id", "item").distinct(), "candidates")
    suspects = docs.join(_small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    found = (_with_shingles(suspects, widths).select("doc_id", F.explode(F.array_distinct("shingles")).alias("shingle"))
             .join(_small(items.select("item", F.explode("shingles").alias("shingle"))), "shingle")
             .groupBy("doc_id", "item").agg(F.count_distinct("shingle").alias("shared")))
    return (found.join(candidates, ["doc_id", "item"], "left_semi")
            .join(_small(items.select("item", "item_id", F.size("shingles").alias("size"))), "item")
            .where(F.col("shared") * 100 >= F.col("size") * percent)
            .groupBy("doc_id", "item_id").agg(F.max(F.col("shared") / F.col("size")).alias("containment")))

"""Documents that contain benchmark items, by containment search over word shingles.

A short item inside a long document has a tiny share of the document's shingles but nearly
all of its own. So the search asks for containment: an item's MinHash sketch is its lowest
shingle hashes, and a document that holds the item holds one of them. Items are partitioned
by size, and each size has the sketch length that makes this certain: of n shingles at most
n - m may be missing when m are required, so n - m + 1 of them cannot all be. Full sets then
decide on every candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brume.llm.scratch import small
from brume.session import shared_dir

SHINGLE = 5


def word_shingles(rows: DataFrame, key: str, sizes: list[int] | None = None) -> DataFrame:
    """``key`` and the hashed shingles of ``text``, which are runs of as many words as ``sizes`` says.

    Words are runs of letters and digits in lower case. Without ``sizes`` a text has runs of
    five words, or if it has fewer, its whole sequence; one without words, or null, has none.
    """
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    rows = rows.select(key, F.array_remove(words, "").alias("words"))
    none = F.array().cast("array<bigint>")

    def runs(size: int) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size("words") - size), lambda i: F.xxhash64(*(F.get("words", i + j) for j in range(size)))
        )
        return F.when(F.size("words") >= size, hashes).otherwise(none)

    if sizes is None:
        shingles = F.coalesce(*(F.when(F.size("words") >= size, runs(size)) for size in range(SHINGLE, 0, -1)), none)
    else:
        shingles = F.concat(none, *(runs(size) for size in sizes))
    return rows.select(key, shingles.alias("shingles"), F.least(F.size("words"), F.lit(SHINGLE)).alias("words"))


def find_contamination(documents: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs of documents and benchmark items they contain.

    A document contains an item if it has ``percent`` hundredths of the item's distinct
    shingles or more. Returns doc_id, item_id, n_shingles (of the item), n_shared and
    containment. Items with equal shingles are searched once and all returned.
    An item of fewer than five words is contained where its words follow each other.
    Items without words match nothing, and rows without doc_id or item_id are left out.
    Rows that repeat a doc_id count as one document.
    """
    shared_dir(documents.sparkSession)  # small tables are checkpointed there
    sets = word_shingles(items.where("item_id IS NOT NULL"), "item_id")
    sets = sets.withColumn("shingles", F.array_sort(F.array_distinct("shingles"))).where("size(shingles) > 0")
    first = F.min("item_id").over(Window.partitionBy("shingles"))
    sets = sets.withColumn("first", first).distinct().checkpoint()
    sizes = sorted(row.words for row in sets.select("words").distinct().collect())
    members = sets.select(F.col("first").alias("item_id"), F.col("item_id").alias("member"))
    sets = sets.where("item_id = first").select("item_id", "shingles", F.size("shingles").alias("n_shingles"))
    needed = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    sketches = sets.select("item_id", F.explode(F.slice("shingles", F.lit(1), F.col("n_shingles") - needed + 1)).alias("shingle"))
    sketches, sets = sketches.checkpoint(), sets.select("item_id", "n_shingles", F.explode("shingles").alias("shingle")).checkpoint()

    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    # explode() would let the optimizer test each array's size below the projection that
    # makes it, splitting every text again for every word; the joins drop the outer nulls.
    shingles = word_shingles(texts, "doc_id", sizes).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    candidates = shingles.join(small(sketches), "shingle").select("doc_id", "item_id").distinct().checkpoint()

    suspects = texts.join(small(candidates.select("doc_id").distinct()), "doc_id", "left_semi")
    full = word_shingles(suspects, "doc_id", sizes).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    shared = full.join(small(sets), "shingle").join(small(candidates), ["doc_id", "item_id"], "left_semi")
    counted = shared.distinct().groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("n_shared"))
    found = counted.where(F.col("n_shared") * 100 >= F.col("n_shingles") * percent).join(small(members), "item_id")
    return found.select(
        "doc_id", F.col("member").alias("item_id"), "n_shingles", "n_shared", (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    )

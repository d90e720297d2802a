"""Search for benchmark passages in a corpus with a positional inverted index.

The index stores, for every term of the benchmark, where it stands in the documents. A
passage is found from its rarest terms: the positions of the rarest one, shifted by its
offset in the passage, are intersected with those of the second rarest, and only the few
places that survive are compared on all terms. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callwise.llm.tables import stored
from callwise.sources.tables import read_table

WINDOW = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Most benchmark terms that are sent to every executor; larger tables are joined by a shuffle.
BROADCAST_TERMS = 500_000


def terms_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; null has none."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_TERMS else df


def item_terms(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item, item_id, n, at, term) for every word of every item; rows that are equal in id and text are one item."""
    own = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(text).alias("text")).distinct()
    keyed = own.select(F.xxhash64("item_id", "text").alias("item"), "item_id", terms_of(F.col("text")).alias("terms"))
    return keyed.select("item", "item_id", F.size("terms").alias("n"), F.posexplode("terms").alias("at", "term"))


def build_index(docs: DataFrame, vocabulary: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings (id, pos, t): each place where a term of ``vocabulary`` (term, t) stands in a document.

    Other terms can't be part of a match and aren't stored. Rows without an id are left out."""
    words = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.posexplode(terms_of(F.col(text))).alias("pos", "term"))
    return words.join(small(vocabulary, vocabulary.count()), "term").select("id", "pos", "t")


def starts_of_matches(index: DataFrame, items: DataFrame) -> DataFrame:
    """(id, shift, item, first, last): runs of item words that stand in a document in the same order.

    ``items`` has (item, n, at, t). Word ``at`` of the item is word ``shift + at`` of the document. Each run
    holds WINDOW words or more, or the whole of a shorter item."""
    counts = index.groupBy("t").agg(F.count(F.lit(1)).alias("df"))
    size = F.least(F.col("n"), F.lit(WINDOW))
    ranked = items.join(counts, "t", "left").select("item", "n", "at", "t", F.coalesce("df", F.lit(0)).alias("df"))
    windows = ranked.select(
        "item", "n", "at", "t", "df", F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - size + 1), F.least(F.col("at"), F.col("n") - size))).alias("start")
    )
    rare = (
        windows.groupBy("item", "n", "start")
        .agg(F.array_sort(F.collect_list(F.struct("df", "at", "t"))).alias("w"))
        .select("item", "n", "start", F.col("w")[0].alias("a"), F.coalesce(F.get("w", F.lit(1)), F.col("w")[0]).alias("b"))
        .where("a.df > 0")
        .groupBy("item", F.col("a.at").alias("a_at"), F.col("a.t").alias("t"), F.col("b.at").alias("b_at"), F.col("b.t").alias("b_t"))
        .agg(F.min("start").alias("lo"), F.max(F.col("start") + F.least("n", F.lit(WINDOW)) - 1).alias("hi"))
    )
    rare = stored(rare, "anchors")
    n = rare.count()
    first = index.join(small(rare, n), "t").select("id", "item", (F.col("pos") - F.col("a_at")).alias("shift"), "b_at", "b_t", "lo", "hi")
    seconds = index.join(small(rare.select(F.col("b_t").alias("t")).distinct(), n), "t").select("id", (F.col("pos")).alias("b_pos"), F.col("t").alias("b_t"))
    places = first.withColumn("b_pos", F.col("shift") + F.col("b_at")).join(seconds, ["id", "b_pos", "b_t"])
    places = stored(places.select("id", "item", "shift", "lo", "hi").distinct(), "places")
    wanted = places.select("id", "item", "shift", F.explode(F.sequence("lo", "hi")).alias("at")).distinct()
    wanted = wanted.join(small(items, items.count()), ["item", "at"]).select("id", "item", "shift", "at", "n", "t", (F.col("shift") + F.col("at")).alias("pos"))
    near = index.join(places.select("id").distinct(), "id", "left_semi")
    matched = wanted.join(near, ["id", "pos", "t"]).groupBy("id", "item", "shift", "n").agg(F.array_sort(F.collect_set("at")).alias("at"))
    whole = F.filter(
        F.transform("at", lambda x, i: F.when(F.get("at", (i + size - 1).cast("int")) == x + size - 1, x)), lambda x: x.isNotNull()
    )
    return matched.select("id", "item", "shift", F.explode(whole).alias("first"), (F.col("first") + size - 1).alias("last"))


def near_matches(index: DataFrame, items: DataFrame, slack: int = 2) -> DataFrame:
    """(id, item, shift): places where every word of an item stands within ``slack`` words of its place.

    Finds passages with a few words moved, added or left out between them; the rarest word fixes the place."""
    counts = index.groupBy("t").agg(F.count(F.lit(1)).alias("df"))
    ranked = items.join(counts, "t").groupBy("item").agg(F.min(F.struct("df", "at", "t")).alias("a"), F.count(F.lit(1)).alias("found"), F.max("n").alias("n"))
    rarest = ranked.where("found = n").select("item", "n", F.col("a.at").alias("a_at"), F.col("a.t").alias("t"))
    places = index.join(rarest, "t").select("id", "item", "n", (F.col("pos") - F.col("a_at")).alias("shift"))
    wanted = places.join(items.select("item", "at", "t"), "item").select(
        "id", "item", "n", "shift", "at", "t", F.explode(F.sequence(F.col("shift") + F.col("at") - slack, F.col("shift") + F.col("at") + slack)).alias("pos")
    )
    met = wanted.join(index, ["id", "pos", "t"]).groupBy("id", "item", "n", "shift").agg(F.countDistinct("at").alias("words"))
    return met.where("words = n").select("id", "item", "shift")


def overlaps(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(id, n_hit, item_ids) for every document that holds a run of WINDOW item words, or a whole shorter item.

    ``n_hit`` counts the document's words inside any such run and ``item_ids`` are the items, as sorted
    strings. Rows that share a document id are searched as one document whose words stand side by side."""
    words = stored(item_terms(items, item_id, item_text), "item-terms")
    vocabulary = stored(words.select("term").distinct().withColumn("t", F.monotonically_increasing_id()), "vocabulary")
    numbered = stored(words.join(vocabulary, "term").select("item", "n", "at", "t"), "items")
    index = stored(build_index(docs, vocabulary, doc_id, text), "postings")
    runs = stored(starts_of_matches(index, numbered), "runs")
    spans = runs.groupBy("id", "item", "shift").agg(F.collect_set("first").alias("f"), F.max(F.col("last") - F.col("first")).alias("w"))
    hit = spans.select("id", F.explode(F.array_distinct(F.flatten(F.transform("f", lambda x: F.sequence(F.col("shift") + x, F.col("shift") + x + F.col("w")))))).alias("pos"))
    names = runs.select("id", "item").distinct().join(words.select("item", "item_id").distinct(), "item")
    return (
        hit.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n_hit"))
        .join(names.groupBy("id").agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")), "id", "left")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and which items it holds."""
    documents = read_table(spark, data_dir, "documents")
    found = overlaps(documents, read_table(spark, data_dir, "benchmark"))
    counted = documents.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)), F.lit(0)).cast("long").alias("n_words"))
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )

"""Find passages of benchmark items in training documents.

Benchmarks only measure something if a model hasn't seen their items.  Every
run of ten words of an item is a window.  The windows are broadcast as a hash
table, documents are scanned past it where they lie, and equal hashes are
verified on the words themselves.  Documents with hits can be dropped, or the
passages cut out of their texts.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read, stored

WINDOW = 10
# Everything in ASCII but letters and digits ends a word.
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
# Windows broadcast at once, about 100 MB; with more, the documents are scanned again for each further block.
BLOCK_WINDOWS = 250_000
SPANS = "array<struct<start:int,end:int>>"


def normal_words(text: Column) -> Column:
    """Words with A-Z in lower case; none for null."""
    text = F.coalesce(text, F.lit(""))
    # lower() is several times faster, and does the same to texts of ASCII characters only
    lower = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, BREAK + "+"), "")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """window (its words), items (ids, as text) and length, one row per distinct window.

    An item with fewer words than a window is one window.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("words"))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1))))
    windows = words.where(F.size("words") > 0).select("item", "words", starts.alias("at")).select(
        "item", F.slice("words", "at", window).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("length", F.size("window"))


def _scan(docs: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """A row for every document, at place 0, and one for each of its windows that the table holds."""
    def key(words: str, start: Column) -> Column:
        return F.xxhash64(*(F.get(F.col(words), start + i) for i in range(length)))

    # place by place, not as arrays of windows, so that a row costs the same in texts of any length
    places = F.sequence(F.lit(0), F.greatest(F.size("words") - (length - 1), F.lit(0)))
    placed = docs.select("doc_id", "text_key", "words", F.explode_outer(places).alias("place"))
    table = F.broadcast(windows.withColumn("key", key("window", F.lit(0))))
    found = placed.join(table, F.when(F.col("place") > 0, key("words", F.col("place") - 1)) == F.col("key"), "left")
    same = F.array(*(F.get("words", F.col("place") - 1 + i) for i in range(length))) == F.col("window")
    return found.where((F.col("place") == 0) | same).select(
        "doc_id", "text_key", F.size("words").alias("n_words"), "place", F.lit(length).alias("length"), "items")


def _merged(hits: Column) -> Column:
    """Spans (start, end) covered by windows (place, length); start counts from 0, end is exclusive."""
    def one(start: Column, end: Column) -> Column:
        return F.array(F.struct(start.alias("start"), end.alias("end"))).cast(SPANS)

    def add(spans: Column, hit: Column) -> Column:
        start, end = hit["place"] - 1, hit["place"] - 1 + hit["length"]
        last = F.try_element_at(spans, F.lit(-1))
        longer = F.concat(F.slice(spans, 1, F.size(spans) - 1), one(last["start"], F.greatest(last["end"], end)))
        return F.when(last["end"] >= start, longer).otherwise(F.concat(spans, one(start, end)))
    return F.aggregate(F.array_sort(hits), F.array().cast(SPANS), add)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per row of docs: doc_id, text_key (hash of the text), n_words, spans and items.

    spans are the runs of words (start, end) inside any occurrence of a window;
    items are the ids, as text, of the benchmark items whose windows occur,
    each once.  Null and empty texts have no words.  An item without an id
    marks words but isn't listed.  Further columns are not read.
    """
    windows = stored(benchmark_windows(benchmark, window))
    sizes = {r.length: r["count"] for r in windows.groupBy("length").count().collect()} or {window: 0}
    words = docs.select("doc_id", F.xxhash64("text").alias("text_key"), normal_words(F.col("text")).alias("words"))
    scans = []
    for length, count in sizes.items():
        blocks = -(-count // block_windows) or 1
        for block in range(blocks):
            part = windows.where((F.col("length") == length) & (F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)).drop("length")
            scans.append(_scan(words, part, length).withColumn("scan", F.lit(len(scans))))
    hit = F.when(F.col("place") > 0, F.struct("place", "length"))
    found = reduce(DataFrame.union, scans).groupBy("doc_id", "text_key", "n_words").agg(
        F.count_if((F.col("place") == 0) & (F.col("scan") == 0)).alias("rows"), F.collect_set(hit).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return found.select("doc_id", "text_key", "n_words", _merged(F.col("hits")).alias("spans"), "items",
                        F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("row")).drop("row")


def _with_spans(docs: DataFrame, benchmark: DataFrame, window: int, how: str) -> DataFrame:
    hit = find_passages(docs, benchmark, window).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_hit_id"), F.col("text_key").alias("_hit_key"), F.col("spans").alias("_spans")).distinct()
    same = docs["doc_id"].eqNullSafe(hit["_hit_id"]) & (F.xxhash64(docs["text"]) == hit["_hit_key"])
    return docs.join(hit, same, how)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """docs without those that hold a benchmark passage, columns unchanged."""
    return _with_spans(docs, benchmark, window, "left_anti")


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """docs with benchmark passages cut out of their texts, columns unchanged.

    A word goes with what stands between it and the word before.
    """
    joined = _with_spans(docs, benchmark, window, "left")
    pieces = F.regexp_extract_all(docs["text"], F.lit(f"{BREAK}*{IN_WORD}+"), F.lit(0))
    rest = F.regexp_extract(docs["text"], rf"({BREAK}*)\z", 1)
    # what lies between the spans: from the end of one to the start of the next
    starts = F.concat(F.array(F.lit(0)), F.col("_spans.end"))
    ends = F.concat(F.col("_spans.start"), F.array(F.size(pieces)))
    kept = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(pieces, a + 1, b - a)))
    text = F.when(F.col("_spans").isNull(), docs["text"]).otherwise(F.concat(F.array_join(kept, ""), rest))
    return joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns))


def benchmark_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Show for every document how many of its words repeat benchmark items, and which items."""
    found = find_passages(read(spark, table_dir, "documents"), read(spark, table_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast("long")
    return found.select(
        "doc_id", F.col("n_words").cast("long"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

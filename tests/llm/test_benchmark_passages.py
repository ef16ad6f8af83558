import hashlib
import random
import re

from cohortlens.llm.benchmark_passages import benchmark_passages, cut_passages, drop_contaminated, find_passages

ITEMS = "item_id long, text string, doc_id string"
MARK = "Zebra quilt, seven; foggy-lamp OVER nine! small boats Drift é home again"


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items):
    """Compare every window of every item with every place of every document."""
    result = []
    for doc_id, text in docs:
        found, hit, ids = words(text), set(), set()
        for item_id, item in items:
            own = words(item)
            size = min(len(own), 10)
            for window in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ():
                for i in range(len(found) - size + 1):
                    if tuple(found[i:i + size]) == window:
                        hit.update(range(i, i + size))
                        ids.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        result.append((doc_id, len(found), len(hit), len(ids), digest, bool(hit)))
    return sorted(result)


def tables(prose):
    draw = random.Random(3)
    items = [(i, prose(i, 25)) for i in range(12)] + [
        (20, MARK), (100, "tiny item"), (101, "tiny item"), (102, None), (103, " .,- "), (104, prose(3, 25)), (105, "é É")]
    docs = [(i, prose(500 + i, draw.randint(1, 80))) for i in range(60)]
    for i in range(60, 120):
        item = words(items[draw.randint(0, 11)][1])
        start = draw.randint(0, 15)
        docs.append((i, f"{prose(i, 9)} {' - '.join(item[start:start + draw.randint(8, 25)])} {prose(i + 1, 20)}"))
    return docs + [(200, None), (201, ""), (202, "TINY, item tiny item"), (203, f"x {MARK.upper()} y"), (204, MARK),
                   (205, f"{prose(1, 6000)} {MARK} {MARK}"), (206, "é É é é"), (207, "tiny")], items


def test_hits_equal_brute_force(spark, docs, prose, scratch):
    table, items = tables(prose)
    docs(table).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS).write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, benchmark_passages(spark, scratch).collect())) == expected(table, items)


def test_many_windows_are_scanned_in_blocks(spark, docs, prose):
    table, items = tables(prose)
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS)
    whole, blocks = (sorted(map(str, find_passages(docs(table), benchmark, block_windows=n).collect()))
                     for n in (1000, 50))
    assert whole == blocks


def test_passages_are_cut_out_or_documents_dropped(spark, docs):
    items = spark.createDataFrame([(1, MARK, "x"), (2, None, "x")], ITEMS)
    table = docs([(1, f"Before it. {MARK}, (after) it!"), (1, "other text, same id"), (2, MARK), (3, None), (4, "Clean. "),
                  (4, "Clean. "), (None, f"{MARK} {MARK} end")])
    cut, kept = cut_passages(table, items), drop_contaminated(table, items)
    assert cut.columns == kept.columns == table.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in cut.collect()) == [
        ("1", "Before it, (after) it!"), ("1", "other text, same id"), ("2", ""), ("3", "None"), ("4", "Clean. "),
        ("4", "Clean. "), ("None", " end")]
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == [
        ("1", "other text, same id"), ("3", "None"), ("4", "Clean. "), ("4", "Clean. ")]


def test_repeated_rows_and_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, MARK, "x"), (1, MARK, "x"), (None, MARK, "x")], ITEMS)
    assert [(r.items, r.n_words) for r in find_passages(docs([(1, MARK)] * 3), items).collect()] == [(["1"], 13)] * 3
    assert find_passages(docs([]), items).collect() == []
    assert [r.spans for r in find_passages(docs([(1, MARK)]), items.limit(0)).collect()] == [[]]

import pytest

from cohortlens.llm.mixing import by_length, mix, mixed_sources, take_mix


def targets(sizes):
    """Fill sources by weight in small steps; full ones take no more."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        free = [s for s in names if target[s] < 3 * sizes[s] - 1e-9]
        step = min(left / sum(weight[s] for s in free), min((3 * sizes[s] - target[s]) / weight[s] for s in free))
        for s in free:
            target[s] += step * weight[s]
        left -= step * sum(weight[s] for s in free)
    return target


def table(prose):
    rows = [(i, prose(i, 5 + i % 40), ["a", "b", "c", "é", "Z", None][min(i % 11, 5)]) for i in range(600)]
    return rows + [(1000, None, "a"), (1001, "", "b"), (1002, "one", "tiny"), (1003, None, "no words")]


def test_targets_and_copies(docs, prose):
    rows = table(prose)
    source = {i: s for i, _, s in rows}
    found = mix(docs(rows)).collect()
    sizes = {}
    for r in found:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r["size"]
    wanted, taken = targets(sizes), dict.fromkeys(sizes, 0)
    assert len(found) == len(rows)
    for r in found:
        assert 0 <= r.copies <= 3 and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(wanted[source[r.doc_id]])
        taken[source[r.doc_id]] += r["size"] * r.copies
    for s in sizes:
        assert abs(taken[s] - wanted[s]) <= 3


def test_a_long_document_does_not_end_the_draw(docs, prose):
    rows = [(0, prose(0, 2000), "a"), *((i, prose(i, 30), "a") for i in range(1, 50)), (50, prose(50, 1735), "b")]
    found = [r for r in mix(docs(rows)).collect() if r.doc_id < 50]
    assert found[0].target == pytest.approx(1735)
    assert sum(r["size"] * r.copies for r in found) == 49 * 30


def test_reruns_agree_whatever_the_partitions(docs, prose):
    frame = docs(table(prose))
    once, again = (sorted(map(str, mix(d).collect())) for d in (frame, frame.repartition(7)))
    assert once == again


def test_preferred_documents_are_taken_more_often(docs, prose):
    from pyspark.sql import functions as F
    rows = [(i, prose(i, 20), "a" if i % 2 else "b") for i in range(800)]
    liked = F.when(F.col("doc_id") % 4 < 2, 4.0).otherwise(1.0)
    copies = {r.doc_id: r.copies for r in mix(docs(rows), preference=liked).collect()}
    assert sum(c for i, c in copies.items() if i % 4 < 2) > 2.5 * sum(c for i, c in copies.items() if i % 4 >= 2)


def test_the_query_prefers_longer_documents(spark, docs, prose, scratch):
    rows = [(i, prose(i, 10 if i % 2 else 200), "a" if i < 400 else "b") for i in range(800)]
    docs(rows).write.parquet(f"{scratch}/documents.parquet")
    share = {10: 0.0, 200: 0.0}
    for r in mixed_sources(spark, scratch).collect():
        if r.doc_id < 400:
            share[r["size"]] += r.taken / r["size"] / 200
    assert share[200] > 1.3 * share[10] > 0


@pytest.mark.parametrize("weights", [(1.0, 1.0), (1.0, 40.0)])
def test_preferences_keep_the_targets(docs, prose, weights):
    from pyspark.sql import functions as F
    rows = [(i, prose(i, 5 + i % 30), "a" if i < 500 else "b") for i in range(700)]
    found = mix(docs(rows), weights, preference=F.col("doc_id") % 10 + 1).collect()
    for first in (0, 500):
        own = [r for r in found if first <= r.doc_id < first + 500 and (r.doc_id < 500) == (first == 0)]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 5
        assert max(r.copies for r in own) <= 3


@pytest.mark.parametrize("ids", [[None] * 900, [i % 300 for i in range(900)]])
def test_rows_without_ids_of_their_own_reach_the_targets(docs, prose, ids):
    rows = [(ids[i], prose(i, 20), "a" if i < 600 else "b") for i in range(900)]
    taken = take_mix(docs(rows + [rows[0]])).groupBy("source").count().collect()
    # 901 texts, shared 1 to 2, by sources of 601 and 300
    assert {r.source: r["count"] for r in taken} == {"a": pytest.approx(300, abs=1), "b": pytest.approx(601, abs=1)}


def test_taken_rows_repeat_whole(docs, prose):
    from pyspark.sql import functions as F
    frame = docs(table(prose))
    copies = {r.doc_id: r.copies for r in mix(frame, preference=by_length(F.col("text"))).collect()}
    taken = take_mix(frame)
    assert taken.columns == frame.columns
    assert {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()} == {
        i: c for i, c in copies.items() if c}


def test_empty_table_and_no_words(docs):
    assert mix(docs([])).collect() == []
    assert [r.target for r in mix(docs([(1, None), (2, "")])).collect()] == [0.0, 0.0]

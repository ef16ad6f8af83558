import random

from cohortlens.llm import near_copies
from cohortlens.llm.near_copies import drop_near_copies, find_near_copies


def shingle_set(text):
    words = (text or "").encode().lower().split()
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def expected(rows):
    sets, root = {i: shingle_set(t) for i, t in rows}, {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(sets[i]), find(i), find(i) == i) for i in sets}


def edited(text, edits, seed):
    words, draw = text.split(), random.Random(seed)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


def build_rows(prose):
    rows = [(i, prose(i)) for i in range(40)]
    rows += [(100 + i, edited(prose(7, 120), i % 7, i)) for i in range(120)]  # a group of many edits
    rows += [(300, None), (301, ""), (302, " \n"), (303, "two words"), (304, "TWO  words"), (305, "two"),
             (306, prose(3).upper()), (307, prose(900, 9000)), (308, edited(prose(900, 9000), 20, 1))]
    return rows


def test_components_equal_brute_force(docs, prose):
    rows = build_rows(prose)
    assert set(map(tuple, find_near_copies(docs(rows)).collect())) == expected(rows)


def test_components_are_the_same_in_small_blocks(docs, prose, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCS", 16)
    rows = build_rows(prose)
    assert set(map(tuple, find_near_copies(docs(rows)).collect())) == expected(rows)


def test_drop_keeps_one_of_each_group(docs, prose):
    rows = [(5, prose(1)), (3, edited(prose(1), 1, 1)), (3, edited(prose(1), 1, 1)), (9, prose(2)), (10, None)]
    table = docs(rows)
    kept = drop_near_copies(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 9, 10]


def test_drop_keeps_different_texts_without_or_with_shared_ids(docs, prose):
    rows = [(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(4)), (8, prose(4)), (None, prose(3))]
    kept = drop_near_copies(docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted(
        [(0, prose(1)), (0, prose(2)), (7, prose(3)), (7, prose(4))])


def test_empty_table(docs):
    assert find_near_copies(docs([])).collect() == []

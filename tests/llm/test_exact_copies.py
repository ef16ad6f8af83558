import hashlib

import pytest

from cohortlens.llm.exact_copies import drop_exact_copies, find_exact_copies

ROWS = [(1, "Hello World"), (2, "hello world"), (3, "HELLO WORLD"), (4, None), (5, ""), (6, "É"), (7, "é"),
        (8, " "), (9, "x" * 50_000), (10, "X" * 50_000), (11, "only once"), (12, "hello world ")]


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").encode().lower(), []).append(doc_id)
    return {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(text).hexdigest())
            for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("table_bytes", [1 << 20, 500])
def test_groups_equal_brute_force_with_and_without_spill(docs, table_bytes):
    rows = ROWS + [(100 + i, f"text {i % 40}") for i in range(300)]
    found = find_exact_copies(docs(rows), table_bytes).collect()
    assert len(found) == len(rows)
    assert set(map(tuple, found)) == expected(rows)


def test_drop_keeps_columns_and_one_row_each(docs):
    table = docs(ROWS)
    kept = drop_exact_copies(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5, 6, 7, 8, 10, 11, 12]


def test_drop_with_repeated_rows_and_ids(docs):
    rows = [(1, "a"), (1, "a"), (1, "A"), (2, "a"), (2, "b"), (None, "b"), (None, "c"), (None, "c")]
    kept = drop_exact_copies(docs(rows)).collect()
    assert sorted((r.text.lower(), str(r.doc_id)) for r in kept) == [("a", "2"), ("b", "2"), ("c", "None")]


def test_empty_table(docs):
    assert find_exact_copies(docs([])).collect() == []
    assert drop_exact_copies(docs([])).collect() == []

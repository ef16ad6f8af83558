import numpy as np
from tokenizers import Tokenizer

from cohortlens.llm.packing import pack
from cohortlens.llm.token_counts import count_tokens

TEXTS = [None, "", "It's 12 o'clock.", "a<|endoftext|>b <|endoftext|>", "é́ 日本語 ሀለሐ \U0001f600", " " * 200_000,
         "ab" * 100_000, "\n" * 3000 + "x", "\x1c\x85   a"]


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_counts_equal_the_library(docs, prose, tokenizer_path):
    rows = list(enumerate([*TEXTS, *map(prose, range(50))]))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs(rows), tokenizer_path).collect()}
    assert found == {i: (len((t or "").encode()), len(library_ids(tokenizer_path, t))) for i, t in rows}


def test_pieces_rebuild_every_document(docs, prose, tokenizer_path):
    rows = list(enumerate([*TEXTS, *map(prose, range(50))]))
    length = 64
    pieces = pack(docs(rows).repartition(5), tokenizer_path, length).collect()
    for doc_id, text in rows:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in own]).tolist()
        assert ids == [*library_ids(tokenizer_path, text), 0]
        assert all(p.doc_tokens == len(ids) for p in own)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(filled[k] == length for k in range(len(filled) - 1))


def test_empty_table(docs, tokenizer_path):
    assert pack(docs([]), tokenizer_path).collect() == []
    assert count_tokens(docs([]), tokenizer_path).collect() == []

"""Small document tables for the tests of the llm package."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, source string, extra string, content string, score string"


@pytest.fixture()
def docs(spark):
    """Build a documents table from (doc_id, text[, source]) rows, with extra columns whose names clash."""
    def build(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "s", "x", "y", "z") for r in rows], DOCS)
    return build


@pytest.fixture(scope="session")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences; the same number gives the same text."""
    def write(seed: int, words: int = 60) -> str:
        draw = random.Random(seed)
        made = ["".join(draw.choice("bdfglmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 3)))
                for _ in range(words)]
        return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(made))
    return write


@pytest.fixture(scope="session")
def junk():
    """Made-up poor texts: words with symbols, shouting, table cells."""
    def write(seed: int, words: int = 60) -> str:
        draw = random.Random(seed)
        made = ["".join(draw.choices("aeiounrst", k=draw.randint(2, 6))) for _ in range(words)]
        return [" ".join(w + draw.choice(["###", "***", "%%%"]) for w in made),
                " ".join(w.upper() + "!!" for w in made), " | ".join(made)][seed % 3]
    return write

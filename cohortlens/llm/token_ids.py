"""Token ids of whole texts, as the tokenizers library gives them.

The ids come from a byte-level BPE vocabulary file of the tokenizers library.
tiktoken encodes the same vocabulary several times faster, so it does the
bulk; texts it can't take go to tokenizers itself.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE writes each byte as one printable character: printable
    Latin-1 bytes as themselves, the others in order from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def tokenizer(path: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path)


@cache
def special_tokens(path: str) -> dict[str, int]:
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


@cache
def fast_encoding(path: str):
    import tiktoken
    symbols, special = byte_of_symbol(), special_tokens(path)
    ranks = {bytes(symbols[c] for c in token): i for token, i in tokenizer(path).get_vocab(False).items()
             if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str, path: str) -> np.ndarray:
    """Ids of one whole text; special strings in it become special tokens, none are added."""
    try:
        return fast_encoding(path).encode_to_numpy(text, allowed_special="all")
    except BaseException as error:
        # tiktoken's pattern engine gives up on some very long runs
        if isinstance(error, (KeyboardInterrupt, SystemExit)):
            raise
        return np.array(tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)

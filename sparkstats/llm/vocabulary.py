"""Byte-level BPE vocabularies in rank files, as the installed tokenizer libraries read them."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

#: how a text is split into the pieces that are encoded one by one
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str) -> str:
    """A file of the tokenizer folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, which are also their merge ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def encoding(path: str):
    """The library encoder for a rank file, without special tokens."""
    import tiktoken

    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})

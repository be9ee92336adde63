"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of the byte-level BPE vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Merging takes time with the square of an unbroken run in one library, but not in the other.
_LONG_RUN = re.compile(r"\S{2000}")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def _encoders(path: str) -> tuple[tiktoken.Encoding, Tokenizer, Tokenizer, re.Pattern]:
    """A fast encoder, one that spells out added tokens as well, one that knows them, and a pattern of their literals."""
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    special = {t["content"] for t in saved["added_tokens"]}
    # Vocabularies spell a byte as itself if it is printable, else as the next character from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    spelled = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(spelled[c] for c in token): i for token, i in saved["model"]["vocab"].items() if token not in special}
    literals = re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)")
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), whole, Tokenizer.from_file(path), literals


def encode(text: str | None, path: str, added: bool = False) -> np.ndarray:
    """Token ids of a text; none for NULL.

    The literal of an added token, such as the end-of-document mark, is one id
    if ``added``, as the vocabulary's own tokenizer has it. Otherwise it's
    spelled out like any text, so that it can't pass for a separator.
    """
    if not text:
        return np.empty(0, np.uint32)
    fast, whole, knowing, literals = _encoders(path)
    if added and literals.search(text):
        return np.array(knowing.encode(text, add_special_tokens=False).ids, np.uint32)
    if _LONG_RUN.search(text):
        return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)
    return np.array(fast.encode_ordinary(text), np.uint32)

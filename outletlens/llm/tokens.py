"""Tokenizing texts inside Spark tasks with a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
import re

import tiktoken
from tokenizers import Tokenizer

from outletlens.llm.common import once_per_process

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"
#: Longer texts are encoded in pieces of about this many characters.
PIECE_CHARS = 100_000


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def encoding(path: str) -> tiktoken.Encoding:
    """An encoder for a byte-level BPE file whose ids are in merge order.

    It gives the ids that the file's own format defines, several times faster.
    """
    return once_per_process(("byte-level BPE", path), lambda: _load(path))


def _load(path: str) -> tiktoken.Encoding:
    with open(path, encoding="utf-8") as f:
        given = json.load(f)
    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in given["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in given["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _encode(text: str, path: str) -> list[int]:
    try:
        return encoding(path).encode(text, allowed_special="all")
    except ValueError:  # a run of a million spaces exceeds its pattern matcher's stack
        return Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def token_ids(text: str | None, path: str) -> list[int]:
    """Token ids of ``text``; null and empty texts have none."""
    if not text:
        return []
    if len(text) <= PIECE_CHARS:
        return _encode(text, path)
    # a space between two letters always starts a token, so a text may be cut there
    ids, start = [], 0
    cut = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")
    while start < len(text):
        found = cut.search(text, start + PIECE_CHARS)
        end = found.start() if found else len(text)
        ids += _encode(text[start:end], path)
        start = end
    return ids

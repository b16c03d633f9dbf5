"""Token ids of whole texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import json
import os
import re

import numpy as np

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RUN = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_OTHER_SPACE = re.compile(r"[^\S \n]|\x85")
_MOST_KNOWN = 1 << 18


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    No token spans the start of a white-space run, so a text is encoded run by run, and
    runs seen before come from a cache.  Texts with white space other than blanks
    and line feeds are encoded in one go.  The vocabulary's added tokens, such as an end-of-text
    marker, get their one id wherever a text holds them.
    """

    def __init__(self, folder: str | None = None, vocabulary: str = "byte_bpe_50k.tiktoken"):
        import tiktoken
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], vocabulary), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], os.path.splitext(vocabulary)[0] + ".json"), encoding="utf-8") as f:
            self._added = {token["content"]: np.array([token["id"]], "<u4").tobytes() for token in json.load(f)["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._markers = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if longest_first else None
        self._encode = tiktoken.Encoding(vocabulary, pat_str=PATTERN, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary
        self._known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        parts = self._markers.split(text) if self._markers else [text]
        return b"".join(self._added[part] if i % 2 else self._plain(part) for i, part in enumerate(parts))

    def _plain(self, text: str) -> bytes:
        if _OTHER_SPACE.search(text):
            return self._ids(text)
        known, out = self._known, []
        for run in _RUN.findall(text):
            ids = known.get(run)
            if ids is None:
                ids = self._ids(run)
                if len(run) < 64:
                    if len(known) >= _MOST_KNOWN:
                        known.clear()
                    known[run] = ids
            out.append(ids)
        return b"".join(out)

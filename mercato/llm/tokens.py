"""Token ids of whole texts by a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re
from array import array

import numpy as np

# How byte-level BPE parts a text before merging.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# The same for texts whose white space stands alone. It looks nowhere ahead, so it is faster.
PLAIN_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
SPACES = re.compile(r"\s\s")


class TextTokenizer:
    """Encodes texts by the vocabulary and merges of a tokenizer file.

    If the merges stand in order of id, a faster encoder with the same vocabulary takes
    their place. It gives the same ids, but for special tokens, which it doesn't know;
    texts that hold one go to the file's own tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.mergers = self._mergers(json.loads(self.tokenizer.to_str()), self.tokenizer.get_vocab())

    def _mergers(self, spec: dict, vocabulary: dict[str, int]) -> list | None:
        """The faster encoder for each of the two splits, or None if the file doesn't allow it."""
        merges = spec["model"].get("merges") or []
        joined = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in merges]
        ids = [vocabulary[m] for m in joined]
        level = spec.get("pre_tokenizer") or {}
        plain = level.get("type") == "ByteLevel" and not level.get("add_prefix_space") and not spec.get("normalizer")
        if not plain or ids != list(range(256, 256 + len(ids))):
            return None
        import tiktoken

        # Byte-level letters: printable bytes stand for themselves, the others for 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters.values())}
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in self.special}
        return [tiktoken.Encoding("texts", pat_str=p, mergeable_ranks=ranks, special_tokens={}) for p in (SPLIT, PLAIN_SPLIT)]

    def plain(self, text: str) -> bytes:
        """Ids by the file's own tokenizer, as little-endian 32-bit numbers."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The same ids, by the faster encoder where it can give them."""
        if self.mergers is None or any(s in text for s in self.special):
            return self.plain(text)
        merger = self.mergers[SPACES.search(text) is None]
        return np.frombuffer(array("I", merger.encode_ordinary(text)), np.uintc).astype("<u4", copy=False).tobytes()

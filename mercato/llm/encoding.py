"""Byte-pair encoding of whole texts with a public vocabulary."""

from __future__ import annotations

import base64
import os
import re

import numpy as np

# The split pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
RANKS_FILE = "byte_bpe_50k.tiktoken"
# White space as the split pattern means it, in runs too long for the pattern's look-ahead.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file's content; ``folder`` defaults to ``TOKENIZER_DIR``. It is read
    where the job starts and travels with the function, as executors may lack the file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


class Encoder:
    """Text to ids; the end-of-text mark, where a text spells it out, is one token."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=table,
                                      special_tokens={END_OF_TEXT: len(table)})
        self._unsplit = tiktoken.Encoding("unsplit", pat_str=r"(?s:.+)", mergeable_ranks=table, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of the whole text as unsigned 32-bit integers; none for a null."""
        text, done, ids = text or "", 0, []
        for run in LONG_SPACE.finditer(text):
            # The split pattern leaves a run's last character to a word that follows.
            end = run.end()
            if end < len(text) and not text.startswith(END_OF_TEXT, end):
                end -= 1
            ids.append(self._bpe.encode_to_numpy(text[done:run.start()], allowed_special="all"))
            ids.append(self._unsplit.encode_to_numpy(run[0][:end - run.start()]))
            done = end
        ids.append(self._bpe.encode_to_numpy(text[done:], allowed_special="all"))
        return np.concatenate(ids) if len(ids) > 1 else ids[0]

"""Public tokenizers from their files, as byte strings and ids.

The files are read where the job starts and sent to the tasks; they have a fixed size.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import sentencepiece
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE of this family cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that byte-level vocabularies write as the character of the same number; the others follow from 256 on.
SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    hidden = [b for b in range(256) if b not in set(SHOWN)]
    return {chr(b): b for b in SHOWN} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelBPE:
    """A byte-level BPE tokenizer, given as the text of its JSON file.

    Ids equal those of the `tokenizers` library without added special tokens.
    They are computed by `tiktoken` from the same vocabulary, in a third of the
    time; texts that its pattern search gives up on, such as a million spaces,
    go through `tokenizers` itself.
    """

    def __init__(self, definition: str):
        self._definition = definition
        spec = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        of = byte_of_character()
        vocabulary = spec["model"]["vocab"].items()
        self.ranks = {bytes(of[c] for c in token): i for token, i in vocabulary if token not in self.special}
        self._fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens=self.special)

    def encode(self, text: str, special: bool = True) -> list[int]:
        """The ids of a text; strings of special tokens in it become those tokens, or plain text if not `special`."""
        try:
            return self._fast.encode(text, allowed_special="all") if special else self._fast.encode_ordinary(text)
        except ValueError:
            slow = Tokenizer.from_str(self._definition)
            slow.encode_special_tokens = not special
            return slow.encode(text, add_special_tokens=False).ids

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id; special tokens have none."""
        known = {i: token for token, i in self.ranks.items()}
        return [known.get(i, b"") for i in range(max([*known, *self.special.values()]) + 1)]


class PieceBPE:
    """A sentencepiece tokenizer, given as the bytes of its model file; it puts a space before each text."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; strings of special tokens in them are plain text."""
        return self._model.encode(texts, num_threads=1)

    def token_bytes(self) -> list[bytes]:
        """The bytes of every id: its piece with spaces for their sign, or the one byte it stands for."""
        model = self._model
        return [
            bytes([int(model.id_to_piece(i)[3:5], 16)])
            if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]


@lru_cache(maxsize=1)
def byte_level_bpe(definition: str) -> ByteLevelBPE:
    """The tokenizer of a JSON file's text; a Python process keeps the last one for its next tasks."""
    return ByteLevelBPE(definition)


@lru_cache(maxsize=1)
def piece_bpe(model: bytes) -> PieceBPE:
    """The tokenizer of a model file's bytes, kept in the same way."""
    return PieceBPE(model)

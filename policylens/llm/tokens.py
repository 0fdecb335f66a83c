"""Token ids of whole texts from a byte-level BPE file.

The file's own vocabulary is read as ranks, which tiktoken merges several times
faster than the tokenizers library reads the same file; the ids are equal.
"""

from __future__ import annotations

import functools
import json
import os

import tiktoken

# Characters that the tokenizer's split pattern counts as white space.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
# How byte-level files split a text before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: itself if printable, else the next one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class TextEncoder:
    """Encodes whole texts exactly as the tokenizers library does, special strings included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, split = content["model"], content["pre_tokenizer"] or {}
        vocabulary = model["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model.get("merges", ())]
        plain = split.get("type") == "ByteLevel" and not split["add_prefix_space"] and not content["normalizer"]
        if not plain or merged != sorted(set(merged)):
            raise ValueError(f"{path} is no byte-level BPE file whose ids follow the order of its merges")
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """Ids of the text as little-endian unsigned 32-bit numbers."""
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


@functools.cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker."""
    return TextEncoder(path)

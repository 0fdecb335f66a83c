"""Exact token counts at every prefix of a text, by dynamic programming.

Byte-pair encoding has one encoding per text, and cutting off its last token
leaves the encoding of the shorter text. So the count at a prefix is one more than
the count before its last token, and the last token is the one whose neighbour it
doesn't merge with. The counts are stored as one signed byte per character: the
change from each prefix to the next. Sums of them answer how long a text is, where
it reaches a budget and how many tokens a truncated text has, without encoding it
again.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from policylens.config import ship_package
from policylens.llm.storage import table
from policylens.llm.tokens import WHITE, tokenizer_file

TOKEN_LIMIT = 512
MOST_CACHED_UNITS = 800_000
SCHEMA = "doc_id long, n_bytes long, n_tokens long, steps binary"
# The byte-level tokenizer's split pattern.
_PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNIT_START = re.compile(f"(?<=[^{WHITE}]) ")
_SPACE_IN_RUN = re.compile(f"[{WHITE}] ")


def _byte_letters() -> dict[int, str]:
    """The printable letter that a byte-level vocabulary writes for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class PrefixCounter:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special))) if special else None
        self._model = tokenizer.model
        self._vocabulary = frozenset(tokenizer.get_vocab()) - set(special)
        self._longest = max(map(len, self._vocabulary))
        self._letters = _byte_letters()
        self._apart: dict[tuple[str, str], bool] = {}
        self._units: dict[str, bytes] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens next to each other are an encoding of their text."""
        if len(self._apart) >= MOST_CACHED_UNITS:
            self._apart.clear()
        apart = [t.value for t in self._model.tokenize(left + right)] == [left, right]
        self._apart[left, right] = apart
        return apart

    def _pre_token_counts(self, text: str) -> list[int]:
        """Token counts of the prefixes of one pre-token, one per character."""
        data = text.encode()
        letters = data.decode("latin-1").translate(self._letters)
        vocabulary, longest, apart = self._vocabulary, self._longest, self._apart
        last, counts = [""], [0]
        for end in range(1, len(letters) + 1):
            for begin in range(end - longest if end > longest else 0, end):
                token = letters[begin:end]
                if token in vocabulary:
                    pair = last[begin], token
                    if not begin or (apart[pair] if pair in apart else self._stay_apart(*pair)):
                        last.append(token)
                        counts.append(counts[begin] + 1)
                        break
        if len(data) == len(text):
            return counts[1:]
        return [counts[e] for e in range(1, len(data) + 1) if e == len(data) or data[e] & 0xC0 != 0x80]

    def _unit_steps(self, unit: str) -> bytes:
        counts: list[int] = []
        before, blank = 0, ""  # tokens before the last pre-token, and that if it is white space
        total = 0
        pieces = _PRE_TOKENS.findall(unit)
        for piece in pieces:
            own = self._pre_token_counts(piece)
            if piece in ("'re", "'ve", "'ll"):
                own[1] = 2  # a contraction that is cut short is an apostrophe and a letter
            here = [total + n for n in own]
            if blank and piece[0] in WHITE:
                # A text that ends here has one run of white space.
                here[0] = before + self._pre_token_counts(blank + piece[0])[-1]
            counts += here
            before, blank = total, piece if piece.isspace() else ""
            total += own[-1]
        return bytes([(after - now) & 255 for now, after in zip([0, *counts], counts)])

    def _plain_steps(self, text: str) -> bytes:
        if text[:1] == " " or _SPACE_IN_RUN.search(text):
            first, *rest = _UNIT_START.split(text)
        else:
            first, *rest = text.split(" ")
        found = [self._unit_steps(first)]
        for unit in rest:
            steps = self._units.get(unit)
            if steps is None:
                if len(self._units) >= MOST_CACHED_UNITS:
                    self._units.clear()
                steps = self._unit_steps(" " + unit)
                if len(unit) <= 64:
                    self._units[unit] = steps
            found.append(steps)
        return b"".join(found)

    def steps(self, text: str) -> np.ndarray:
        """Change of the token count at each character, as signed bytes."""
        parts, begin = [], 0
        for match in self._special.finditer(text) if self._special else ():
            # Before its last character a special string is ordinary text.
            plain = np.frombuffer(self._plain_steps(text[begin : match.end() - 1]), np.int8)
            total = int(plain[: match.start() - begin].sum(dtype=np.int64)) + 1
            parts += [plain, np.array([total - plain.sum(dtype=np.int64)], np.int8)]
            begin = match.end()
        parts.append(np.frombuffer(self._plain_steps(text[begin:]), np.int8))
        return np.concatenate(parts)


@functools.cache
def prefix_counter(path: str) -> PrefixCounter:
    """One counter per file and Python worker."""
    return PrefixCounter(path)


def tokens_within(steps: bytes, characters: int) -> int:
    """Tokens of the text cut after ``characters``."""
    return int(np.frombuffer(steps, np.int8)[:characters].sum(dtype=np.int64))


def characters_within(steps: bytes, budget: int) -> int:
    """Length of the longest prefix of at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def prefix_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and the stored prefix ``steps`` of each text.

    A null text is empty and has no steps.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(tokenizer)
        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            steps = [counter.steps(text) for text in texts]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": [len(text.encode()) for text in texts],
                    "n_tokens": [int(s.sum(dtype=np.int64)) for s in steps],
                    "steps": [s.tobytes() for s in steps],
                }
            )

    return documents.select("doc_id", "text").mapInPandas(count, SCHEMA)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    counted = prefix_counts(table(spark, folder, "documents"), tokenizer_file())
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )

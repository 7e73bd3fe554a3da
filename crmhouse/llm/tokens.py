"""Exact token ids and counts of whole texts, with most of the tokenizer's work done once a word.

Both vocabularies used here cut a text into pre-tokens before merging. Pre-tokens don't reach
over a white space, so the tokens of a text are those of its words, which repeat; each worker
keeps the words it has met, up to a fixed number. Anything outside plain Latin text, and texts
with unusual white space or special tokens, go to the tokenizer library as they are.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crmhouse.llm.texts import slices

#: Words kept at once by a worker; when full, it starts anew.
MOST_WORDS = 600_000
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſ"
PLAIN = re.compile(f"[!-~\n{LETTERS}]+")
#: How the byte-level vocabulary cuts plain Latin text, and how the lower-case one cuts a word.
BYTE_LEVEL_CUTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTERS}]+| ?[0-9]+| ?[^\s0-9{LETTERS}]+|\s+(?!\S)|\s+")
WORD_CUTS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\s0-9{LETTERS}]+")


def _byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies write for each byte: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: b for b in prints} | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*prints}))}


BYTE_CHARACTERS = _byte_characters()


def spelled(piece: str) -> str:
    """A pre-token as the vocabulary spells it."""
    return piece.encode().decode("latin-1").translate(BYTE_CHARACTERS)


def single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary strings that, encoded alone, give exactly their own token."""
    ids = range(tokenizer.get_vocab_size())
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in ids]
    encoded = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    return frozenset(s for i, s, e in zip(ids, strings, encoded, strict=True) if e.ids == [i] and not s.startswith("<|"))


class TokenCounts(dict):
    """Tokens of `` word`` (with the space before it), counted at first sight."""

    #: A space amid or after other white space joins it, so such texts aren't sums over words.
    odd = re.compile(r"\s (?!\S)|<\|")

    def __init__(self, tokenizer: Tokenizer, alone: frozenset[str]):
        super().__init__()
        self.tokenizer, self.alone, self.merged = tokenizer, alone, {}

    def __missing__(self, word: str) -> int:
        self[word] = n = self.of_piece(" " + word)
        return n

    def of_piece(self, piece: str) -> int:
        if not PLAIN.fullmatch(piece.lstrip(" ")):
            return len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return sum(1 if cut in self.alone else self.merges(cut) for cut in BYTE_LEVEL_CUTS.findall(piece))

    def merges(self, cut: str) -> int:
        if (n := self.merged.get(cut)) is None:
            self.merged[cut] = n = len(self.tokenizer.model.tokenize(spelled(cut)))
        return n

    def of_text(self, text: str) -> int:
        if self.odd.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) + len(self.merged) > 2 * MOST_WORDS:
            self.clear()
            self.merged.clear()
        first, *rest = text.split(" ")
        return (self.of_piece(first) if first else 0) + sum(map(self.__getitem__, rest))


class WordIds(dict):
    """Token ids of a word as little-endian unsigned 32-bit bytes, found at first sight."""

    odd = re.compile("[\x1c-\x1f]")

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.merged = tokenizer, {}

    def __missing__(self, word: str) -> bytes:
        if PLAIN.fullmatch(word) and "<|" not in word:
            ids = b"".join(map(self.merges, WORD_CUTS.findall(word.lower())))
        else:
            ids = self.library(word)
        self[word] = ids
        return ids

    def merges(self, cut: str) -> bytes:
        if (ids := self.merged.get(cut)) is None:
            found = [token.id for token in self.tokenizer.model.tokenize(spelled(cut))]
            self.merged[cut] = ids = np.array(found, "<u4").tobytes()
        return ids

    def library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_text(self, text: str) -> bytes:
        if self.odd.search(text):
            return self.library(text)
        if len(self) + len(self.merged) > 2 * MOST_WORDS:
            self.clear()
            self.merged.clear()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def token_counts_of(definition: str, alone: frozenset[str]) -> TokenCounts:
    """One per worker process, kept over its tasks."""
    return TokenCounts(Tokenizer.from_str(definition), alone)


@lru_cache(maxsize=1)
def word_ids_of(definition: str) -> WordIds:
    """One per worker process, kept over its tasks."""
    return WordIds(Tokenizer.from_str(definition))


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every whole text, one row per input row.

    ``tokenizer_file`` is the definition of a byte-level BPE tokenizer whose pre-tokens keep the
    space before them. Its vocabulary strings that encode alone as one token count as 1 without
    merging. Begin and end tokens aren't added; a special token spelled in a text counts as one.
    Null counts as an empty text, with 0 tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((definition, single_token_strings(Tokenizer.from_str(definition))))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = token_counts_of(*shared.value)
        for batch in batches:
            for part in slices(batch):
                texts = [text or "" for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([len(text.encode()) for text in texts], pa.int64()),
                        pa.array(array("q", map(counts.of_text, texts)), pa.int64()),
                    ],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    schema = docs.select("doc_id", F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_tokens")).schema
    return docs.select("doc_id", "text").mapInArrow(counted, schema)

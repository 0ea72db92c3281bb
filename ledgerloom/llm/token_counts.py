"""Counting word pieces without building them.

Greedy longest-match segmentation takes, again and again, the longest
vocabulary piece that the rest of a word starts with. An automaton does this in
one pass: a trie of the vocabulary whose nodes have a failure link (where to go
on once the greedy pieces of the path so far are split off) and the number of
pieces that this splits off. Counting adds up those numbers; no piece is built
and no character is read twice.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tokens import shared_bytes

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# A letter run, one digit or a run of other signs makes a word, and so do English verb endings.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
CACHED_WORDS = 200_000
# The end of a word. Bytes are written as the signs up to U+00FF, so none of them is taken for it.
END = "\u0100"


class PieceAutomaton:
    """Counts the greedy longest-match pieces of words.

    `pieces` may stand anywhere in a word; a piece that only ends words ends in
    END. Where another piece ends a word, the END left over is not counted.
    """

    def __init__(self, pieces: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in chain([END], pieces):
            node = 0
            for sign in piece:
                if sign not in self.next[node]:
                    self.next[node][sign] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][sign]
            whole[node] = node != 0
        # fail[n]: the node for what follows the split-off pieces; -1 if the path can't be split.
        self.fail, self.split_off = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            deeper = []
            for parent in level:
                for sign, node in self.next[parent].items():
                    deeper.append(node)
                    if whole[node]:
                        self.fail[node], self.split_off[node] = 0, int(parent != 0 or sign != END)
                        continue
                    at, count = self.fail[parent], self.split_off[parent]
                    while at >= 0 and sign not in self.next[at]:
                        at, count = self.fail[at], count + self.split_off[at]
                    if at >= 0:
                        self.fail[node], self.split_off[node] = self.next[at][sign], count
            level = deeper

    def count(self, word: str) -> int:
        """The number of pieces of a word; 0 if greedy matching gets stuck."""
        node, count = 0, 0
        step, fail, split_off = self.next, self.fail, self.split_off
        for sign in word:
            while sign not in step[node]:
                if fail[node] < 0:
                    return 0
                count += split_off[node]
                node = fail[node]
            node = step[node][sign]
        while node:
            if fail[node] < 0:
                return 0
            count += split_off[node]
            node = fail[node]
        return count


class WordCounts(dict):
    """Piece counts of the words met last. A word that can't be split counts as one unknown piece."""

    def __init__(self, automaton: PieceAutomaton):
        self.automaton = automaton

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        # The vocabulary writes a word as its UTF-8 bytes, one sign a byte.
        count = self[word] = self.automaton.count(word.encode().decode("latin-1") + END) or 1
        return count


def byte_signs() -> dict[str, str]:
    """The sign that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): chr(b) for b in printable} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


@cache
def word_counts(vocabulary: bytes) -> WordCounts:
    signs = byte_signs()
    pieces = []
    for piece in json.loads(vocabulary)["model"]["vocab"]:
        body = piece.removesuffix(WORD_END)
        if all(sign in signs for sign in body):
            pieces.append("".join(signs[sign] for sign in body) + (END if piece.endswith(WORD_END) else ""))
    return WordCounts(PieceAutomaton(pieces))


def count_tokens(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words and greedy word pieces of every document: (id, n_words, n_tokens).

    Texts are lower-cased first, as the vocabulary is. Null and empty texts
    count 0. Every row gets a result, also repeated rows and rows without an id.
    """
    vocabulary = shared_bytes(docs.sparkSession, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_tokens long"
    return texts.mapInArrow(lambda batches: _counts(batches, vocabulary.value), schema).withColumnRenamed("id", id_col)


def _counts(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    pieces = word_counts(vocabulary)
    for batch in batches:
        words, tokens = [], []
        for text in batch.column("text"):
            found = WORD.findall((text.as_py() or "").lower())
            words.append(len(found))
            tokens.append(sum(map(pieces.__getitem__, found)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_words", "n_tokens"])

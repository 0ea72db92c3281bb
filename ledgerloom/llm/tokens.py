"""Token ids of a byte-level BPE vocabulary, from its rank file and the added tokens of its tokenizer file."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable
from functools import cache

import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# How the vocabulary's texts are cut before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = 50_000


def shared_bytes(spark: SparkSession, path: str):
    """A tokenizer file read once on the driver (about a megabyte) and broadcast, so executors need no copy of it."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


@cache
def encoder(ranks: bytes, tokenizer: bytes) -> Callable[[str], list[int]]:
    """A function from texts to their ids, given a rank file and the tokenizer file (JSON) of the same vocabulary.

    Lines of a base64 token and its id make the encoding. Texts are cut around
    the tokens that the tokenizer file adds first. The split pattern's matcher
    gives up on extremely long white space; such texts go through the slower
    library that reads the tokenizer file.
    """
    table = {base64.b64decode(token): int(i) for token, i in map(bytes.split, ranks.splitlines())}
    added = {token["content"]: token["id"] for token in json.loads(tokenizer)["added_tokens"]}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens=added)
    slow = cache(lambda: Tokenizer.from_buffer(tokenizer))

    def encode(text: str) -> list[int]:
        if len(text) > LONG_BLANKS and re.search(rf"\s{{{LONG_BLANKS}}}", text):
            return slow().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode

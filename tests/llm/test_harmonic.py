"""Harmonic packing: exact round trips of the token ids, and sequences without padding."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.harmonic import pack_harmonic


@pytest.mark.parametrize("size", [64, 1])
def test_documents_come_back_from_their_pieces(spark, size):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(3)
    signs = ["token", "Été", "12", "\n\n", "x" * 9, "it's", " ", "́", "á", "\x1c", " ", "ΟΔΟΣ", "don't", "a.b", "é,", "end...", "x.'s", "!?", "  ", "İstanbul", "\ufb2a", "日本語"]
    docs = [(i, "".join(rng.choice(signs) + rng.choice(["", " ", "\t"]) for _ in range(rng.randint(0, 200)))) for i in range(150)]
    docs += [(500, None), (501, ""), (502, " long text " * 4000), (None, "no id"), (504, " \n ")]
    # Made up for the test: texts that hold the vocabulary's added tokens.
    docs += [(505, "one<|endoftext|>two <|endoftext|> \n<|startoftext|>"), (506, "<|endoftext |>")]
    df = spark.createDataFrame([(*x, 1, "x") for x in docs], "doc_id long, text string, sequence_id int, length string").repartition(3)
    rows = pack_harmonic(df, size=size).collect()
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert len(pieces) == len(docs)
    for i, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    totals = []
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        totals.append(at)
    assert all(n <= size and n & (n - 1) == 0 for n in totals)
    assert sum(n < size for n in totals) <= 3 * 21


def test_repeated_rows_no_rows_and_other_sizes(spark):
    df = spark.createDataFrame([(1, "same")] * 5, "doc_id long, text string")
    assert len({(r.sequence_id, r.offset) for r in pack_harmonic(df, size=8).collect()}) == 5
    assert pack_harmonic(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        pack_harmonic(df, size=1000)

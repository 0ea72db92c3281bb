"""Packing: exact round trips of the token ids, and plans against optimal packings of small instances."""

import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from ledgerloom.llm.packing import pack_documents, plan_sequences


def optimum(lengths, size):
    """The fewest sequences, by trying every place for each piece."""
    @cache
    def fewest(rest, rooms):
        if not rest:
            return 0
        best = 1 + fewest(rest[1:], tuple(sorted((*rooms, size - rest[0]))))
        for i, room in enumerate(rooms):
            if room >= rest[0]:
                best = min(best, fewest(rest[1:], tuple(sorted((*rooms[:i], room - rest[0], *rooms[i + 1:])))))
        return best
    return fewest(tuple(sorted(lengths, reverse=True)), ())


def test_plans_cover_all_pieces_in_few_sequences():
    rng = random.Random(6)
    extra = 0
    for _ in range(150):
        size = rng.choice([10, 17, 30])
        lengths = [rng.randint(1, size) for _ in range(rng.randint(0, 9))]
        plan = plan_sequences(Counter(lengths), size)
        assert Counter(x for chosen, n in plan for x in chosen * n) == Counter(lengths)
        assert all(n > 0 and sum(chosen) <= size for chosen, n in plan)
        extra += sum(n for _, n in plan) - optimum(lengths, size)
    assert extra <= 2


def test_large_counts_plan_quickly():
    rng = random.Random(7)
    counts = {length: rng.randint(1, 10**9) // length for length in range(1, 1025)}
    plan = plan_sequences(counts, 1024)
    assert sum(n for _, n in plan) <= 1.02 * max(sum(k * n for k, n in counts.items()) / 1024, sum(n for k, n in counts.items() if k > 512))


def test_documents_come_back_from_their_pieces(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(8)
    docs = [(i, " ".join(rng.choice(["token", "é!", "12", "\n\n", "x" * 9]) for _ in range(rng.randint(0, 200)))) for i in range(150)]
    docs += [(500, None), (501, ""), (502, "long text " * 4000), (None, "no id")]
    # Made up for the test: texts that hold the vocabulary's added token.
    docs += [(503, "one<|endoftext|>two <|endoftext|> \n<|endoftext|>"), (504, "<|endoftext|><|endoftext|>"), (505, "<|endoftext |>")]
    docs += [(506, "a" + " " * 2_000_000 + "b"), (507, "\n \t" * 60_000 + "<|endoftext|>")]
    schema = "doc_id long, text string, sequence_id int, length string"
    df = spark.createDataFrame([(*x, 1, "x") for x in docs], schema).repartition(3)
    rows = pack_documents(df, size=64).collect()
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in docs:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        assert all(r.length == 64 for r in own[1:])
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own]
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert len(places) <= 1.02 * sum(r.length for r in rows) / 64 + 1


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "same")] * 5, "doc_id long, text string")
    rows = pack_documents(df, size=8).collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == 5
    assert pack_documents(df.limit(0)).count() == 0

"""The automaton's counts against greedy matching that builds every piece."""

import json
import os
import random

from ledgerloom.llm.token_counts import END, PieceAutomaton, byte_signs, count_tokens, word_counts


def greedy(word, pieces):
    count = 0
    while word and word != END:
        longest = max((k for k in range(1, len(word) + 1) if word[:k] in pieces), default=0)
        if not longest:
            return 0
        word, count = word[longest:], count + 1
    return count


def test_equals_greedy_matching():
    rng = random.Random(9)
    for _ in range(60):
        pieces = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 6))) for _ in range(rng.randint(1, 25))}
        pieces |= {piece + END for piece in rng.sample(sorted(pieces), len(pieces) // 2)}
        automaton = PieceAutomaton(sorted(pieces))
        for _ in range(200):
            word = "".join(rng.choice("abc") for _ in range(rng.randint(0, 20))) + END
            assert automaton.count(word) == greedy(word, pieces), (word, pieces)


def test_words_of_the_vocabulary():
    """Words whose last piece may also stand inside words have no piece more for their end."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, "rb") as file:
        content = file.read()
    counts, signs = word_counts(content), {byte: sign for sign, byte in byte_signs().items()}
    vocabulary = set(json.loads(content)["model"]["vocab"])
    rng = random.Random(10)
    words = ["für", "the", "\u0100", "ÿ", "x", "straße"] + ["".join(rng.choice("aeioursntlüéß") for _ in range(rng.randint(1, 14))) for _ in range(2000)]
    for word in words:
        left, count = "".join(signs[chr(b)] for b in word.encode()), 0
        while left:
            size = max(k for k in range(1, len(left) + 1) if left[:k] in vocabulary or (k == len(left) and left + "</w>" in vocabulary))
            left, count = left[size:], count + 1
        assert counts[word] == count, word


def test_documents(spark):
    schema = "doc_id long, text string, n_words string"
    rows = [(1, "Hello, hello", "x"), (2, None, "y"), (3, "", None), (None, "a 12", "z"), (5, "word " * 100_000, "w"), (5, "word", "v")]
    found = [tuple(r) for r in count_tokens(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(found, key=str) == sorted([(1, 3, 3), (2, 0, 0), (3, 0, 0), (None, 3, 3), (5, 100_000, 100_000), (5, 1, 1)], key=str)
    assert count_tokens(spark.createDataFrame([], schema)).count() == 0

"""Piece counts against a tokenizer that tries the longest piece first."""

import itertools
import json

from ledgerlens.llm.wordpiece import WORD, PieceCounter, count_tokens
from tests.llm.corpus import SCHEMA


def greedy(word, pieces):
    word, n = (*word, 256), 0
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        if not size:
            return 1
        word, n = word[size:], n + 1
    return n


def test_against_longest_match():
    end = (256,)
    for vocabulary in (["a", "b", "ab", "abcd", "bc", "c", "cda"], ["ab", "abc", "bcda", "cd", "d", "aa"], ["a"]):
        pieces = {tuple(p.encode()) for p in vocabulary} | {tuple(p.encode()) + end for p in vocabulary[::2]} | {end}
        counter = PieceCounter(pieces)
        for n in range(1, 7):
            for word in itertools.product(b"abcd", repeat=n):
                assert counter.count(bytes(word)) == greedy(word, pieces), (vocabulary, bytes(word))


def test_documents(spark, tmp_path):
    vocabulary = ["a", "b", "ab</w>", "b</w>", "a</w>", "Ã", "©</w>", "<end>"]
    path = tmp_path / "pieces.json"
    path.write_text(json.dumps({"added_tokens": [{"content": "<end>"}], "model": {"vocab": {p: i for i, p in enumerate(vocabulary)}}}))
    texts = ["AB ba", "é zz", None, "", "aab" * 3000]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc"]["doc_id"]: (r["n_words"], r["n_tokens"]) for r in count_tokens(docs, str(path)).collect()}
    assert found == {0: (2, 3), 1: (2, 3), 2: (0, 0), 3: (0, 0), 4: (1, 3 * 3000 - 1)}
    assert len(WORD.findall("it's 42")) == 4
    assert count_tokens(docs.limit(0), str(path)).count() == 0

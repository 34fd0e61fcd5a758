"""Count word pieces by greedy longest match, in linear time and without building the pieces.

The vocabulary is a trie. A node's failure link leads to where matching goes on
after the longest pieces of the node's string are taken off its front, and the
number of those pieces is precomputed. A word's count is then the sum over the
links followed while its characters are read once.

Texts are split into words as the vocabulary's tokenizer does; each word ends in
a mark that belongs to its last piece. A word that the vocabulary can't spell
counts as one unknown piece. Null and empty texts have none.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END = "</w>"
REMEMBERED_WORDS = 200_000


class PieceCounter:
    """Trie with failure links; words are sequences of bytes followed by an end mark (256)."""

    def __init__(self, pieces: Iterable[tuple[int, ...]]):
        self.children: list[dict[int, int]] = [{}]
        final = [False]
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                    final.append(False)
                node = self.children[node][symbol]
            final[node] = True
        self.fail, self.popped = [-1] * len(final), [0] * len(final)
        level = [0]
        while level:
            below = []
            for parent in level:
                for symbol, node in self.children[parent].items():
                    below.append(node)
                    if final[node]:
                        self.fail[node], self.popped[node] = 0, 1
                    else:
                        self.popped[node], self.fail[node] = self._step(parent, symbol)
            level = below

    def _step(self, node: int, symbol: int) -> tuple[int, int]:
        """Pieces taken off before ``symbol`` can follow, and where it leads; -1 if nowhere."""
        count = self.popped[node]
        node = self.fail[node]
        while node >= 0 and symbol not in self.children[node]:
            count += self.popped[node]
            node = self.fail[node]
        return (count, self.children[node][symbol]) if node >= 0 else (count, -1)

    def count(self, word: bytes) -> int:
        node = total = 0
        for symbol in (*word, 256):
            following = self.children[node].get(symbol)
            if following is None:
                popped, following = self._step(node, symbol)
                total += popped
                if following < 0:
                    return 1
            node = following
        while node > 0:
            total += self.popped[node]
            node = self.fail[node]
        return total if node == 0 else 1


def byte_of_character() -> dict[str, int]:
    """How vocabularies of byte pairs write bytes: printable ones as themselves, others from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_pieces(path: str) -> list[tuple[int, ...]]:
    """Pieces of a tokenizer file whose word-final pieces end in ``</w>``, without special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content.get("added_tokens", [])}
    byte, pieces = byte_of_character(), []
    for piece in content["model"]["vocab"]:
        body = piece.removesuffix(END)
        if piece not in special and all(c in byte for c in body):
            pieces.append((*(byte[c] for c in body), *[256] * (body != piece)))
    return pieces


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with ``n_words`` and ``n_tokens``.

    ``vocabulary`` is a tokenizer file, by default that of lower-cased words in
    the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(path))

    @F.arrow_udf("struct<n_words:long,n_tokens:long>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(shared.value)
        pieces = lru_cache(maxsize=REMEMBERED_WORDS)(lambda word: counter.count(word.encode()))
        for texts in batches:
            words, tokens = [], []
            for text in texts:
                found = WORD.findall((text.as_py() or "").lower())
                words.append(len(found))
                tokens.append(sum(map(pieces, found)))
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_words", "n_tokens"])

    return docs.select(F.struct("*").alias("doc"), count(F.col("text")).alias("n")).select("doc", "n.*")

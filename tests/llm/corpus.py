"""Small made-up corpora for the tests, with odd rows, and naive text rules to compare with."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, extra string"


def ascii_lower(text):
    return text.encode().lower().decode()


def prose(seed, n):
    """``n`` invented words that depend on ``seed`` alone."""
    state, out = seed * 7919 + 13, []
    for _ in range(n):
        state = (state * 6364136223846793005 + 1442695040888963407) % 2**64
        out.append("w" + format(state >> 44, "x"))
    return " ".join(out)


def rows(*texts, source="s", lang="en"):
    return [(i, t, lang, source, None) for i, t in enumerate(texts)]

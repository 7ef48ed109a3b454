"""Grouping of spellings against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from salesmart.llm.spelling import count_words, group_spellings


def is_near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts, ratio=10):
    rows = {}
    for word, n in counts.items():
        near = [other for other in counts if is_near(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= ratio * n else None
        rows[word] = (form, n, len(near), counts[form] if form else None)
    roots = {}
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        roots[word] = root
    return sorted((w, form, roots[w], n, k, m) for w, (form, n, k, m) in rows.items())


def test_near_words_are_exact(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé÷", k=draw.randrange(1, 7))) for _ in range(500)}
    words |= {"".join(draw.choices("abcdefgh", k=9)) for _ in range(50)} | {"aaaaaaa", "aaaaaa"}
    words |= {w[:i] + w[i + 1 :] for w in list(words) for i in range(len(w)) if len(w) > 8}
    counts = {word: 10 ** draw.randrange(6) for word in sorted(words)}
    found = group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect())) == expected(counts)


def test_words_of_documents(spark):
    texts = [None, "", "Straßen straßen STRASSEN", "naïvely naïvelY,naïvely_naïvely×", "short x1234567", "Ärgerlich ärgerlich"]
    docs = spark.createDataFrame([(t, 1) for t in texts * 2], "text string, word int")
    want = Counter(
        w for t in texts * 2 for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()) if len(w) >= 7
    )
    assert dict(map(tuple, count_words(docs).collect())) == {w: n for w, n in want.items() if n > 1}
    assert group_spellings(count_words(docs.limit(0))).collect() == []

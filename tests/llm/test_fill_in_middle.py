"""Fill-in-the-middle texts against plain string slicing, and the exact way back."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from salesmart.llm.fill_in_middle import fill_in_middle, restored

SCHEMA = "doc_id long, text string, output string, form string"


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at : at + 8], 16) for at in range(0, 32, 8))
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return text, "plain", n, None, None
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", n, a, b - a
    return f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", n, a, b - a


def test_texts_are_cut_at_code_points_and_restored(spark):
    draw = random.Random(2)
    texts = [None, "", "a", "é", "𝄞", "a<M>b", "<" * 9, "<P" * 5, "S>" * 5, "é𝄞a" * 50_000]
    texts += ["".join(draw.choices("ab <é€𝄞\n", k=draw.randrange(40))) for _ in range(200)]
    rows = [(None if n == 3 else n // 2, text, "x", "y") for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA)
    result = fill_in_middle(docs).withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    want = [(i, *expected(i, text), text or "") for i, text, *_ in rows]
    assert sorted(map(tuple, result), key=repr) == sorted(want, key=repr)
    assert {row.form for row in result} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).collect() == []

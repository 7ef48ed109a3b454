"""Line deduplication against brute force, and back after documents are removed."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from salesmart.llm import line_dedup
from salesmart.llm.cuckoo import CuckooFilters
from salesmart.llm.line_dedup import LineIndex, drop_repeated_lines

SCHEMA = "doc_id long, text string, _row string, n_lines int"
BLANKS = " \t\n\x0b\x0c\r"


def made_up_documents(count=60):
    """Texts of common and rare lines, with blanks, other case, repeats and odd rows."""
    draw = random.Random(3)
    common = ["Share this page", "çédille À", "x", " ", "  ", "Éa"]
    texts = [None, "", "\n", "share THIS page\r\n\x0bx\t"]
    for n in range(count):
        lines = [draw.choice([*common, f"own line {n}", f"pair {n // 2}"]) for _ in range(draw.randrange(9))]
        texts.append("\n".join(draw.choice(["", " ", "\t"]) + draw.choice([x, x.upper()]) for x in lines))
    return [(None if n == 5 else n // 2 if n < 4 else n, t, "extra", 1) for n, t in enumerate(texts)]


def key(line):
    return line.strip(BLANKS).encode().lower()


def expected(rows, counted, min_docs, min_chars):
    docs = Counter(k for _, text, *_ in counted for k in {key(x) for x in (text or "").split("\n")})
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x).decode()) < min_chars or docs[key(x)] < min_docs]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("max_sent_bytes", [line_dedup.MAX_SENT_BYTES, 0])
def test_repeated_lines_go_and_come_back(spark, max_sent_bytes):
    rows = made_up_documents()
    first, second = rows[:40], rows[40:]
    frames = [spark.createDataFrame(part, SCHEMA) for part in (rows, first, second)]
    for min_docs, min_chars in ((10, 1), (3, 2)):
        index = LineIndex.empty(spark, min_docs, min_chars).add(frames[1])
        both = index.add(frames[2])
        for state, counted in ((index, first), (both, rows), (both.remove(frames[2]), first)):
            kept = drop_repeated_lines(frames[0], state, max_sent_bytes)
            found = sorted(map(tuple, kept.collect()), key=repr)
            assert found == expected(rows, counted, min_docs, min_chars)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(docs, LineIndex.empty(spark).add(docs)).collect() == []


def test_index_grows_by_shards(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 20)
    rows = [(n, "\n".join(f"line {i}" for i in range(n % 3 * 50, 150)), "", 1) for n in range(9)]
    index = LineIndex.empty(spark, min_docs=3)
    for part in (rows[:4], rows[4:]):
        index = index.add(spark.createDataFrame(part, SCHEMA))
    assert index.shards == 8 and index.filters.count() == 8
    found = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA), index).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows, rows, 3, 1)


def test_filters_find_what_was_inserted_and_forget_what_was_deleted():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63, (7000, 2))
    filters = CuckooFilters(np.zeros((2, 1024, 4), np.uint32))
    assert filters.insert(keys[:6500])
    assert filters.contains(keys[:6500]).all() and not filters.contains(keys[6500:]).any()
    filters.delete(keys[:3000])
    assert filters.contains(keys[3000:6500]).all() and not filters.contains(keys[:3000]).any()
    assert not CuckooFilters(np.zeros((1, 64, 4), np.uint32)).insert(keys)

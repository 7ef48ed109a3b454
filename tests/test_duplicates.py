"""Repeated deliveries with a hot payload, against a brute-force answer."""

from __future__ import annotations

import datetime as dt

from salesmart.operators.duplicates import duplicate_delivery_report
from salesmart.schemas import SALE_FEED


def test_hot_payload_repeats_match_brute_force(spark):
    # Made-up feed: one payload (with NULL fields) delivered 60 times, a
    # second payload twice, and distinct lines in between.
    start = dt.datetime(2020, 1, 1, 12, 0, 0)
    rows = []
    for seq in range(1, 201):
        if seq % 3 == 0:
            payload = (7, None, 7, None, "WALK-IN", None, 1)
        elif seq in (10, 190):
            payload = (9, "01/02/20 10:00", 5, 3, "Ann", "F", 2)
        else:
            payload = (1000 + seq, "01/02/20 10:00", seq, seq, "X", "M", 1)
        arrived = start + dt.timedelta(seconds=seq * 7.5)
        rows.append((seq, arrived, *payload))
    feed = spark.createDataFrame(rows, SALE_FEED)
    got = sorted(tuple(r) for r in duplicate_delivery_report(feed).collect())

    first: dict = {}
    expected = []
    for seq, arrived, *payload in rows:
        key = tuple(payload)
        if key in first:
            first_seq, first_at = first[key]
            expected.append((seq, first_seq, int((arrived - first_at).total_seconds() // 1)))
        else:
            first[key] = (seq, arrived)
    assert got == sorted(expected)
    # 66 copies of the hot payload give 65 repeats; the second payload gives 1.
    assert len(got) == 65 + 1

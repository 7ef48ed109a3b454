"""Text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import (
    exact_dedup,
    fingerprints,
    html_text,
    language_id,
    mixing,
    ngram_join,
    packing,
    quality,
    surrogates,
    warc,
)

SCHEMA = "doc_id long, text string, lang string, source string, target string, _queue int"


def texts(spark, values, sources=("a", "b", None)):
    """Documents with odd extra columns, whose names operators use inside."""
    rows = [(i, t, None, sources[i % len(sources)], "x", i) for i, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_texts(seed=5, count=60):
    """Random word sequences of many lengths, with copies, slightly edited copies and odd texts."""
    draw, values = random.Random(seed), [None, "", " \t\n", "one", "One", "İstanbul", "x" * 20_000]
    for n in range(count):
        words = [f"w{draw.randrange(10**6)}" for _ in range(draw.choice([n % 20, 40, 90]))]
        for _ in range(draw.choice([1, 2, 5])):
            copy = list(words)
            if copy and draw.random() < 0.7:
                copy[draw.choice([0, -1, draw.randrange(len(copy))])] = "edited"
            values.append(draw.choice([" ", "\n"]).join(copy))
    return values


def test_fingerprints_of_spliced_texts(spark):
    values = made_up_texts()
    rows = {r.doc_id: r for r in fingerprints.compare_with_spliced(texts(spark, values)).collect()}
    assert len(rows) == len(values)
    for i, text in enumerate(values):
        text, following = text or "", values[(i + 1) % len(values)] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1
        assert (rows[i].fingerprint == rows[i].edited_fingerprint) == (text == edited)


def test_short_texts_are_like_their_edited_versions(spark):
    values = [" ".join(f"w{n}x{i}" for i in range(n)) for n in range(2, 30)]
    for row in fingerprints.compare_with_spliced(texts(spark, values)).collect():
        assert 0.2 < row.near_edited < 1 and row.near_next == 0


def test_likeness_is_the_share_of_common_words(spark):
    draw = random.Random(6)
    pairs = [([f"w{draw.randrange(n)}" for _ in range(n)], [f"w{draw.randrange(n)}" for _ in range(n)])
             for n in (1, 2, 5, 31, 32, 33, 34, 40, 3000)]
    df = spark.createDataFrame([(n, " ".join(a), "\n".join(b)) for n, (a, b) in enumerate(pairs)], "n int, a string, b string")
    likeness = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    for n, found in df.select("n", likeness).collect():
        a, b = map(set, pairs[n])
        # A sketch holds all words of a text of up to 64.
        assert found == pytest.approx(2 * len(a & b) / (len(a) + len(b)), abs=1e-9 if len(a | b) <= 64 else 0.2)


def test_documents_without_id_keep_their_place(spark):
    rows = [(None, "first text"), (1, "second text"), (2, "third text")]
    found = fingerprints.compare_with_spliced(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == {None, 1, 2} and len(found) == 3


def test_mixture_of_documents_with_clashing_columns(spark):
    rows = [(None, "a b c", "x", 1, 2, 3, 4), (7, "d e f g", "y", 5, 6, 7, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _id int, _copy int, _size int, taken int")
    mixed = mixing.mix_documents(docs, weights=(1,)).collect()
    assert {(r.doc_id, r._id, r._copy, r._size, r.taken) for r in mixed} == {(r[0], *r[3:]) for r in rows}


def test_fingerprints_locate_edits(spark):
    before, after = "a b.\n\nsecond one\nthird", "a b.\n\nsecond two\nthird\nfourth"
    df = spark.createDataFrame([(before, after)], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b")
    )
    row = df.select(fingerprints.edited_paragraphs(F.col("a"), F.col("b")).alias("edits")).first()
    assert [(e.section, e.paragraph) for e in row.edits] == [(1, 0), (1, 2)]


def expected_targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight, again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = {}, sum(sizes.values())
    while True:
        open_ = [s for s in order if s not in full]
        left = total - sum(full.values())
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if share[s] > most * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_mixture_meets_targets(spark):
    values = made_up_texts()
    docs = texts(spark, values, sources=("a", "a", "a", "a", "b", None, "c", "é"))
    plan = mixing.plan_mixture(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = Counter(), Counter()
    for row in plan:
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", values[row.doc_id] or ""))
        assert 0 <= row.taken <= 3 * row["size"]
        sizes[source[row.doc_id]] += row["size"]
        taken[source[row.doc_id]] += row.taken
    targets = expected_targets(sizes)
    for row in plan:
        assert row.target == pytest.approx(targets[source[row.doc_id]])
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 1
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for row in mixed.collect():
        words[row.source] += len(row.text.split())
    assert {s: n for s, n in taken.items() if n} == dict(words)


def test_archives_round_trip(spark):
    payloads = [None, "", "same", "same", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "same", ""]
    pages = spark.createDataFrame(
        [(i, "http://a b\r\nc" if i else None, p) for i, p in enumerate(payloads)],
        "page_id long, url string, html string",
    )
    last = {p or "": i for i, p in enumerate(payloads)}
    rows = warc.archive_pages(pages).collect()
    assert len(rows) == len(payloads)
    for row in rows:
        data = (payloads[row.page_id] or "").encode()
        original = last[data.decode()]
        assert row.payload_bytes == len(data)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.refers_to == (None if original == row.page_id else original)
        assert row.record_type == ("response" if original == row.page_id else "revisit")


def test_archives_are_bounded_by_bytes_and_hold_a_member_per_record(spark, scratch_dir):
    texts = ["a" * 17_000_000, *(str(n) * 3000 for n in range(40)), "b" * 17_000_000]  # over 16 MB, and small
    pages = spark.createDataFrame(enumerate(texts), "page_id long, html string").withColumn("url", F.lit("u"))
    warc.write_archives(warc.resolve_duplicates(pages.coalesce(1)), f"{scratch_dir}/warc", archive_bytes=1000)
    files = sorted(Path(f"{scratch_dir}/warc").glob("part-*"))
    assert len(files) > 3
    records = 0
    for file in files:
        rest, sizes = file.read_bytes(), []
        while rest:
            member = zlib.decompressobj(wbits=31)
            record = member.decompress(rest)
            assert member.eof and record[:8] in (b"WARC/1.1", b"")
            records += bool(record)
            sizes.append(len(rest) - len(member.unused_data))
            rest = member.unused_data
        assert sum(sizes[:-2]) < 1000
    assert records == len(texts)
    rows = warc.read_archives(spark, f"{scratch_dir}/warc").collect()
    assert {r.page_id: r.payload.decode() for r in rows} == dict(enumerate(texts))


def test_unique_payloads_are_not_shuffled(spark):
    pages = texts(spark, ["same", "same", "other"]).selectExpr("doc_id page_id", "source url", "text html")
    plan = warc.resolve_duplicates(pages)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_archives_hold_pages_without_id(spark):
    pages = spark.createDataFrame([(None, "u", "same"), (4, "v", "same"), (None, None, None)], "page_id long, url string, html string")
    rows = warc.archive_pages(pages).collect()
    assert sorted((str(r.page_id), r.record_type, r.payload_bytes) for r in rows) == [
        ("4", "response", 4), ("None", "response", 0), ("None", "response", 4),
    ]


@pytest.mark.parametrize("weights", [None, {"a": 5, None: 1}])
def test_packing_places_every_token_once(spark, weights):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    values = [*made_up_texts(), "two  blanks \n\n and  <|endoftext|><|endoftext|> more"]
    pieces = packing.pack_documents(texts(spark, values), path, 1, 64, weights).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(values):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == ids.tobytes()
        assert all(zlib.crc32(p.ids) == zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in own)
    filled = []
    for sequence in range(len(by_sequence)):
        at = 0
        for p in sorted(by_sequence[sequence], key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        filled.append(at)
    assert set(filled[:-1]) <= {64} and filled[-1] <= 64


def test_many_sources_give_whole_pieces():
    """A thousand sources of ten documents each: few scraps, and shares near the targets all along."""
    draw = np.random.default_rng(4)
    sizes = draw.integers(300, 1500, (1000, 10))
    totals = sizes.sum(axis=1)
    robin = packing.RoundRobin(totals, totals.astype(float), 2048, 512)
    taken, short = np.zeros(int(totals.sum()), bool), 0
    half = np.zeros(len(totals))
    for queue, own in enumerate(sizes):
        starts = np.cumsum(own) - own
        doc, begin, length, place = packing.cut(robin, queue, starts, own)
        for at, n in zip(place, length, strict=True):
            assert not taken[at : at + n].any()
            taken[at : at + n] = True
        inner = (begin > 0) & (begin + length < own[doc]) & (place % 2048 > 0) & ((place + length) % 2048 > 0)
        short += int((length[inner] < 512).sum())
        half[queue] = length[place < len(taken) // 2].sum()
    assert taken.all() and short == 0
    assert (abs(half - totals / 2) <= 2 * 512).all()


def test_encoding_of_very_long_white_space():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, tokenizer = packing.load_byte_bpe(path), Tokenizer.from_file(path)
    long = packing.LONG_BLANK
    for text in (
        "a" + " " * 1_100_000 + "b",
        "\n" * 1_100_001,
        "a " + "\n" * long + "b" + " \n\t" * long + "\x1c" + "\u3000\n" * long + "\nc " + " " * (long - 2) + "d",
    ):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def brute_force_components(values):
    sets, names = {}, {}
    for i, text in enumerate(values):
        words = (text or "").encode().lower().split()
        grams = {tuple(words[j : j + 5]) for j in range(len(words) - 4)}
        sets[i] = grams or ({tuple(words)} if words else set())
        names[i] = i
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]) and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = {k: low if v == high else v for k, v in names.items()}
    return {i: (len(sets[i]), names[i]) for i in sets}


def test_similar_documents_match_brute_force(spark):
    values = made_up_texts(seed=8, count=120)
    rows = ngram_join.join_similar(texts(spark, values)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force_components(values)


def test_large_family_is_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 7)
    base = [f"w{n}" for n in range(80)]
    values = [" ".join([*base[:n], "new", *base[n:]]) for n in range(60)]
    rows = ngram_join.join_similar(texts(spark, values)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_force_components(values)


def test_weak_candidates_form_no_chain(spark):
    # Each text shares half its words with the one before, every third one also has a near copy.
    lines = [" ".join(f"w{n}x{i}" for i in range(40)) for n in range(301)]
    values = [f"{a} {b}" for a, b in zip(lines, lines[1:], strict=False)]
    values += [f"{text} end" for text in values[::3]]
    sets = ngram_join.shingle_sets(texts(spark, values))
    families = ngram_join.candidate_families(sets).groupBy("component").count().collect()
    assert len(families) == 100 and {f["count"] for f in families} == {2}


def test_sketches_differ_at_most_as_their_sets():
    draw = np.random.default_rng(3)
    for size in (1, 31, 32, 63, 64, 100, 1000):
        one = draw.integers(0, 2**63, size).astype(np.uint64)
        other = np.concatenate([one[size // 10 :], draw.integers(0, 2**63, size // 4).astype(np.uint64)])
        a, b = sorted((ngram_join.parity_sketch(s) for s in (one, other)), key=len)
        assert len(b) in (len(a), 2 * len(a))
        folded = b if len(a) == len(b) else b[: len(a)] ^ b[len(a) :]
        assert np.bitwise_count((a ^ folded).view(np.uint64)).sum() <= len(set(one) ^ set(other))



def test_surrogates_keep_type_and_identity(spark):
    # All personal data here is made up for the test.
    values = [
        "Write to anna.b7@mail.example.com or call +1 (017) 555-7713. Mrs. Anna Lee met Mr. Karl Lee.",
        "Again anna.b7@mail.example.com, 10.2.3.4 and 5927243074273351; version 4.0 of 2019-05-12",
        None,
        "Nothing private.",
    ]
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(texts(spark, values), "key").collect()}
    first, second = rows[0].text, rows[1].text
    mail = re.search(r"[a-z]+\.[a-z]\d@[a-z]+\.example\.com", first).group()
    assert mail in second and mail != "anna.b7@mail.example.com"
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\. Mrs\. \w+ia \w+ met Mr\. \w+r \w+\.", first)
    assert second.endswith("version 4.0 of 2019-05-12") and "10.2.3.4" not in second
    assert (rows[2].text, rows[3].text, rows[3].n_entities) == (None, values[3], 0)


def test_surrogates_of_national_forms(spark):
    # All personal data here is made up for the test.
    private = [
        "06 12 34 56 78", "06.12.34.56.78", "0612345678", "030 12345678", "0171/1234567", "04321 12345",
        "030 123 45 67", "020 7946 0958", "07700 900123", "01632 960 001", "612 34 56 78", "912 345 678",
        "2001:db8::8a2e:370:7334", "fe80::1", "2001:0db8:0:0:0:0:0:1", "Dr. Anna Lee", "M. Dupont",
        "M. Jean Dupont", "Frau Dr. Schmidt", "Prof. Dr. Karl Lee", "Herrn Lee",
    ]
    alike = [
        "01.02.2019 10:30", "01-02-2019 03:45", "2019-05-12 10:20:30", "3.0612345678", "ISBN 0306406152",
        "912 345 678 €", "1 912 345 678", "01067 Dresden", "std::cafe", "00:1a:2b:3c:4d:5e", "J. M. Keynes",
        "size M. The next", "5 M. Elle", "Oak Dr. The house", "0123 2019",
    ]
    docs = texts(spark, [f"so {value}, then" for value in private + alike])
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    found = [value for i, value in enumerate(private + alike) if rows[i].n_entities]
    assert found == private
    for i, value in enumerate(private):
        assert rows[i].text.startswith("so ") and rows[i].text.endswith(", then")
        assert value not in rows[i].text
    new = [rows[i].text[3:-6] for i in range(len(private))]
    assert re.fullmatch(r"0\d( \d\d){4}", new[0]) and re.fullmatch(r"fe80(:[0-9a-f]{4}){7}", new[13])
    assert re.fullmatch(r"Frau Dr\. \w+n", new[18]) and re.fullmatch(r"M\. \w+r \w+n", new[17])


def test_surrogates_of_rows_without_id_and_with_clashing_columns(spark):
    # The addresses are made up for the test.
    rows = [(None, "a 10.2.3.4 b", 7), (None, "clean", 8), (1, "a 10.2.3.4 b", 9), (1, "x 10.9.9.9", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found int")
    result = {r.found: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert sorted(result) == [7, 8, 9, 10]
    assert result[7].text == result[9].text != rows[0][1]
    assert [result[n].n_entities for n in (7, 8, 9, 10)] == [1, 0, 1, 1]


def test_surrogates_never_collide(spark):
    mails = [f"{a}@x.de" for a in "abcdefghijklmnopqrst"]  # one letter leaves few choices
    table = surrogates.assign_surrogates(spark.createDataFrame([(m,) for m in mails], "entity string"), "k")
    pairs = {r.entity: r.surrogate for r in table.collect()}
    assert set(pairs) == set(mails) and len(set(pairs.values())) == len(mails)


def test_surrogates_cover_a_person_in_the_whole_document(spark):
    # The people are made up for the test.
    values = [
        "Mrs. Anna Lee came. Anna Lee left, and Lee's sister Joan wrote to Leeds.",
        "Mr. Karl Lee and Dr. O'Neil-Smith; O'Neil-Smith's car.",
        "Anna Lee is never addressed here.",
    ]
    rows = {r.doc_id: r.text for r in surrogates.replace_personal_data(texts(spark, values), "key").collect()}
    found = re.fullmatch(r"Mrs\. (\w+ia) (\w+n) came\. (\w+) (\w+) left, and (\w+)'s sister Joan wrote to Leeds\.", rows[0])
    anna, lee = found[1], found[2]
    assert found.groups() == (anna, lee, anna, lee, lee)
    assert re.fullmatch(rf"Mr\. \w+r {lee} and Dr\. (\w+); \1's car\.", rows[1])
    assert rows[2] == values[2]


def test_surrogates_never_run_out(spark, monkeypatch):
    # Sixteen short names for sixty made-up people, who share twenty surnames.
    monkeypatch.setitem(surrogates.SYLLABLES, "latin", ["ba", "ko"])
    people = [f"Mr. {first}{'abcdefghijklmnopqrst'[n]}x Fam{'abcdefghijklmnopqrst'[n]}" for n in range(20) for first in ("Al", "Bo", "Cy")]
    table = surrogates.assign_surrogates(spark.createDataFrame([(p,) for p in people], "entity string"), "k")
    pairs = {r.entity: r.surrogate for r in table.collect()}
    assert set(pairs) == set(people) and len(set(pairs.values())) == len(people)
    surnames = {(p.split()[-1], new.split()[-1]) for p, new in pairs.items()}
    assert len(surnames) == len({new for _, new in surnames}) == 20


def labelled(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_quality_on_held_out_documents(spark, sf001):
    docs, labels = labelled(spark, sf001)
    rows = quality.score_quality(docs, labels).join(labels, "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_quality_of_odd_texts_and_without_labels(spark):
    docs = texts(spark, [None, "", "some words"])
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, none).collect())
    assert quality.score_quality(docs.limit(0), none).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs, _ = labelled(spark, sf001)
    rows = language_id.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id")
    held = rows.filter("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.97


def test_language_of_texts_without_letters(spark):
    docs = texts(spark, [None, "", "12 !?", "🙂"])
    assert {r.lang_pred for r in language_id.predict_languages(docs).collect()} == {"und"}


def test_articles_without_their_surroundings(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><div class="cookie-banner">
      <p>We use cookies, to improve this site.</p></div><nav><a href="/">Home</a></nav>
      <article><h1>The title</h1><p>First &amp; main
      paragraph, with text.<p><b>Second one.<ul><li>point</li></ul></article>
      <aside class="sidebar"><p>Another story that is long, and has sentences. More here.</p></aside>
      <section id="comments"><p>I think this is great, thanks for writing it.</p></section>
      <form><label>Name</label></form><script>var t="</p>";</script><footer>Imprint</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in html_text.extract_articles(pages).collect()}
    assert rows == {1: "The title\nFirst & main paragraph, with text.\nSecond one.\npoint", 2: "", 3: ""}


def test_articles_in_wrappers_with_misleading_names(spark):
    title, parts = "<h1>The title here</h1>", [
        "The first paragraph has a few words, and it ends here. Another sentence follows, for good measure.",
        "The second paragraph, which is as long as the first one, ends the page. That is all there is to say.",
    ]
    text = "".join(f"<p>{part}</p>" for part in parts)
    menu, imprint = "<nav><a href='/'>Home</a> <a href='/b'>About</a></nav>", "<footer>Imprint</footer>"
    pages = [
        f"<body class='single single-post right-sidebar'>{title}{text}</body>",
        f"<body class='has-banner comments-open'>{title}{text}</body>",
        f"<body><div class='content-sidebar-wrap'><article>{title}{text}</article></div></body>",
        f"<body><form id='page-form'>{menu}<div>{title}{text}</div>{imprint}</form></body>",
        f"<body>{menu}<article><header class='entry-header'>{title}</header>{text}</article>{imprint}</body>",
    ]
    rows = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string").selectExpr("*", "'u' as url")
    found = {r.page_id: r.text for r in html_text.extract_articles(rows).collect()}
    assert found == dict.fromkeys(range(len(pages)), "\n".join(["The title here", *parts]))


def test_deeply_nested_pages_take_linear_time():
    started = time.process_time()
    assert len(html_text.parse_page("<div>" * 40_000 + "text" + "</section>" * 40_000)) == 40_002
    assert time.process_time() - started < 10


def test_articles_with_formulas_and_objects(spark):
    page = """<html><body><nav><a href="/">Home</a></nav><article><h1>The title</h1>
      <p>The energy, as a rule, is <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi><msup><mi>c</mi><mn>2</mn></msup></mrow>
      <annotation encoding="application/x-tex">E=mc^2</annotation></semantics></math> for a body at rest, and more in motion.</p>
      <object data="a.pdf"><param name="p"><p>The drawing shows a body at rest, seen from the side, with its axes.</p></object>
      <p>The last paragraph, which ends the article, is as long as the first one.</p></article></body></html>"""
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert html_text.extract_articles(pages).first().text.split("\n") == [
        "The title",
        "The energy, as a rule, is E=mc2 for a body at rest, and more in motion.",
        "The drawing shows a body at rest, seen from the side, with its axes.",
        "The last paragraph, which ends the article, is as long as the first one.",
    ]


def test_exact_copies_keep_the_largest_id(spark):
    values = ["Same", "same", "ÉTÉ", "été", None, "", "other"]
    rows = {r.doc_id: r for r in exact_dedup.deduplicate_once(texts(spark, values)).collect()}
    assert [rows[i].keep_id for i in range(7)] == [1, 1, 2, 3, 5, 5, 6]
    assert [rows[i].kept for i in range(7)] == [False, True, True, True, False, True, True]
    assert rows[0].text_sha256 == hashlib.sha256(b"same").hexdigest() and rows[0].group_size == 2


def test_digest_index_remembers_deliveries(spark, scratch_dir):
    index = exact_dedup.DigestIndex(spark, "seen_texts", buckets=3, path=f"{scratch_dir}/index")
    first, second = texts(spark, ["a", "b"]), texts(spark, ["c", "A", "c"])
    assert exact_dedup.deduplicate(first, index).filter("kept").count() == 2
    assert [r.doc_id for r in exact_dedup.deduplicate(second, index).filter("kept").collect()] == [2]
    assert exact_dedup.deduplicate(second, index).filter("kept").count() == 0
    assert index.rows().count() == 3
    assert all(f"{scratch_dir}/index/" in name for name in index.rows().inputFiles())


def test_empty_tables(spark):
    docs = texts(spark, ["x"]).limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for result in (
        fingerprints.compare_with_spliced(docs),
        mixing.plan_mixture(docs),
        mixing.mix_documents(docs),
        packing.pack_documents(docs, path, 1),
        ngram_join.join_similar(docs),
        surrogates.replace_personal_data(docs, "k"),
        language_id.predict_languages(docs),
        exact_dedup.deduplicate_once(docs),
        warc.archive_pages(pages),
        html_text.extract_articles(pages),
    ):
        assert result.count() == 0

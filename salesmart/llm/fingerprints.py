"""Document fingerprints: Merkle trees over sections and paragraphs, with a sketch of the words.

An empty line ends a section and a line break ends a paragraph. A paragraph's
digest covers its exact text, a section's digest its paragraphs' digests and
the root all sections' digests, so equal roots mean equal texts.

A fingerprint is one string: the root, then ``;`` and a digest for each
section and ``,`` and a digest for each paragraph in it. Comparing two of them
needs no text: branches with equal digests are skipped, the others hold the
edits. After the tree follow ``:`` and a short hash for each of the words whose
hashes are smallest, which tell how alike two texts are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import checkpointed
from salesmart.operators.keys import assign_surrogate_keys

# After an empty line; the line stays with the section it ends, so no character is lost.
SECTION_BREAK = r"(?<=\n[ \t\r]{0,8}\n)(?![ \t\r]*\n)"
# Hashes in a sketch. Texts with no more distinct words are compared exactly.
SKETCH_WORDS = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _paragraph(paragraph: Column) -> Column:
    digest = F.md5(paragraph)
    return F.struct(digest.alias("digest"), F.concat(F.lit(","), F.substring(digest, 1, 8)).alias("tree"))


def _sketch(text: Column) -> Column:
    """The smallest hashes of the distinct words of a text."""
    words = F.regexp_extract_all(text, F.lit(r"\S++"), F.lit(0))
    hashes = F.array_distinct(F.transform(words, lambda word: F.shiftrightunsigned(F.xxhash64(word), 32)))
    digits = F.transform(
        F.slice(F.sort_array(hashes), 1, SKETCH_WORDS),
        lambda value: F.concat(F.lit(":"), F.lpad(F.lower(F.hex(value)), 8, "0")),
    )
    return F.array_join(digits, "")


def _parent(children: Column, mark: str) -> Column:
    """A node over an array of nodes: digest of their digests, then their trees."""
    digest = F.md5(F.array_join(children["digest"], ""))
    return F.struct(
        digest.alias("digest"),
        F.concat(
            F.lit(mark), F.substring(digest, 1, 8), F.array_join(children["tree"], "")
        ).alias("tree"),
    )


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text as a string; null counts as empty."""

    def section(part: Column) -> Column:
        return _let(F.transform(F.split(part, "\n"), _paragraph), lambda nodes: _parent(nodes, ";"))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_BREAK), section)
    return _let(
        sections,
        lambda nodes: F.concat(
            F.substring(F.sha2(F.array_join(nodes["digest"], ""), 256), 1, 32),
            F.array_join(nodes["tree"], ""),
            F.coalesce(_sketch(text), F.lit("")),
        ),
    )


def root(print_: Column) -> Column:
    """The root digest of a fingerprint; equal for equal texts only."""
    return F.substring(print_, 1, 32)


def likeness(a: Column, b: Column) -> Column:
    """How alike the words of two fingerprinted texts are, from 0 to 1.

    That is twice the number of distinct words in both texts over the sum of the
    distinct words of each, estimated from the smallest hashes of all their
    words; 1 for equal roots, also of empty texts.
    """

    def hashes(print_: Column) -> Column:
        return F.slice(F.split(print_, ":"), 2, SKETCH_WORDS)

    def compare(both: Column) -> Column:
        smallest = F.slice(F.sort_array(F.array_union(both["a"], both["b"])), 1, SKETCH_WORDS)
        common = F.size(F.array_intersect(F.array_intersect(smallest, both["a"]), both["b"]))
        total = F.size(smallest)
        return F.when(total > 0, 2.0 * common / (total + common)).otherwise(0.0)

    shared = _let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), compare)
    return F.when(root(a) == root(b), 1.0).otherwise(shared)


def edited_paragraphs(before: Column, after: Column) -> Column:
    """Where ``after`` has paragraphs that ``before`` lacks: ``section, paragraph``, from 0.

    Only sections whose digest is new are searched.
    """

    def nodes(print_: Column, mark: str) -> Column:
        return F.regexp_extract_all(print_, F.lit(mark + "([0-9a-f]{8})"), F.lit(1))

    def search(section: Column, number: Column) -> Column:
        known = F.array_contains(nodes(before, ";"), F.substring(section, 1, 8))
        places = F.transform(
            nodes(section, ","),
            lambda digest, place: F.when(
                ~F.array_contains(nodes(before, ","), digest),
                F.struct(number.alias("section"), place.alias("paragraph")),
            ),
        )
        return F.when(~known, F.filter(places, lambda place: place.isNotNull()))

    sections = F.slice(F.split(after, ";"), 2, F.size(F.split(after, ";")))
    found = F.transform(sections, search)
    return F.flatten(F.filter(found, lambda places: places.isNotNull()))


def compare_with_spliced(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, an edited version of it and its successor.

    The edit replaces the last half of a text's characters by the beginning of
    the next document's text in ``doc_id`` order (the first follows the last).
    ``docs`` needs ``doc_id`` and ``text``; null texts count as empty and other
    columns are ignored. Rows that repeat a doc_id are each compared with every
    row of the next one. Rows without a doc_id count as one more, before all others.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.
    """
    # Spark joins on this key, so that a null doc_id is an ordinary one.
    id_type = docs.schema["doc_id"].dataType
    docs = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), "text")
    doc_id = F.col("_id").try_cast(id_type).alias("doc_id")
    length = F.char_length(F.coalesce("text", F.lit(""))).cast("long")
    lengths = docs.groupBy("_id", doc_id).agg(F.max(length).alias("_length"))
    ranked = checkpointed(assign_surrogate_keys(lengths, ["doc_id"], "_rank", start=0))
    count = ranked.count()
    follows = ranked.select(
        F.col("_id").alias("_follows"),
        F.floor(F.col("_length") / 2).cast("int").alias("_take"),
        ((F.col("_rank") + 1) % max(count, 1)).alias("_rank"),
    )
    links = ranked.select("_id", "_rank").join(follows, "_rank").drop("_rank")

    # Both joins below read this by id, so its one shuffle serves them both.
    printed = docs.select("*", fingerprint(F.col("text")).alias("fingerprint"))
    beginnings = printed.join(links, "_id").select(
        F.col("_follows").alias("_id"),
        F.coalesce(F.expr("substring(text, 1, _take)"), F.lit("")).alias("_beginning"),
        F.col("fingerprint").alias("_next"),
    )
    spliced = (
        printed.join(beginnings, "_id")
        .withColumn("n_chars", length)
        .withColumn(
            "_edited",
            F.concat(
                F.expr("substring(coalesce(text, ''), 1, cast(n_chars - n_chars div 2 as int))"),
                "_beginning",
            ),
        )
        .withColumn("edited_fingerprint", fingerprint(F.col("_edited")))
    )
    return spliced.select(
        doc_id,
        "n_chars",
        F.sha2("_edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
    )

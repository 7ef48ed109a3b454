"""Replacing personal data by surrogates that read alike.

Detected entities (mail addresses, phone, card, account and identity numbers,
IP addresses, access tokens, and names after a form of address) are replaced
by values of the same type and format: digits by digits, letters by letters of
the same script and case, names by names of the same gender. A surrogate
depends on a secret key and the entity alone, so every mention of an entity
in the corpus gets the same one. A table of all distinct entities is checked
for collisions: no two entities share a surrogate and no surrogate is an
entity that really occurs.

A person is found by a form of address; the names found so are then replaced in
the whole document. People who are never addressed in a document stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

# The French "M." is no initial ("J. M. Keynes") and no unit ("5 M.").
MALE = ["Mr", "Herrn?", "Monsieur", r"(?<!\d ?|\p{Lu}\. ?)M(?=\.)", "Señor", "Sr", "Господин"]
FEMALE = [
    "Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Señorita", "Sra", "Srta",
    "Госпожа",
]
TITLE = r"(?:Dr|Dra|Prof|Professor|Professeur|Profesora?|Doctora?|Docteur|Доктор)\.? "
# A capital after "M." or "Dr." may also begin a sentence ("size M. The").
OPENER = (
    "(?:The|This|That|These|It|He|She|We|They|You|But|And|If|In|Il|Elle|Les|Nous|Vous|On|Ce|Cette|Une?"
    r"|Der|Die|Das|Es|Er|Sie|Wir|Eine?|El|Los|Las|Se|Una)(?!\p{L})"
)
# Letters after the first; hyphens and apostrophes only within a word, and not in "Lee's".
REST = r"(?:\p{L}|['’-](?!s?(?!\p{L})))"
NAME = rf"(?!{OPENER})\p{{Lu}}{REST}+"

# Phone numbers without a country code, as written in France, Germany, Britain and Spain.
NATIONAL = "|".join(
    [
        r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})",
        r"0[1-9]\d{1,2}(?: ?/ ?|[ -])\d{6,8}(?:-\d{1,4})?",
        r"0[1-9]\d{3}(?: ?/ ?|[ -])\d{5,8}(?:-\d{1,4})?",
        r"(?=\d(?:[ -]?\d){8})0[1-9]\d{1,3}(?:(?: \d{2,4}){2,4}|(?:-\d{3,4}){2})",
        r"[6-9]\d\d(?: \d\d){3}",
        # Not a number in groups of three, like an amount or a count of people.
        r"(?<!\d )[6-9]\d\d(?:(?: \d{3}){2}|(?:-\d{3}){2})(?! ?[€$£%\d]| (?:[Ee]uro|d[oó]l|habitant|persona|Einwohner))",
    ]
)
HEX = "[0-9A-Fa-f]"

# What each kind looks like, in order of precedence.
KINDS = {
    "mail": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "token": r"(?<![\p{L}\p{N}])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![\p{L}\p{N}])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    # Address ranges in use begin with 2, 3, fc to fe or ff.
    "address6": (
        rf"(?<![\p{{L}}\p{{N}}:.])(?:[23]{HEX}{{3}}|[Ff][C-Fc-f]{HEX}{{2}})(?:(?::{HEX}{{1,4}}){{7}}"
        rf"|(?::{HEX}{{1,4}}){{0,6}}::(?:{HEX}{{1,4}}(?::{HEX}{{1,4}}){{0,5}})?)(?:(?:\.\d{{1,3}}){{3}})?(?!:?[\p{{L}}\p{{N}}])"
    ),
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "phone": (
        r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}(?:[ .-]?\(?\d{1,5}\)?){2,6}"
        r"|\(\d{2,5}\) ?\d{2,4}(?:[ .-]?\d{2,4}){1,3}|\d{3}[-. ]\d{3}[-. ]\d{4}"
        rf"|(?=[06-9])(?<!\d[.,:/-]|ISBN:? )(?:{NATIONAL}))(?![\p{{L}}\p{{N}}])"
    ),
    "identity": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "man": rf"(?<!\p{{L}})(?:{'|'.join(MALE)})\.? (?:{TITLE})*+{NAME}(?: {NAME})?",
    "woman": rf"(?<!\p{{L}})(?:{'|'.join(FEMALE)})\.? (?:{TITLE})*+{NAME}(?: {NAME})?",
    "titled": rf"(?<!\p{{L}})(?:{TITLE})++{NAME}(?: {NAME})?",
}
ENTITY = "|".join(KINDS.values())
ADDRESSED = rf"^(?:(?:{'|'.join(MALE + FEMALE)})\.? |{TITLE})"
ADDRESS = rf"^(?:(?:{'|'.join(MALE + FEMALE)})\.? )?(?:{TITLE})*"

SYLLABLES = {
    "latin": "ba be da do fe ga go ha ka ke la le lo ma me na ne ra re ro sa se ta te to va".split(),
    "cyrillic": "ба бе да до фе га го ха ка ке ла ле ло ма ме на не ра ре ро са се та те то ва".split(),
}
# What surrogates of first names, by the kind of person, and of surnames end in.
NAME_ENDINGS = {
    "man": {"latin": "r", "cyrillic": "р"},
    "woman": {"latin": "ia", "cyrillic": "ия"},
    "titled": {"latin": "i", "cyrillic": "и"},
    "surname": {"latin": "n", "cyrillic": "н"},
}
ALPHABETS = [  # pattern of a character, characters that replace it
    (r"\d", "0123456789"),
    (r"\p{IsCyrillic}&&\p{Lu}", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"),
    (r"\p{IsCyrillic}", "абвгдежзиклмнопрстуфхцчшэюя"),
    (r"\p{IsGreek}&&\p{Lu}", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"),
    (r"\p{IsGreek}", "αβγδεζηθικλμνξοπρστυφχψω"),
    (r"\p{Lu}", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
]


def _kind(entity: Column) -> Column:
    """Name of the first kind whose pattern the whole entity matches."""
    tests = [F.when(entity.rlike(f"^(?:{pattern})$"), kind) for kind, pattern in KINDS.items()]
    return F.coalesce(*tests)


def _draw(seed: Column, place: Column | int, choices: int) -> Column:
    """A number from 0 to ``choices`` - 1 for a place of the entity."""
    return F.pmod(F.xxhash64(seed, F.lit(place) if isinstance(place, int) else place), F.lit(choices)).cast("int")


def _respell(value: Column, seed: Column, alphabets: list[tuple[str, str]] = ALPHABETS) -> Column:
    """Replace letters and digits by others of their kind; keep everything else."""

    def replace(char: Column, place: Column) -> Column:
        options = [
            F.when(
                char.rlike(f"[{pattern}]"),
                F.substring(F.lit(letters), _draw(seed, place, len(letters)) + 1, F.lit(1)),
            )
            for pattern, letters in alphabets
        ]
        return F.coalesce(*options, char)

    return F.array_join(F.transform(F.split(value, ""), replace), "")


def _name(word: Column, seed: Column, ending: dict[str, str], syllables: int) -> Column:
    """A made-up name in the script of ``word``."""

    def spell(script: str) -> Column:
        options = F.array(*[F.lit(s) for s in SYLLABLES[script]])
        parts = [F.element_at(options, _draw(seed, n, len(SYLLABLES[script])) + 1) for n in range(syllables)]
        return F.initcap(F.concat(*parts, F.lit(ending[script])))

    return F.when(word.rlike(r"\p{IsCyrillic}"), spell("cyrillic")).otherwise(spell("latin"))


def _surrogate(value: Column, kind: Column, key: str, attempt: int) -> Column:
    """The surrogate of a name or another entity. Further attempts make names and mail addresses longer."""
    secret = F.lit(f"{key}/{attempt}/")
    seed = F.concat(secret, value)
    domain = F.substring_index(value, "@", -1)
    mail = F.concat(
        _respell(F.concat(F.substring_index(value, "@", 1), F.lit("a" * attempt)), seed),
        F.lit("@"),
        _respell(F.substring_index(domain, ".", 1), F.concat(secret, domain)),
        F.lit(".example.com"),  # a domain reserved for such use
    )
    hexadecimal = [(r"\d", "0123456789"), ("a-f", "abcdef"), ("A-F", "ABCDEF")]
    octets = F.array_join(F.array(*[_draw(seed, n, 256).cast("string") for n in range(4)]), ".")
    groups = F.array(*[F.lpad(F.lower(F.hex(_draw(seed, n, 65536))), 4, "0") for n in range(7)])
    address6 = F.concat_ws(":", F.substring(value, 1, 4), F.array_join(groups, ":"))
    # What tells a number's country or that it is a national one stays.
    country = F.regexp_extract(value, r"^(\+\d{1,3}(?!\d)|[A-Z]{2}|0(?=[1-9])|)", 1)
    number = F.concat(country, _respell(value.substr(F.length(country) + 1, F.length(value)), seed))
    chosen = F.when(kind == "mail", mail).when(kind == "token", _respell(value, seed, hexadecimal))
    chosen = chosen.when(kind == "address", octets).when(kind == "address6", address6)
    for role, ending in NAME_ENDINGS.items():
        chosen = chosen.when(kind == role, _name(value, seed, ending, 4 + attempt))
    return chosen.otherwise(number)


def _names(entity: Column) -> Column:
    """The one or two names after the form of address."""
    return F.split(F.regexp_replace(entity, ADDRESS, ""), " ")


def _one_to_one(values: DataFrame, key: str) -> DataFrame:
    """``value, kind, surrogate`` for distinct rows of ``values`` (``value, kind``).

    A value whose surrogate is taken, or really occurs, tries again; the first
    in order keeps a contested surrogate. Names and mail addresses grow with
    each attempt, so they never run out.
    """
    pending, settled, attempt = values, None, 0
    taken = values.select(F.col("value").alias("surrogate"))
    while True:
        tried = pending.withColumn("surrogate", _surrogate(F.col("value"), F.col("kind"), key, attempt))
        first = Window.partitionBy("surrogate").orderBy("value", "kind")
        new = stored(
            tried.join(taken, "surrogate", "left_anti")
            .withColumn("_place", F.row_number().over(first))
            .filter("_place = 1")
            .select("value", "kind", "surrogate"),
            "surrogates",
        )
        settled = new if settled is None else settled.union(new)
        pending = stored(pending.join(new, ["value", "kind"], "left_anti"), "contested")
        if pending.isEmpty():
            return settled
        taken = taken.union(new.select("surrogate"))
        attempt += 1


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity, surrogate`` for the distinct values of column ``entity``, one to one.

    Every name of a person has a surrogate of its own, so people who share a
    surname go on sharing one.
    """
    known = stored(
        entities.select("entity").distinct().withColumn("kind", _kind(F.col("entity"))), "entities"
    )
    is_person = F.col("kind").isin("man", "woman", "titled")
    names = known.filter(is_person).select(
        "entity", "kind", F.posexplode(_names(F.col("entity"))).alias("place", "value"),
        F.size(_names(F.col("entity"))).alias("count"),
    )
    surname = F.col("place") == F.col("count") - 1
    names = names.withColumn("kind", F.when(surname, F.lit("surname")).otherwise(F.col("kind")))
    others = known.filter(~is_person).select(F.col("entity").alias("value"), "kind")
    table = stored(
        _one_to_one(stored(others.union(names.select("value", "kind").distinct()), "distinct-values"), key),
        "surrogate-values",
    )
    people = (
        names.join(table, ["value", "kind"])
        .groupBy("entity")
        .agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("parts"))
        .select("entity", F.concat(F.regexp_extract("entity", ADDRESS, 0), F.concat_ws(" ", "parts.surrogate")))
    )
    single = table.filter(~F.col("kind").isin(list(NAME_ENDINGS))).select("value", "surrogate")
    return people.union(single).toDF("entity", "surrogate")


def _without_names(text: Column, names: Column) -> Column:
    """``text`` with every word that is a key of the map ``names`` replaced."""
    words = F.regexp_extract_all(text, F.lit(rf"\p{{L}}{REST}*|\P{{L}}+"), F.lit(0))
    return F.array_join(F.transform(words, lambda word: F.coalesce(F.try_element_at(names, word), word)), "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced by its surrogate.

    Adds ``n_entities``, the number of replaced mentions. Needs ``doc_id`` and
    ``text``; null and clean texts stay as they are, and so do all other
    columns. Rows that repeat a doc_id, or have none, are kept one by one. Only
    documents with entities are joined with the surrogates.
    """
    found = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    # Matching is the costly part, so it runs once and later steps read what it found.
    marked = stored(docs.select(F.struct("*").alias("doc"), found.alias("found")), "marked-documents")
    private = marked.filter(F.size("found") > 0)
    clean = marked.filter(F.coalesce(F.size("found"), F.lit(0)) <= 0)

    single = private.select("doc.doc_id", F.explode("found").alias("entity")).distinct()
    by_doc = (
        # An entity on very many documents is one key of this join; adaptive execution splits it.
        single.join(stored(assign_surrogates(single, key), "surrogate-table"), "entity")
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("surrogates"))
    )
    between = F.split("doc.text", ENTITY)
    surrogates = F.transform("found", lambda entity: F.element_at("surrogates", entity))
    people = F.filter(F.map_entries("surrogates"), lambda e: e["key"].rlike(ADDRESSED))
    pairs = F.array_sort(
        F.flatten(
            F.transform(
                people,
                lambda e: F.zip_with(
                    _names(e["key"]), _names(e["value"]), lambda a, b: F.struct(a.alias("name"), b.alias("new"))
                ),
            )
        )
    )
    # A name may be one person's first and another's last; between entities it gets one surrogate.
    first_of_name = F.filter(pairs, lambda p, i: F.coalesce(F.get(pairs, i - 1)["name"] != p["name"], F.lit(True)))
    names = F.map_from_entries(first_of_name)
    unnamed = F.transform(between, lambda part: _without_names(part, F.col("names")))
    between = F.when(F.size("names") > 0, unnamed).otherwise(between)
    text = F.array_join(
        F.zip_with(between, surrogates, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""
    )

    def columns(new_text: Column) -> list[Column]:
        kept = [c for c in docs.columns if c != "n_entities"]
        return [(new_text if c == "text" else F.col("doc")[c]).alias(c) for c in kept]

    by_doc = by_doc.withColumn("names", names)
    replaced = private.join(by_doc, F.col("doc.doc_id").eqNullSafe(by_doc.doc_id)).select(
        *columns(text), F.size("found").cast("long").alias("n_entities")
    )
    return clean.select(*columns(F.col("doc.text")), F.lit(0).cast("long").alias("n_entities")).union(
        replaced
    )

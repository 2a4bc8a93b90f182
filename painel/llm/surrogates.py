"""Surrogates for personal data and credentials, as DataFrame expressions only.

Every character of an entity moves within its own alphabet, by a step that depends on a secret
key, the kind of entity and the characters around it. Two entities of one kind can therefore
never become the same surrogate, one entity becomes the same surrogate wherever it occurs, and
a surrogate keeps the original's script, letter case, length and punctuation.
"""

from __future__ import annotations

import os
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from painel.sources.parquet import read_table

#: Titles stay in front of names, so their gender stays too.
TITLES = "Mrs|Mr|Ms|Miss|Madame|Monsieur|Mme|Herr|Frau|Señora|Señor|Sra|Sr|Doña|Don|Господин|Госпожа"
SECRET_LABEL = r"(?i:password|token|secret|api_key)\s{0,3}[=:]"
#: What is replaced, each starting at the beginning of a word.
PATTERNS = {
    "email": r"[\p{L}\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?(?:\d(?:[ .-]?\d\d){4}|\d[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{2,4}(?:[ .-]?\d{2,4}){1,3})(?!\w)",
    "ip": r"(?:\d{1,3}\.){3}\d{1,3}(?!\.?\w)",
    "ssn": r"\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}(?![\w-])",
    "national_phone": r"(?:\(\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|0\d(?:[ .-]\d\d){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|\d{3}[ .-]\d{3}[ .-]\d{4})(?![\w-])",
    "access_key": r"A[KS]IA[A-Z0-9]{16}(?!\w)",
    "secret": rf"{SECRET_LABEL}\s{{0,3}}(?![\"']?A[KS]IA[A-Z0-9]{{16}})(?:\"[^\"\n]+\"|'[^'\n]+'|[^\s\"']*[^\s\"'.,;:!?)])",
    "name": rf"(?:{TITLES})\.? \p{{Lu}}[\p{{Ll}}'-]+(?: \p{{Lu}}[\p{{Ll}}'-]+){{0,2}}",
}
ANY_ENTITY = rf"(?<![\w\p{{L}}.%+-])(?:{'|'.join(PATTERNS.values())})"
#: Found in every text with an entity, and much faster to look for: a digit, an at sign, a key prefix, the
#: label of a secret or a word that starts like a title before a capital letter.
HINT = rf"[@0-9]|A[KS]IA|{SECRET_LABEL}|[MHFSDГ]\p{{L}}{{1,7}}\.? \p{{Lu}}"
#: The first part of a secret or a name, which is kept.
LABEL = rf"^(?:\w+\s{{0,3}}[=:]\s{{0,3}}[\"']?|(?:{TITLES})\.? )"
#: A capitalised word, as names are made of.
NAME_WORD = r"(?<![\w\p{L}])\p{Lu}[\p{Ll}'-]+(?!\p{L})"

#: Letters stay vowels or consonants of their script, which keeps surrogate names readable.
LETTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "çñß", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ"]
ALPHABETS = ["0123456789", *LETTERS, *(letters.replace("ß", "").upper() for letters in LETTERS)]
HEXADECIMAL = "0123456789abcdef"


def kind_of(entity: Column) -> Column:
    """The kind of a match of ``ANY_ENTITY``, told by the match alone."""
    return (
        F.when(entity.rlike(r"^\w+\s{0,3}[=:]\s{0,3}[\"']?[0-9a-f]{16,}[\"']?$"), "secret")
        .when(entity.rlike(r"^\w+\s{0,3}[=:]"), "password")
        .when(entity.contains("@"), "email")
        .when(entity.rlike(r"^\d+(\.\d+){3}$"), "ip")
        .when(entity.startswith("+"), "phone")
        .when(entity.rlike(r"^\d{3}-\d\d-\d{4}$"), "ssn")
        .when(entity.rlike(r"^A[KS]IA[A-Z0-9]{16}$"), "access_key")
        .when(entity.rlike(r"^\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{4}$"), "card")
        .when(entity.rlike(r"^[(\d]"), "phone")
        .otherwise("name")
    )


def _step(key: Column, before: Column) -> Column:
    """A number from the key and the letters and digits before a character, in any format."""
    plain = F.regexp_replace(F.lower(before), r"[^\p{L}\p{N}]", "")
    return F.conv(F.substring(F.sha2(F.concat(key, F.lit("/"), plain), 256), 1, 8), 16, 10).cast("long")


def _moved(text: Column, key: Column, hexadecimal: Column) -> Column:
    """``text`` with each character moved within its alphabet; others stay.

    A character's step depends only on what precedes it, so two texts first differ where they
    differed before.
    """
    letters = "".join(ALPHABETS)
    starts = F.lit([letters.index(alphabet) for alphabet in ALPHABETS for _ in alphabet])
    sizes = F.lit([len(alphabet) for alphabet in ALPHABETS for _ in alphabet])

    def within(alphabet: str, at: Column, start: Column, size: Column, step: Column) -> Column:
        return F.substr(F.lit(alphabet), ((at - start - 1 + step) % size + start + 1).cast("int"), F.lit(1))

    def move(letter: Column, place: Column) -> Column:
        step = _step(key, F.substr(text, F.lit(1), place))
        digit, at = F.instr(F.lit(HEXADECIMAL), letter), F.instr(F.lit(letters), letter)
        return (
            F.when(hexadecimal & (digit > 0), within(HEXADECIMAL, digit, F.lit(0), F.lit(len(HEXADECIMAL)), step))
            .when(at > 0, within(letters, at, F.get(starts, at - 1), F.get(sizes, at - 1), step))
            .otherwise(letter)
        )

    return F.array_join(F.transform(F.split(text, ""), move), "")


def _both_ways(text: Column, key: Column, hexadecimal: Column) -> Column:
    """Moved forwards, then backwards, so that equal beginnings or ends do not show."""
    forwards = _once(text, lambda part: F.reverse(_moved(part, key, hexadecimal)))
    return F.reverse(_once(forwards, lambda part: _moved(part, F.concat(key, F.lit("/back")), hexadecimal)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _octets(address: Column, key: str) -> Column:
    parts = F.split(address, r"\.")
    return F.array_join(F.transform(parts, lambda part, place: (
        (part.cast("int") + _step(F.lit(f"{key}/ip"), F.array_join(F.slice(parts, F.lit(1), place), "x"))) % 256).cast("string")), ".")


def _valid_card(digits: Column) -> Column:
    """``digits`` with the last one replaced by the check digit of the others."""
    plain = F.reverse(F.regexp_replace(digits, r"\D", ""))
    places = F.transform(F.split(plain, ""), lambda digit, place: F.when(place == 0, 0).when(
        place % 2 == 1, digit.cast("int") * 2 - F.when(digit.cast("int") > 4, 9).otherwise(0)).otherwise(digit.cast("int")))
    total = F.aggregate(places, F.lit(0), lambda sum_, digit: sum_ + digit)
    return F.concat(F.substr(digits, F.lit(1), F.length(digits) - 1), ((10 - total % 10) % 10).cast("string"))


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of an entity found by ``ANY_ENTITY``.

    E-mail addresses keep their top-level domain, and the rest of the domain is replaced alike
    for all its addresses. Telephone numbers keep the country code, access keys their prefix,
    and card numbers a right check digit. Names are replaced word by word, so that a surname
    alone agrees with the full name.
    """
    kind = kind_of(entity)
    domain = F.regexp_extract(entity, r"@(.*)\.", 1)
    head = (
        F.when(kind == "phone", F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)", 0))
        .when(kind == "access_key", F.substring(entity, 1, 4))
        .when(kind.isin("secret", "password", "name"), F.regexp_extract(entity, LABEL, 0))
        .otherwise("")
    )
    tail = F.when(kind == "email", F.concat(F.lit("@"), domain, F.lit("."), F.substring_index(entity, ".", -1))).when(
        kind == "card", F.substr(entity, F.length(entity), F.lit(1))).otherwise("")

    def mended(parts: Column) -> Column:
        body = F.substr(entity, F.length(parts.head) + 1, F.length(entity) - F.length(parts.head) - F.length(parts.tail))
        moved = F.concat(parts.head, _both_ways(body, F.concat(F.lit(f"{key}/"), parts.kind), parts.kind == "secret"))
        address = F.concat(moved, F.lit("@"), _both_ways(domain, F.lit(f"{key}/domain"), F.lit(False)), F.lit("."),
                           F.substring_index(entity, ".", -1))
        return (
            F.when(parts.kind == "ip", _octets(entity, key))
            .when(parts.kind == "email", address)
            .when(parts.kind == "card", _valid_card(F.concat(moved, parts.tail)))
            .when(parts.kind == "name", F.concat(parts.head, F.array_join(F.transform(F.split(body, " "), lambda word: name_word(word, key)), " ")))
            .otherwise(F.concat(moved, parts.tail))
        )

    return _once(F.struct(kind.alias("kind"), head.alias("head"), tail.alias("tail")), mended)


def name_word(word: Column, key: str) -> Column:
    """The surrogate of one word of a name; it keeps the last letter, which often tells the gender."""
    body = F.substr(word, F.lit(1), F.length(word) - 1)
    return F.concat(_both_ways(body, F.lit(f"{key}/name"), F.lit(False)), F.substr(word, F.length(word), F.lit(1)))


def _named_again(text: Column, names: Column, key: str) -> Column:
    """``text`` with surrogates for those of its words that are ``names``."""
    words, between = F.regexp_extract_all(text, F.lit(NAME_WORD), F.lit(0)), F.split(text, NAME_WORD, -1)
    mended = F.zip_with(between, words, lambda gap, word: F.concat(
        gap, F.when(F.array_contains(names, word), name_word(word, key)).otherwise(F.coalesce(word, F.lit("")))))
    return F.when(F.size(names) > 0, F.array_join(mended, "")).otherwise(text)


def secret_key() -> str:
    """The key in ``SURROGATE_KEY``, which makes the surrogates of several runs agree and can undo
    them; without it a new key that nobody knows."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, and column ``n_replaced`` with their number.

    The words of a name found after a title are also replaced where the same text has them
    without one; these are not counted.

    A NULL text stays NULL with 0 replacements, and a text without entities stays as it is.
    Repeated rows are treated alike; an existing ``n_replaced`` column is replaced.
    """
    found = documents.withColumn("n_replaced", entities_in(F.col("text")))
    named = F.filter("n_replaced", lambda entity: kind_of(entity) == "name")
    names = F.flatten(F.transform(named, lambda entity: F.split(F.regexp_replace(entity, LABEL, ""), " ")))
    between = F.split("text", ANY_ENTITY, -1)
    mended = _once(F.filter(names, lambda word: F.length(word) > 2), lambda names: F.array_join(F.zip_with(
        between, "n_replaced", lambda text, entity: F.concat(
            _named_again(text, names, key), F.coalesce(surrogate(entity, key), F.lit("")))), ""))
    count = F.coalesce(F.size("n_replaced"), F.lit(0))
    return found.withColumns({
        "text": F.when(F.size("n_replaced") > 0, mended).otherwise(F.col("text")),
        "n_replaced": F.greatest(count, F.lit(0)),
    })


def entities_in(text: Column) -> Column:
    """All entities of a text in their order; NULL where a quick look shows that it has none."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ANY_ENTITY), F.lit(0)))


def surrogate_clashes(documents: DataFrame, key: str) -> DataFrame:
    """Kinds and surrogates shared by two different entities of ``documents``; normally none.

    Entities that differ only in letter case or punctuation are the same.
    """
    entities = documents.select(F.explode(entities_in(F.col("text"))).alias("entity"))

    def plain(column: Column) -> Column:
        return F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]", " ")

    pairs = entities.distinct().select(
        kind_of(F.col("entity")).alias("kind"), plain(F.col("entity")).alias("original"),
        plain(surrogate(F.col("entity"), key)).alias("surrogate"))
    return pairs.distinct().groupBy("kind", "surrogate").count().where("count > 1").drop("count")


def documents_without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document's text with surrogates for its personal data."""
    return replace_entities(read_table(spark, data_dir, "documents").select("doc_id", "text"), secret_key())

"""Detect personal data (PII) in text using Spark's built-in regex functions.

An entity consists of a `kind` and a canonical `value` shared by all its surface forms. The kinds are
email, ip, national_id, card, phone, female_name, male_name, given_name and surname.

A person's name is a title or a known given name followed by a capitalized word. Once a name is
matched, every other occurrence of its parts in the same text also counts as a mention.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.scripts import FEMALE_TITLES, MALE_TITLES, NEUTRAL_TITLES, SCRIPTS


def _any_of(patterns: Iterable[str]) -> str:
    return f"(?:{'|'.join(patterns)})"


_MAILBOX = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]++"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL_PATTERN = rf"(?<!{_MAILBOX}){_MAILBOX}++@{_LABEL}(?:\.{_LABEL}){{1,8}}"
NUMBER_PATTERNS_BY_KIND = {
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "card": r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "phone": (
        r"(?:\+\d{1,3}[\s.-]?)?(?:\(\d{3}\)[\s.-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){9,14}"
    ),
}
COUNTRY_CODE_PATTERN = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"
NUMBER_PATTERN = (
    rf"(?=[\d+(])(?<!\w)(?<!\d\.){_any_of(NUMBER_PATTERNS_BY_KIND.values())}(?!\w|\.\d)"
)

FEMALE_NAMES = [
    name.title() for script in SCRIPTS for name in script.female_names.split()
]
MALE_NAMES = [name.title() for script in SCRIPTS for name in script.male_names.split()]
_WORD_START = r"(?=\p{Lu})(?<![\p{L}\p{N}])"
NAME_WORD_PATTERN = (
    r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?(?![\p{L}\p{N}@])"
)
_TITLE = _any_of(FEMALE_TITLES + MALE_TITLES + NEUTRAL_TITLES)
_GIVEN_NAME = _any_of(FEMALE_NAMES + MALE_NAMES)
_LOWERCASE_TITLE_INITIALS = "".join(
    title[0] for title in FEMALE_TITLES + MALE_TITLES if title.islower()
)
# The lookaheads reject almost every position before the long alternations are evaluated.
PERSON_PATTERN = (
    rf"(?=[\p{{Lu}}{_LOWERCASE_TITLE_INITIALS}])(?<![\p{{L}}\p{{N}}])(?=\p{{L}}++\.? \p{{Lu}})"
    rf"(?:{_TITLE}\.? (?:{_TITLE}\.? ){{0,2}}(?:{NAME_WORD_PATTERN} )?|(?:{_GIVEN_NAME} ){{1,2}})"
    rf"(?:\p{{Lu}}\. )?{NAME_WORD_PATTERN}"
)


def extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 0, digit).otherwise(doubled).try_cast("int")

    weighted_digits = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)


def _split_person_name(person: Column) -> Column:
    """Split a person's name into (word, kind) structs, treating its last word as the surname."""
    title = F.regexp_extract(person, rf"^({_TITLE})\.? ", 1)
    without_titles = F.regexp_replace(person, rf"^(?:{_TITLE}\.? )+", "")
    reversed_words = F.reverse(
        F.regexp_extract_all(without_titles, F.lit(NAME_WORD_PATTERN), 0)
    )

    def with_kind(word: Column, index: Column) -> Column:
        kind = (
            F.when(index == 0, "surname")
            .when(word.isin(FEMALE_NAMES), "female_name")
            .when(word.isin(MALE_NAMES) | title.isin(MALE_TITLES), "male_name")
            .when(title.isin(FEMALE_TITLES), "female_name")
            .otherwise("given_name")
        )
        return F.struct(word.alias("word"), kind.alias("kind"))

    return F.transform(reversed_words, with_kind)


def candidate_pattern(has_names: Column) -> Column:
    """Build the regex for candidate mentions in `text`, skipping expensive patterns where possible.

    Emails are matched only if the text contains an @, and capitalized words only if it has a name.
    """
    email_pattern = F.when(F.col("text").contains("@"), EMAIL_PATTERN)
    return F.concat_ws(
        "|",
        email_pattern,
        F.lit(NUMBER_PATTERN),
        F.when(has_names, _WORD_START + NAME_WORD_PATTERN),
    )


def _normalize_entity(surface: Column, name_kind: Column) -> Column:
    def make_entity(kind: Column | str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    def matches_kind(kind: str) -> Column:
        return surface.rlike(rf"^(?:{NUMBER_PATTERNS_BY_KIND[kind]})\z")

    digits = extract_digits(surface)
    national_number = extract_digits(
        F.regexp_replace(surface, COUNTRY_CODE_PATTERN, "")
    )
    return (
        F.when(name_kind.isNotNull(), make_entity(name_kind, F.lower(surface)))
        .when(surface.contains("@"), make_entity("email", F.lower(surface)))
        .when(matches_kind("ip"), make_entity("ip", surface))
        .when(matches_kind("national_id"), make_entity("national_id", digits))
        .when(matches_kind("phone"), make_entity("phone", national_number))
        .when(
            matches_kind("card") & (luhn_sum(digits) % 10 == 0),
            make_entity("card", digits),
        )
    )


def find_candidates(texts: DataFrame) -> DataFrame:
    """Return one row per `candidate_pattern` match in each `text`, with the source `row` key.

    Each row has the match's index (`number`), its `surface` form, the text's `names_someone` flag and
    the normalized `entity`, which is null for non-name words and cards that fail the Luhn check.
    """
    person_names = F.array_distinct(
        F.regexp_extract_all("text", F.lit(PERSON_PATTERN), 0)
    )
    has_names = F.size("names") > 0

    def with_name_kind(surface: Column) -> Column:
        position = F.array_position(F.col("names.word"), surface).cast("int")
        return F.struct(
            surface.alias("surface"),
            F.get("names.kind", position - 1).alias("name_kind"),
        )

    surfaces = F.regexp_extract_all("text", candidate_pattern(has_names), 0)
    matches = F.posexplode(F.transform(surfaces, with_name_kind)).alias(
        "number", "match"
    )
    entity = _normalize_entity(F.col("match.surface"), F.col("match.name_kind"))
    return (
        texts.withColumn(
            "names", F.flatten(F.transform(person_names, _split_person_name))
        )
        .select("row", has_names.alias("names_someone"), matches)
        .select(
            "row", "names_someone", "number", "match.surface", entity.alias("entity")
        )
    )

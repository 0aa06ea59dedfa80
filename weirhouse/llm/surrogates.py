"""Replace personal data (PII) with synthetic values of the same type, keeping the text natural.

Each entity's surrogate is seeded by an HMAC of the entity under a secret key, so replacements are
consistent across documents and a guess cannot be verified without the key. A candidate that
collides with another entity's surrogate or a real value in the corpus is rejected and regenerated,
so distinct entities stay distinct. The surrogate is then formatted to match each mention.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions.columns import unique_column_name
from weirhouse.llm.bloom import BloomFilter
from weirhouse.llm.corpus import read_table, row_key
from weirhouse.llm.personal_data import (
    candidate_pattern,
    extract_digits,
    find_candidates,
    luhn_sum,
)
from weirhouse.llm.scripts import LATIN, SCRIPTS, SURNAME_ENDINGS, Script
from weirhouse.operators.frames import union_all
from weirhouse.operators.skew import lookup_join
from weirhouse.sources.workspace import materialize, scratch_store

SECRET_CONF_KEY = "spark.weirhouse.surrogates.secret"
DEMO_KEY = "a public key, for trials only"
MAX_ATTEMPTS = 50
# After this many failed attempts, given names are synthesized instead of sampled from known names.
KNOWN_NAME_ATTEMPTS = 3
GIVEN_NAME_KINDS = ("female_name", "male_name", "given_name")
DIGITS = "0123456789"
_SURNAME_ENDING = rf"(?:{'|'.join(SURNAME_ENDINGS)})\z"


def hmac_sha256(key: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 (RFC 2104) of `message`."""
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner, outer = (F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    inner_digest = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, inner_digest), 256)


def _below(limit: Column | int, salt: Column | int) -> Column:
    """Return a pseudorandom integer in [0, `limit`) determined by the row's `seed` and `salt`."""
    return F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(limit)).cast("int")


def _pick_character(characters: Column | str, salt: Column | int) -> Column:
    characters = F.lit(characters)
    return F.substring(characters, _below(F.length(characters), salt) + 1, 1)


def _select_by_script(text: Column, selector: Callable[[Script], str]) -> Column:
    """Apply `selector` to the script of the text's first character, falling back to Latin."""
    selected = F.lit(selector(LATIN))
    for script in SCRIPTS:
        selected = F.when(
            text.rlike(rf"^\p{{Is{script.name}}}"), selector(script)
        ).otherwise(selected)
    return selected


def _randomize_characters(text: Column) -> Column:
    """Replace each digit with a random digit, and each letter with one from the same script."""

    def replace(character: Column, position: Column) -> Column:
        letters = _select_by_script(
            character, lambda script: script.consonants + script.vowels * 2
        )
        return (
            F.when(character.rlike(r"\p{N}"), _pick_character(DIGITS, position))
            .when(character.rlike(r"\p{L}"), _pick_character(letters, position))
            .otherwise(character)
        )

    return F.array_join(F.transform(F.split(text, ""), replace), "")


def _generate_syllables(original: Column, count: int) -> Column:
    consonants = _select_by_script(original, lambda script: script.consonants)
    vowels = _select_by_script(original, lambda script: script.vowels)
    letters = F.transform(
        F.sequence(F.lit(1), F.lit(2 * count)),
        lambda position: _pick_character(
            F.when(position % 2 == 1, consonants).otherwise(vowels), position
        ),
    )
    return F.array_join(letters, "")


def _generate_given_name(kind: Column, value: Column, attempt: int) -> Column:
    is_female = (kind == "female_name") | (
        (kind == "given_name") & (_below(2, -1) == 0)
    )

    def select_by_gender(
        female: Callable[[Script], str], male: Callable[[Script], str]
    ) -> Column:
        return F.when(is_female, _select_by_script(value, female)).otherwise(
            _select_by_script(value, male)
        )

    if attempt < KNOWN_NAME_ATTEMPTS:
        names = F.split(
            select_by_gender(lambda s: s.female_names, lambda s: s.male_names), " "
        )
        return F.get(names, _below(F.size(names), 0))
    ending = select_by_gender(lambda s: s.female_ending, lambda s: s.male_ending)
    return F.concat(_generate_syllables(value, 1 + attempt // 2), ending)


def _generate_candidate(attempt: int) -> Column:
    """Generate a canonical value of the same kind as `entity`. Retries lengthen synthetic names."""
    kind = F.col("entity.kind")
    value = F.col("entity.value")
    tld_pattern = r"\.[^.]*\z"
    mailbox = _randomize_characters(F.regexp_replace(value, tld_pattern, ""))
    octets = _below(223, 0) + 1, _below(256, 1), _below(256, 2), _below(254, 3) + 1
    # Preserve the first digit, which identifies the card network, and add a valid Luhn check digit.
    card = F.concat(
        F.substring(value, 1, 1), _randomize_characters(F.substr(value, F.lit(3)))
    )
    check_digit = F.pmod(-luhn_sum(F.concat(card, F.lit("0"))), F.lit(10)).cast(
        "string"
    )
    ending = F.regexp_extract(value, _SURNAME_ENDING, 0)
    surname = F.concat(_generate_syllables(value, 3 + attempt // 2), ending)
    return (
        F.when(
            kind == "email", F.concat(mailbox, F.regexp_extract(value, tld_pattern, 0))
        )
        .when(kind == "ip", F.concat_ws(".", *octets))
        .when(kind == "card", F.concat(card, check_digit))
        .when(kind == "surname", surname)
        .when(kind.isin(*GIVEN_NAME_KINDS), _generate_given_name(kind, value, attempt))
        .otherwise(
            F.concat(
                _pick_character("2345678", -1),
                _randomize_characters(F.substr(value, F.lit(2))),
            )
        )
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Map each distinct `entity` to a unique `surrogate`. This mapping allows re-identification.

    No surrogate equals any entity's real value, except for given names: they are too few and too
    common for that, so they only differ from the name they replace. If several entities generate
    the same candidate, the one that sorts first keeps it.
    """
    if not key:
        raise ValueError("the key must not be empty")
    kind = F.col("entity.kind")
    value = F.col("entity.value")
    with scratch_store(entities.sparkSession) as store:
        pending, assigned = store(entities.select("entity").dropna().distinct()), []
        real_values = pending.filter(~kind.isin(*GIVEN_NAME_KINDS)).select(
            value.alias("surrogate")
        )
        for attempt in range(MAX_ATTEMPTS):
            seed = hmac_sha256(key, F.concat_ws(":", F.lit(attempt), kind, value))
            candidates = pending.withColumn("seed", seed).withColumn(
                "surrogate", _generate_candidate(attempt)
            )
            candidates = store(candidates.drop("seed")).filter(
                F.col("surrogate") != value
            )
            available = candidates.join(
                union_all([real_values, *assigned]), "surrogate", "left_anti"
            )
            assigned.append(
                store(
                    available.groupBy("surrogate").agg(F.min("entity").alias("entity"))
                )
            )
            pending = store(pending.join(assigned[-1], "entity", "left_anti"))
            if pending.isEmpty():
                return materialize(union_all(assigned))
    raise RuntimeError(
        f"some entities found no unused surrogate in {MAX_ATTEMPTS} draws"
    )


def _interleave(gaps: Column, replacements: Column) -> Column:
    pieces = F.zip_with(
        gaps, replacements, lambda gap, replacement: F.concat_ws("", gap, replacement)
    )
    return F.array_join(pieces, "")


def _format_surrogate(surrogate: Column, mention: Column) -> Column:
    """Format a surrogate to match a mention's separators and country code, or its casing."""
    country_code = F.left(
        extract_digits(mention), F.length(extract_digits(mention)) - F.length(surrogate)
    )
    number = _interleave(
        F.split(mention, r"\d"), F.split(F.concat(country_code, surrogate), "")
    )
    letters = F.zip_with(
        F.split(surrogate, ""),
        F.split(mention, ""),
        lambda new, old: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(F.col("entity").isNull(), mention)
        .when(F.col("entity.kind").isin("phone", "card", "national_id"), number)
        .when(F.col("entity.kind") == "email", F.array_join(letters, ""))
        .otherwise(F.initcap(surrogate))
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data throughout each `text`, and count the mentions in `n_replaced`.

    Names keep their gender and script, cards their network and a valid check digit, phone numbers
    their country code and format, and email addresses their structure and top-level domain. Texts
    without personal data, including null and empty ones, are neither changed nor shuffled.
    Duplicate rows and rows with null ids are treated like any other.

    Values derived from the key appear in query plans, so event logs are as sensitive as the key.
    """
    row_col = unique_column_name(docs, "row")
    edits_col = unique_column_name(docs, "edits")
    with scratch_store(docs.sparkSession) as store:
        candidates = store(
            find_candidates(docs.select(row_key().alias("row"), "text")).distinct()
        )
        replacement = _format_surrogate(F.col("surrogate"), F.col("surface")).alias(
            "text"
        )
        sorted_replacements = F.sort_array(
            F.collect_list(F.struct("number", replacement))
        )["text"]
        summary = F.struct(
            F.bool_or("names_someone").alias("names_someone"),
            F.count("entity").alias("count"),
            sorted_replacements.alias("fillings"),
        )
        mentions = lookup_join(candidates, assign_surrogates(candidates, key), "entity")
        edits_by_row = mentions.groupBy(F.col("row").alias(row_col)).agg(
            summary.alias(edits_col)
        )
        edits_by_row = materialize(edits_by_row.filter(F.col(edits_col)["count"] > 0))

    clean_docs, candidate_docs = BloomFilter(edits_by_row.select(row_col)).screen(
        docs, row_key()
    )
    gaps = F.split("text", candidate_pattern(F.col(edits_col)["names_someone"]))
    updated_columns = {
        "text": F.coalesce(_interleave(gaps, F.col(edits_col)["fillings"]), "text"),
        "n_replaced": F.coalesce(F.col(edits_col)["count"], F.lit(0)),
    }
    candidate_docs = candidate_docs.join(
        edits_by_row, row_key() == F.col(row_col), "left"
    ).withColumns(updated_columns)
    return clean_docs.withColumn("n_replaced", F.lit(0)).unionByName(
        candidate_docs.drop(row_col, edits_col)
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize every document using the key in the session config.

    Set the key with `spark.weirhouse.surrogates.secret`. If unset, a public demo key is used.
    """
    docs = read_table(spark, data_dir, "documents")
    key = spark.conf.get(SECRET_CONF_KEY, DEMO_KEY)
    return pseudonymize(docs.select("doc_id", "text"), key)

"""Tests for PII pseudonymization. All names, addresses and numbers are fictitious."""

import hmac
import ipaddress
import re

from pyspark.sql import functions as F

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_dicts
from weirhouse.llm.scripts import CYRILLIC, GREEK, LATIN
from weirhouse.llm.surrogates import (
    assign_surrogates,
    hmac_sha256,
    pseudonymize,
    pseudonymized_documents,
)


def pseudonymize_texts(spark, texts, key="test key"):
    result = pseudonymize(documents(spark, enumerate(texts)), key)
    assert_no_python_udfs(result)
    return [row.text for row in sorted(result.collect())]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def strip_non_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    indexed_digits = enumerate(map(int, reversed(number)))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in indexed_digits) % 10
        == 0
    )


def test_hmac_sha256_matches_standard_library(spark):
    for key in ("short", "long" * 40):
        [(digest,)] = spark.range(1).select(hmac_sha256(key, F.lit("é"))).collect()
        assert digest == hmac.new(key.encode(), "é".encode(), "sha256").hexdigest()


def test_surrogates_preserve_format_and_are_consistent_across_formats(spark):
    texts = [
        "+1 (202) 555-0143",
        "202.555.0143",
        "+49 30 12345678",
        "4111 1111 1111 1111",
        "4111111111111111",
        "078-05-1120",
        "Jo.Doe7@mail.example.com",
        "jo.doe7@MAIL.example.com",
    ]
    *surrogates, ip = pseudonymize_texts(spark, [*texts, "192.0.2.17"])
    phone, same_phone, intl_phone, card, same_card, _, email, same_email = surrogates
    assert list(map(shape, surrogates)) == list(map(shape, texts)) and not set(
        surrogates
    ) & set(texts)
    assert strip_non_digits(
        phone
    ) == f"1{strip_non_digits(same_phone)}" and intl_phone.startswith("+49 ")
    assert (
        strip_non_digits(card) == same_card
        and card[0] == "4"
        and passes_luhn(same_card)
    )
    assert email.lower() == same_email.lower() and email.endswith(".com")
    assert ipaddress.ip_address(ip) != ipaddress.ip_address("192.0.2.17")


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Anna Quill met Peter Quill . Later Anna left",
        "Ms. Quill",
        "Ольга Иванова и Иван Петров",
        "Ελένη Παπαδοπούλου",
        "Mrs. Xanthe O'Dowd",
    ]
    english, titled, russian, greek, unlisted = (
        text.split() for text in pseudonymize_texts(spark, texts)
    )
    female_name = english[0]
    surname = english[1]
    male_name = english[3]
    assert (
        english
        == f"{female_name} {surname} met {male_name} {surname} . Later {female_name} left".split()
    )
    assert titled == ["Ms.", surname] and not {female_name, male_name, surname} & {
        "Anna",
        "Peter",
        "Quill",
    }
    assert (
        female_name in LATIN.female_names.title().split()
        and male_name in LATIN.male_names.title().split()
    )
    assert russian[0].lower() in CYRILLIC.female_names.split()
    assert russian[3].lower() in CYRILLIC.male_names.split()
    assert re.fullmatch("[А-Я][а-я]+ова", russian[1]) and re.fullmatch(
        "[А-Я][а-я]+ов", russian[4]
    )
    assert greek[0].lower() in GREEK.female_names.split()
    assert re.fullmatch("[Α-Ω][α-ω]+ου", greek[1])
    assert unlisted[1].lower() in LATIN.female_names.split() and unlisted[2] != "O'Dowd"


def test_all_known_names_get_distinct_surrogates(spark):
    names = GREEK.male_names.title().split()
    surrogates = [
        text.split()[0]
        for text in pseudonymize_texts(spark, [f"{name} Λάμπρου" for name in names])
    ]
    assert len(set(surrogates)) == len(names) and all(
        map(str.__ne__, surrogates, names)
    )
    assert all(name.endswith("ς") for name in surrogates)


def test_surrogates_in_dense_value_space_are_unique_and_exclude_real_values(
    spark, at_scale
):
    value = (F.col("id") + 2000).cast("string").alias("value")
    entity = F.struct(F.lit("phone").alias("kind"), value)
    entities = spark.range(1000).select(entity.alias("entity"))
    surrogates = [row.surrogate for row in assign_surrogates(entities, "key").collect()]
    assert len(set(surrogates)) == len(surrogates) == 1000
    assert all(re.fullmatch(r"[3-8]\d{3}", surrogate) for surrogate in surrogates)


def test_surrogates_are_determined_by_key(spark):
    text = "write to kim@example.org"
    assert (
        pseudonymize_texts(spark, [text])[0]
        == pseudonymize_texts(spark, ["al@example.org", text])[1]
    )
    assert pseudonymize_texts(spark, [text]) != pseudonymize_texts(
        spark, [text], key="another key"
    )


def test_pii_lookalikes_and_edge_case_rows_are_unchanged(spark):
    lookalikes = (
        "4111111111111112 v1.2.3.4.5 300.1.1.1 2019-01-05 a@b Anna said May Day @home"
    )
    rows = [
        (1, lookalikes),
        (2, "7" * 100_000),
        (3, "a." * 50_000),
        *make_edge_case_rows(),
    ]
    result = pseudonymize(
        with_conflicting_columns(documents(spark, rows)), "key"
    ).toArrow()
    assert_extra_columns_preserved(result)
    assert_same_rows(
        result.select(["doc_id", "text", "n_replaced"]), [(*row, 0) for row in rows]
    )


def test_handles_null_ids_duplicate_rows_and_many_mentions(spark, at_scale):
    rows = [
        (None, "a@example.org"),
        (None, "10.0.0.1"),
        *[(1, "😀 a@example.org " * 3000)] * 2,
    ]
    result = pseudonymize(
        with_conflicting_columns(documents(spark, rows)), "key"
    ).toArrow()
    assert_extra_columns_preserved(result)
    texts = result["text"].to_pylist()
    email, ip, *long_texts = sorted(
        texts, key=lambda text: ("😀" in text, "@" not in text)
    )
    assert (
        long_texts == [f"😀 {email} " * 3000] * 2
        and "example" not in email
        and ip != "10.0.0.1"
    )
    assert sorted(result["n_replaced"].to_pylist()) == [1, 1, 3000, 3000]


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize_texts(spark, []) == []


def test_replaces_only_pii_in_sample_corpus(spark, sample_shop):
    pii_pattern = r"[\w.]+@[\w.]+\w|\+1 \(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    text_by_id = {
        row.doc_id: row.text
        for row in pseudonymized_documents(spark, sample_shop).collect()
    }
    for doc in read_dicts(sample_shop, "documents"):
        before, after = doc["text"], text_by_id[doc["doc_id"]]
        assert not any(value in after for value in re.findall(pii_pattern, before))
        assert re.split(rf"{pii_pattern}|\d{{16}}", before) == re.split(
            rf"{pii_pattern}|\d{{16}}", after
        )

"""Tests for PII pseudonymization. All keys, numbers, dates and addresses are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from cardmart.llm.corpus import read_corpus
from cardmart.llm.pseudonyms import feistel, pseudonymize, depseudonymize
from cardmart.session import materialize
from tests.llm.support import make_documents_df, generate_edge_case_rows
from tests.support import sort_rows, get_query_plan, collect_rows, get_sample_folder

SECRET_KEY = "a made-up key"


def passes_luhn(number):
    digits = [int(char) for char in reversed(number) if char.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])
    ) % 10 == 0


VALIDATORS = {
    "card": passes_luhn,
    "ssn": lambda text: not re.search("^(000|666|9)|-00-|-0000", text),
    "ipv4": IPv4Address,
    "date": lambda text: 1900 <= date.fromisoformat(text).year < 2100,
    "phone": lambda text: re.match(r"\+55 |\(|\d|\+1", text),
    "email": lambda text: text.endswith("@mail.example.com"),
}


def generate_fake_pii(rng, pii_type):
    def fill_digits(template):
        return re.sub("#", lambda _: str(rng.randrange(10)), template)

    if pii_type == "card":
        payload = fill_digits(
            rng.choice(["4##############", "5### #### #### ###", "6" + "#" * 17])
        )
        return next(
            payload + str(n) for n in range(10) if passes_luhn(payload + str(n))
        )
    return {
        "ssn": fill_digits(
            rng.choice(["665", "667", "001", "899", "1##"]) + "-1#-###1"
        ),
        "ipv4": ".".join(str(rng.randrange(rng.choice([10, 256]))) for _ in range(4)),
        "date": str(
            date(1900, 1, 1) + timedelta(rng.choice([0, 73_048, rng.randrange(73_049)]))
        ),
        "phone": fill_digits(
            rng.choice(["+55 (##) #####-####", "(###) ###-####", "+1##########"])
        ),
        "email": fill_digits(rng.choice(["Ana.Lima##", "x", "a_b+c#"]))
        + "@mail.example.com",
    }[pii_type]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))


def pseudonymize_texts(spark, *texts, key=SECRET_KEY, **options):
    result_df = pseudonymize(make_documents_df(spark, enumerate(texts)), key, **options)
    return [row.text for row in sorted(result_df.collect())]


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark):
    rng = random.Random(2)
    pii_values = [
        (pii_type, generate_fake_pii(rng, pii_type))
        for pii_type in VALIDATORS
        for _ in range(60)
    ]
    rows = [
        (n, f"É: {value}, again {value}.") for n, (_, value) in enumerate(pii_values)
    ]
    result_df = materialize(
        pseudonymize(make_documents_df(spark, rows), SECRET_KEY), "pseudonyms"
    )

    actual = sorted(result_df.collect())
    for (pii_type, original), row in zip(pii_values, actual, strict=True):
        pseudonym = row.pseudonyms[0].value
        assert (row.n_replaced, row.pseudonyms) == (2, [(pii_type, pseudonym)] * 2)
        assert row.text == f"É: {pseudonym}, again {pseudonym}."
        assert shape(pseudonym) == shape(original) and VALIDATORS[pii_type](pseudonym)
    assert sum(row.text == text for row, (_, text) in zip(actual, rows)) < 5
    assert sorted(collect_rows(depseudonymize(result_df, SECRET_KEY))) == rows


def test_feistel_network_permutes_entire_domain(spark):
    inputs = [list(digits) for digits in product(range(3), range(7), range(10))]
    digits_df = spark.createDataFrame(
        [(digits,) for digits in inputs], "digits array<int>"
    )
    permuted_df = digits_df.select(
        feistel(SECRET_KEY, "test", 1, col("digits"), lit([3, 7, 10]))
    )
    outputs = [row[0] for row in permuted_df.collect()]
    assert (
        sorted(outputs) == inputs and sum(a == b for a, b in zip(outputs, inputs)) < 10
    )


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    texts = [
        "4111111111111111",
        "4111-1111-1111-1111",
        "2024-02-29T10:00",
        "29.02.2024",
    ]
    plain_card, dashed_card, iso_date, dotted_date = pseudonymize_texts(spark, *texts)
    timestamp = datetime.fromisoformat(iso_date)
    assert (
        dashed_card.replace("-", "") == plain_card
        and dotted_date == f"{timestamp:%d.%m.%Y}"
        and timestamp.hour == 10
    )
    assert pseudonymize_texts(
        spark, "02/29/2024", month_first=True, kinds=["date"]
    ) == [f"{timestamp:%m/%d/%Y}"]
    assert pseudonymize_texts(spark, texts[0], key="another", kinds=["card"]) != [
        plain_card
    ]


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    invalid_values = [
        "4111111111111112",
        "x4111111111111111",
        "666-12-3456",
        "256.1.1.1",
        "01.2.3.4",
        "1.2.3.4.5",
        "2023-02-29",
        "1899-12-31",
        "13/13/2020",
        "+1 2 3",
        "version 2.0",
        "@example.com",
        "9" * 9000,
    ]
    rows = [*enumerate(invalid_values), *generate_edge_case_rows(random.Random(0))]
    actual = collect_rows(pseudonymize(make_documents_df(spark, rows), SECRET_KEY))
    assert sort_rows(actual) == sort_rows((*row, 0, []) for row in rows)


def test_sample_corpus_round_trips_without_python_udfs(spark):
    docs_df = read_corpus(spark, get_sample_folder("sf0.001"))
    pseudonymized_df = pseudonymize(docs_df, SECRET_KEY)
    assert not re.search("Python|Pandas|Arrow", get_query_plan(pseudonymized_df))
    pseudonymized_df = materialize(pseudonymized_df, "pseudonyms")
    assert not pseudonymized_df.where("n_replaced > 0").isEmpty()
    assert sorted(collect_rows(depseudonymize(pseudonymized_df, SECRET_KEY))) == sorted(
        collect_rows(docs_df.select("doc_id", "text"))
    )


def test_handles_empty_input_and_rejects_missing_key(spark):
    assert pseudonymize_texts(spark) == []
    with pytest.raises(ValueError, match="give a key"):
        pseudonymize_texts(spark, key="")

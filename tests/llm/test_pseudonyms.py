"""Pseudonyms keep formats and links, and can be undone. All personal data and keys are made up for the tests."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from jamhouse.llm import jobs
from jamhouse.llm.feistel import permute
from jamhouse.llm.pseudonyms import pseudonymise
from tests.llm.texts import documents, prose
from tests.support import get_physical_plan

KEY = "made-up key"
PII_SAMPLES = {
    "4111111111111111": "cards",
    "4111 1111 1111 1111": "cards",
    "3782-822463-10005": "cards",
    "DE89370400440532013000": "ibans",
    "GB82 WEST 1234 5698 7654 32": "ibans",
    "BE68 5390 0754 7034": "ibans",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "ibans",
    "123-45-6789": "social_security",
    "192.0.2.45": "ip_addresses",
    "+1 (202) 555-0143": "telephones",
    "202.555.0143": "telephones",
    "+44 20 7946 0958": "telephones",
    "+33 1 99 00 12 34": "telephones",
    "+49 30 2312 5000": "telephones",
    "1984-02-29": "dates",
    "29.02.1984": "dates",
    "02/29/1984": "dates",
    "04-03-1984": "dates",
    "25/12/2020": "dates",
    "Jo.Doe42@mail.example.org": "emails",
    "иван@example.org": "emails",
    "jo.doe42@MAIL.example.org": "emails",
}
NON_PII_SAMPLES = [
    *(
        "4111111111111112",
        "DE00370400440532013000",
        "666-45-6789",
        "256.1.1.1",
        "1.2.3.4.5",
        "1983-02-29",
    ),
    *("30 February 1984", "in March 1984", "May 12", "March 4, 19845"),
    *(
        "version 2.0.",
        "in 1999, 42 of 100",
        "ab4111111111111111cd",
        "a@b",
        "7" * 100_000,
        "a." * 50_000 + "@",
        "",
    ),
]


def pseudonymise_texts(spark, texts: list, key: str = KEY, **options) -> list:
    return sorted(pseudonymise(documents(spark, *texts), key, **options).collect())


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-zа-я]", "a", re.sub(r"\d", "9", text)))


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def rows(strained):
    texts = [*PII_SAMPLES, *NON_PII_SAMPLES, None]
    return dict(zip(texts, pseudonymise_texts(strained, texts)))


@pytest.mark.parametrize("radices", [[7], [10, 10, 10], [3, 26, 2, 5]])
def test_feistel_network_is_invertible_permutation(spark, radices):
    numbers = list(map(list, product(*map(range, radices))))
    permuted_col = permute(col("digits"), lit(radices), KEY, lit("tweak")).alias(
        "image"
    )
    permuted_df = spark.createDataFrame(
        [(number,) for number in numbers], "digits array<int>"
    ).select("digits", permuted_col)
    restored_col = permute(col("image"), lit(radices), KEY, lit("tweak"), inverse=True)
    results = permuted_df.withColumn("back", restored_col).collect()
    assert sorted(row.image for row in results) == numbers
    assert all(row.back == row.digits for row in results)
    assert sum(row.image == row.digits for row in results) <= 7


def test_replaces_values_and_preserves_format(rows):
    for value, pii_type in PII_SAMPLES.items():
        assert rows[value].text != value and shape(rows[value].text) == shape(value)
        assert rows[value][f"n_{pii_type}"] == rows[value].n_replaced == 1


def test_pseudonyms_are_valid(rows):
    for value, pii_type in PII_SAMPLES.items():
        pseudonym = rows[value].text
        if pii_type == "cards":
            assert passes_luhn(pseudonym) and pseudonym[0] == value[0]
        elif pii_type == "ibans":
            assert (
                int(
                    "".join(
                        str(int(char, 36))
                        for char in pseudonym[4:] + pseudonym[:4]
                        if char != " "
                    )
                )
                % 97
                == 1
            )
        elif pii_type == "ip_addresses":
            ipaddress.ip_address(pseudonym)


def test_pseudonyms_are_consistent_across_formats(rows):
    pseudonyms = {value: row.text for value, row in rows.items()}
    assert pseudonyms["4111111111111111"] == digits(pseudonyms["4111 1111 1111 1111"])
    assert digits(pseudonyms["+1 (202) 555-0143"]) == "1" + digits(
        pseudonyms["202.555.0143"]
    )
    assert (
        pseudonyms["Jo.Doe42@mail.example.org"].lower()
        == pseudonyms["jo.doe42@MAIL.example.org"].lower()
    )
    day = datetime.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_textual_and_numeric_dates_map_consistently(spark):
    def format_date_variants(day: date) -> str:
        return f"{day}: born {day.day} {day:%B %Y}, or {day:%B} {day.day}, {day.year}."

    texts = [
        format_date_variants(date(1984, month, day))
        for month in range(1, 13)
        for day in (4, 29)
    ]
    pseudonymised = [row.text for row in pseudonymise_texts(spark, texts)]
    assert pseudonymised == [
        format_date_variants(date.fromisoformat(text[:10])) for text in pseudonymised
    ]
    assert set(pseudonymised).isdisjoint(texts)
    assert [
        row.text for row in pseudonymise_texts(spark, pseudonymised, restore=True)
    ] == texts


def test_values_failing_validation_are_unchanged(rows):
    assert all(rows[text][1:3] == (text, 0) for text in [*NON_PII_SAMPLES, None])


def test_free_text_round_trip(spark):
    rng = random.Random(4)

    def generate_pii() -> str:
        card_prefix = f"4{rng.randrange(10**14):014d}"
        return rng.choice(
            [
                next(
                    card_prefix + check_digit
                    for check_digit in "0123456789"
                    if passes_luhn(card_prefix + check_digit)
                ),
                str(ipaddress.ip_address(rng.getrandbits(32))),
                str(date.fromordinal(rng.randint(657_072, 803_168))),
                f"{rng.choice([1, 665, 667, 899]):03d}-{rng.randint(1, 99):02d}-{rng.randint(1, 9999):04d}",
                rng.choice(list(PII_SAMPLES)),
            ]
        )

    texts = [
        f"{generate_pii()}, {prose(seed, 5)} ({generate_pii()}) é {generate_pii()}!!\n{generate_pii()}."
        for seed in range(150)
    ]
    texts.append(
        f"{generate_pii()} {prose(1, 200_000)} {generate_pii()}; {generate_pii()}; {generate_pii()}"
    )
    pseudonymised = pseudonymise_texts(spark, texts)
    assert {row.n_replaced for row in pseudonymised} == {4}
    assert [
        row.text
        for row in pseudonymise_texts(
            spark, [row.text for row in pseudonymised], restore=True
        )
    ] == texts


def test_replaces_adjacent_values_and_output_depends_on_key(spark, rows):
    pair = "+1 (202) 555-0143", "4111111111111111"
    duplicate_row = {"doc_id": None, "text": " ".join(pair)}
    result_df = pseudonymise(documents(spark, duplicate_row, duplicate_row), KEY)
    assert [row[:2] for row in result_df.collect()] == [
        (None, " ".join(rows[value].text for value in pair))
    ] * 2
    assert not re.search(
        "EvalPython|InArrow|InPandas|Exchange", get_physical_plan(result_df)
    )
    assert (
        pseudonymise_texts(spark, [pair[1]], "another key")[0].text
        != rows[pair[1]].text
    )


def test_pseudonyms_are_independent_of_surrounding_text(spark, rows):
    templates = [
        "in 2020 {}",
        "{} 100 EUR",
        "{} 12 times",
        "{} 2020 2021",
        "字" * 70 + "{}字",
        "\ufdd0{}\ufdd0\ufdd1",
    ]
    cases = [(template, value) for template in templates for value in PII_SAMPLES]
    cases += [
        ("{0}/{0}", "1984-02-29"),
        ("{}/24", "192.0.2.45"),
        ("100 200 {0} {0} 1234", "4111 1111 1111 1111"),
    ]
    results = pseudonymise_texts(
        spark,
        [
            *(template.format(value) for template, value in cases),
            "a" * 70 + "jo.doe@example.org",
        ],
    )
    assert [row.text for row in results[:-1]] == [
        template.format(rows[value].text) for template, value in cases
    ]
    assert "jo.doe" not in results[-1].text


@pytest.mark.parametrize("day_first", [False, True])
def test_date_mapping_is_one_to_one_for_either_field_order(spark, day_first):
    days = [
        f"{date(1950, 1, 1) + timedelta(offset):%d/%m/%Y}" for offset in range(20_000)
    ]
    pseudonymised = pseudonymise_texts(
        spark, [" ".join(days[:10_000]), " ".join(days[10_000:])], day_first=day_first
    )
    assert (
        sum(row.n_dates for row in pseudonymised)
        == len({day for row in pseudonymised for day in row.text.split()})
        == len(days)
    )


def test_short_and_ordinal_dates_map_consistently(spark):
    def format_date_variants(day: date) -> str:
        suffix = {
            1: "st",
            2: "nd",
            3: "rd",
            21: "st",
            22: "nd",
            23: "rd",
            31: "st",
        }.get(day.day, "th")
        numeric_dates = (
            f"{day.month}/{day.day}/{day.year} {day.day}.{day.month}.{day.year}"
        )
        return f"{day} {numeric_dates} {day.day} {day:%b %Y} {day:%B} {day.day}{suffix}, {day.year}"

    texts = [
        format_date_variants(date(1984, month, day))
        for month in (1, 3, 9, 12)
        for day in range(1, 10)
    ]
    pseudonymised = [row.text for row in pseudonymise_texts(spark, texts)]
    assert pseudonymised == [
        format_date_variants(date.fromisoformat(text[:10])) for text in pseudonymised
    ] and set(pseudonymised).isdisjoint(texts)


def test_pseudonyms_match_reference_feistel_network(rows):
    def reference_permute(
        number: list[int], radices: list[int], tweak: str
    ) -> list[int]:
        for round_index in range(10):
            for i in range(round_index % 2, len(number), 2):
                message = f"{KEY}|{tweak}|{round_index}|{i}|{radices}|{number[1 - round_index % 2 :: 2]}"
                number[i] = (
                    number[i] + int(sha256(message.encode()).hexdigest()[:15], 16)
                ) % radices[i]
        return number

    def permute_decimal(text: str, tweak: str) -> str:
        return "".join(
            map(str, reference_permute(list(map(int, text)), [10] * len(text), tweak))
        )

    high, low = reference_permute(
        list(divmod((date(1984, 2, 29) - date(1800, 1, 1)).days, 773)),
        [189, 773],
        "dates:",
    )
    octets = zip(
        reference_permute([92, 0, 2, 35], [156, 10, 10, 90], "ip_addresses:"),
        [100, 0, 0, 10],
    )
    letters = reference_permute(
        [ord(letter) - ord("а") for letter in "иван"], [32] * 4, "emails:example.org"
    )
    assert rows["4111111111111111"].text[1:-1] == permute_decimal("1" * 14, "cards:4")
    assert rows["DE89370400440532013000"].text[4:] == permute_decimal(
        "370400440532013000", "ibans:DE"
    )
    assert digits(rows["+44 20 7946 0958"].text) == "44" + permute_decimal(
        "2079460958", "telephones:"
    )
    assert rows["1984-02-29"].text == str(
        date(1800, 1, 1) + timedelta(773 * high + low)
    )
    assert rows["192.0.2.45"].text == ".".join(str(sum(octet)) for octet in octets)
    assert rows["иван@example.org"].text[:4] == "".join(
        chr(ord("а") + letter) for letter in letters
    )


def test_job_warns_when_key_is_not_configured(spark, data_dir, caplog):
    jobs.pseudonymise_personal_data(spark, data_dir)
    assert jobs.PSEUDONYM_KEY_SETTING in caplog.text


def test_empty_input(spark):
    assert pseudonymise_texts(spark, []) == []

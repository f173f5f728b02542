"""Test that PII surrogates preserve entity type, format and coreference without collisions.

All names, addresses, numbers and credentials here are synthetic test data.
"""

import hmac
import ipaddress
import random
import re

import pytest
from pyspark.sql import functions as F

from tabforest.llm import surrogates
from tabforest.llm.person_names import GIVEN_NAMES
from tabforest.llm.surrogates import replace_personal_data, with_surrogates
from tests.duck import assert_same_rows
from tests.llm import made_up

KEY = "a key for the tests"
WEB_TOKEN = "eyJtYWRlIjoxfQ.eyJ1cCI6Mn0.bm90LXNpZ25lZA"
KEY_START = "-----BEGIN PRIVATE KEY-----"
KEY_LINE = "MadeUp+1" * 8
KEY_END = "-----END"

# Each case is (preceding text, PII mention, following text, entity type, surrogate regex).
CASES = [
    (
        "Écris à ",
        "Jo.li7@m.example.com",
        ".",
        "email",
        r"[A-Z][aeiou]\.[a-z]{2}\d@\w\.\w{7}\.com",
    ),
    ("😀 <", "иван@почта.рф", ">", "email", r"[а-я]{4}@[а-я]{5}\.рф"),
    ("call +1 ", "(743) 555-3824", " 12 times", "phone", r"\([2-9]\d\d\) \d{3}-\d{4}"),
    ("", "743.555.3824", "", "phone", r"\d{3}\.\d{3}\.\d{4}"),
    ("电话+49 ", "030 1234567", "。", "phone", r"0\d\d \d{7}"),
    ("+44", "2079460958", ",", "phone", r"\d{10}"),
    (
        "order 1234567812345678, card ",
        "4111 1111 1111 1111",
        "!",
        "card",
        r"4\d{3}( \d{4}){3}",
    ),
    ("", "378282246310005", "\n", "card", r"3\d{14}"),
    ("IBAN ", "DE89 3704 0044 0532 0130 00", " ok", "iban", r"DE\d\d( \d{4}){4} \d\d"),
    ("from ", "203.0.113.7", ".", "ipv4", r"[\d.]+"),
    ("at ", "2001:db8::8a2e:370", " now", "ipv6", r"\w{4}:\w{3}::\w{4}:\w{3}"),
    ("no. ", "123-45-6789", "", "social_security", r"\d{3}-\d\d-\d{4}"),
    ("password=", "a3e12ff8a0f0", " x", "secret", "[0-9a-f]{12}"),
    (
        'api_key: "',
        "Tr0ub4dor$3x",
        '"',
        "secret",
        r"[A-Z][a-z]\d[a-z]{2}\d[a-z]{3}\$\d[a-z]",
    ),
    ("AKIA", "IOSFODNN7EXAMPLE", "", "access_key", "[A-Z0-9]{16}"),
    ("xoxb-", "1234567-madeupforatest", ".", "access_key", r"\d{7}-[a-z]{14}"),
    ("postgres://admin:", "hunter2!", "@db.example.com/x", "secret", r"[a-z]{6}\d!"),
    (
        "Authorization: Bearer ",
        WEB_TOKEN,
        ".",
        "bearer_token",
        r"\w{14}\.\w{11}\.\w{14}",
    ),
    ("cookie (", WEB_TOKEN, ")", "bearer_token", r"\w{14}\.\w{11}\.\w{14}"),
    (
        f"{KEY_START}\n",
        f"{KEY_LINE}\nab==",
        f"\n{KEY_END}",
        "private_key",
        r"\S{64}\n\w\w==",
    ),
    (
        rf"{KEY_START}\n",
        rf"{KEY_LINE}\nab\n",
        KEY_END,
        "private_key",
        r"\S{64}\\n\w\w\\n",
    ),
    ("MAC ", "00:1A:2B:3C:4D:5E", "", "mac_address", r"[0-9A-F]{2}(:[0-9A-F]{2}){5}"),
    ("ring ", "020 7946 0123", ".", "phone", r"0\d\d \d{4} \d{4}"),
    ("au ", "01 99 00 67 89", "", "phone", r"0\d( \d\d){4}"),
    (
        "at ",
        "22 Old Mill Lane",
        ",",
        "street_address",
        r"[1-9]\d [A-Z]\w\w [A-Z]\w{3} Lane",
    ),
    ("in der ", "Mühlenstraße 7", ".", "street_address", r"[A-Z][a-z]{5}straße [1-9]"),
    (
        "au ",
        "8, rue de la Forêt",
        " à",
        "street_address",
        r"[1-9], rue de la [A-Z][a-z]{4}",
    ),
    (
        "en ",
        "Calle del Río, 14",
        "",
        "street_address",
        r"Calle del [A-Z][aeiou]{2}, [1-9]\d",
    ),
]
TEXTS_WITHOUT_PII = [
    "Apache License, Version 2.0. On 2024-05-17 at 12:30:45 we sold 1,234,567 units, or 3.14159%.",
    "Release 1.2.3.4.5 of the secret: everything about New York. Maria went home. 999.1.1.1",
    "Order 4111111111111112, part DE88370400440532013000, password=********",
    "In 2008 Wall Street lost 1 050 000 000, says http://example.com:8080",
    "The Bearer misunderstandings of ASIA-PACIFIC-2024-INTERNATIONAL and sk-learn-0-24-what-is-new",
    "Its name is Widget. A PRIVATE KEY is kept secret. Der Ausweg ist die rue Nationale.",
]
TEXTS_WITH_NAMES = [
    "Maria Lopez met Mr. John O'Neil. Later Lopez saw Maria, not Lopezville.",
    "Ms. Lopez and Prof. Dr. Müller-Lüdenscheidt",
    "Ольга Иванова и Иван Иванов",
    "Γεώργιος Παπαδόπουλος",
]


def run_pii_replacement(spark, texts: list[str], key: str = KEY) -> list:
    result = with_surrogates(made_up.documents(spark, enumerate(texts)), key)
    return result.orderBy("doc_id").collect()


@pytest.fixture(scope="module")
def results(spark) -> dict:
    texts = [
        *("".join(case[:3]) for case in CASES),
        *TEXTS_WITHOUT_PII,
        *TEXTS_WITH_NAMES,
    ]
    return dict(zip(texts, run_pii_replacement(spark, texts)))


def find_surrogate(results: dict, mention: str) -> str:
    return next(
        row.spans[0].surrogate for text, row in results.items() if mention in text
    )


@pytest.mark.parametrize("before, mention, after, kind, pattern", CASES)
def test_replacement_preserves_mention_format(
    results, before, mention, after, kind, pattern
):
    row = results[before + mention + after]
    ((*span, surrogate),) = row.spans
    assert span == [kind, len(before), len(mention)]
    assert row.text == before + surrogate + after
    assert surrogate != mention and re.fullmatch(pattern, surrogate)


def test_card_iban_and_ip_surrogates_are_valid(results):
    for card in ("4111 1111", "378282"):
        assert made_up.passes_luhn(find_surrogate(results, card))
    iban = find_surrogate(results, "DE89").replace(" ", "")
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(find_surrogate(results, "203.0.113.7")).version == 4
    assert ipaddress.ip_address(find_surrogate(results, "2001:db8")).version == 6


def test_phone_surrogate_is_consistent_across_formats(results):
    first, second = (
        find_surrogate(results, phone) for phone in ("(743) 555", "743.555")
    )
    assert re.findall(r"\d", first) == re.findall(r"\d", second)


def test_texts_without_pii_are_unchanged(results):
    assert [
        (results[text].text, results[text].spans) for text in TEXTS_WITHOUT_PII
    ] == [(t, []) for t in TEXTS_WITHOUT_PII]


def test_name_surrogates_preserve_gender_script_and_coreference(results):
    english, titled, russian, greek = (results[text].text for text in TEXTS_WITH_NAMES)
    pattern = r"(\w+) (\w{5}) met Mr\. (\w+) [A-Z]'[A-Z]\w{3}\. Later \2 saw \1, not Lopezville\."
    female_name, surname, male_name = re.fullmatch(pattern, english).groups()
    assert female_name in set(GIVEN_NAMES["Latin", "female"]) - {"Maria"}
    assert male_name in set(GIVEN_NAMES["Latin", "male"]) - {"John"}
    assert surname != "Lopez"
    assert re.fullmatch(
        rf"Ms\. {surname} and Prof\. Dr\. [A-Z][a-z]{{5}}-[A-Z][a-z]+", titled
    )

    given_names = re.fullmatch(
        r"(\w+) [А-Я][а-я]{3}ова и (\w+) [А-Я][а-я]{3}ов", russian
    ).groups()
    assert given_names[0] in GIVEN_NAMES["Cyrillic", "female"]
    assert given_names[1] in GIVEN_NAMES["Cyrillic", "male"]
    assert "Иванов" not in russian
    assert (
        re.fullmatch(r"(\w+) [Α-Ω][α-ω]{9}ος", greek)[1] in GIVEN_NAMES["Greek", "male"]
    )


def test_token_surrogate_is_independent_of_bearer_prefix(results):
    assert (
        len(
            {
                row.spans[0].surrogate
                for text, row in results.items()
                if WEB_TOKEN in text
            }
        )
        == 1
    )


def test_replaces_all_surname_variants(spark):
    cases = {
        "Mr. John F. Quill left. Quill is back.": r"Mr\. \w+ F\. (\w+) left\. \1 is back\.",
        "Anna von der Quill, or just Quill": r"\w+ von der (\w+), or just \1",
        "Dr. J.R. Quill and Mrs. van Quill": r"Dr\. J\.R\. (\w+) and Mrs\. van \1",
        "Hi, my name is Zed Quill.": r"Hi, my name is (?!Zed)\w{3} (\w+)\.",
        "Ich heiße Quill": r"Ich heiße (\w+)",
        "Herr Quill Frau Quill": r"Herr (\w+) Frau \1",
        "Ms. Quill signs as QUILL.": r"Ms\. (\w+) signs as (?=[A-Z]{5})(?i:\1)\.",
    }
    rows = run_pii_replacement(spark, list(cases))
    (surname,) = {
        re.fullmatch(pattern, row.text)[1] for pattern, row in zip(cases.values(), rows)
    }
    assert surname != "Quill" and surname.istitle()


def test_surrogates_stay_unique_when_format_space_is_too_small(
    spark, monkeypatch, large_scale_joins
):
    # Only 105 consonant-vowel names exist, too few for 84 originals plus their surrogates.
    monkeypatch.setattr(surrogates, "ATTEMPTS_IN_FORMAT", 2)
    names = [
        consonant + vowel for consonant in "BCDFGHJKLMNPQRSTVWXYZ" for vowel in "eiou"
    ]
    actual = [
        row.text[4:]
        for row in run_pii_replacement(spark, [f"Dr. {name}" for name in names * 2])
    ]
    assert actual[: len(names)] == actual[len(names) :]
    assert len(set(actual) - set(names)) == len(names)
    assert min(map(len, actual)) == 2 < max(map(len, actual))


def test_spans_reconstruct_output_for_random_texts(spark):
    rng = random.Random(7)
    parts = [
        *(part for case in CASES for part in case[:3]),
        *" ".join(TEXTS_WITH_NAMES).split(),
    ]
    parts += [*" " * 20, *"+-.:=@'\"\nİß0", "token=******", "Dr. "]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(400)]
    for text, row in zip(texts, run_pii_replacement(spark, texts)):
        for _, start, length, surrogate in reversed(row.spans):
            assert surrogate != text[start : start + length]
            text = text[:start] + surrogate + text[start + length :]
        assert row.text == text


def test_surrogates_are_deterministic_per_hmac_key(spark, results):
    text = "".join(CASES[0][:3])
    assert run_pii_replacement(spark, [text])[0].text == results[text].text
    assert (
        run_pii_replacement(spark, [text], "another key")[0].text != results[text].text
    )
    digest = (
        spark.range(1).select(surrogates.hmac_sha256(b"key", F.lit("é"))).first()[0]
    )
    assert digest == hmac.digest(b"key", "é".encode(), "sha256").hex()


def test_edge_case_rows_and_long_text_with_many_mentions(spark, large_scale_joins):
    long_text = " é ".join(f"user{i % 2_000}@example.org" for i in range(4_000))
    rows = [
        *made_up.make_edge_case_rows(),
        *[(7, "a hot text")] * 9,
        (None, long_text),
        (None, long_text),
    ]
    docs = made_up.with_clashing_columns(made_up.documents(spark, rows))
    result = replace_personal_data(docs, KEY)
    assert result.dtypes == docs.dtypes
    changed, unchanged = [], []
    for row in result.collect():
        (changed if "@" in (row.text or "") else unchanged).append(row)
    assert_same_rows(unchanged, docs.collect()[:-2])
    assert changed[0] == changed[1] and len(changed[0].text) == len(long_text)
    addresses = changed[0].text.split(" é ")
    assert addresses[:2_000] == addresses[2_000:]
    assert len(set(addresses) - set(long_text.split())) == 2_000
    assert not re.search("Python|Arrow|Pandas", made_up.get_physical_plan(result))


def test_empty_input(spark):
    assert run_pii_replacement(spark, []) == []

"""Tests that PII surrogates preserve format, gender, script and coreference. All people and numbers are fictitious."""

from __future__ import annotations

import re
from ipaddress import IPv6Address, IPv6Network

import pytest

from fleetwake.llm.names import SCRIPTS
from fleetwake.llm.pii import replace_personal_data
from tests.llm.corpus import (
    BLANK_TEXTS,
    TextGenerator,
    create_documents_df,
    collect_and_check,
)

FILLER = TextGenerator(1).text(100_000)
CLEAN_TEXTS = [
    "Mark the date: version 2.0.1 of 2019-06-01 costs 1,299.00 at The Hague.",
    "v1.2.3.4.5 and 999.1.1.1 @home",
]
CLEAN_TEXTS += [
    "rows[2000::2] at 20:15:30 in 2019:06:01, flight DE12 3456 and model FR90 TURBO"
]
PII_TEXTS = {
    "email": "jo.ann42@mail.example.com|JO.ANN42@MAIL.EXAMPLE.COM|bob@mail.example.com",
    "phone": "+1 (017) 555-7713|017.555.7713|+49 30 5550 1234|+445550123456",
    "numbers": "4111 1111 1111 1111|4111111111111111|4111111111111112|078-05-1120|192.0.2.17###",
    "accounts": "GB82 WEST 1234 5698 7654 32|GB82WEST12345698765432|DE89 3704 0044 0532 0130 00 EUR|NO9386011117947",
    "hosts": "2001:db8::8a2e:370:7334|2001:0DB8:0000:0000:0000:8A2E:0370:7334|2001:db8::1|2001:db8:0:0:1::1",
    "latin": "Maria Quendt met John Quendt. Later Ms. Quendt and Maria wrote to Mrs. Oriel Vantongeren.",
    "cyrillic": "Ольга Зябликова и Иван Зябликов",
    "greek": "Νίκος Φανταστικός",
    "long": f"{FILLER} bob@mail.example.com",
    "many": " ".join(f"user{number}@example.org" for number in range(5000)),
    "crowded": " ".join(f"{number}@example.org" for number in range(70)),
    "neighbours": "+1 (017) 555-7713 192.0.2.17 4111111111111111",
}
ROWS = list(enumerate([*PII_TEXTS.values(), *CLEAN_TEXTS, *BLANK_TEXTS]))
EDGE_CASE_ROWS = [ROWS[0], (None, PII_TEXTS["email"])]


def _format_mask(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


def _passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def rewritten(strained_spark) -> list[dict]:
    return collect_and_check(
        replace_personal_data(
            create_documents_df(strained_spark, ROWS + EDGE_CASE_ROWS, "n_replaced"),
            "one secret",
        )
    )


@pytest.fixture(scope="module")
def new(rewritten) -> dict[str, str]:
    texts_by_id = {row["doc_id"]: row["text"] for row in rewritten}
    return {name: texts_by_id[doc_id] for doc_id, name in enumerate(PII_TEXTS)}


@pytest.mark.parametrize(
    "name", ["email", "phone", "numbers", "accounts", "many", "neighbours"]
)
def test_replaces_every_value_and_preserves_format(new, name):
    assert _format_mask(new[name]) == _format_mask(PII_TEXTS[name])
    assert not set(new[name].split("|")) & set(PII_TEXTS[name].split("|"))


def test_surrogates_are_consistent_within_and_across_documents(new):
    lower, upper, other = new["email"].split("|")
    assert (
        upper == lower.upper()
        and other.split("@")[1] == lower.split("@")[1] != "mail.example.com"
    )
    assert new["long"] == f"{FILLER} {other}"
    international, national, german, british = new["phone"].split("|")
    assert re.sub(r"\D", "", international) == "1" + re.sub(r"\D", "", national)
    assert german.startswith("+49 ") and british.startswith("+44")
    _, card, _, _, ip_address = new["numbers"].split("|")
    assert new["neighbours"] == f"{international} {ip_address.rstrip('#')} {card}"


def test_preserves_card_network_luhn_validity_and_ipv4_validity(new):
    spaced, valid, invalid, _, ip_address = new["numbers"].split("|")
    assert spaced.replace(" ", "") == valid and valid[0] == "4"
    assert _passes_luhn(valid) and not _passes_luhn(invalid)
    assert all(int(octet) < 256 for octet in ip_address.rstrip("#").split("."))


def test_ibans_preserve_country_code_and_have_valid_check_digits(new):
    spaced, british, german, norwegian = (
        new["accounts"].replace(" EUR", "").replace(" ", "").split("|")
    )
    assert spaced == british and [
        iban[:2] for iban in (british, german, norwegian)
    ] == ["GB", "DE", "NO"]
    for iban in (british, german, norwegian):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_equivalent_ipv6_notations_map_to_same_surrogate(new):
    originals, surrogates = (
        hosts.split("|") for hosts in (PII_TEXTS["hosts"], new["hosts"])
    )
    compressed, exploded, *others = map(IPv6Address, surrogates)
    assert (
        compressed == exploded
        and len({compressed, *others, *map(IPv6Address, originals)}) == 6
    )
    assert all(address in IPv6Network("2000::/3") for address in (compressed, *others))
    assert re.sub(r"\w", "x", new["hosts"]) == re.sub(r"\w", "x", PII_TEXTS["hosts"])
    assert surrogates[:2] == [compressed.compressed, compressed.exploded.upper()]


def test_names_preserve_gender_script_and_coreference(new):
    latin = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. Later Ms\. \2 and \1 wrote to Mrs\. (\w+a) (\w+)\.",
        new["latin"],
    )
    assert (
        len({*latin.groups(), "Maria", "John", "Quendt", "Oriel", "Vantongeren"}) == 10
    )
    cyrillic = re.fullmatch(
        r"(\w+) [А-Я][а-я]+ова и (\w+) [А-Я][а-я]+ов", new["cyrillic"]
    )
    greek = re.fullmatch(r"(\w+) [Α-Ω][α-ω]+άκης", new["greek"])
    for script, gender, name in (
        *(("Latin", "female", latin[1]), ("Latin", "male", latin[3])),
        *(
            ("Cyrillic", "female", cyrillic[1]),
            ("Cyrillic", "male", cyrillic[2]),
            ("Greek", "male", greek[1]),
        ),
    ):
        assert name in SCRIPTS[script].given_names[gender]
    assert not re.search("Ольга|Иван|Зяблик|Νίκος", new["cyrillic"] + new["greek"])


def test_surrogates_stay_unique_when_candidates_collide(new):
    surrogates = new["crowded"].split()
    assert len(set(surrogates)) == 70 and len(set(new["many"].split())) == 5000


def test_text_without_pii_is_unchanged_and_duplicate_rows_match(rewritten, new):
    unchanged_rows = [
        (row["doc_id"], row["text"]) for row in rewritten if not row["n_replaced"]
    ]
    assert sorted(unchanged_rows, key=lambda row: row[0]) == ROWS[len(PII_TEXTS) :]
    assert [
        (row["text"], row["n_replaced"]) for row in rewritten if not row["doc_id"]
    ] == [(new["email"], 3)] * 3


def test_surrogates_depend_on_secret_and_never_match_input_values(spark, new):
    def pseudonymize(text: str, secret: str) -> list[str]:
        return (
            replace_personal_data(create_documents_df(spark, [(1, text)]), secret)
            .first()
            .text.split()
        )

    surrogate = new["numbers"].split("|")[3]
    actual = pseudonymize(f"078-05-1120 {surrogate} 4111111111111111", "one secret")
    assert (
        not {"078-05-1120", surrogate} & set(actual)
        and actual[2] == new["numbers"].split("|")[1]
    )
    assert pseudonymize("078-05-1120", "another secret") != [surrogate]


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(create_documents_df(spark, []), "secret").isEmpty()

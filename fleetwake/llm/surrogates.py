"""Generate keyed, collision-free surrogates for PII using only Spark SQL functions.

An *entity* is a ``kind`` and a canonical ``value``. Its surrogate is derived from a keyed hash of that
value, so every mention gets the same replacement. A candidate that collides with a real value in the corpus or
another entity's surrogate is regenerated, so distinct entities stay distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    from_json,
    isnull,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    split,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    try_element_at,
    upper,
    when,
)

from fleetwake.llm.names import FEMALE, GENDER_OF_GIVEN_NAME, MALE, SCRIPTS, Script
from fleetwake.llm.steps import settle, materialize_and_count
from fleetwake.operators.frames import union_all, with_column_no_inline
from fleetwake.sources.scratch import release

# After this many collisions, treat the format's value space as exhausted and add one character per retry.
_FORMAT_PRESERVING_ATTEMPTS = 8


def lookup(mapping: Mapping[str, str | None], key: Column) -> Column:
    """Look up ``key`` in a small, static mapping, returning null if it is missing."""
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string, string>"), key
    )


def _select_by_script(text: Column, selector: Callable[[Script], Column]) -> Column:
    """Apply ``selector`` to the script of the first character of ``text``. Unknown scripts fall back to Latin."""
    cases = [
        when(text.rlike(rf"^\p{{Is{name}}}"), selector(SCRIPTS[name]))
        for name in SCRIPTS
        if name != "Latin"
    ]
    return coalesce(*cases, selector(SCRIPTS["Latin"]))


def _luhn_sum(number: Column) -> Column:
    weighted = transform(
        split(reverse(number), ""),
        lambda digit, pos: when(
            pos % 2 == 1, translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return aggregate(weighted, lit(0), lambda acc, digit: acc + digit.cast("int"))


def _modulo_97(text: Column) -> Column:
    """Compute the IBAN mod-97 checksum, mapping letters to the numbers 10 to 35."""
    numbers = transform(split(text, ""), lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x < 10, 10).otherwise(100) + x) % 97
    )


@dataclass(frozen=True)
class _SurrogateGenerator:
    """Generates one candidate surrogate per entity for a given secret key and attempt number."""

    key: str
    attempt: int

    @property
    def _extra(self) -> int:
        return max(0, self.attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)

    def _number(self, seed: Column, pos: Column, modulus: Column) -> Column:
        digest = sha2(concat_ws(":", lit(f"{self.key}:{self.attempt}"), pos, seed), 256)
        return (conv(substring(digest, 1, 12), 16, 10).cast("bigint") % modulus).cast(
            "int"
        )

    def _symbol(self, alphabet: Column, seed: Column, pos: Column) -> Column:
        return substring(alphabet, self._number(seed, pos, length(alphabet)) + 1, 1)

    def _scrambled(self, text: Column, seed: Column) -> Column:
        """Replace digits with digits and letters with same-script vowels or consonants. Keep other characters."""

        def replace_char(char: Column, pos: Column) -> Column:
            def select_letters(script: Script) -> Column:
                return when(lit(script.vowels).contains(char), script.vowels).otherwise(
                    script.consonants
                )

            alphabet = when(char.rlike(r"\p{N}"), "0123456789")
            alphabet = alphabet.when(
                char.rlike(r"\p{L}"), _select_by_script(char, select_letters)
            )
            return coalesce(self._symbol(alphabet, seed, pos), char)

        return array_join(
            transform(split(concat(text, lit("0" * self._extra)), ""), replace_char), ""
        )

    def _digits(self, value: Column, kept: int = 0) -> Column:
        """Generate digits to match the length of ``value``, minus ``kept`` digits that the caller supplies."""
        positions = sequence(lit(1), length(value) + self._extra - kept)
        return array_join(
            transform(
                positions, lambda pos: self._symbol(lit("0123456789"), value, pos)
            ),
            "",
        )

    def _email(self, value: Column) -> Column:
        """Generate an email address, mapping each domain consistently and preserving the top-level domain."""
        domain = substring_index(value, "@", -1)
        tld = substring_index(value, ".", -1)
        host = _SurrogateGenerator(self.key, 0)._scrambled(
            regexp_replace(domain, r"[^.]+$", ""), domain
        )
        return concat(
            self._scrambled(substring_index(value, "@", 1), value), lit("@"), host, tld
        )

    def _card(self, value: Column) -> Column:
        """Generate a card number, preserving the original's first digit (the network) and Luhn validity."""
        body = concat(substring(value, 1, 1), self._digits(value, kept=2))
        check_digit = pmod(
            _luhn_sum(value) - _luhn_sum(concat(body, lit("0"))), lit(10)
        )
        return concat(body, check_digit.cast("string"))

    def _account(self, value: Column) -> Column:
        """Generate an IBAN with the same country code and valid check digits."""
        country = substring(value, 1, 2)
        body = self._scrambled(substr(value, lit(5)), value)
        check_digits = 98 - _modulo_97(concat(body, country, lit("00")))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), body)

    def _long_address(self, value: Column) -> Column:
        """Generate a public IPv6 address, preserving zero groups and the digit count of the other groups."""

        def replace_group(group: Column, pos: Column) -> Column:
            low = when(pos == 0, 0x2000).otherwise(
                F.pow(16, length(group) - 1).cast("int")
            )
            range_size = when(pos == 0, 0x2000).otherwise(15 * low) * 16**self._extra
            return when(group == "0", group).otherwise(
                lower(F.hex(low + self._number(value, pos, range_size)))
            )

        return array_join(transform(split(value, ":"), replace_group), ":")

    def _address(self, value: Column) -> Column:
        """Generate an IPv4 address, preserving the digit count of each octet."""

        def replace_octet(octet: Column, pos: Column) -> Column:
            low, high = (
                element_at(lit(bounds), length(octet))
                for bounds in ([0, 10, 100], [10, 100, 256])
            )
            if self._extra:
                low, high = lit(0), lit(256 * self._extra)
            return (low + self._number(value, pos, high - low)).cast("string")

        return array_join(transform(split(value, r"\."), replace_octet), ".")

    def _name(self, value: Column, gender: Column) -> Column:
        """Map a known given name to another from the same list. Build other names from syllables and a suffix."""

        def synthesize_name(script: Script) -> Column:
            def generate_letter(pos: Column) -> Column:
                return self._symbol(
                    when(pos % 2 == 0, script.vowels).otherwise(script.consonants),
                    value,
                    pos,
                )

            stem = array_join(
                transform(
                    sequence(lit(1), lit(5 + 2 * (self.attempt // 2))), generate_letter
                ),
                "",
            )
            surname_gender = when(value.rlike(script.female_family), FEMALE).otherwise(
                MALE
            )
            suffix = coalesce(
                lookup(script.given_endings, gender),
                lookup(script.family_endings, surname_gender),
            )
            return concat(upper(substring(stem, 1, 1)), substr(stem, lit(2)), suffix)

        name_map = {}
        for names in (
            names
            for script in SCRIPTS.values()
            for names in script.given_names.values()
        ):
            shuffled = sorted(
                names,
                key=lambda name: hmac.digest(
                    self.key.encode(), name.encode(), "sha256"
                ),
            )
            name_map |= zip(shuffled, shuffled[1:] + shuffled[:1])
        return coalesce(
            lookup({} if self.attempt else name_map, value),
            _select_by_script(value, synthesize_name),
        )

    def surrogate(self) -> Column:
        """Return the candidate surrogate for a row's ``kind``, ``value`` and ``gender``."""
        kind, value = col("kind"), col("value")
        return (
            when(kind == "name", self._name(value, col("gender")))
            .when(kind == "email", self._email(value))
            .when(kind == "card", self._card(value))
            .when(kind == "iban", self._account(value))
            .when(kind == "ip", self._address(value))
            .when(kind == "ipv6", self._long_address(value))
            .otherwise(self._digits(value))
        )


def build_surrogate_table(entities: DataFrame, secret: str) -> DataFrame:
    """Return ``kind``, ``value`` and ``surrogate`` for distinct entities, where only given names have a ``gender``.

    Within a kind, surrogates are unique and never equal a real value, except that known given names are
    permuted among themselves. If two entities generate the same candidate, the smaller value gets it.
    """
    key = hashlib.sha256(secret.encode()).hexdigest()
    entities, num_pending = materialize_and_count(entities)
    is_known_name = (col("kind") == "name") & lookup(
        GENDER_OF_GIVEN_NAME, col("value")
    ).isNotNull()
    reserved = entities.filter(~is_known_name).selectExpr("kind", "value AS surrogate")
    pending, assigned = entities, []
    for attempt in count():
        candidates = with_column_no_inline(
            pending, "surrogate", _SurrogateGenerator(key, attempt).surrogate()
        )
        # Reserved and assigned surrogates are unioned in with a null value, which rejects any colliding candidate.
        combined = union_all(
            [candidates, reserved, *[batch.drop("value") for batch in assigned]]
        )
        agg_exprs = [
            F.min("value").alias("value"),
            bool_or(isnull("value")).alias("taken"),
        ]
        grouped = combined.groupBy("kind", "surrogate").agg(*agg_exprs)
        accepted, num_accepted = materialize_and_count(
            grouped.filter("NOT taken").select("kind", "value", "surrogate")
        )
        assigned.append(accepted)
        if not (num_pending := num_pending - num_accepted):
            break
        pending = entities.join(union_all(assigned), ["kind", "value"], "left_anti")
    surrogates = assigned.pop() if len(assigned) == 1 else settle(union_all(assigned))
    release(entities, *assigned)
    return surrogates

"""Replace PII with realistic surrogates, using only Spark SQL functions.

Mentions are detected by regex and normalized to entities: phone numbers are reduced to digits, addresses are
lowercased and names are split into words. Each entity maps to one surrogate across the corpus, formatted to
match each mention. This keeps the text natural enough for training and preserves coreference.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    zip_with,
)

from fleetwake.llm.names import GENDER_OF_GIVEN_NAME, GENDER_OF_TITLE
from fleetwake.llm.steps import settle
from fleetwake.llm.surrogates import lookup, build_surrogate_table
from fleetwake.llm.texts import (
    keyed_texts,
    sanitize_text,
    unused_column_name,
    join_text_results,
)
from fleetwake.operators.frames import with_column_no_inline
from fleetwake.sources.scratch import release

_WORD_START = r"(?<![\p{L}\p{N}_])"
_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+-]"
_EMAIL = rf"[\p{{L}}\p{{N}}_]{_LOCAL_PART_CHAR}{{0,63}}+@[\p{{L}}\p{{N}}-]++(?:\.[\p{{L}}\p{{N}}-]++){{1,8}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV6_GROUP = r"(?::\p{XDigit}{1,4})"
_NUMBER_PATTERNS = {
    "ipv6": rf"[23]\p{{XDigit}}{{3}}(?:{_IPV6_GROUP}{{7}}|{_IPV6_GROUP}{{1,5}}:{_IPV6_GROUP}{{1,5}})",
    "ip": rf"(?:{_OCTET}\.){{3}}{_OCTET}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "card": r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}",
}
_COUNTRY_CODE = r"^(?:\+(?:\d{1,3}(?=\D)|[17]|\d\d))?"
# European country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "UA",
    31: "MT",
}
_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_IDENTIFIER = rf"(?=[\d+(])(?<!\d\.)(?:{'|'.join(_NUMBER_PATTERNS.values())})|(?=[A-Z]{{2}}\d)(?:{_IBAN})"
_STRUCTURED_PII = rf"{_EMAIL}|(?:{_IDENTIFIER})(?![\p{{L}}\p{{N}}_]|\.\d)"
# For entity kinds with multiple formats, the parts of a mention to replace. The rest is preserved as formatting.
_SYMBOL_PATTERNS = {
    "phone": r"\d",
    "card": r"\d",
    "ssn": r"\d",
    "iban": r"\p{Alnum}",
    "ipv6": r"(?!0)\p{XDigit}+",
}

_NAME_END = rf"(?![\p{{L}}\p{{N}}_]|{_LOCAL_PART_CHAR}{{0,63}}+@)"
_NAME_WORD = r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,3}+" + _NAME_END
_TITLE_PREFIX = rf"(?:{'|'.join(GENDER_OF_TITLE)})\.? "
_GIVEN_NAME_PREFIX = rf"(?:{'|'.join(GENDER_OF_GIVEN_NAME)}) "
_BEFORE_FAMILY_NAME = (
    rf"(?:{_TITLE_PREFIX}){{1,3}}+(?:{_NAME_WORD} )?|(?:{_GIVEN_NAME_PREFIX}){{1,3}}"
)
# The lookahead for a capitalized next word lets nearly all words skip the title and given name alternations.
_PERSON = rf"(?=[\p{{L}}-]{{2,12}}+\.? \p{{Lu}})(?:{_BEFORE_FAMILY_NAME}){_NAME_WORD}"

# Any text with a mention matches one of these. They are much faster than the full regex and reject most texts.
_MENTION_PREFILTERS = (
    r"[@0-9]",
    rf"(?=[^a-z ])(?:{_TITLE_PREFIX}|{_GIVEN_NAME_PREFIX})\p{{Lu}}",
)
_MENTION = rf"{_WORD_START}(?:{_STRUCTURED_PII}|{_PERSON})"
_REPLACEABLE = rf"{_WORD_START}(?:{_STRUCTURED_PII}|{_NAME_WORD})"
# Spark map lookups are linear scans, so each text's replacements are hash-bucketed into a map of maps.
_NUM_BUCKETS = 256


def _entity_struct(
    surface: Column, kind: Column, value: Column, gender: Column
) -> Column:
    return struct(
        surface.alias("surface"),
        kind.alias("kind"),
        value.alias("value"),
        gender.alias("gender"),
    )


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to eight lowercase groups without leading zeros."""
    zero_groups = repeat(lit("0:"), 8 - regexp_count(address, lit("[^:]+")))
    expanded = replace(lower(address), lit("::"), concat(lit(":"), zero_groups))
    return regexp_replace(expanded, r":0+(?=[^:])", ":")


def _extract_entities(mention: Column) -> Column:
    """Extract a mention's entities: ``surface`` form, ``kind``, normalized ``value`` and a given name's ``gender``."""
    kind_cases = [
        when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in {**_NUMBER_PATTERNS, "iban": _IBAN}.items()
    ]
    kind = coalesce(when(mention.contains("@"), "email"), *kind_cases)
    digits = regexp_replace(regexp_replace(mention, _COUNTRY_CODE, ""), r"\D", "")
    value = when(kind.isin("email", "ip", "iban"), replace(lower(mention), lit(" ")))
    value = value.when(kind == "ipv6", _expand_ipv6(mention)).otherwise(digits)

    words = split(regexp_replace(mention, f"^(?:{_TITLE_PREFIX})+", ""), " ")
    title_gender = lookup(GENDER_OF_TITLE, regexp_extract(mention, r"^[^. ]+", 0))

    def to_name_entity(word: Column, index: Column) -> Column:
        gender = coalesce(
            lookup(GENDER_OF_GIVEN_NAME, word),
            when(index < size(words) - 1, title_gender),
        )
        return _entity_struct(word, lit("name"), word, gender)

    structured = array(_entity_struct(mention, kind, value, lit(None).cast("string")))
    return when(kind.isNotNull(), structured).otherwise(
        transform(words, to_name_entity)
    )


def _format_surrogate(surface: Column, kind: Column, surrogate: Column) -> Column:
    """Apply the mention's country code, separators and casing to the surrogate."""
    is_uppercase = (surface == upper(surface)) & (surface != lower(surface))
    cased = when(is_uppercase, upper(surrogate)).otherwise(surrogate)
    pattern = lookup(_SYMBOL_PATTERNS, kind)
    separators = split(regexp_replace(surface, _COUNTRY_CODE, ""), pattern)
    parts = zip_with(
        separators,
        regexp_extract_all(cased, pattern, 0),
        lambda sep, symbol: concat_ws("", sep, symbol),
    )
    formatted = concat(regexp_extract(surface, _COUNTRY_CODE, 0), array_join(parts, ""))
    return when(kind.isin(*_SYMBOL_PATTERNS), formatted).otherwise(cased)


def _hash_bucket(surface: Column) -> Column:
    return pmod(F.hash(surface), lit(_NUM_BUCKETS))


def _build_replacements(docs: DataFrame, secret: str) -> DataFrame:
    """Build a bucketed map (``shelves``) from surface form to surrogate for each text that contains PII."""
    texts = keyed_texts(
        docs.filter(
            reduce(operator.or_, map(sanitize_text().rlike, _MENTION_PREFILTERS))
        )
    )
    mentions = texts.select(
        "key", explode(regexp_extract_all("text", lit(_MENTION), 0)).alias("mention")
    )
    entities = settle(
        mentions.select("key", inline(_extract_entities(col("mention")))).distinct()
    )
    surrogates = build_surrogate_table(
        entities.groupBy("kind", "value").agg(F.min("gender").alias("gender")), secret
    )
    surface = col("surface")
    pair = struct(surface, _format_surrogate(surface, col("kind"), col("surrogate")))
    pairs = entities.join(surrogates, ["kind", "value"]).select(
        "key", _hash_bucket(surface).alias("shelf"), pair.alias("pair")
    )
    buckets = pairs.groupBy("key", "shelf").agg(
        map_from_entries(collect_set("pair")).alias("pairs")
    )
    per_text = buckets.groupBy("key").agg(
        expr("map_from_entries(collect_list((shelf, pairs))) AS shelves")
    )
    replacements = settle(per_text)
    release(entities, surrogates)
    return replacements


def replace_personal_data(
    docs: DataFrame,
    secret: str,
    count_as: str | None = "n_replaced",
    length_in: str | None = None,
) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add the replacement count as column ``count_as``.

    If the column ``length_in`` exists, it is updated to the new length of each rewritten text.

    Detects email addresses, phone, payment card and social security numbers, European IBANs, IPv4 and public IPv6
    addresses, and names that start with a title or a common given name. Each word of a detected name is replaced
    throughout that text, including standalone occurrences. Surrogates preserve the original's kind, format, script
    and gender. The mapping from entities to surrogates is one-to-one across all texts and depends on
    ``secret``.

    Texts without PII, including null and empty ones, are unchanged. Duplicate rows are rewritten identically.
    Query plans contain a key derived from ``secret``, and original values are written to the scratch directory,
    so both need the same protection as the corpus.
    """
    if not secret:
        raise ValueError("surrogates need a secret key")
    joined, result_col = join_text_results(docs, _build_replacements(docs, secret))
    buckets = col(result_col)["shelves"]
    matches_col = unused_column_name(docs, "matches")

    def lookup_replacement(surface: Column) -> Column:
        return struct(
            surface.alias("old"),
            try_element_at(
                try_element_at(buckets, _hash_bucket(surface)), surface
            ).alias("new"),
        )

    def append_replacement(prefix: Column, match: Column) -> Column:
        return concat_ws("", prefix, coalesce(match["new"], match["old"]))

    surfaces = regexp_extract_all(sanitize_text(), lit(_REPLACEABLE), 0)
    matched = with_column_no_inline(
        joined,
        matches_col,
        when(buckets.isNotNull(), transform(surfaces, lookup_replacement)),
    )
    rewritten_text = array_join(
        zip_with(split(sanitize_text(), _REPLACEABLE), matches_col, append_replacement),
        "",
    )
    is_rewritten = col(matches_col).isNotNull()
    result = matched.withColumn(
        "text", when(is_rewritten, rewritten_text).otherwise(col("text"))
    )
    if length_in in docs.columns:
        result = result.withColumn(
            length_in, when(is_rewritten, F.length("text")).otherwise(col(length_in))
        )
    if count_as:
        n_replaced = array_size(array_compact(col(matches_col)["new"]))
        result = result.withColumn(
            count_as, coalesce(n_replaced, lit(0)).cast("bigint")
        )
    return result.drop(result_col, matches_col)

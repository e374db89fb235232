"""Keyed Spark SQL expressions that generate format-preserving surrogate values for PII."""

import hashlib
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    element_at,
    get,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    overlay,
    pmod,
    regexp_instr,
    regexp_replace,
    regexp_substr,
    repeat,
    reverse,
    right,
    sha2,
    size,
    split,
    substr,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from martwright.llm.person_names import FAMILY, FEMININE_ENDING, FEMININE_FORMS, NAMES
from martwright.llm.pii_detection import STREET_WORDS


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


_CASED_ALPHABETS = {
    "[aeiou]": "aeiou",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    "[αεηιουωάέήίόύώ]": "αεηιου",
    r"\p{IsGreek}": "βγδθκλμνπρστφχ",
}
# The first matching character class selects the replacement alphabet. Punctuation is preserved.
ALPHABETS = {
    r"\p{N}": _char_range("0", "9"),
    **{
        rf"(?=\p{{Lu}})(?iu){pattern}": alphabet.upper()
        for pattern, alphabet in _CASED_ALPHABETS.items()
    },
    **_CASED_ALPHABETS,
    r"\p{IsArabic}": _char_range("ا", "غ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"(?=\p{L})\p{IsDevanagari}": _char_range("क", "ह"),
    r"(?=\p{L})\p{IsThai}": _char_range("ก", "ฮ"),
    r"\p{IsHiragana}": _char_range("か", "ろ"),
    r"\p{IsKatakana}": _char_range("カ", "ロ"),
    r"\p{IsHangul}": _char_range("가", "히")[::140],
    r"\p{IsHan}": _char_range("一", "龠")[::200],
    r"\p{Lu}": "BCDFGHJKLMNPQRSTVWXZ",
    r"\p{L}": "bcdfghjklmnpqrstvwxz",
}
HEX_ALPHABETS = {"[0-9]": _char_range("0", "9"), "[a-f]": "abcdef", "[A-F]": "ABCDEF"}
# Attempts that sample from the name lists. Later attempts generate increasingly long names.
LISTED_NAME_ATTEMPTS = 2
# This top-level domain is reserved, so surrogate email addresses are undeliverable.
MAIL_DOMAIN = ".example"


def hmac_sha256(secret: str, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    key = secret.encode()
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def generate_surrogate(
    kind: Column, value: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a surrogate from ``seed``, preserving PII kind, format, script and gender."""
    is_hex = value.rlike("^[0-9A-Fa-f:-]+$")
    digits = _randomize_characters(value, seed, HEX_ALPHABETS)
    # Preserve the first digit: it identifies the card network or trunk prefix and is not PII.
    number = concat(left(value, lit(1)), substr(digits, lit(2)))
    email_without_tld = _randomize_characters(
        regexp_replace(value, r"\.[^.]+$", ""), seed
    )
    return (
        when(kind == "email", concat(email_without_tld, lit(MAIL_DOMAIN)))
        .when(kind.isin("secret", "ipv6", "mac") & is_hex, digits)
        .when(kind == "secret", _randomize_characters(value, seed))
        .when(kind == "phone", number)
        .when(kind == "card", _append_luhn_digit(left(number, length(value) - 1)))
        # No valid Social Security number starts with 9.
        .when(kind == "ssn", concat(lit("9"), substr(digits, lit(2))))
        .when(kind == "iban", _generate_iban(value, seed))
        .when(kind == "ipv4", _generate_ipv4(value, seed))
        .when(kind == "street", _generate_street_address(value, seed))
        .otherwise(_name(kind, value, seed, attempt))
    )


def _random_index(seed: Column, index: Column, n_choices: Column | int) -> Column:
    return pmod(xxhash64(index, seed), lit(n_choices)).cast("int")


def _randomize_characters(
    value: Column, seed: Column, alphabets: dict[str, str] = ALPHABETS
) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        def add_branch(fallback: Column, pattern: str) -> Column:
            chars = alphabets[pattern]
            sampled = substr(
                lit(chars), _random_index(seed, index, len(chars)) + 1, lit(1)
            )
            return when(character.rlike(pattern), sampled).otherwise(fallback)

        return reduce(add_branch, reversed(alphabets), character)

    return array_join(transform(split(value, ""), replace_character), "")


def _append_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(payload), ""), weight_digit)
    return concat(payload, pmod(aggregate(terms, lit(0), lambda acc, x: acc - x), 10))


def _generate_iban(value: Column, seed: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        return concat(remainder, conv(character, 36, 10)).cast("int") % 97

    country = left(value, lit(2))
    bban = _randomize_characters(substr(value, lit(5)), seed)
    remainder = aggregate(
        split(concat(bban, country, lit("00")), ""), lit(0), update_mod97
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _generate_ipv4(value: Column, seed: Column) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        min_value = element_at(lit([1, 10, 100]), length(octet))
        n_choices = element_at(lit([9, 90, 155]), length(octet))
        return (min_value + _random_index(seed, index, n_choices)).cast("string")

    return array_join(transform(split(value, r"\."), randomize_octet), ".")


def _generate_street_address(value: Column, seed: Column) -> Column:
    """Randomize the street name and house number, preserving the street type."""
    pattern = lit(rf"(?:{'|'.join(STREET_WORDS.values())})(?!\p{{L}})")
    randomized = regexp_replace(_randomize_characters(value, seed), r"(?<!\d)0", "1")
    return overlay(
        randomized, regexp_substr(value, pattern), regexp_instr(value, pattern)
    )


def _name(kind: Column, value: Column, seed: Column, attempt: Column) -> Column:
    script = lit("Latin")
    for name in sorted({name for name, _ in NAMES}):
        script = when(value.rlike(rf"^\p{{Is{name}}}"), name).otherwise(script)
    name_lists = map_from_arrays(lit([*map(" ".join, NAMES)]), lit([*NAMES.values()]))
    candidates = split(name_lists[concat_ws(" ", script, kind)], " ")
    sampled = get(candidates, _random_index(seed, lit(-1), size(candidates)))

    # The sampled name's prefix determines the script, and its suffix preserves the gender.
    syllables = _randomize_characters(
        repeat(lower(left(sampled, lit(2))), attempt), seed
    )
    synthetic = concat(initcap(syllables), lower(right(sampled, lit(3))))
    name = when(attempt < LISTED_NAME_ATTEMPTS, sampled).otherwise(synthetic)
    feminine = reduce(
        lambda acc, rule: regexp_replace(acc, *rule), FEMININE_FORMS.items(), name
    )
    return when((kind == FAMILY) & value.rlike(FEMININE_ENDING), feminine).otherwise(
        name
    )

"""Detect PII and credentials in text with Spark regular expressions.

A *mention* consists of a preserved prefix (``lead``), such as ``password=`` or a country code, and
an entity's surface form (``written``). Its normalised ``value`` is the same for all surface forms.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    expr,
    flatten,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from martwright.llm.person_names import (
    ABBREVIATED_TITLES,
    FAMILY,
    FEMALE,
    MALE,
    TITLES,
    get_names_by_kind,
)


class EntityPattern(NamedTuple):
    """Prefix and surface form regexes for one entity format, without capturing groups."""

    kind: str
    lead: str
    written: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_LABEL = "(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)"
_END = "(?![A-Za-z0-9])"
_NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?(?!\p{L})"
_STREET_NAME = f"{_NAME}(?: {_NAME}){{0,2}}"
_PARTICLE = "(?:(?:de la|de los|de las|del|des|du|de) )?"
# Do not match the first group of a phone number or IP address as a house number.
_HOUSE_NUMBER = r"\d{1,5}+(?![.-]\d| \d{3,4}[ .-]\d)[a-zA-Z]?"

# Street types by language. In German they are suffixes of the street name.
STREET_WORDS = {
    "en": "Street|Avenue|Road|Lane|Drive|Boulevard|Ave|Rd|Blvd",
    "fr": "[Rr]ue|avenue|boulevard|chemin|impasse|allée",
    "es": "Calle|Avenida|Plaza|Paseo",
    "de": "straße|strasse|gasse|allee|platz",
}

# If several patterns match at one position, the first takes precedence. Numbers are matched by
# format only, because a mistyped number with an invalid check digit is still PII.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    ),
    EntityPattern(
        "secret",
        rf"""{_SECRET_LABEL}["']? ?(?:= ?["']?|: ?(?:["']|(?=[^\s"']{{0,99}}\d)))""",
        r"""[^\s"']{5,}[\p{L}\p{N}]""",
    ),
    EntityPattern("secret", "AKIA", f"[A-Z0-9]{{16}}{_END}"),
    EntityPattern("secret", "AIza|gh[opsu]_|xox[abp]-|sk-|sk_live_", r"[\w-]{20,}"),
    EntityPattern("secret", "eyJ", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    EntityPattern(
        "secret",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s++",
        r"[A-Za-z0-9+/\r\n]{15,}[A-Za-z0-9+/]",
    ),
    EntityPattern(
        "iban", "", rf"[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{3,7}}(?: ?\d{{1,3}})?{_END}"
    ),
    EntityPattern(
        "card",
        "",
        rf"(?<!\d\.)\d{{4}}(?:(?:[ -]?\d{{4}}){{3}}|[ -]?\d{{6}}[ -]?\d{{5}}){_END}",
    ),
    EntityPattern("ssn", "", rf"\d{{3}}-\d\d-\d{{4}}{_END}"),
    EntityPattern("ipv4", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"),
    EntityPattern(
        "ipv6",
        "",
        f"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}){_END}",
    ),
    EntityPattern("mac", "", f"(?:[0-9A-Fa-f]{{2}}[:-]){{5}}[0-9A-Fa-f]{{2}}{_END}"),
    EntityPattern(
        "phone",
        r"(?:\+?1[ .-]?)?",
        rf"(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}{_END}",
    ),
    EntityPattern(
        "phone", r"\+(?:\d{1,3}[ .-]|\d)", r"\(?\d(?:[ .()-]{0,2}\d){6,12}(?!\d)"
    ),
    EntityPattern(
        "street",
        "",
        rf"{_HOUSE_NUMBER} {_STREET_NAME} (?:{STREET_WORDS['en']})(?!\p{{L}})",
    ),
    EntityPattern(
        "street",
        "",
        f"{_HOUSE_NUMBER},? (?:{STREET_WORDS['fr']}) {_PARTICLE}{_STREET_NAME}",
    ),
    EntityPattern(
        "street",
        "",
        f"(?:{STREET_WORDS['es']}) {_PARTICLE}{_STREET_NAME},? {_HOUSE_NUMBER}{_END}",
    ),
    EntityPattern(
        "street",
        "",
        rf"\p{{Lu}}\p{{Ll}}{{2,30}}(?:{STREET_WORDS['de']}) {_HOUSE_NUMBER}{_END}",
    ),
)
# These kinds are normalised by stripping separators, leaving only letters and digits.
GROUPED_KINDS = ("iban", "card", "ssn", "phone")
CASE_INSENSITIVE_KINDS = ("email", "ipv6", "mac")

_GIVEN_NAME = "|".join(get_names_by_kind(FEMALE) + get_names_by_kind(MALE))
_TITLE = "|".join(" ".join(TITLES.values()).split())
_ABBREVIATED_TITLE = "|".join(ABBREVIATED_TITLES.split())
# Match a person as a title plus a name, or a known given name plus a family name.
_BEFORE_FAMILY_NAME = rf"(?:(?:{_ABBREVIATED_TITLE})\.|{_TITLE}) (?:{_NAME} )?|(?:(?:{_GIVEN_NAME}) ){{1,2}}"
_TWO_CAPITALS = r"(?=\p{Lu}\p{Ll}{1,30}+\.?+ \p{Lu})"
_PERSON = rf"{_TWO_CAPITALS}(?<!\p{{L}})(?:{_BEFORE_FAMILY_NAME}){_NAME}"
# Every entity format has one of these near its start, so plain words are rejected early. Only
# keys can be purely alphabetic, and they are detected by prefix.
_ENTITY_INDICATOR = r"""[\d@%+_:="'(-]|\.[\p{L}\p{N}@.]| (?:[=:\d\p{Lu}]|del? )"""
_ENTITY_PREFILTER = (
    rf"(?<![A-Za-z0-9])(?=\p{{L}}{{0,64}}+(?:{_ENTITY_INDICATOR})|AKIA|AIza|eyJ)"
)
_ANY_ENTITY = f"{_ENTITY_PREFILTER}(?:{'|'.join(f'(?:{s.lead}){s.written}' for s in ENTITY_PATTERNS)})"
# A mention never starts in a word's trailing lowercase letters, unless they label a secret.
_WORD_ENDING = r"(?:\p{Ll}++[.,]?+\s(?![=:]))"
# Group 1 captures the text since the previous match. Skipping word endings keeps the search fast.
_TEXT_BEFORE_MENTION = rf"\G((?>{_WORD_ENDING}++|(?s:.))*?)"


def has_mentions(text: Column) -> Column:
    """Return whether `find_mentions` would find a mention in ``text``; false for null."""
    return text.rlike(f"{_TEXT_BEFORE_MENTION}(?:{_ANY_ENTITY}|{_PERSON})").eqNullSafe(
        True
    )


def find_mentions(texts: DataFrame) -> DataFrame:
    """Extract one row per mention from a DataFrame with ``key`` and ``text`` columns.

    The output has ``key``, ``index`` (the mention's ordinal in its text), ``kind``, ``lead``,
    ``written`` and ``value``. Once a person is detected in a text, every occurrence of any part of
    their name in that text is a mention.
    """
    with_names = texts.withColumn("names", _extract_name_parts(col("text")))
    regex = concat(
        lit(f"{_TEXT_BEFORE_MENTION}("), mention_pattern(col("names.part")), lit(")")
    )
    matches = regexp_extract_all("text", regex, 2)
    mention = col("mention")
    name_kind = get("names.kind", expr("int(array_position(names.part, mention)) - 1"))

    def add_pattern_branch(fallback: Column, pattern: EntityPattern) -> Column:
        anchored = f"^({pattern.lead})({pattern.written})$"
        parts = (regexp_extract(mention, anchored, group) for group in (1, 2))
        return when(
            mention.rlike(anchored), array(lit(pattern.kind), *parts)
        ).otherwise(fallback)

    fields = reduce(
        add_pattern_branch,
        reversed(ENTITY_PATTERNS),
        array(name_kind, lit(""), mention),
    )
    kind = col("kind")
    surface_form = col("written")
    normalised_value = (
        when(kind.isin(*GROUPED_KINDS), regexp_replace(surface_form, "[^A-Z0-9]", ""))
        .when(kind.isin(*CASE_INSENSITIVE_KINDS), lower(surface_form))
        .otherwise(surface_form)
    )
    return (
        with_names.select("key", "names", posexplode(matches).alias("index", "mention"))
        .withColumn("fields", fields)
        .selectExpr(
            "key", "index", "fields[0] kind", "fields[1] lead", "fields[2] written"
        )
        .withColumn("value", normalised_value)
    )


def split_on_mentions(text: Column, name_parts: Column) -> Column:
    """Split ``text`` into the segments around its mentions. May add a trailing empty segment."""
    regex = concat(
        lit(f"{_TEXT_BEFORE_MENTION}(?:"), mention_pattern(name_parts), lit(r"|\z)")
    )
    return regexp_extract_all(text, regex, 1)


def mention_pattern(name_parts: Column) -> Column:
    """Build a regex that matches any entity pattern or any of ``name_parts``."""
    # Sort descending so that a compound name is tried before its prefix.
    names = array_join(sort_array(array_distinct(name_parts), asc=False), "|")
    with_names = concat(
        lit(rf"{_ANY_ENTITY}|(?<!\p{{L}})(?:"), names, lit(r")(?!\p{L})")
    )
    return when(size(name_parts) > 0, with_names).otherwise(lit(_ANY_ENTITY))


def _extract_name_parts(text: Column) -> Column:
    """Return a (``part``, ``kind``) struct for each word of each person name in ``text``."""

    def parse_name(person: Column) -> Column:
        title = regexp_extract(person, rf"^({_TITLE})\.? ", 1)
        words = split(regexp_replace(person, rf"^({_TITLE})\.? ", ""), " ")

        def classify_word(word: Column) -> Column:
            kind = (
                when(word.isin(get_names_by_kind(FEMALE)), FEMALE)
                .when(word.isin(get_names_by_kind(MALE)), MALE)
                .when(person.endswith(word), FAMILY)
                .when(title.isin(TITLES[FEMALE].split()), FEMALE)
                .when(title.isin(TITLES[MALE].split()), MALE)
            )
            return struct(word.alias("part"), kind.otherwise(FAMILY).alias("kind"))

        return transform(words, classify_word)

    persons = array_distinct(
        regexp_extract_all(text, lit(f"{_TEXT_BEFORE_MENTION}({_PERSON})"), 2)
    )
    return flatten(transform(persons, parse_name))

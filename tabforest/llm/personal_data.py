"""PII detection patterns and format-preserving surrogate generators.

Everything here is a column expression. A *mention* is a PII value as it appears in the text. Its
*entity* is the normalized form shared by all its variants, such as the digits of a phone number.
"""

import hmac
import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain, pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforest.llm.columns import let
from tabforest.llm.person_names import (
    ACCENTED_VOWELS,
    GENDERED_SUFFIXES,
    GIVEN_NAMES,
    INTRODUCTIONS,
    LETTER_CLASSES,
    PARTICLES,
    STREET_COMPOUND_SUFFIXES,
    STREET_PREFIX_WORDS,
    STREET_SUFFIX_WORDS,
    TITLES,
)

_DIGITS = "0123456789"
_HEX_DIGITS = "0123456789abcdef"
_VOWELS = ACCENTED_VOWELS + "".join(vowels for vowels, _ in LETTER_CLASSES.values())


def _any_of(*alternatives: str) -> str:
    return f"(?:{'|'.join(alternatives)})"


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(_characters(text), func), "")


def _seeded_int(seed: Column, pos: Column | int, bound: Column | int) -> Column:
    """Return a deterministic integer in ``[0, bound)`` for the given seed and position."""
    return F.pmod(F.xxhash64(seed, F.lit(pos)), F.lit(bound)).cast("int")


def _seeded_choice(alphabet: Column, seed: Column, pos: Column) -> Column:
    def choose(letters: Column) -> Column:
        return F.substring(letters, _seeded_int(seed, pos, F.length(letters)) + 1, 1)

    return let(alphabet, choose)


def scrambled(text: Column, seed: Column) -> Column:
    """Scramble text, preserving character class (digit, vowel or consonant), script and case."""

    def replace(character: Column, pos: Column) -> Column:
        is_vowel = F.lit(_VOWELS).contains(F.lower(character))
        alphabet = F.when(character.rlike(r"\p{N}"), _DIGITS)
        alphabet = alphabet.when(~character.rlike(r"\p{L}"), character)
        for script, (vowels, consonants) in LETTER_CLASSES.items():
            letters = F.when(is_vowel, vowels).otherwise(consonants)
            alphabet = alphabet.when(character.rlike(rf"\p{{Is{script}}}"), letters)
        alphabet = alphabet.otherwise(string.ascii_lowercase)
        return _match_char_case(character, _seeded_choice(alphabet, seed, pos))

    return _map_characters(text, replace)


def _match_char_case(reference: Column, character: Column) -> Column:
    return let(
        character,
        lambda c: F.when(reference == F.lower(reference), c).otherwise(F.upper(c)),
    )


def _suffix_preserving_scrambler(
    suffix_pattern: str,
) -> Callable[[Column, Column], Column]:
    """Build a scrambler that preserves the longest suffix matching ``suffix_pattern``."""

    def scramble(entity: Column, seed: Column) -> Column:
        stem, suffix = (
            F.regexp_extract(entity, f"^(.{{2,}}?)({suffix_pattern}|)$", i)
            for i in (1, 2)
        )
        return F.concat(scrambled(stem, seed), suffix)

    return scramble


def _scramble_hex(text: Column, seed: Column) -> Column:
    def replace(character: Column, pos: Column) -> Column:
        return F.when(character == ":", ":").otherwise(
            _seeded_choice(F.lit(_HEX_DIGITS), seed, pos)
        )

    return _map_characters(text, replace)


def _generate_digits(count: Column, seed: Column) -> Column:
    positions = F.sequence(F.lit(1), count)
    return F.array_join(
        F.transform(positions, lambda i: _seeded_int(seed, i, 10).cast("string")), ""
    )


def _fake_secret(entity: Column, seed: Column) -> Column:
    is_hex = entity.rlike("^(?=.*[a-f])(?=.*[0-9])[0-9a-f]+$")
    return F.when(is_hex, _scramble_hex(entity, seed)).otherwise(
        scrambled(entity, seed)
    )


def _fake_private_key(entity: Column, seed: Column) -> Column:
    """Scramble a private key, preserving line breaks, including JSON-escaped ones."""
    return F.regexp_replace(scrambled(entity, seed), r"\\[a-z]", r"\\n")


def _fake_street_address(entity: Column, seed: Column) -> Column:
    """Replace the house number and street name, preserving the street type."""
    words = _any_of(*PARTICLES, *STREET_PREFIX_WORDS, *STREET_SUFFIX_WORDS).lower()
    preserved = (
        rf"(?:(?<!\p{{L}}){words}|{_any_of(*STREET_COMPOUND_SUFFIXES)})(?!\p{{L}})"
    )

    def replace(token: Column, pos: Column) -> Column:
        replacement = scrambled(token, F.xxhash64(seed, pos))
        return F.when(F.length(token) > 1, token).otherwise(replacement)

    tokens = F.transform(
        F.regexp_extract_all(entity, F.lit(f"{preserved}|."), 0), replace
    )
    return F.regexp_replace(F.array_join(tokens, ""), r"(?<!\d)0", "1")


def _fake_phone_or_ssn(entity: Column, seed: Column) -> Column:
    """Generate a phone number or SSN. Keep a leading 0, else start with 2-8 (valid for both)."""
    first_digit = F.when(entity.startswith("0"), 0).otherwise(
        2 + _seeded_int(seed, 0, 7)
    )
    return F.concat(
        first_digit.cast("string"), _generate_digits(F.length(entity) - 1, seed)
    )


def _with_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, pos: Column) -> Column:
        doubled = F.translate(digit, _DIGITS, "0246813579")
        return F.when(pos % 2 == 0, doubled).otherwise(digit).cast("int")

    weighted_digits = F.transform(_characters(F.reverse(digits)), weight_digit)
    total = F.aggregate(weighted_digits, F.lit(0), lambda acc, digit: acc + digit)
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _is_valid_card(entity: Column) -> Column:
    return entity == _with_luhn_digit(F.left(entity, F.length(entity) - 1))


def _fake_card(entity: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number with the same network digit and length."""
    digits = F.concat(
        F.substring(entity, 1, 1), _generate_digits(F.length(entity) - 2, seed)
    )
    return let(digits, _with_luhn_digit)


def _with_check_digits(country: Column, account: Column) -> Column:
    number = _map_characters(
        F.concat(account, country, F.lit("00")), lambda c, _: F.conv(c, 36, 10)
    )
    digits = _characters(number).cast("array<int>")
    remainder = F.aggregate(
        digits, F.lit(0), lambda acc, digit: (10 * acc + digit) % 97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)


def _is_valid_iban(entity: Column) -> Column:
    return entity == _with_check_digits(
        F.substring(entity, 1, 2), F.substr(entity, F.lit(5))
    )


def _fake_iban(entity: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and format."""
    country = F.substring(entity, 1, 2)
    account = scrambled(F.substr(entity, F.lit(5)), seed)
    return let(account, lambda bban: _with_check_digits(country, bban))


def _fake_ipv4(_: Column, seed: Column) -> Column:
    octets = [
        1 + _seeded_int(seed, 0, 223),
        *(_seeded_int(seed, i, 256) for i in (1, 2, 3)),
    ]
    return F.concat_ws(".", *(octet.cast("string") for octet in octets))


@dataclass(frozen=True)
class MentionFormat:
    """Functions to normalize a mention to its entity and apply its formatting to a surrogate."""

    entity_of: Callable[[Column], Column]
    dress: Callable[[Column, Column], Column]


def _strip_separators(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def _restore_separators(surrogate: Column, mention: Column) -> Column:
    def replace(character: Column, pos: Column) -> Column:
        replacement = F.substring(
            surrogate, F.length(_strip_separators(F.substring(mention, 1, pos + 1))), 1
        )
        return F.when(_strip_separators(character) == "", character).otherwise(
            replacement
        )

    extra_chars = F.substr(surrogate, F.length(_strip_separators(mention)) + 1)
    return F.concat(_map_characters(mention, replace), extra_chars)


def _restore_case(surrogate: Column, mention: Column) -> Column:
    def replace(character: Column, pos: Column) -> Column:
        return _match_char_case(
            F.substring(mention, F.least(pos + 1, F.length(mention)), 1), character
        )

    is_uppercase = (mention == F.upper(mention)) & (mention != F.lower(mention))
    return F.when(is_uppercase, F.upper(surrogate)).otherwise(
        _map_characters(surrogate, replace)
    )


VERBATIM = MentionFormat(lambda mention: mention, lambda surrogate, _: surrogate)
CASE_INSENSITIVE = MentionFormat(F.lower, _restore_case)
GROUPED = MentionFormat(_strip_separators, _restore_separators)
MENTION_FORMATS = (VERBATIM, CASE_INSENSITIVE, GROUPED)


@dataclass(frozen=True)
class PiiKind:
    """A PII type matched by ``pattern`` between ``lead`` and ``trail``, which are not replaced.

    ``invent`` generates a normalized surrogate from an entity and a seed. A match is ignored if its
    entity fails ``is_valid``, such as an order number with the same length as a card number.
    """

    name: str
    pattern: str
    spelling: MentionFormat
    invent: Callable[[Column, Column], Column]
    lead: str = ""
    trail: str = ""
    is_valid: Callable[[Column], Column] = F.isnotnull


_LETTER = r"A-Za-zÀ-ɏͰ-ӿ"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_NAME_WORD = r"(?:\p{Lu}['’]|\p{Lu}\p{Ll}{1,30}-?)?\p{Lu}\p{Ll}{1,30}(?!\p{L})"
_PARTICLES = f"(?:{_any_of(*PARTICLES)} ){{0,2}}"
_NEXT_NAME_WORD = rf"(?:\p{{Lu}}\. ?){{0,3}}{_PARTICLES}{_NAME_WORD}"
_HOUSE_NUMBER = r"(?!(?:19|20)\d\d\b)\d{1,5}[A-Da-d]?"
_PREFIXED_STREET = (
    rf"(?i){_any_of(*STREET_PREFIX_WORDS)}(?-i)(?: {_PARTICLES}{_NAME_WORD}){{1,3}}"
)

# If several patterns match at the same position, the first takes precedence.
PATTERN_KINDS = (
    PiiKind(
        "email",
        rf"[{_LETTER}0-9][{_LETTER}0-9._%+-]{{0,63}}+@"
        rf"(?:[{_LETTER}0-9-]{{1,63}}+\.){{1,8}}[{_LETTER}]{{2,24}}",
        CASE_INSENSITIVE,
        _suffix_preserving_scrambler(r"\.[^.]+"),
    ),
    PiiKind(
        "secret",
        r"""(?=[^\s"']{0,64}\w\w)[^\s"']{5,4096}[A-Za-z0-9=!#$%*]""",
        VERBATIM,
        _fake_secret,
        lead=r"""(?i:password|passwd|pwd|secret|token|(?:api|access)[_-]?key)["']? ?"""
        r"""(?:= ?["']?|: ?["']|: ?(?=\S{0,64}\d))""",
    ),
    PiiKind(
        "secret",
        r"(?=[^\s/@]{0,64}[A-Za-z0-9]{2})[^\s/@]{3,256}",
        VERBATIM,
        _fake_secret,
        lead=r"//[^\s:/@]{0,64}:",
        trail="@",
    ),
    PiiKind(
        "access_key",
        r"(?<![A-Z])(?=[\w-]{0,64}\d)(?=[\w-]{0,64}[A-Za-z0-9]{12})[\w-]{19,256}[A-Za-z0-9]"
        "|[A-Za-z0-9]{16,256}",
        VERBATIM,
        scrambled,
        lead="AIza|AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|sk-(?:proj-)?|sk_live_|xox[abprs]-",
    ),
    PiiKind(
        "bearer_token",
        r"(?=[\w.~+/-]{0,64}\d)[\w.~+/-]{15,4096}\w",
        VERBATIM,
        _fake_secret,
        lead=r"Bearer |(?=eyJ[\w-]{8,1024}+\.eyJ)",
    ),
    PiiKind(
        "private_key",
        r"[A-Za-z0-9+/]{40}[A-Za-z0-9+/=\\\r\n]{0,16384}(?<![\r\n])",
        VERBATIM,
        _fake_private_key,
        lead=r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:\s{1,8}|\\n)",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
        GROUPED,
        _fake_iban,
        is_valid=_is_valid_iban,
    ),
    PiiKind(
        "card",
        r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{4,5}",
        GROUPED,
        _fake_card,
        is_valid=_is_valid_card,
    ),
    PiiKind(
        "ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)", VERBATIM, _fake_ipv4
    ),
    PiiKind(
        "ipv6",
        f"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}}",
        CASE_INSENSITIVE,
        _scramble_hex,
    ),
    PiiKind(
        "mac_address",
        "[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}",
        CASE_INSENSITIVE,
        _scramble_hex,
    ),
    PiiKind("social_security", r"\d{3}-\d\d-\d{4}", GROUPED, _fake_phone_or_ssn),
    PiiKind(
        "phone",
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|(?<=\+\d{1,3}[ .-]?)(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}"
        r"|0[1-9](?:(?:[ .]\d\d){4}|\d \d{4} \d{4}|\d\d \d{3} \d{4}|\d{1,3}[ /]\d{6,8})",
        GROUPED,
        _fake_phone_or_ssn,
        lead=r"(?:\+(?:\d{1,3}[ .-]|[17]|\d\d))?",
    ),
    PiiKind(
        "street_address",
        rf"(?=\d){_HOUSE_NUMBER}"
        rf"(?:(?: {_NAME_WORD}){{1,3}} {_any_of(*STREET_SUFFIX_WORDS)}|,? {_PREFIXED_STREET})"
        rf"|(?:\p{{Lu}}\p{{Ll}}{{2,30}}{_any_of(*STREET_COMPOUND_SUFFIXES)}|{_PREFIXED_STREET},?)"
        f" {_HOUSE_NUMBER}",
        CASE_INSENSITIVE,
        _fake_street_address,
    ),
)

_WORD_START = r"(?=\p{Lu})(?<!\p{L})"
_GIVEN_NAME = f"{_any_of(*chain(*GIVEN_NAMES.values()))} "
_TITLE = rf"{_any_of(*TITLES)}\.? "
_AFTER_INTRODUCTION = rf"(?<=(?<!\p{{L}})(?iu:{_any_of(*INTRODUCTIONS)}) )"
_PERSON = (
    rf"{_WORD_START}(?:(?:{_TITLE}){{1,3}}+|(?={_GIVEN_NAME}{_NEXT_NAME_WORD})"
    rf"|(?<=\p{{Ll}} ){_AFTER_INTRODUCTION})"
    rf"((?:{_GIVEN_NAME}){{0,2}}{_NEXT_NAME_WORD}(?: (?!{_TITLE}){_NEXT_NAME_WORD})?)"
)
NAME = PiiKind(
    "name",
    _NAME_WORD,
    CASE_INSENSITIVE,
    _suffix_preserving_scrambler("|".join(GENDERED_SUFFIXES)),
)
PII_KINDS = (*PATTERN_KINDS, NAME)


def given_name_surrogates(key: bytes) -> dict[str, str]:
    """Map known given names to surrogates by a keyed cyclic permutation per script and gender."""
    surrogates = {}
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            map(str.lower, names), key=lambda n: hmac.digest(key, n.encode(), "sha256")
        )
        surrogates.update(pairwise([*cycle, cycle[0]]))
    return surrogates


def mentions(text: Column) -> Column:
    """Extract PII mentions in order, each with ``kind``, ``mention`` and the preceding gap's size.

    A person is detected by a title, an introduction or a known given name followed by capitalised
    words, with optional initials and particles between them. Every occurrence of these words, even
    in uppercase, then counts as a mention, so a standalone surname later on is also detected.

    A match that fails validation has a null kind. Returns null if the text has no matches.
    """
    alternatives = (
        f"(?:{kind.lead})(?:{kind.pattern})(?={kind.trail})" for kind in PATTERN_KINDS
    )
    base_pattern = f"(?<![A-Za-z0-9]){_any_of(*alternatives)}(?![A-Za-z0-9])"

    def build_pattern(names: Column) -> Column:
        extended_pattern = F.concat(
            F.lit(f"{base_pattern}|{_WORD_START}(?:"), names, F.lit(r")(?!\p{L})")
        )
        return F.when(names == "", base_pattern).otherwise(extended_pattern)

    def find_mentions(pattern: Column) -> Column:
        def parse_matches(matches: Column) -> Column:
            gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
            return F.when(
                F.size(matches) > 0, F.zip_with(gaps, matches, _parse_mention)
            )

        return let(F.regexp_extract_all(text, pattern, 0), parse_matches)

    full_names = F.array_join(F.regexp_extract_all(text, F.lit(_PERSON), 1), " ")
    words = F.array_distinct(F.regexp_extract_all(full_names, F.lit(_NAME_WORD), 0))
    # Sort descending so that a compound name is matched before its prefix.
    variants = F.transform(
        F.sort_array(words, asc=False), lambda w: F.array(w, F.upper(w))
    )
    return let(
        let(F.array_join(F.flatten(variants), "|"), build_pattern), find_mentions
    )


def _parse_mention(gap: Column, match: Column) -> Column:
    def parse_as(kind: PiiKind) -> Column:
        anchored_pattern = f"^({kind.lead})(?:{kind.pattern})$"
        lead = F.regexp_extract(match, anchored_pattern, 1)
        name = F.when(kind.is_valid(kind.spelling.entity_of(match)), kind.name)
        return F.when(match.rlike(anchored_pattern), F.array(name, lead))

    def to_struct(kind_and_lead: Column) -> Column:
        preceding_text = F.concat(gap, kind_and_lead[1])
        return F.struct(
            kind_and_lead[0].alias("kind"),
            F.substr(match, F.length(kind_and_lead[1]) + 1).alias("mention"),
            F.length(preceding_text).alias("gap_chars"),
            F.octet_length(preceding_text).alias("gap_bytes"),
        )

    return let(
        F.coalesce(*map(parse_as, PATTERN_KINDS), F.lit([NAME.name, ""])), to_struct
    )


def _dispatch_by_format(
    kind: Column, build_expr: Callable[[MentionFormat], Column]
) -> Column:
    def has_format(fmt: MentionFormat) -> Column:
        return kind.isin([k.name for k in PII_KINDS if k.spelling is fmt])

    return F.coalesce(
        *(F.when(has_format(fmt), build_expr(fmt)) for fmt in MENTION_FORMATS)
    )


def entity_of(kind: Column, mention: Column) -> Column:
    """Normalize a mention to the canonical form shared by all its variants."""
    return _dispatch_by_format(kind, lambda fmt: fmt.entity_of(mention))


def generate_surrogate(kind: Column, entity: Column, seed: Column) -> Column:
    """Generate a deterministic surrogate for an entity of the given kind."""
    return F.coalesce(
        *(F.when(kind == k.name, k.invent(entity, seed)) for k in PII_KINDS)
    )


def format_surrogate(kind: Column, surrogate: Column, mention: Column) -> Column:
    """Apply the mention's separators or case to a surrogate."""
    return _dispatch_by_format(kind, lambda fmt: fmt.dress(surrogate, mention))

"""Regex patterns for PII and secrets, and column expressions that generate format-preserving surrogates."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_join,
    array_min,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    decode,
    element_at,
    encode,
    get,
    least,
    left,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from formcast.llm.names import (
    CHARACTER_CLASSES,
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    STREET_WORDS,
    TITLES,
)


class EntityType(NamedTuple):
    """Regex definition of an entity type. `lead` matches a context prefix that is left unchanged.

    For `grouped` types, only letters and digits identify the entity; separators are ignored.
    """

    value: str
    lead: str = ""
    grouped: bool = False


_WORD_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]{1,4}+"
_HEX_BYTE = "[0-9A-Fa-f]{2}"
# Require a full first group containing a digit to avoid matching scoped names such as `face::add`.
_SHORT_IPV6 = (
    rf"(?=[A-Fa-f]{{0,3}}\d)[0-9A-Fa-f]{{4}}:(?:{_HEX}:){{0,5}}(?::{_HEX}){{1,6}}"
)
_CAPITALISED_WORD = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}{1,40}+"
# Published formats of cloud, repository and chat keys, and of JSON Web Tokens.
_ACCESS_KEYS = (
    "A[KS]IA[0-9A-Z]{16}",
    r"AIza[\w-]{35}",
    "gh[oprsu]_[0-9A-Za-z]{36}",
    "xox[abprs]-[0-9A-Za-z-]{20,}+",
    r"eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+",
)

# If several types match at the same position, the first takes precedence.
ENTITY_TYPES = {
    "email": EntityType(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+"
    ),
    "secret": EntityType(
        r"(?=[^\s\d\"']{0,255}+\d)\w(?:[\w.+/~-]|[!#$%&*@^](?=\w)){5,255}(?<=\w)[\w+/-]*+",
        lead=r"(?i:password|passwd|secret|token|(?:api|access|private)[_-]?key)[\"']? ?[:=] ?[\"']?",
    ),
    "access_key": EntityType(f"(?:{'|'.join(_ACCESS_KEYS)}){_WORD_END}"),
    "iban": EntityType(
        rf"[A-Z]{{2}}\d\d(?: ?[0-9A-Z]{{4}})(?: ?\d[0-9A-Z]{{3}}){{2,6}}(?: ?\d{{1,3}})?{_WORD_END}",
        grouped=True,
    ),
    "ipv6": EntityType(f"(?:(?:{_HEX}:){{7}}{_HEX}|{_SHORT_IPV6}){_WORD_END}"),
    "mac_address": EntityType(
        f"(?:(?:{_HEX_BYTE}:){{5}}|(?:{_HEX_BYTE}-){{5}}){_HEX_BYTE}{_WORD_END}"
    ),
    "ipv4": EntityType(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"),
    "card": EntityType(
        r"(?<!\d\.)(?:\d{13,19}+|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
        + _WORD_END,
        grouped=True,
    ),
    "national_id": EntityType(r"\d{3}-\d\d-\d{4}(?!-?\d)", grouped=True),
    "phone": EntityType(
        r"(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14})(?!\d)",
        grouped=True,
    ),
    "street_address": EntityType(
        rf"\d{{1,5}}+[A-Z]? (?:{_CAPITALISED_WORD} ){{1,3}}(?:{'|'.join(STREET_WORDS)}){_WORD_END}"
    ),
}

_WORD_START = r"(?<![\p{L}\p{N}])"
_STRUCTURED_ALTERNATIVES = "|".join(
    spec.lead + spec.value for spec in ENTITY_TYPES.values()
)
# This lookahead rejects most prose words early, which avoids trying every entity pattern on them.
_NO_PLAIN_WORD = r"(?!\p{L}++[.,]?\s\p{L})(?=[\p{L}\p{N}+(])"
STRUCTURED_PATTERN = f"{_WORD_START}{_NO_PLAIN_WORD}(?:{_STRUCTURED_ALTERNATIVES})"

ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_NAME_PREFIX = (
    rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}|(?:{'|'.join(ALL_GIVEN_NAMES)})[ -]"
)
_FULL_NAME = rf"(?:{_NAME_PREFIX}){_CAPITALISED_WORD}(?:[ -]{_CAPITALISED_WORD}){{0,2}}"
_NAME_LOOKAHEAD = r"(?=\p{Lu}\p{Ll}++\.?[ -]\p{Lu})"
PERSON_PATTERN = f"{_NAME_LOOKAHEAD}{_WORD_START}{_FULL_NAME}{_WORD_END}"


def entity_pattern(text: Column) -> Column:
    """Build a regex for all structured types and each word of the names in `text`, as is or uppercased."""
    person_names = array_join(regexp_extract_all(text, lit(PERSON_PATTERN), 0), " ")
    words = array_except(split(person_names, "[ .-]+"), lit(["", *TITLES]))
    name_variants = concat_ws("|", words, upper(array_join(words, "|")))
    combined_pattern = concat(
        lit(f"{STRUCTURED_PATTERN}|{_WORD_START}(?:"),
        name_variants,
        lit(f"){_WORD_END}"),
    )
    return when(size(words) > 0, combined_pattern).otherwise(lit(STRUCTURED_PATTERN))


def classify_mention(mention: Column) -> Column:
    """Return the entity type of a mention matched by `entity_pattern`."""
    structured_cases = [
        when(mention.rlike(f"^(?:{spec.lead}{spec.value})$"), name)
        for name, spec in ENTITY_TYPES.items()
    ]
    is_given_name = lower(mention).isin([name.lower() for name in ALL_GIVEN_NAMES])
    return coalesce(
        *structured_cases, when(is_given_name, "given_name"), lit("surname")
    )


def extract_context_prefix(entity_type: Column, mention: Column) -> Column:
    prefixes = [
        when(entity_type == name, regexp_extract(mention, spec.lead, 0))
        for name, spec in ENTITY_TYPES.items()
        if spec.lead
    ]
    return coalesce(*prefixes, lit(""))


def normalize_entity(entity_type: Column, value: Column) -> Column:
    """Return the canonical form of an entity value."""
    return (
        when(_is_grouped(entity_type), regexp_replace(value, "[^0-9A-Z+]", ""))
        .when(entity_type.isin("secret", "access_key"), value)
        .otherwise(lower(value))
    )


def format_surrogate(entity_type: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators and capitalization of `value` to a normalized surrogate."""

    def substitute_char(char: Column, position: Column) -> Column:
        surrogate_position = length(
            normalize_entity(entity_type, left(value, position + 1))
        )
        return when(
            char.rlike("[0-9A-Z+]"), surrogate.substr(surrogate_position, lit(1))
        ).otherwise(char)

    def match_case(char: Column, position: Column) -> Column:
        original_char = value.substr(least(position + 1, length(value)), lit(1))
        return when(original_char != lower(original_char), upper(char)).otherwise(char)

    overflow = substr(surrogate, length(normalize_entity(entity_type, value)) + 1)
    return when(
        _is_grouped(entity_type),
        concat(_map_characters(value, substitute_char), overflow),
    ).otherwise(_map_characters(surrogate, match_case))


def generate_surrogate(
    entity_type: Column, normalized: Column, key: Column, seed: Column
) -> Column:
    """Generate a surrogate of the same entity type and format, determined by `seed`.

    Non-identifying parts are preserved: calling codes, card prefixes, country codes, top-level domains
    and street suffixes. Check digits are valid, and an email domain always maps to the same surrogate.
    Given names are permuted within their script and gender, in a cycle determined by `key`.
    """

    def randomize_middle(
        pattern: str, text: Column = normalized, random_seed: Column = seed
    ) -> Column:
        """Randomize the second capture group of `pattern` in `text`, preserving the first and third."""
        prefix, middle, suffix = (
            regexp_extract(text, f"^{pattern}$", group) for group in (1, 2, 3)
        )
        return concat(prefix, _randomize_characters(middle, random_seed), suffix)

    local_part = substring_index(normalized, "@", 1)
    domain = substring_index(normalized, "@", -1)
    octets = transform(
        split(normalized, r"\."),
        lambda octet, position: _random_octet(length(octet), seed, position),
    )
    surrogates = {
        "email": concat_ws(
            "@",
            _randomize_characters(local_part, seed),
            randomize_middle(r"()(.*)(\..*)", domain, keyed_hash(key, domain)),
        ),
        "access_key": randomize_middle("(.{4})(.*)()"),
        "iban": _with_iban_check(randomize_middle("(.{4})(.*)()")),
        "ipv4": array_join(octets, "."),
        "card": _with_luhn_check(randomize_middle("(.)(.*)().")),
        # Calling codes have one digit in zones 1 and 7, and at least two elsewhere.
        "phone": randomize_middle(r"(\+[17]|\+..|)(.*)()"),
        "street_address": randomize_middle("()(.*)( .*)"),
        "given_name": _next_given_name(normalized, key),
        "surname": randomize_middle(f"()(.+?)({'|'.join(GENDERED_ENDINGS)}|)"),
    }
    return coalesce(
        *(
            when(entity_type == name, surrogate)
            for name, surrogate in surrogates.items()
        ),
        _randomize_characters(normalized, seed),
    )


def keyed_hash(key: Column, *parts: Column) -> Column:
    """Compute a keyed SHA-256 digest of `parts`, nested to prevent length-extension attacks."""
    return sha2(concat(key, sha2(concat_ws("\n", key, *parts), 256)), 256)


def _is_grouped(entity_type: Column) -> Column:
    return entity_type.isin(
        [name for name, spec in ENTITY_TYPES.items() if spec.grouped]
    )


def _map_characters(text: Column, func) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _randomize_characters(text: Column, seed: Column) -> Column:
    """Randomize each character within its class, preserving case. Hexadecimal text stays hexadecimal."""

    def sample_from_classes(classes: tuple[str, ...]) -> Column:
        cased_classes = lit([*classes, *map(str.upper, classes)])

        def sample_char(char: Column, position: Column) -> Column:
            char_class = get(
                F.filter(cased_classes, lambda members: contains(members, char)), 0
            )
            index = pmod(xxhash64(seed, position), length(char_class)).cast("int")
            return coalesce(
                char_class.substr(index + 1, lit(1)),
                _random_nearby_letter(char, seed, position),
            )

        return _map_characters(text, sample_char)

    is_hex = text.rlike("^(?=.{8}|.*::)[0-9A-Fa-f:-]+$")
    return when(
        is_hex, sample_from_classes((CHARACTER_CLASSES[0], "abcdef"))
    ).otherwise(sample_from_classes(CHARACTER_CLASSES))


def _random_nearby_letter(char: Column, seed: Column, position: Column) -> Column:
    """Replace an unclassified letter with one from its 16-code-point range, usually of the same script."""
    hex_code = F.hex(encode(char, "UTF-16BE"))
    last_digit = F.hex(pmod(xxhash64(seed, position), lit(16)))
    candidate = decode(
        unhex(concat(left(hex_code, length(hex_code) - 1), last_digit)), "UTF-16BE"
    )
    return when(
        char.rlike(r"\p{L}") & candidate.rlike(r"\p{L}"), left(lower(candidate), lit(1))
    ).otherwise(char)


def _random_octet(n_digits: Column, seed: Column, position: Column) -> Column:
    low, high = (
        element_at(lit(bounds), n_digits) for bounds in ([0, 10, 100], [10, 100, 256])
    )
    return (low + pmod(xxhash64(seed, position), high - low)).cast("string")


def _with_luhn_check(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    total = aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return concat(digits, pmod(-total, lit(10)))


def _with_iban_check(iban: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        return concat(remainder, conv(char, 36, 10)).cast("int") % 97

    rotated = concat(regexp_replace(iban, "^(..)..(.*)", "$2$1"), lit("00"))
    check_digits = 98 - aggregate(split(rotated, ""), lit(0), update_mod97)
    return overlay(iban, lpad(check_digits, 2, "0"), 3)


def _next_given_name(given_name: Column, key: Column) -> Column:
    pools = array(
        *(split(lit(" ".join(names).lower()), " ") for names in GIVEN_NAMES.values())
    )
    pool = get(F.filter(pools, lambda names: array_contains(names, given_name)), 0)
    current_hash = keyed_hash(key, given_name)

    def cyclic_sort_key(name: Column) -> Column:
        return struct(
            (keyed_hash(key, name) <= current_hash).alias("wraps"),
            keyed_hash(key, name).alias("lot"),
            name.alias("name"),
        )

    return array_min(transform(pool, cyclic_sort_key))["name"]

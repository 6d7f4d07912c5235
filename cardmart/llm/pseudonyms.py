"""Format-preserving pseudonymization of PII, using only built-in Spark functions.

Each value is matched by regex, validated, and encoded as mixed-radix digits. A keyed Feistel network
encrypts the digits, and the result is rendered in the original format. A pseudonym is therefore valid
and the same length as its original, and the mapping is consistent across documents, collision-free,
and reversible with the key. The transformation requires no shuffle.
"""

import string
from collections.abc import Callable, Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    length,
    lit,
    overlay,
    pmod,
    position,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    zip_with,
)

from cardmart.session import repartition_small_scan

# Encrypts or decrypts an array of digits, given an array of their radixes.
Cipher = Callable[[Column, Column], Column]

# Regex for each PII type. If a value matches several patterns, the first takes precedence.
PII_PATTERNS = {
    "email": r"[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ipv4": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": r"\d{4}[-/]\d{2}[-/]\d{2}|\d{2}[-/.]\d{2}[-/.]\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,5}[ .-]?\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}(?:[ .-]\d{1,8}){2,5}"
    ),
}

_CIPHER_ROUNDS = 10
# The 73,049 days from 1900 to 2099 map exactly onto two mixed-radix digits (17 * 4297).
_EPOCH_DATE = date(1900, 1, 1)
_DAY_RADIXES = (17, 4297)
_ALPHABET = string.digits + string.ascii_lowercase + string.ascii_uppercase


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = tuple(PII_PATTERNS),
    month_first: bool = False,
) -> DataFrame:
    """Replace PII and return ``doc_id``, ``text``, ``n_replaced`` and ``pseudonyms`` per input row.

    - ``card``: must pass the Luhn check and start with 2 to 6. The first digit is preserved.
    - ``ssn``: must be an issuable US Social Security number.
    - ``ipv4``: four octets up to 255 without leading zeros. Each octet's digit count is preserved.
    - ``date``: must fall in 1900 to 2099. A date maps to the same pseudonym in every format.
      Year-last dates are parsed as day-first unless ``month_first`` is set.
    - ``phone``: must have 8 to 15 digits. The country code is preserved.
    - ``email``: letters and digits in the local part are replaced within their character class.

    Values that fail validation are left unchanged. Null text stays null and has no pseudonyms. As
    with any permutation, a value may map to itself by chance. The key appears in the query plan,
    so treat event logs as being as sensitive as the key.
    """
    return _replace_pii(docs, key, kinds, month_first, direction=1)


def depseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Collection[str] = tuple(PII_PATTERNS),
    month_first: bool = False,
) -> DataFrame:
    """Reverse ``pseudonymize`` given the same arguments, returning ``doc_id`` and the original ``text``."""
    return _replace_pii(docs, key, kinds, month_first, direction=-1).select(
        "doc_id", "text"
    )


def feistel(
    key: str, tweak: str, direction: int, digits: Column, radixes: Column
) -> Column:
    """Encrypt an array of digits with a Feistel network, or decrypt it if ``direction`` is -1.

    The two halves are the digits at even and odd indices. Each round adds a keyed hash of one
    half to the digits of the other, modulo their radixes, so every digit stays in range.
    """

    def apply_round(state: Column, round_index: Column) -> Column:
        other_half = F.filter(
            state, lambda _, index: (index + round_index) % 2 == 1
        ).cast("string")

        def shift_digit(digit: Column, index: Column) -> Column:
            message = concat_ws("|", lit(tweak), round_index, index, other_half)
            mac = sha2(concat(lit(key), sha2(concat(lit(key), message), 256)), 256)
            shift = conv(substring(mac, 1, 15), 16, 10).cast("bigint")
            shifted = pmod(digit + direction * shift, radixes[index]).cast("int")
            return when((index + round_index) % 2 == 0, shifted).otherwise(digit)

        return transform(state, shift_digit)

    return aggregate(
        lit(list(range(_CIPHER_ROUNDS))[::direction]),
        digits.cast("array<int>"),
        apply_round,
    )


def _replace_pii(
    docs: DataFrame, key: str, kinds: Collection[str], month_first: bool, direction: int
) -> DataFrame:
    if not key or not kinds or not set(kinds) <= PII_PATTERNS.keys():
        raise ValueError(f"give a key and some of the kinds {', '.join(PII_PATTERNS)}")
    regex_by_kind = {
        kind: regex for kind, regex in PII_PATTERNS.items() if kind in kinds
    }
    handlers = {
        "email": _cipher_email,
        "card": _cipher_card,
        "ssn": _cipher_ssn,
        "ipv4": _cipher_ipv4,
        "date": partial(_cipher_date, month_first),
        "phone": _cipher_phone,
    }

    def build_replacement(value: Column) -> Column:
        cases = (
            when(
                value.rlike(f"^(?:{regex})$"),
                struct(
                    lit(kind).alias("kind"),
                    handlers[kind](value, partial(feistel, key, kind, direction)).alias(
                        "value"
                    ),
                ),
            )
            for kind, regex in regex_by_kind.items()
        )
        return coalesce(*cases)

    # The lookarounds reject matches that are part of a longer word or number.
    pattern = rf"(?<!\w)(?<!\d[./-])(?:{'|'.join(regex_by_kind.values())})(?:(?=T\d)|(?!\w|[./-]\d))"
    matches_df = (
        repartition_small_scan(docs.select("doc_id", col("text").cast("string")))
        .withColumn("old", regexp_extract_all("text", lit(pattern), 0))
        .withColumn("new", transform(coalesce("old", array()), build_replacement))
    )
    replacements = zip_with("new", "old", lambda new, old: coalesce(new["value"], old))
    segments = zip_with(
        split("text", pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    pseudonyms = F.filter("new", lambda new: new["value"].isNotNull())
    text = when(size(pseudonyms) > 0, array_join(segments, "")).otherwise(col("text"))
    return matches_df.select(
        "doc_id",
        text.alias("text"),
        size(pseudonyms).alias("n_replaced"),
        pseudonyms.alias("pseudonyms"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated only once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _extract_integers(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _cipher_alphanumerics(value: Column, cipher: Cipher) -> Column:
    """Apply the cipher to digits, lowercase and uppercase letters, preserving each character's class."""

    def apply_cipher(codes: Column) -> Column:
        offsets = transform(
            codes, lambda c: when(c < 10, 0).when(c < 36, 10).otherwise(36)
        )
        radixes = transform(codes, lambda code: when(code < 10, 10).otherwise(26))
        digits = cipher(
            zip_with(codes, offsets, lambda code, offset: code - offset), radixes
        )
        new_chars = zip_with(
            digits,
            offsets,
            lambda digit, offset: substring(lit(_ALPHABET), offset + digit + 1, 1),
        )
        separators = split(value, r"\p{Alnum}")
        return array_join(
            zip_with(separators, new_chars, lambda a, b: concat_ws("", a, b)), ""
        )

    chars = regexp_extract_all(value, lit(r"\p{Alnum}"), 0)
    return _let(
        transform(chars, lambda char: position(char, lit(_ALPHABET)) - 1), apply_cipher
    )


def _cipher_email(value: Column, cipher: Cipher) -> Column:
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(_cipher_alphanumerics(local_part, cipher), lit("@"), domain)


def _cipher_phone(value: Column, cipher: Cipher) -> Column:
    country_code = regexp_extract(value, r"^\+(?:\d{1,3}(?=\D)|\d)", 0)
    number = substr(value, length(country_code) + 1)
    is_valid = regexp_count(value, lit(r"\d")).between(8, 15)
    return when(is_valid, concat(country_code, _cipher_alphanumerics(number, cipher)))


def _append_luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(reverse(_extract_integers(payload, r"\d")), weight_digit)
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _cipher_card(value: Column, cipher: Cipher) -> Column:
    network = substring(value, 1, 1)
    body = substring(value, 2, length(value) - 2)
    is_valid = network.between("2", "6") & (
        _append_luhn_digit(concat(network, body)) == value
    )
    return when(
        is_valid,
        _let(concat(network, _cipher_alphanumerics(body, cipher)), _append_luhn_digit),
    )


def _cipher_ssn(value: Column, cipher: Cipher) -> Column:
    """Apply the cipher within valid SSN ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (
        _extract_integers(value, r"\d+")[index] for index in range(3)
    )
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(new_digits: Column) -> Column:
        new_area = new_digits[0] + 1 + (new_digits[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, new_digits[1] + 1, new_digits[2] + 1
        )

    is_valid = ~value.rlike("^(?:000|666|9)|-00-|-0000$")
    return when(is_valid, _let(cipher(digits, lit([898, 99, 9999])), format_ssn))


def _cipher_ipv4(value: Column, cipher: Cipher) -> Column:
    def apply_cipher(octets: Column) -> Column:
        offsets = transform(
            octets, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100)
        )
        radixes = transform(
            octets, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
        )
        digits = cipher(
            zip_with(octets, offsets, lambda n, offset: n - offset), radixes
        )
        is_valid = (array_max(octets) <= 255) & (format_ipv4(octets) == value)
        return when(
            is_valid,
            format_ipv4(zip_with(digits, offsets, lambda n, offset: n + offset)),
        )

    def format_ipv4(octets: Column) -> Column:
        return array_join(octets.cast("array<string>"), ".")

    return _let(_extract_integers(value, r"\d+"), apply_cipher)


def _cipher_date(month_first: bool, value: Column, cipher: Cipher) -> Column:
    year_first = value.rlike(r"^\d{4}")
    month_pos, day_pos = (1, 4) if month_first else (4, 1)
    field_positions = {
        "yyyy": when(year_first, 1).otherwise(7),
        "MM": when(year_first, 6).otherwise(month_pos),
        "dd": when(year_first, 9).otherwise(day_pos),
    }
    iso_date = concat_ws(
        "-", *(substring(value, pos, len(fmt)) for fmt, pos in field_positions.items())
    )
    high_radix, low_radix = _DAY_RADIXES

    def format_date(new_digits: Column) -> Column:
        new_iso_date = date_add(
            lit(_EPOCH_DATE), new_digits[0] * low_radix + new_digits[1]
        ).cast("string")
        parts = zip(
            (split(new_iso_date, "-")[index] for index in range(3)),
            field_positions.values(),
        )
        return reduce(lambda text, part: overlay(text, *part), parts, value)

    def apply_cipher(days: Column) -> Column:
        digits = cipher(
            array(floor(days / low_radix), days % low_radix),
            lit([high_radix, low_radix]),
        )
        return when(
            days.between(0, high_radix * low_radix - 1), _let(digits, format_date)
        )

    return _let(datediff(iso_date.try_cast("date"), lit(_EPOCH_DATE)), apply_cipher)

"""PII formats: how each is detected, validated, encoded as digits and decoded back to text."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase
from string import digits as decimal_digits
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from resaleworks.llm.columns import let, named_struct

# Every PII value contains or is adjacent to one of these, so lines without a match are skipped.
PII_PREFILTER_PATTERN = "[0-9@=:_]|A[KS]IA"
# A match must not be part of a word, or of a longer number with dots or dashes.
LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9][.-])"
RIGHT_BOUNDARY = r"(?![0-9A-Za-z]|[.-][0-9])"
# A secret with no known prefix must be assigned to a credential-like name, or be long quoted hex.
SECRET_ASSIGNMENT_CONTEXT = (
    r"""(?<=(?i:token|secret|key|password)["']? {0,3}[=:] {0,3}["']?)"""
)
QUOTED_HEX_CONTEXT = r'(?<=")(?=\p{XDigit}{32,512}")'

# Each character is replaced within its own range; the second set keeps hex values valid hex.
ALPHANUMERIC_RANGES = (decimal_digits, ascii_lowercase)
HEX_PRESERVING_RANGES = (decimal_digits, ascii_lowercase[:6], ascii_lowercase[6:])

# The 73,049 days from 1900 to 2099, factored into two radices.
BASE_DATE = "1900-01-01"
DAY_RADICES = (17, 4297)


class PiiFormat(NamedTuple):
    """One textual format for a kind of PII.

    `read` encodes a valid value as an array of (digit, radix). `write` takes the original value
    and any digits within those radices, and returns a valid value that encodes to those digits.
    """

    kind: str
    shape: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    before: str = LEFT_BOUNDARY
    after: str = RIGHT_BOUNDARY


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of `pattern` in `text` with the n-th replacement."""
    segments = F.split(text, pattern)
    replacement_strings = replacements.cast("array<string>")
    return F.array_join(
        F.zip_with(
            segments,
            replacement_strings,
            lambda segment, new: F.concat_ws("", segment, new),
        ),
        "",
    )


def _digit_with_radix(digit: Column, radix: Column | int) -> Column:
    return named_struct(digit=digit.cast("int"), radix=F.lit(radix).cast("int"))


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _extract_alphanumerics(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("[0-9A-Za-z]"), 0)


def _encode_character(character: Column, char_ranges: Sequence[str]) -> Column:
    code = F.ascii(character).bitwiseOR(ord("a") - ord("A"))
    return F.coalesce(
        *[
            F.when(
                code <= ord(chars[-1]),
                _digit_with_radix(code - ord(chars[0]), len(chars)),
            )
            for chars in char_ranges
        ]
    )


def _alphanumeric_format(
    kind: str,
    pattern: str,
    groups_pattern: str,
    char_ranges: Sequence[str],
    **lookarounds: str,
) -> PiiFormat:
    """Build a format that replaces alphanumerics in the second of three groups in `groups_pattern`."""

    def extract_group(value: Column, index: int) -> Column:
        return F.regexp_extract(value, f"^{groups_pattern}$", index)

    def read(value: Column) -> Column:
        return F.transform(
            _extract_alphanumerics(extract_group(value, 2)),
            lambda c: _encode_character(c, char_ranges),
        )

    def write(value: Column, digits: Column) -> Column:
        new_chars = F.zip_with(
            _extract_alphanumerics(extract_group(value, 2)),
            digits,
            lambda char, digit: F.char(
                F.ascii(char) - _encode_character(char, char_ranges)["digit"] + digit
            ),
        )
        middle = replace_matches(extract_group(value, 2), "[0-9A-Za-z]", new_chars)
        return F.concat(extract_group(value, 1), middle, extract_group(value, 3))

    return PiiFormat(kind, pattern, read, write, **lookarounds)


def _luhn_remainder(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        F.reverse(digits),
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10


def _card_format() -> PiiFormat:
    """Build the card format, which keeps the leading industry digit and recomputes the check digit."""

    def read(value: Column) -> Column:
        return F.transform(
            _extract_numbers(value, "(?!^)[0-9](?!$)"),
            lambda digit: _digit_with_radix(digit, 10),
        )

    def write(value: Column, digits: Column) -> Column:
        payload = F.concat(_extract_numbers(value, "^[0-9]"), digits)
        check_digit = F.pmod(-_luhn_remainder(F.concat(payload, F.lit([0]))), 10)
        return replace_matches(value, "[0-9]", F.concat(payload, F.array(check_digit)))

    pattern = (
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    )
    return PiiFormat(
        "card",
        pattern,
        read,
        write,
        lambda value: _luhn_remainder(_extract_numbers(value)) == 0,
    )


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    return F.aggregate(_extract_alphanumerics(rotated), F.lit(0), update_remainder)


def _iban_format() -> PiiFormat:
    """Build the IBAN format, which keeps the country code and recomputes the check digits."""
    pattern = r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
    base_format = _alphanumeric_format(
        "iban", pattern, "(.{4})(.*)()", ALPHANUMERIC_RANGES
    )

    def recompute_check_digits(value: Column) -> Column:
        check_digits = 98 - _iban_remainder(F.overlay(value, F.lit("00"), 3))
        return F.overlay(value, F.lpad(check_digits.cast("string"), 2, "0"), 3)

    return base_format._replace(
        write=lambda value, digits: let(
            base_format.write(value, digits), recompute_check_digits
        ),
        is_valid=lambda value: recompute_check_digits(value) == value,
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 format, which preserves the number of digits in each octet."""

    def lower_bound(octet: Column) -> Column:
        return F.when(octet >= 100, 100).when(octet >= 10, 10).otherwise(0)

    def read(value: Column) -> Column:
        def encode_octet(octet: Column) -> Column:
            radix = F.when(octet >= 100, 156).when(octet >= 10, 90).otherwise(10)
            return _digit_with_radix(octet - lower_bound(octet), radix)

        return F.transform(_extract_numbers(value, "[0-9]+"), encode_octet)

    def write(value: Column, digits: Column) -> Column:
        octets = F.zip_with(
            _extract_numbers(value, "[0-9]+"),
            digits,
            lambda octet, digit: lower_bound(octet) + digit,
        )
        return replace_matches(value, "[0-9]+", octets)

    pattern = r"(?:0|[1-9]\d{0,2})(?:\.(?:0|[1-9]\d{0,2})){3}"
    return PiiFormat(
        "ip",
        pattern,
        read,
        write,
        lambda v: F.array_max(_extract_numbers(v, "[0-9]+")) <= 255,
    )


def _ipv6_format() -> PiiFormat:
    """Build the format for global or link-local IPv6 addresses with at least three groups.

    The first group identifies the address scope and is preserved.
    """
    pattern = r"(?:[23]\p{XDigit}{3}|[Ff][Ee]80)(?:::?\p{XDigit}{1,4}){2,7}"

    def is_valid(value: Column) -> Column:
        is_compressed = F.regexp_count(value, F.lit(r"\p{XDigit}+")) < 8
        return F.regexp_count(value, F.lit("::")) == is_compressed.cast("int")

    return _alphanumeric_format(
        "ip", pattern, "(.{4})(.*)()", HEX_PRESERVING_RANGES
    )._replace(is_valid=is_valid)


def _mac_address_format() -> PiiFormat:
    """Build the MAC format: six bytes, excluding longer sequences such as key fingerprints."""
    return _alphanumeric_format(
        "mac",
        r"\p{XDigit}{2}(?::\p{XDigit}{2}){5}",
        "()(.*)()",
        HEX_PRESERVING_RANGES,
        before=LEFT_BOUNDARY + r"(?<!\b\p{XDigit}{2}:)",
        after=RIGHT_BOUNDARY + r"(?!:\p{XDigit})",
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format: every part is nonzero, and the area number is below 900 and not 666."""

    def read(value: Column) -> Column:
        area, group, serial = (_extract_numbers(value, "[0-9]+")[i] for i in range(3))
        area = area - F.when(area > 666, 2).otherwise(1)
        return F.array(
            _digit_with_radix(area, 898),
            _digit_with_radix(group - 1, 99),
            _digit_with_radix(serial - 1, 9999),
        )

    def write(_: Column, digits: Column) -> Column:
        area = digits[0] + F.when(digits[0] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)

    def is_valid(value: Column) -> Column:
        return ~value.rlike("^(?:000|666|9)|-00-|-0000$")

    return PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", read, write, is_valid)


def _date_format(pattern: str, to_iso: str, from_iso: str) -> PiiFormat:
    """Build a date format. A given date gets the same pseudonym in every notation."""
    high_radix, low_radix = DAY_RADICES

    def to_day_offset(value: Column) -> Column:
        parsed = F.regexp_replace(value, r"(\d+)\D(\d+)\D(\d+)", to_iso).try_cast(
            "date"
        )
        return F.datediff(parsed, F.lit(BASE_DATE).cast("date"))

    def read(value: Column) -> Column:
        return F.array(
            _digit_with_radix(F.floor(to_day_offset(value) / low_radix), high_radix),
            _digit_with_radix(to_day_offset(value) % low_radix, low_radix),
        )

    def write(_: Column, digits: Column) -> Column:
        new_date = F.date_add(
            F.lit(BASE_DATE).cast("date"), digits[0] * low_radix + digits[1]
        )
        return F.regexp_replace(new_date.cast("string"), r"(\d+)-(\d+)-(\d+)", from_iso)

    return PiiFormat(
        "date",
        pattern,
        read,
        write,
        lambda value: to_day_offset(value).between(0, high_radix * low_radix - 1),
    )


# Order matters: the first format that matches a value is used.
PII_FORMATS = (
    _alphanumeric_format(
        "email",
        r"[\p{L}0-9._%+-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        r"()(.*)(\.[A-Za-z]+)",
        ALPHANUMERIC_RANGES,
        before=r"(?<![0-9A-Za-z])",
        after="",
    ),
    _card_format(),
    _iban_format(),
    _ipv4_format(),
    _ipv6_format(),
    _mac_address_format(),
    _ssn_format(),
    _date_format(r"\d{4}-\d{2}-\d{2}", "$1-$2-$3", "$1-$2-$3"),
    _date_format(r"\d{4}/\d{2}/\d{2}", "$1-$2-$3", "$1/$2/$3"),
    _date_format(r"\d{2}\.\d{2}\.\d{4}", "$3-$2-$1", "$3.$2.$1"),
    _date_format(r"\d{2}/\d{2}/\d{4}", "$3-$1-$2", "$2/$3/$1"),
    # North American numbers have the same pseudonym with and without their country code.
    _alphanumeric_format(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}"
        r"|\+1 ?\d{3} ?\d{3}[ -]?\d{4}",
        r"(.*?)((?:\d\D*){10})()",
        ALPHANUMERIC_RANGES,
    ),
    _alphanumeric_format(
        "phone",
        r"\+[2-9](?:[ .()-]{0,2}\d){7,14}",
        r"(\+(?:\d\D*){3})(.*)()",
        ALPHANUMERIC_RANGES,
    ),
    _alphanumeric_format(
        "secret",
        r"A[KS]IA[0-9A-Z]{16}|(?:gh[pousr]|[sr]k_live)_[0-9A-Za-z]{20,255}",
        r"(A[KS]IA|.*_)(.*)()",
        HEX_PRESERVING_RANGES,
    ),
    _alphanumeric_format(
        "secret",
        r"[\w+/-]{16,}",
        "()(.*)()",
        HEX_PRESERVING_RANGES,
        before=rf"""(?<=["'=: ])(?=[\w+/-]{{16}})(?:{SECRET_ASSIGNMENT_CONTEXT}|{QUOTED_HEX_CONTEXT})""",
        after="",
    ),
)

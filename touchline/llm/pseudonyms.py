"""Format-preserving pseudonymisation of PII using only Spark SQL functions.

A regex finds candidates and each format validates its own matches. A valid value is parsed into a
mixed-radix digit vector, and a keyed Feistel network permutes all vectors with those radices. The
result is rendered as another valid value of the same format. The mapping depends only on the key
and the value, so pseudonyms are consistent across documents without a lookup table or a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_FEISTEL_ROUNDS = 12


@dataclass(frozen=True)
class PiiFormat:
    """Rules to match, parse and render one PII format. All fields after ``pattern`` are SQL.

    The expressions may reference ``value`` (the matched text) and ``plain`` (its ASCII letters and
    digits). ``written`` renders the output and may also reference the permuted ``digits``. Values
    are permuted independently if they differ in ``kind``, ``radices`` or ``tweak`` (the part left
    in cleartext).
    """

    kind: str
    pattern: str
    digits: str
    radices: str
    written: str
    is_valid: str = "true"
    tweak: str = "''"


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _split_characters(text: str) -> str:
    return f"regexp_extract_all({text}, '.', 0)"


def _split_digits(text: str) -> str:
    return f"CAST({_split_characters(text)} AS array<int>)"


def _restore_separators(replacement: str) -> str:
    """Build SQL that replaces the letters and digits of ``value``, preserving its separators."""
    separators = "split(value, '[A-Za-z0-9]', -1)"
    return f"array_join(zip_with({separators}, {_split_characters(replacement)}, (a, b) -> concat_ws('', a, b)), '')"


def _with_boundaries(pattern: str, separators: str) -> str:
    """Add lookarounds that reject matches inside a longer run of separated digits."""
    return rf"(?<!\d[{separators}])(?:{pattern})(?![{separators}]\d)"


def _case_by_character_class(character: str, digit: int, upper: int, lower: int) -> str:
    return f"IF({character} <= '9', {digit}, IF({character} <= 'Z', {upper}, {lower}))"


def _alphanumeric_sql(text: str) -> tuple[str, str, str]:
    """Build SQL for the digits, radices and output text, preserving each character's class."""
    base_code = _case_by_character_class("c", ord("0"), ord("A"), ord("a"))
    characters = _split_characters(text)
    return (
        f"transform({characters}, c -> ascii(c) - {base_code})",
        f"transform({characters}, c -> {_case_by_character_class('c', 10, 26, 26)})",
        f"array_join(zip_with({characters}, digits, (c, digit) -> char({base_code} + digit)), '')",
    )


def _card_format() -> PiiFormat:
    """Build the payment card format: keep the leading network digit, recompute the Luhn digit."""

    def append_check_digit(payload: str) -> str:
        luhn_term = "(d, i) -> IF(i % 2 = 0, 2 * d - IF(d > 4, 9, 0), d)"
        terms = f"transform(reverse({_split_digits('payload')}), {luhn_term})"
        total = f"aggregate({terms}, 0, (a, b) -> a + b)"
        return _let("payload", payload, f"concat(payload, pmod(-{total}, 10))")

    grouped_pattern = r"\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    return PiiFormat(
        "card",
        _with_boundaries(rf"\d{{13,19}}|{grouped_pattern}", ".-"),
        digits=_split_digits("substr(plain, 2, length(plain) - 2)"),
        radices="array_repeat(10, length(plain) - 2)",
        written=_restore_separators(
            append_check_digit("concat(left(plain, 1), array_join(digits, ''))")
        ),
        is_valid=f"plain RLIKE '^[2-6]' AND plain = {append_check_digit('left(plain, length(plain) - 1)')}",
        tweak="left(plain, 1)",
    )


def _iban_format() -> PiiFormat:
    """Build the IBAN format: keep the country code, recompute the two mod-97 check digits."""

    def build_iban(account: str) -> str:
        mod97_step = (
            "(rest, c) -> (rest * IF(c <= '9', 10, 100) + int(conv(c, 36, 10))) % 97"
        )
        remainder = f"aggregate({_split_characters('concat(account, left(plain, 2))')}, 0, {mod97_step}) * 100 % 97"
        iban = f"format_string('%s%02d%s', left(plain, 2), 98 - {remainder}, account)"
        return _let("account", account, iban)

    digits, radices, new_account = _alphanumeric_sql("substr(plain, 5)")
    grouped_pattern = r" [A-Z\d]{4}(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: (?=[A-Z]{0,2}\d)[A-Z\d]{1,3})?"
    return PiiFormat(
        "iban",
        rf"[A-Z]{{2}}\d\d(?:[A-Z\d]{{11,30}}|{grouped_pattern})",
        digits,
        radices,
        written=_restore_separators(build_iban(new_account)),
        is_valid=f"plain = {build_iban('substr(plain, 5)')}",
        tweak="left(plain, 2)",
    )


def _email_format() -> PiiFormat:
    """Build the email format: replace only the ASCII letters and digits of the local part."""
    local_part = "regexp_replace(substring_index(value, '@', 1), '[^A-Za-z0-9]', '')"
    digits, radices, new_local_part = _alphanumeric_sql(local_part)
    return PiiFormat(
        "email",
        r"[A-Za-z\d][\w.%+\x{C0}-\x{24F}-]{0,63}+@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        digits,
        radices,
        written=_restore_separators(f"overlay(plain PLACING {new_local_part} FROM 1)"),
        tweak="lower(substring_index(value, '@', -1))",
    )


def _phone_format(pattern: str, prefix_length: str) -> PiiFormat:
    """Build a phone number format that preserves the first ``prefix_length`` digits."""
    return PiiFormat(
        "phone",
        _with_boundaries(pattern, ".-"),
        digits=_split_digits(f"substr(plain, {prefix_length} + 1)"),
        radices=f"array_repeat(10, length(plain) - {prefix_length})",
        written=_restore_separators(
            f"concat(left(plain, {prefix_length}), array_join(digits, ''))"
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format: areas 001 to 899 except 666, groups from 01, serials from 0001."""
    area = "int(left(plain, 3))"
    new_area = "digits[0] + IF(digits[0] < 665, 1, 2)"
    return PiiFormat(
        "ssn",
        _with_boundaries(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", "-"),
        digits=f"array({area} - IF({area} < 666, 1, 2), "
        "int(substr(plain, 4, 2)) - 1, int(right(plain, 4)) - 1)",
        radices="array(898, 99, 9999)",
        written=f"format_string('%03d-%02d-%04d', {new_area}, digits[1] + 1, digits[2] + 1)",
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 format. Each octet keeps its width: 0 to 9, 10 to 99, or 100 to 255."""
    octet_pattern = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    octets = "split(value, '[.]')"
    lower_bound = "array(0, 10, 100)[length(octet) - 1]"
    return PiiFormat(
        "ip",
        _with_boundaries(rf"{octet_pattern}(?:\.{octet_pattern}){{3}}", "."),
        digits=f"transform({octets}, octet -> int(octet) - {lower_bound})",
        radices=f"transform({octets}, octet -> array(10, 90, 156)[length(octet) - 1])",
        written=f"array_join(zip_with({octets}, digits, (octet, digit) -> {lower_bound} + digit), '.')",
    )


def _date_format(pattern: str, date_format: str) -> PiiFormat:
    """Build a format for dates from 1900 to 2099, a range of exactly 17 * 4,297 days."""
    day_offset = f"datediff(try_to_date(value, '{date_format}'), DATE '1900-01-01')"
    new_date = "date_add(DATE '1900-01-01', digits[0] * 4297 + digits[1])"
    return PiiFormat(
        "date",
        pattern,
        digits=f"array(int({day_offset} DIV 4297), {day_offset} % 4297)",
        radices="array(17, 4297)",
        written=f"date_format({new_date}, '{date_format}')",
        is_valid=f"{day_offset} BETWEEN 0 AND 17 * 4297 - 1",
    )


_MONTH_PATTERN = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Order matters: the first format that matches and validates a value is used.
PII_FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _phone_format(
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        "(length(plain) - 10)",
    ),
    _phone_format(r"\+[1-9](?:[ .()-]{0,2}\d){7,14}", "IF(plain RLIKE '^[17]', 1, 2)"),
    _ssn_format(),
    _ipv4_format(),
    _date_format(_with_boundaries(r"\d{4}-\d\d-\d\d", "-"), "yyyy-MM-dd"),
    _date_format(_with_boundaries(r"\d\d\.\d\d\.\d{4}", "."), "dd.MM.yyyy"),
    _date_format(_with_boundaries(r"\d\d/\d\d/\d{4}", "/"), "MM/dd/yyyy"),
    _date_format(_with_boundaries(r"\d\d/\d\d/\d{4}", "/"), "dd/MM/yyyy"),
    _date_format(rf"\d\d? {_MONTH_PATTERN} \d{{4}}", "d MMMM yyyy"),
    _date_format(rf"{_MONTH_PATTERN} \d\d?, \d{{4}}", "MMMM d, yyyy"),
)


def _feistel_sql(key: str, inverse: bool) -> str:
    """Build SQL for a Feistel network over ``found.digits``, split into even and odd positions.

    Each round adds a keyed SHA-256 digest of one half to the other half, digit by digit. The
    inverse subtracts the digests in reverse round order.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    rounds = f"sequence(0, {_FEISTEL_ROUNDS - 1})"
    sign = "-" if inverse else "+"
    other_half = "filter(state, (digit, place) -> place % 2 != step % 2)"
    digest = (
        "sha2(concat_ws('|', found.kind, found.tweak, array_join(found.radices, ','), step, "
        f"array_join({other_half}, ','), '{key_digest}'), 256)"
    )
    new_digit = f"int(pmod(digit {sign} shiftright(xxhash64(digest, place), 1), found.radices[place]))"
    next_state = f"transform(state, (digit, place) -> IF(place % 2 = step % 2, {new_digit}, digit))"
    round_order = f"reverse({rounds})" if inverse else rounds
    return f"aggregate({round_order}, found.digits, (state, step) -> {_let('digest', digest, next_state)})"


def _replacement_sql(formats: Sequence[PiiFormat], key: str, inverse: bool) -> str:
    """Build SQL for a struct of ``kind`` and new ``value``; ``kind`` is null if not replaced."""
    parse_cases = " ".join(
        f"WHEN value RLIKE r'^(?:{fmt.pattern})$' AND {fmt.is_valid} THEN struct("
        f"{index} AS number, '{fmt.kind}' AS kind, {fmt.tweak} AS tweak, "
        f"{fmt.digits} AS digits, {fmt.radices} AS radices)"
        for index, fmt in enumerate(formats)
    )
    render_cases = " ".join(
        f"WHEN {index} THEN {fmt.written}" for index, fmt in enumerate(formats)
    )
    replacement = _let(
        "digits", _feistel_sql(key, inverse), f"CASE found.number {render_cases} END"
    )
    result = (
        f"struct(found.kind AS kind, IF(found IS NULL, value, {replacement}) AS value)"
    )
    alphanumerics = "regexp_replace(value, '[^A-Za-z0-9]', '')"
    return _let(
        "plain", alphanumerics, _let("found", f"CASE {parse_cases} END", result)
    )


def _replace_pii(
    column: str, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    if not key:
        raise ValueError("Pseudonyms need a key")
    alternatives = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    pattern = rf"r'(?<![A-Za-z\d])(?:{alternatives})(?:(?![A-Za-z\d])|(?=T\d\d:))'"
    replacement = _replacement_sql(formats, key, inverse)
    replaced_matches = (
        f"transform(regexp_extract_all(original, {pattern}, 0), value -> {replacement})"
    )
    unmatched_parts = f"split(original, {pattern}, -1)"
    new_text = f"array_join(zip_with({unmatched_parts}, hits, (gap, hit) -> concat_ws('', gap, hit.value)), '')"
    result = (
        f"struct(IF(size(hits) > 0, {new_text}, original) AS text, "
        "coalesce(filter(hits, hit -> hit.kind IS NOT NULL), array()) AS pseudonyms)"
    )
    quoted_column = "`" + column.replace("`", "``") + "`"
    return F.expr(
        _let("original", quoted_column, _let("hits", replaced_matches, result))
    )


def pseudonymise_text(
    column: str, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Replace PII, returning a struct of ``text`` and its ``pseudonyms`` (``kind``, ``value``).

    Candidates that fail validation are left unchanged, as is all other text. Null or empty text
    passes through with no pseudonyms. Rows are processed independently; no other column is read.

    A value maps to the same pseudonym regardless of separators, case or date format. As with any
    random permutation, about one value of each shape maps to itself. A digest of the key appears
    in the query plan, so protect event logs as carefully as the key.
    """
    return _replace_pii(column, key, formats, inverse=False)


def restore_text(
    column: str, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Reverse ``pseudonymise_text`` using the same key.

    Two cases do not round-trip: a day's leading zero before a month name, and a day-first
    date with slashes whose pseudonym also parses as month-first.
    """
    return _replace_pii(column, key, formats, inverse=True)["text"]

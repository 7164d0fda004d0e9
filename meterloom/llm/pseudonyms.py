"""Format-preserving pseudonymization of PII, using only Spark built-in functions.

Each value is encoded as a mixed-radix array of symbols, encrypted with a keyed Feistel network, and decoded back to
its original format. Pseudonyms are therefore valid values themselves, distinct values never collide, and equal values
map to the same pseudonym across documents without a lookup table.
"""

import hashlib
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_repeat,
    array_size,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    zip_with,
)

from meterloom.llm.documents import unwrap_documents, wrap_documents

# Dates are parsed with the first matching format.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "dd/MM/yyyy",
    "d MMMM yyyy",
    "MMMM d, yyyy",
    "d.M.yyyy",
    "d/M/yyyy",
    "MM/dd/yyyy",
    "M/d/yyyy",
)

_FEISTEL_ROUNDS = 10
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_PII_PATTERNS = {
    "email": r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d(?:[ -]?\d){7,14}",
    "card": r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": rf"\d{{4}}[/-]\d\d[/-]\d\d|\d\d?[./]\d\d?[./]\d{{4}}|\d\d? {_MONTH} \d{{4}}|{_MONTH} \d\d?, \d{{4}}",
}
PII_KINDS = tuple(_PII_PATTERNS)
# A match must not be part of a word or a longer dotted number, but may be followed by a time of day.
_CANDIDATE_PATTERN = rf"(?<![\p{{L}}\d])(?<!\d\.)(?:{'|'.join(_PII_PATTERNS.values())})(?:(?=T\d\d:)|(?![\p{{L}}\d]|\.\d))"
# The years 1900 to 2099 span 73,049 days, exactly the product of these two radices.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)

# Takes symbols, their radices and a tweak that selects one of many independent permutations.
_PermuteFn = Callable[[Column, Column, Column], Column]


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add an ``n_<kind>`` replacement count for each of ``PII_KINDS``.

    - ``email``: replaces ASCII letters and digits before the ``@``; preserves case, punctuation and domain.
    - ``phone``: replaces the last ten digits, so a number maps consistently with or without its country code.
    - ``card``: must pass the Luhn check, as does its pseudonym. Preserves the first digit.
    - ``ssn``: must be an issuable number, as is its pseudonym.
    - ``ip``: four octets without leading zeros; each keeps its number of digits.
    - ``date``: a valid date from 1900 to 2099 in one of ``DATE_FORMATS``; maps consistently across formats.

    Values that fail validation are left unchanged. No shuffle is needed. Null and empty texts pass through with counts
    of 0, and long texts are not truncated. Duplicate rows get identical results, and existing output columns are
    overwritten. A hash of ``key`` appears in the query plan, so treat plans and event logs as confidential.
    """
    return _rewrite_pii(docs, key, 1)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key.

    This is lossless except for dates in the last four ``DATE_FORMATS``, whose pseudonyms may match an earlier format.
    """
    return _rewrite_pii(docs, key, -1)


def _rewrite_pii(docs: DataFrame, key: str, direction: int) -> DataFrame:
    if not key:
        raise ValueError("The key must not be empty.")
    rewriters = {
        "email": _rewrite_email,
        "phone": _rewrite_phone,
        "card": _rewrite_card,
        "ssn": _rewrite_ssn,
        "ip": _rewrite_ip,
        "date": _rewrite_date,
    }

    def classify_and_rewrite(value: Column) -> Column:
        case_expr = F
        for kind, pattern in _PII_PATTERNS.items():
            permute = partial(
                _feistel_permute,
                hashlib.sha256(f"{kind}:{key}".encode()).hexdigest(),
                direction,
            )
            outcome = struct(
                lit(kind).alias("kind"),
                rewriters[kind](value, permute).alias("pseudonym"),
            )
            case_expr = case_expr.when(value.rlike(f"^(?:{pattern})$"), outcome)
        return struct(value.alias("value"), case_expr.alias("outcome"))

    def count_replacements(kind: str) -> Column:
        replaced = F.filter(
            "found.outcome", lambda x: (x["kind"] == kind) & x["pseudonym"].isNotNull()
        )
        return coalesce(array_size(replaced), lit(0))

    wrapped_df = wrap_documents(
        docs,
        transform(
            regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0), classify_and_rewrite
        ).alias("found"),
    )
    replacements = transform(
        "found", lambda x: coalesce(x["outcome"]["pseudonym"], x["value"])
    )
    text = col("row.text")
    text = when(
        array_size("found") > 0,
        _replace_matches(text, _CANDIDATE_PATTERN, replacements),
    ).otherwise(text)
    return unwrap_documents(
        wrapped_df,
        text=text,
        **{f"n_{kind}": count_replacements(kind) for kind in PII_KINDS},
    )


def _feistel_permute(
    key: str, direction: int, symbols: Column, radices: Column, tweak: Column
) -> Column:
    """Apply a Feistel network that alternately shifts the even- and odd-indexed symbols by a hash of the other half."""

    def apply_round(moduli: Column, state: Column, round_idx: Column) -> Column:
        def shift_symbol(seed: Column, symbol: Column, i: Column) -> Column:
            shift = conv(
                substring(sha2(concat_ws("|", seed, i), 256), 1, 12), 16, 10
            ).cast("long")
            shifted = pmod(symbol + direction * shift, moduli[i]).cast("int")
            return when((i + round_idx) % 2 == 0, shifted).otherwise(symbol)

        fixed_half = F.filter(state, lambda _, i: (i + round_idx) % 2 == 1)
        round_seed = concat_ws(
            "|",
            lit(key),
            tweak,
            moduli.cast("string"),
            round_idx,
            fixed_half.cast("string"),
        )
        return _evaluate_once(
            round_seed,
            lambda seed: transform(
                state, lambda symbol, i: shift_symbol(seed, symbol, i)
            ),
        )

    rounds = lit(list(range(_FEISTEL_ROUNDS))[::direction])
    initial_state = symbols.cast("array<int>")
    return _evaluate_once(
        radices,
        lambda moduli: aggregate(
            rounds,
            initial_state,
            lambda state, round_idx: apply_round(moduli, state, round_idx),
        ),
    )


def _rewrite_email(value: Column, permute: _PermuteFn) -> Column:
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    chars = regexp_extract_all(local_part, lit("[A-Za-z0-9]"), 0)
    ascii_offsets = transform(
        chars,
        lambda c: when(c <= "9", ord("0")).when(c <= "Z", ord("A")).otherwise(ord("a")),
    )
    symbols = zip_with(chars, ascii_offsets, lambda c, offset: F.ascii(c) - offset)
    permuted = permute(
        symbols,
        transform(chars, lambda c: when(c <= "9", 10).otherwise(26)),
        lower(domain),
    )
    new_chars = zip_with(
        permuted, ascii_offsets, lambda symbol, offset: char(symbol + offset)
    )
    return concat(
        _replace_matches(local_part, "[A-Za-z0-9]", new_chars), lit("@"), domain
    )


def _rewrite_phone(value: Column, permute: _PermuteFn) -> Column:
    def rewrite(digits: Column) -> Column:
        prefix_len = greatest(size(digits) - 10, value.startswith("+").cast("int"))
        national_len = size(digits) - prefix_len
        national_digits = permute(
            F.slice(digits, prefix_len + 1, national_len),
            array_repeat(lit(10), national_len),
            lit(""),
        )
        return _replace_matches(
            value, r"\d", concat(F.slice(digits, 1, prefix_len), national_digits)
        )

    return _evaluate_once(_extract_numbers(value, r"\d"), rewrite)


def _rewrite_card(value: Column, permute: _PermuteFn) -> Column:
    def append_check_digit(payload: Column) -> Column:
        return array_append(
            payload, pmod(-_luhn_sum(array_append(payload, 0)), lit(10))
        )

    def rewrite(digits: Column) -> Column:
        account_len = size(digits) - 2
        account_digits = permute(
            F.slice(digits, 2, account_len),
            array_repeat(lit(10), account_len),
            digits[0],
        )
        new_digits = _evaluate_once(
            concat(F.slice(digits, 1, 1), account_digits), append_check_digit
        )
        return when(
            _luhn_sum(digits) % 10 == 0, _replace_matches(value, r"\d", new_digits)
        )

    return _evaluate_once(_extract_numbers(value, r"\d"), rewrite)


def _rewrite_ssn(value: Column, permute: _PermuteFn) -> Column:
    # No part can be all zeros, and area numbers 666 and 900-999 are never issued.
    is_valid = value.rlike(r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)")
    area, group, serial = (_extract_numbers(value, r"\d+")[i] for i in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    return when(
        is_valid,
        _evaluate_once(permute(symbols, lit([898, 99, 9999]), lit("")), format_ssn),
    )


def _rewrite_ip(value: Column, permute: _PermuteFn) -> Column:
    def rewrite(octets: Column) -> Column:
        offsets = transform(
            octets,
            lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        permuted = permute(
            zip_with(octets, offsets, lambda octet, offset: octet - offset),
            radices,
            lit(""),
        )
        new_ip = _replace_matches(
            value,
            r"\d+",
            zip_with(permuted, offsets, lambda symbol, offset: symbol + offset),
        )
        return when((array_max(octets) <= 255) & ~value.rlike(r"\b0\d"), new_ip)

    return _evaluate_once(_extract_numbers(value, r"\d+"), rewrite)


def _rewrite_date(value: Column, permute: _PermuteFn) -> Column:
    epoch, (high_radix, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def format_date(parsed_dates: Column, date: Column) -> Column:
        branches = (
            (parsed_dates[i].isNotNull(), date_format(date, fmt))
            for i, fmt in enumerate(DATE_FORMATS)
        )
        return reduce(lambda case_expr, branch: case_expr.when(*branch), branches, F)

    def rewrite(parsed_dates: Column) -> Column:
        day_offset = datediff(get(array_compact(parsed_dates), 0), epoch)
        permuted = permute(
            array(floor(day_offset / low_radix), day_offset % low_radix),
            lit([high_radix, low_radix]),
            lit(""),
        )
        new_date = _evaluate_once(
            permuted, lambda parts: date_add(epoch, parts[0] * low_radix + parts[1])
        )
        return when(
            day_offset.between(0, high_radix * low_radix - 1),
            _evaluate_once(new_date, lambda date: format_date(parsed_dates, date)),
        )

    return _evaluate_once(
        array(*(try_to_date(value, fmt) for fmt in DATE_FORMATS)), rewrite
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    return aggregate(
        transform(reverse(digits), weight_digit), lit(0), lambda acc, x: acc + x
    )


def _extract_numbers(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of ``pattern`` in ``text`` with the n-th replacement."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    return array_join(segments, "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return transform(array(value), func)[0]

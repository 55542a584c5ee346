"""Format-preserving pseudonymisation of PII, using only native Spark expressions.

A single regex finds candidates. Each PII type then validates its matches, parses the identifying part as a mixed-radix
number, and writes a number back in the same format, with valid check digits. In between, a keyed Feistel network
permutes the number. Equal values get equal pseudonyms in every document, regardless of spacing or surrounding text.
Distinct values in the same format get distinct pseudonyms, and no lookup table is stored or shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    decode,
    element_at,
    expr,
    floor,
    format_string,
    least,
    left,
    lit,
    lower,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from jamhouse.llm.expressions import let, find_all
from jamhouse.llm.feistel import permute
from jamhouse.llm.notations import (
    ALPHABETS,
    IBAN_COUNTRIES,
    MONTHS,
    TELEPHONE_COUNTRIES,
    UNSPACED_SCRIPTS,
)

# Dates are permuted within one 400-year calendar cycle, whose 146,097 days factor as 189 x 773.
FIRST_DAY = date(1800, 1, 1)
DAY_RADICES = (189, 773)
# Maximum number of trailing telephone digits treated as PII.
NATIONAL_DIGITS = 10
# Each PII type accepts over half of all numbers, so cycle walking fails with probability below 2^-48.
_MAX_CYCLE_WALK_STEPS = 48
# Unicode noncharacters. No pattern matches across the _FENCE delimiter. Any _MARK in the input is escaped while
# the delimiters are in place.
_MARK = "\ufdd0"
_FENCE = "\ufdd0\ufdd1"
_ESCAPED_MARK = "\ufdd0\ufdd2"

_SHORT_MONTHS = [month[:3] for month in MONTHS]
_MONTH_PATTERN = f"(?:{'|'.join([*MONTHS, 'Sept', *_SHORT_MONTHS])})"
_ORDINAL_PATTERN = "(?:st|nd|rd|th)"
_COUNTRY_CODE_PATTERN = f"(?:{'|'.join(code for codes in TELEPHONE_COUNTRIES.values() for code in codes.split())})"


@dataclass(frozen=True)
class PiiType:
    """Defines how one type of PII is matched, parsed and rewritten.

    ``read`` parses a match into a mixed-radix number, or null if it is invalid. ``write`` substitutes new digits.
    Digits rejected by ``refuses`` are permuted again (cycle walking), which gives a permutation of the accepted values.
    """

    name: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    refuses: Callable[[Column], Column] | None = None


def pseudonymise(
    docs: DataFrame, key: str, *, restore: bool = False, day_first: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymised ``text``, ``n_replaced``, and a replacement count per PII type.

    Matches that fail validation, such as 31 February or 16 digits with a wrong check digit, are left unchanged. Null
    and empty texts are returned as is with counts of 0, and long texts are never truncated. ``doc_id`` is passed
    through even if it is null or duplicated, other columns are ignored, and empty input returns no rows.

    03/04/1984 is in March, or with ``day_first`` in April; 03.04.1984 is always in April. A date that is only valid in
    the opposite field order maps to another such date. With ``restore``, the same key and field order recover the
    original values. A restored date has the same value, but may gain or lose a leading zero or a month abbreviation.

    The key is part of the query plan, so keep plans and event logs as secret as the key.
    """
    pii_types = _build_pii_types(day_first)
    combined_pattern = "|".join(pii_type.pattern for pii_type in pii_types)
    # Most texts contain no digit or @ and can skip the expensive regexes.
    delimited = when(col("text").rlike("[0-9@]"), _delimit_card_numbers(col("text")))
    matches = transform(
        find_all("fenced", combined_pattern), lambda match: _read(match, pii_types)
    )
    replacements = transform(
        matches, lambda match: _replace_match(match, pii_types, key, restore)
    )
    matches_df = docs.select("doc_id", "text", delimited.alias("fenced")).withColumn(
        "found", replacements
    )

    matches = col("found")
    undelimited = replace(
        _substitute_matches(col("fenced"), combined_pattern, matches.text), lit(_FENCE)
    )
    output_text = replace(undelimited, lit(_ESCAPED_MARK), lit(_MARK))
    counts = {
        f"n_{pii_type.name}": size(matches)
        - size(array_remove(matches.kind, pii_type.name))
        for pii_type in pii_types
    }
    return matches_df.select(
        "doc_id",
        when(size(matches) > 0, output_text).otherwise(col("text")).alias("text"),
        size(array_compact(matches.kind)).alias("n_replaced"),
        *(count.alias(name) for name, count in counts.items()),
    )


def _delimit_card_numbers(text: Column) -> Column:
    """Delimit valid card numbers from adjacent numbers by checking a sliding window of four digit groups."""
    run_pattern = r"(?<!\w)\d{4}(?:[ -]\d{4}(?!\w)){3,}+"

    def delimit_groups(groups: Column) -> Column:
        def classify_window(first_group: Column, i: Column) -> Column:
            digits = _extract_digits(array_join(F.slice(groups, i + 1, 4), ""))
            is_valid = (i + 4 <= size(groups)) & (_luhn_sum(digits) == 0)
            return (
                when(~is_valid, "-")
                .when(first_group.rlike("^[3-6]"), "B")
                .otherwise("V")
            )

        # Among overlapping windows, prefer a bank card prefix (B) to one that is only Luhn-valid (V), then the first.
        labels = array_join(transform(groups, classify_window), "")
        markers = find_all(
            regexp_replace(regexp_replace(labels, "B...", "(..)"), "V[V-]{3}", "(..)"),
            ".",
        )

        def add_delimiters(group: Column, marker: Column) -> Column:
            return concat_ws(
                "", when(marker == "(", _FENCE), group, when(marker == ")", _FENCE)
            )

        return zip_with(groups, markers, add_delimiters)

    def delimit_runs(escaped: Column) -> Column:
        runs = transform(
            find_all(escaped, run_pattern),
            lambda run: _substitute_matches(
                run, r"\d+", let(find_all(run, r"\d+"), delimit_groups)
            ),
        )
        return _substitute_matches(escaped, run_pattern, runs)

    return let(replace(text, lit(_MARK), lit(_ESCAPED_MARK)), delimit_runs)


def _read(match: Column, pii_types: Sequence[PiiType]) -> Column:
    """Parse a match into a struct of ``text``, ``kind`` (its index in ``pii_types``) and ``number``."""
    matched_type = coalesce(
        *(
            when(match.rlike(rf"\A(?:{pii_type.pattern})\z"), i)
            for i, pii_type in enumerate(pii_types)
        )
    )

    def parse_match(type_index: Column) -> Column:
        number = coalesce(
            *(
                when(type_index == i, pii_type.read(match))
                for i, pii_type in enumerate(pii_types)
            )
        )
        return struct(
            match.alias("text"), type_index.alias("kind"), number.alias("number")
        )

    return let(matched_type, parse_match)


def _replace_match(
    match: Column, pii_types: Sequence[PiiType], key: str, restore: bool
) -> Column:
    """Return a struct of the replacement ``text`` and ``kind`` (the PII type name, or null if not replaced)."""
    number = match.number
    type_name = lit([pii_type.name for pii_type in pii_types])[match.kind]

    def cycle_walk(digits: Column, step: Column) -> Column:
        rejections = (
            when(match.kind == i, pii_type.refuses(digits))
            for i, pii_type in enumerate(pii_types)
            if pii_type.refuses
        )
        permuted = permute(
            digits,
            number.radices,
            key,
            concat_ws(":", type_name, number.tweak),
            inverse=restore,
        )
        return when((step == 1) | coalesce(*rejections), permuted).otherwise(digits)

    def format_digits(digits: Column) -> Column:
        return coalesce(
            *(
                when(match.kind == i, pii_type.write(match.text, digits))
                for i, pii_type in enumerate(pii_types)
            )
        )

    pseudonym = aggregate(
        sequence(lit(1), lit(_MAX_CYCLE_WALK_STEPS)),
        number.digits,
        cycle_walk,
        format_digits,
    )
    text = when(number.isNotNull(), pseudonym).otherwise(match.text)
    return struct(text.alias("text"), when(number.isNotNull(), type_name).alias("kind"))


def _number(digits: Column, radices: Column, tweak: Column | None = None) -> Column:
    """Build a mixed-radix number struct.

    ``tweak`` is the preserved part of a value: the same digits with a different tweak get an unrelated pseudonym.
    """
    tweak = lit("") if tweak is None else tweak
    return struct(digits, radices, tweak).cast(
        "struct<digits array<int>, radices array<int>, tweak string>"
    )


def _decimal_number(digits: Column, tweak: Column | None = None) -> Column:
    return _number(digits, array_repeat(lit(10), size(digits)), tweak)


def _extract_digits(text: Column) -> Column:
    return find_all(text, r"\d").cast("array<int>")


def _extract_integers(text: Column) -> Column:
    return find_all(text, r"\d+").cast("array<int>")


def _substitute_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = zip_with(
        split(text, pattern),
        replacements,
        lambda prefix, value: concat_ws("", prefix, value),
    )
    return array_join(parts, "")


def _luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum modulo 10, which is 0 for a valid card number."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(digits),
        lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10


def _read_card(text: Column) -> Column:
    """Parse a card number, excluding the first digit (which identifies the network) and the check digit."""
    digits = _extract_digits(text)
    return when(
        _luhn_sum(digits) == 0,
        _decimal_number(F.slice(digits, 2, size(digits) - 2), left(text, lit(1))),
    )


def _write_card(text: Column, digits: Column) -> Column:
    payload = array_prepend(digits, _extract_digits(text)[0])
    return _substitute_matches(
        text,
        r"\d",
        array_append(payload, pmod(-_luhn_sum(array_append(payload, 0)), lit(10))),
    )


def _iban_remainder(text: Column) -> Column:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN.

    The first four characters are moved to the end and letters are read as 10 to 35.
    """
    chars = find_all(concat(substr(text, lit(5)), left(text, lit(4))), r"\w")
    values = transform(chars, lambda char: conv(char, 36, 10).cast("int"))
    return aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value > 9, 100).otherwise(10) + value) % 97,
    )


def _read_iban(text: Column) -> Column:
    """Parse the account digits of an IBAN. The country code and any letters in the bank code are preserved."""
    return when(
        _iban_remainder(text) == 1,
        _decimal_number(_extract_digits(substr(text, lit(5))), left(text, lit(2))),
    )


def _write_iban(text: Column, digits: Column) -> Column:
    with_zero_checksum = _substitute_matches(text, r"\d", concat(lit([0, 0]), digits))
    return let(
        with_zero_checksum,
        lambda iban: overlay(
            iban, format_string("%02d", 98 - _iban_remainder(iban)), 3
        ),
    )


def _read_social_security(text: Column) -> Column:
    """Parse an SSN. Valid areas are 001 to 899 except 666; groups start at 01 and serials at 0001."""
    area, group, serial = (_extract_integers(text)[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return when(is_valid, _number(digits, lit([898, 99, 9999])))


def _write_social_security(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


def _octet_lower_bounds(text: Column) -> Column:
    """Return the lower bound of each octet's range (0-9, 10-99 or 100-255), used to preserve its digit count."""
    return transform(
        find_all(text, r"\d+"),
        lambda octet: element_at(lit([0, 10, 100]), F.length(octet)),
    )


def _read_ip_address(text: Column) -> Column:
    digits = zip_with(
        _extract_integers(text),
        _octet_lower_bounds(text),
        lambda octet, lower_bound: octet - lower_bound,
    )
    radices = transform(
        find_all(text, r"\d+"),
        lambda octet: element_at(lit([10, 90, 156]), F.length(octet)),
    )
    return when(
        (array_max(_extract_integers(text)) <= 255) & (array_min(digits) >= 0),
        _number(digits, radices),
    )


def _write_ip_address(text: Column, digits: Column) -> Column:
    return _substitute_matches(
        text,
        r"\d+",
        zip_with(
            digits,
            _octet_lower_bounds(text),
            lambda digit, lower_bound: digit + lower_bound,
        ),
    )


def _read_telephone(text: Column) -> Column:
    """Parse the trailing digits, so that a number maps consistently with or without its country code.

    A country code has at most three digits.
    """
    digits = _extract_digits(text)
    country_code = regexp_extract(
        regexp_replace(text, r"[^+\d]", ""), rf"\+({_COUNTRY_CODE_PATTERN}|...)", 1
    )
    count = least(size(digits) - F.length(country_code), lit(NATIONAL_DIGITS))
    return when(
        size(digits).between(8, 15), _decimal_number(F.slice(digits, -count, count))
    )


def _write_telephone(text: Column, digits: Column) -> Column:
    return _substitute_matches(
        text,
        r"\d",
        concat(
            F.slice(
                _extract_digits(text), 1, size(_extract_digits(text)) - size(digits)
            ),
            digits,
        ),
    )


def _encode_date(year: Column, month: Column, day: Column) -> Column:
    """Encode a date as its offset from ``FIRST_DAY``, so that it gets the same pseudonym in every format."""
    days = datediff(
        format_string("%04d-%02d-%02d", year, month, day).try_cast("date"),
        lit(FIRST_DAY),
    )
    digits = array(floor(days / DAY_RADICES[1]), days % DAY_RADICES[1])
    return when(
        days.between(0, DAY_RADICES[0] * DAY_RADICES[1] - 1),
        _number(digits, lit(list(DAY_RADICES))),
    )


def _decode_date(digits: Column) -> Column:
    return date_add(lit(FIRST_DAY), digits[0] * DAY_RADICES[1] + digits[1])


def _numeric_date_type(
    pattern: str, field_order: str, late_days_only: bool = False
) -> PiiType:
    """Build the PII type for numeric dates, where ``field_order`` is a permutation of y, m and d.

    ``late_days_only`` restricts the output to days after the 12th, which cannot be mistaken for a month.
    """

    def read(text: Column) -> Column:
        return _encode_date(
            *(_extract_integers(text)[field_order.index(field)] for field in "ymd")
        )

    def write(text: Column, digits: Column) -> Column:
        iso_date = _decode_date(digits).cast("string")
        is_unpadded = text.rlike(r"(?<!\d)\d(?!\d)")
        fields = when(is_unpadded, split(iso_date, "-0?")).otherwise(
            split(iso_date, "-")
        )
        return _substitute_matches(
            text, r"\d+", array(*(fields["ymd".index(field)] for field in field_order))
        )

    def is_ambiguous_day(digits: Column) -> Column:
        return F.day(_decode_date(digits)) <= len(MONTHS)

    return PiiType(
        "dates", pattern, read, write, is_ambiguous_day if late_days_only else None
    )


def _read_textual_date(text: Column) -> Column:
    month = array_position(
        lit(_SHORT_MONTHS), left(regexp_extract(text, _MONTH_PATTERN, 0), lit(3))
    )
    return _encode_date(_extract_integers(text)[1], month, _extract_integers(text)[0])


def _write_textual_date(text: Column, digits: Column) -> Column:
    def format_date(new_date: Column) -> Column:
        day = F.day(new_date)
        ordinal = (
            when(day.isin(1, 21, 31), "st")
            .when(day.isin(2, 22), "nd")
            .when(day.isin(3, 23), "rd")
        )
        suffix = when(text.rlike(rf"\d{_ORDINAL_PATTERN}"), ordinal.otherwise("th"))
        day_and_year = array(
            concat_ws("", day, suffix), F.year(new_date).cast("string")
        )
        month_names = when(text.rlike("|".join(MONTHS)), lit(MONTHS)).otherwise(
            lit(_SHORT_MONTHS)
        )
        return _substitute_matches(
            _substitute_matches(text, rf"\d+{_ORDINAL_PATTERN}?", day_and_year),
            _MONTH_PATTERN,
            F.slice(month_names, F.month(new_date), 1),
        )

    return let(_decode_date(digits), format_date)


_ALPHANUMERIC_PATTERN = f"[{''.join(f'{first}-{last}' for first, last in ALPHABETS)}]"


def _local_part_chars(text: Column) -> Column:
    return find_all(substring_index(text, "@", 1), _ALPHANUMERIC_PATTERN)


def _alphabet_of(char: Column) -> Column:
    """Return the character's alphabet as a struct of its ``first`` code point and ``size``."""
    bounds = (
        f"struct({ord(first)} AS first, {ord(last) - ord(first) + 1} AS size)"
        for first, last in ALPHABETS
    )
    return element_at(
        F.filter(
            expr(f"array({', '.join(bounds)})"),
            lambda alphabet: alphabet.first <= F.ascii(char),
        ),
        -1,
    )


def _read_email(text: Column) -> Column:
    """Parse the digits and letters of the local part. Each character keeps its alphabet and case."""
    chars = _local_part_chars(text)
    digits = transform(chars, lambda char: F.ascii(char) - _alphabet_of(char).first)
    radices = transform(chars, lambda char: _alphabet_of(char).size)
    return when(
        size(chars) > 0, _number(digits, radices, lower(substring_index(text, "@", -1)))
    )


def _write_email(text: Column, digits: Column) -> Column:
    def decode_char(original: Column, digit: Column) -> Column:
        return decode(
            unhex(format_string("%04x", _alphabet_of(original).first + digit)),
            "UTF-16BE",
        )

    local_part = _substitute_matches(
        substring_index(text, "@", 1),
        _ALPHANUMERIC_PATTERN,
        zip_with(_local_part_chars(text), digits, decode_char),
    )
    return concat_ws("@", local_part, substring_index(text, "@", -1))


def _with_boundaries(pattern: str, separators: str = "./-") -> str:
    """Add lookarounds so the pattern cannot match within a longer word or a number continued by ``separators``."""
    return rf"(?<![\w+])(?<!\d[{separators}])(?:{pattern})(?!\w|[{separators}]\d)"


def _figures(fields: Sequence[str], separators: str) -> str:
    """Build a regex for ``fields`` joined by one of the ``separators``.

    Only the same separator continues a value, so a date range matches as two dates.
    """
    return "|".join(
        _with_boundaries(f"[{separator}]".join(fields), separator)
        for separator in separators
    )


def _email_pattern() -> str:
    """Build the email regex, which matches at most the last 64 characters of the local part.

    The local part and the domain end where a script written without spaces begins.
    """
    unspaced = "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS)
    letter = rf"a-zA-Z[\p{{L}}&&[^{unspaced}]]"
    local_part = (
        rf"(?=[\p{{L}}\w.%+-]{{1,64}}+@)(?:[{letter}\w.%+-]++|[{unspaced}\d._-]++)"
    )
    return rf"{local_part}@(?:(?:[{letter}\d-]{{1,63}}\.){{1,8}}[{letter}]{{2,24}}|[{unspaced}]{{1,63}}\.\p{{L}}{{2,3}})"


def _iban_pattern() -> str:
    """Build the IBAN regex. Known countries have a fixed length; others end at the last full group or digit."""
    by_length = {
        length: "|".join(countries.split())
        for length, countries in IBAN_COUNTRIES.items()
    }
    known = (
        rf"(?:{countries})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in by_length.items()
    )
    fallback = rf"(?!{'|'.join(by_length.values())})....(?:[A-Z\d]{{11,30}}|(?: [A-Z\d]{{4}}){{2,7}}(?: \d{{1,3}})?)"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(known)}|{fallback})"


def _telephone_pattern() -> str:
    """Build the telephone regex. Known countries have a fixed length; others end with the twelfth digit's group."""
    digit = r"(?:[ .()-]{0,2}\d)"
    known = (
        rf"\+(?:{'|'.join(codes.split())})(?: ?\(0\))?{digit}{{{length}}}"
        for length, codes in TELEPHONE_COUNTRIES.items()
    )
    north_american = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    return "|".join(
        [
            north_american,
            *known,
            rf"\+[1-9]{digit}{{11,14}}?",
            rf"\+[1-9]{digit}{{7,10}}",
        ]
    )


def _build_pii_types(day_first: bool) -> list[PiiType]:
    """Return the PII types in precedence order. All repetition is bounded to prevent catastrophic backtracking."""
    year = r"\d{4}"
    day_or_month = r"\d\d?"
    unambiguous_day = r"(?:1[3-9]|[23]\d)"
    day = rf"\d\d?{_ORDINAL_PATTERN}?"
    default_order, swapped_order, swapped_fields = (
        ("dmy", "mdy", [day_or_month, unambiguous_day, year])
        if day_first
        else ("mdy", "dmy", [unambiguous_day, day_or_month, year])
    )
    textual_date = (
        rf"(?:{day} (?:of )?{_MONTH_PATTERN}\.?|{_MONTH_PATTERN}\.? {day}),? {year}"
    )
    return [
        PiiType("emails", _email_pattern(), _read_email, _write_email),
        PiiType("ibans", _with_boundaries(_iban_pattern()), _read_iban, _write_iban),
        PiiType(
            "cards",
            _with_boundaries(
                r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
            ),
            _read_card,
            _write_card,
        ),
        PiiType(
            "social_security",
            _with_boundaries(r"\d{3}-\d\d-\d{4}"),
            _read_social_security,
            _write_social_security,
        ),
        PiiType(
            "ip_addresses",
            _figures([r"\d{1,3}"] * 4, "."),
            _read_ip_address,
            _write_ip_address,
        ),
        _numeric_date_type(
            _figures([year, day_or_month, day_or_month], "-/")
            + r"|(?<!\w)\d{4}-\d\d-\d\d(?=T\d)",
            "ymd",
        ),
        _numeric_date_type(_figures([day_or_month, day_or_month, year], "."), "dmy"),
        _numeric_date_type(
            _figures(swapped_fields, "-/"), swapped_order, late_days_only=True
        ),
        _numeric_date_type(
            _figures([day_or_month, day_or_month, year], "-/"), default_order
        ),
        PiiType(
            "dates",
            _with_boundaries(textual_date),
            _read_textual_date,
            _write_textual_date,
        ),
        PiiType(
            "telephones",
            _with_boundaries(_telephone_pattern()),
            _read_telephone,
            _write_telephone,
        ),
    ]

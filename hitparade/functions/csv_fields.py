"""Column expressions that parse raw CSV records into typed values.

Spark's built-in CSV parser supports only one null token, silently truncates records with extra
fields, rejects ``12.0`` as an integer and accepts ``3D`` as a double. These expressions handle all
four cases correctly.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

# The default missing-value tokens in pandas.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The quantifiers are possessive, so a field of any length is matched without backtracking.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'

# A quoted or unquoted field and its trailing comma; group 1 is the field without outer quotes.
_FIELD = rf'"?((?<="){_QUOTED_TEXT}(?=",)|(?<!")[^,]*+)"?,'

# Zero or more complete fields, followed by an unterminated quoted field.
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'

# Zero or more complete fields, followed by a field with text after its closing quote.
_TEXT_AFTER_QUOTE = rf'\A(?:(?:"{_QUOTED_TEXT}"|(?!")[^,]*+),)*+"{_QUOTED_TEXT}"[^,]'

# Any field and its trailing comma; group 1 is the optional quoted prefix and group 2 the rest.
_TWO_PART_FIELD = rf'(?:"({_QUOTED_TEXT})")?+([^,]*+),'

_INTEGER = r"\A *+[+-]?+\d++ *+\z"
_NUMERAL = r"\A *+([+-]?+)(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?+\d++))?+ *+\z"
_INFINITY = r"(?i)\A[+-]?inf(?:inity)?\z"

_BIGINT_DIGITS = 19


def is_blank(record: Column) -> Column:
    """True for a record that is empty or contains only spaces."""
    return F.trim(record) == ""


def has_odd_quotes(line: Column) -> Column:
    """True for a line with an odd number of quotes."""
    n_quotes = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit('"'), F.lit(""))
    )
    return line.contains('"') & (n_quotes % 2 == 1)


def has_unclosed_quote(line: Column) -> Column:
    """True for a line that, read as the start of a record, ends inside a quoted field."""
    return line.rlike(_UNCLOSED_QUOTE)


def split_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields.

    Backslash is not an escape character, and text after a closing quote is part of the field.
    """

    def extract_all(pattern: str, group: int) -> Column:
        return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(pattern), group)

    def unescape(quoted: Column) -> Column:
        return F.replace(quoted, F.lit('""'), F.lit('"'))

    prefixes = extract_all(_TWO_PART_FIELD, 1)
    suffixes = extract_all(_TWO_PART_FIELD, 2)
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(
            ~record.contains('""') & ~record.rlike(_TEXT_AFTER_QUOTE),
            extract_all(_FIELD, 1),
        )
        .otherwise(
            F.zip_with(
                prefixes,
                suffixes,
                lambda prefix, suffix: F.concat(unescape(prefix), suffix),
            )
        )
    )


def nullify_missing_fields(
    fields: Column, n_columns: int, missing_tokens: Collection[str]
) -> list[Column]:
    """Return one expression per column, with null for missing-value tokens and absent fields."""
    tokens = [F.lit(token) for token in missing_tokens]
    padded = (F.get(fields, position) for position in range(n_columns))
    return [F.when(~field.isin(tokens), field) for field in padded]


def is_bigint(field: Column) -> Column:
    """True for an optionally signed integer that fits 64 bits; surrounding spaces are allowed."""
    return field.rlike(_INTEGER) & field.try_cast("bigint").isNotNull()


def is_numeral(field: Column) -> Column:
    """True for a decimal number with optional sign, fraction, exponent and surrounding spaces."""
    return field.rlike(_NUMERAL)


def is_infinity(field: Column) -> Column:
    """True for ``inf`` and ``infinity`` (case-insensitive), with an optional sign."""
    return field.rlike(_INFINITY)


def is_boolean(field: Column) -> Column:
    """True for ``true`` and ``false`` (case-insensitive)."""
    return F.lower(field).isin("true", "false")


def whole_number(field: Column) -> Column:
    """Parse ``12``, ``12.0``, ``1.2e6`` etc. as a bigint; null if not integral or out of range."""
    integer_part = F.substring_index(field, ".", 1).try_cast("bigint")
    common_formats = integer_part.cast("string"), F.concat(
        integer_part.cast("string"), F.lit(".0")
    )

    # Wrapping the rarely used fallback in a lambda keeps it out of codegen. Otherwise the
    # generated code would be too large for the JVM to compile.
    fallback = F.transform(F.array(field), _to_integer_string)[0].try_cast("bigint")
    return F.when(field.isin(*common_formats), integer_part).when(
        is_numeral(field), fallback
    )


def _to_integer_string(numeral: Column) -> Column:
    """Expand a number to plain digits, or null if not integral. A double would lose precision."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(numeral, _NUMERAL, i) for i in range(1, 5)
    )
    digits = F.regexp_replace(F.concat(integer_part, fraction), r"(?<!0)0++\z", "")
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    n_zeros = shift + F.length(integer_part) - F.length(digits)
    expanded = F.concat(sign, digits, F.repeat(F.lit("0"), n_zeros.cast("int")))
    return F.when(digits == "", "0").when(n_zeros.between(0, _BIGINT_DIGITS), expanded)


def typed_value(field: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is not valid for that type."""
    if isinstance(data_type, StringType):
        return field
    if isinstance(data_type, IntegralType):
        return whole_number(field).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return F.when(is_numeral(field) | is_infinity(field), field.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return F.when(is_boolean(field), field.try_cast(data_type))
    return field.try_cast(data_type)

"""Parse names, dates, amounts and installments from statement text.

Malformed input returns null instead of raising an error, with or without ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++[.,]?+[0-9]*+|[.,][0-9]++)"
_NUMBER_PATTERN = rf"\A{_PADDING_PATTERN}({_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,5}})?){_PADDING_PATTERN}\z"
# Values that are effectively zero but whose exponent is out of range for a decimal cast.
_UNDERFLOW_PATTERN = (
    rf"\A{_PADDING_PATTERN}(?:{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{6,}}"
    rf"|[+-]?(?:0++[.,]?+0*+|[.,]0++)[eE][+-]?[0-9]++){_PADDING_PATTERN}\z"
)
_SINGLE_PAYMENT_PATTERN = rf"\A{_PADDING_PATTERN}(?i:[úÚu]nica)?{_PADDING_PATTERN}\z"
_INTEGER_PATTERN = "[+-]?[0-9]++"
_INSTALLMENT_PATTERN = rf"\A{_PADDING_PATTERN}{_INTEGER_PATTERN}{_PADDING_PATTERN}/{_PADDING_PATTERN}{_INTEGER_PATTERN}{_PADDING_PATTERN}\z"


def _force_codegen_split(sql_expr: str) -> Column:
    """Reference an expression twice so subexpression elimination moves it into its own method.

    The value is unchanged and evaluated once. When inlined, the parsers generate one huge method.
    The JIT then takes seconds to recompile it after every new kind of dirty value, and does not
    compile it at all above 8,000 bytes.
    """
    return expr(f"least({sql_expr}, {sql_expr})")


def clean_name(column: str, default: str, placeholders: tuple[str, ...] = ()) -> Column:
    """Trim whitespace and replace nulls and placeholder values with ``default``."""
    # Fast path: most names start and end in visible ASCII, which is far cheaper to check than trim.
    last_byte = f"substring(binary({column}), -1)"
    is_trimmed = f"{column} BETWEEN '!' AND '~' AND {last_byte} BETWEEN binary('!') AND binary('~')"
    name = f"if({is_trimmed}, {column}, btrim({column}, '{WHITE_SPACE}'))"
    if placeholders:
        name = f"if({name} IN ({', '.join(map(repr, placeholders))}), NULL, {name})"
    return _force_codegen_split(f"coalesce({name}, '{default}')")


def parse_date(column: str) -> Column:
    """Parse a valid day/month/year date with a four-digit year and no surrounding whitespace."""
    iso_date = f"array_join(reverse(split({column}, '/')), '-')"
    return _force_codegen_split(
        f"if({column} RLIKE r'{_DATE_PATTERN}', try_cast({iso_date} AS date), NULL)"
    )


def parse_amount(column: str, decimal_type: str) -> Column:
    """Parse a number with a decimal point or comma, rounding half away from zero to the given type.

    Returns null for thousands separators, currency symbols and values that overflow the type.
    """
    number = f"replace(regexp_extract({column}, r'{_NUMBER_PATTERN}'), ',', '.')"
    zero = f"CAST(0 AS {decimal_type})"
    return _force_codegen_split(f"""if({column} = '0', {zero}, coalesce(
                try_cast({number} AS {decimal_type}),
                if({column} RLIKE r'{_UNDERFLOW_PATTERN}', {zero}, NULL)))""")


def parse_installment(column: str) -> Column:
    """Parse the installment number and count: [n, t] for ``n/t``, [1, 1] for a single payment."""
    numbers = (
        f"try_cast(regexp_extract_all({column}, '{_INTEGER_PATTERN}', 0) AS array<int>)"
    )
    pair = f"""CASE WHEN {column} = 'Única' OR {column} RLIKE r'{_SINGLE_PAYMENT_PATTERN}' THEN array(1, 1)
                    WHEN {column} RLIKE r'{_INSTALLMENT_PATTERN}' THEN {numbers} END"""
    return _force_codegen_split(
        f"if({pair}[0] IS NULL OR {pair}[1] IS NULL, NULL, {pair})"
    )

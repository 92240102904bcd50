"""Column functions for cleaning and typing cell text.

All of them are built from ``pyspark.sql.functions`` so they stay inside the JVM
and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.html_tables import WHITESPACE_CLASS

# Cell values read as missing by default: the empty string and the usual
# spreadsheet and dataframe spellings of "not available".
DEFAULT_NULL_TOKENS = (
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

# Extra token written for missing values in ranking tables.
RANKING_NULL_TOKEN = "$Null$"
RANKING_NULL_TOKENS = DEFAULT_NULL_TOKENS + (RANKING_NULL_TOKEN,)

INT_PATTERN = r"^[+-]?[0-9]+$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_DOUBLE_PATTERN = r"^[+-]?([Nn][Aa][Nn]|[Ii][Nn][Ff]([Ii][Nn][Ii][Tt][Yy])?)$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_cell(col) -> Column:
    """Each run of Unicode white space becomes one space; both ends are trimmed."""
    return F.trim(F.regexp_replace(_c(col), WHITESPACE_CLASS + "+", " "))


def null_if_token(col, tokens=DEFAULT_NULL_TOKENS) -> Column:
    """The value, or NULL when it is exactly one of ``tokens``."""
    c = _c(col)
    return F.when(c.isin(*tokens), F.lit(None)).otherwise(c)


def parse_int(col, strict: bool = False) -> Column:
    """Optional sign and digits as INT, else NULL; with ``strict`` other text raises."""
    c = _c(col)
    if strict:
        return c.cast("int")
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_whole_number(col) -> Column:
    """Trimmed text holding a whole number (``3``, ``+3``, ``3.0``) as INT, else NULL."""
    t = F.trim(_c(col))
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), digits.try_cast("int"))


def parse_number(col, thousands: str = ",", decimal: str = ".") -> Column:
    """Signed number text with optional thousands separators as DOUBLE, else NULL.

    With the defaults ``1,843.73`` reads as 1843.73 and ``1843,73`` as 184373.
    """
    c = F.trim(_c(col))
    t = "\\" + thousands
    d = "\\" + decimal
    pattern = f"^[+-]?[0-9][0-9{t}]*({d}[0-9]+)?$"
    plain = F.regexp_replace(c, t, "")
    if decimal != ".":
        plain = F.regexp_replace(plain, d, ".")
    return F.when(c.rlike(pattern), plain.try_cast("double"))


def holds_integer(col) -> Column:
    """Whether the text is an optional sign and digits, and nothing else."""
    return _c(col).rlike(INT_PATTERN)


def holds_number(col) -> Column:
    """Whether the text is a number with a decimal point, a NaN or an infinity; spaces around it don't matter."""
    c = F.trim(_c(col))
    return c.rlike(DOUBLE_PATTERN) | c.rlike(SPECIAL_DOUBLE_PATTERN)


def column_type(n_values, all_integers, all_numbers) -> Column:
    """The type that a text column calls for: ``bigint``, ``double`` or ``string``.

    A column without any value is ``double``, so that missing numbers keep a numeric type."""
    return (
        F.when(_c(n_values) == 0, F.lit("double"))
        .when(_c(all_integers), F.lit("bigint"))
        .when(_c(all_numbers), F.lit("double"))
        .otherwise(F.lit("string"))
    )


def read_double(col) -> Column:
    """The text of a number as DOUBLE. NaN may carry a sign."""
    c = F.trim(_c(col))
    return F.when(c.rlike(r"^[+-]?[Nn][Aa][Nn]$"), F.lit(float("nan"))).otherwise(c.try_cast("double"))


def strip_literals(col, *literals: str) -> Column:
    """Remove every occurrence of each literal, in the order given."""
    c = _c(col)
    for lit in literals:
        c = F.replace(c, F.lit(lit), F.lit(""))
    return c

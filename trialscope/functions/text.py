"""Text rules of the registry as native Spark column expressions.

All of these are JVM-side expressions (regular expressions, higher-order
array functions), so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: ASCII blanks, the
# information separators U+001C..U+001F, NEL, no-break space and the
# Unicode space separators.  Java's \s alone misses most of these.
WS = (
    r"[\t\n\u000b\f\r \u001c-\u001f\u0085\u00a0\u1680\u2000-\u200a"
    r"\u2028\u2029\u202f\u205f\u3000]"
)

# Word characters of an ASCII word boundary.
_WORD = "[A-Za-z0-9_]"
# ASCII white space of the drug-name normaliser.
_ASCII_WS = r"[ \t\n\f\r]"


def ustrip(c: Column) -> Column:
    """Remove Unicode white space at both ends (Python ``str.strip``)."""
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def plain_words(c: Column) -> Column:
    """Lower-cased text with each run of Unicode white space as one blank and none at the ends."""
    return F.lower(F.trim(F.regexp_replace(c, f"{WS}+", " ")))


def blank_to_null(c: Column) -> Column:
    """Stripped text, or null when nothing but white space is left."""
    s = ustrip(c)
    return F.when(s != "", s)


# Unit multipliers for eligibility ages, in days.
AGE_UNIT_DAYS = {"day": 1, "week": 7, "month": 30, "year": 365}
_AGE_RE = f"(?i)^([0-9]+){WS}*(day|week|month|year)"


def age_days(c: Column) -> Column:
    """Free-text age ('18 Years', '6 Months') to whole days; -1 when absent or unparseable.

    The text is stripped, must start with digits, optional white space and a
    unit (singular or plural, any case); anything after the unit is ignored.
    """
    s = ustrip(c)
    num = F.regexp_extract(s, _AGE_RE, 1)
    unit = F.lower(F.regexp_extract(s, _AGE_RE, 2))
    mult = (
        F.when(unit == "day", F.lit(1))
        .when(unit == "week", F.lit(7))
        .when(unit == "month", F.lit(30))
        .when(unit == "year", F.lit(365))
    )
    parsed = F.when(num != "", F.try_multiply(num.try_cast("bigint"), mult.cast("bigint")))
    return F.coalesce(parsed, F.lit(-1).cast("bigint"))


_EXCL_HEADER = f"(?iu)\\n{WS}*Exclusion Criteria:?{WS}*\\n"
_INCL_HEADER = f"(?iu)^{WS}*Inclusion Criteria:?{WS}*\\n"


def criteria_split(c: Column) -> tuple[Column, Column]:
    """Split eligibility text at the first exclusion header.

    Returns (inclusion, exclusion).  The exclusion header must sit on its own
    line (a line break before and after); a leading inclusion header is
    removed from the inclusion part; both parts are stripped.  Null or empty
    text gives (null, null); no exclusion header gives (text, null).
    """
    parts = F.split(c, _EXCL_HEADER, 2)
    has_excl = F.size(parts) == 2
    head = F.when(has_excl, parts.getItem(0)).otherwise(c)
    inclusion = ustrip(F.regexp_replace(head, _INCL_HEADER, ""))
    exclusion = F.when(has_excl, ustrip(parts.getItem(1)))
    empty = c.isNull() | (c == "")
    return (
        F.when(empty, F.lit(None).cast("string")).otherwise(inclusion),
        F.when(empty, F.lit(None).cast("string")).otherwise(exclusion),
    )


# Drug-name normalisation: delete parenthesised groups, then doses (a number
# with an optional fraction and a unit mg, mcg, g, ml, iu or %, at ASCII word
# boundaries), collapse white space, trim.
_PARENS = r"\([^)]*\)"
_DOSE = f"(?<!{_WORD})[0-9]+(?:\\.[0-9]+)?{_ASCII_WS}*(?:(?:mg|mcg|g|ml|iu)(?!{_WORD})|%(?={_WORD}))"

# Arms that are not an active drug.
NON_DRUG_ARM = "placebo|vehicle|sham"


def drug_key(name: Column) -> Column:
    """Normalised drug name used to group interventions into programmes."""
    s = F.regexp_replace(F.lower(name), _PARENS, "")
    s = F.regexp_replace(s, _DOSE, "")
    s = F.regexp_replace(s, f"{_ASCII_WS}+", " ")
    return F.trim(s)


def condition_key(conditions: Column) -> Column:
    """Conditions sorted by code point, repeats kept, joined with '|'."""
    return F.array_join(F.array_sort(conditions), "|")


def partial_date(c: Column) -> Column:
    """Registry date text to a date: 'YYYY-MM-DD', 'YYYY-MM' (1st), 'YYYY' (Jan 1); else null."""
    return (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"))
        .when(c.rlike(r"^[0-9]{4}$"), F.try_to_date(F.concat(c, F.lit("-01-01")), "yyyy-MM-dd"))
    )


def year_month_year(c: Column) -> Column:
    """Start year of a 'YYYY-MM' date with month 01..12, else null."""
    ok = c.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(ok, F.substring(c, 1, 4).cast("int"))


_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def parse_decimal(c: Column) -> Column:
    """Decimal text (sign, fraction, exponent, padding allowed) to double; null otherwise."""
    s = ustrip(c)
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))


def parse_integer(c: Column) -> Column:
    """Integer text (sign and padding allowed) to bigint; null otherwise.

    Integers beyond bigint become its largest or smallest value.
    """
    s = ustrip(c)
    limit = F.when(s.startswith("-"), F.lit(-(2**63))).otherwise(F.lit(2**63 - 1))
    return F.when(s.rlike(_INTEGER), F.coalesce(s.try_cast("bigint"), limit))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != float("inf")) & (c != float("-inf"))


def like_contains(text: Column) -> Column:
    """LIKE pattern 'text contains input', keeping '%' and '_' in the input live.

    The input is lower-cased; a backslash is escaped so it matches itself.
    """
    return F.concat(F.lit("%"), F.regexp_replace(F.lower(text), r"\\", r"\\\\"), F.lit("%"))

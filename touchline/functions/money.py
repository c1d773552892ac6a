"""Money text such as '€110.5M', '€600K' or '€0' turned into numbers.

Three readings exist side by side:

* the *magnitude* ignores the unit, so '€600K' is 600 and '€110.5M' is 110.5
  (what the report questions compare);
* the *fixed-scale* amounts round the magnitude half up to a whole number and
  multiply by 1,000 (wage) or 1,000,000 (value) whatever the unit (the
  default relational load);
* the *unit-aware* amount multiplies by 1,000 for a trailing 'K' and by
  1,000,000 for a trailing 'M', giving euros.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed before reading the number: euro sign, thousands comma and
# the upper-case units.
STRIPPED_CHARACTERS = "€,MK"

# What remains must be a plain decimal number.
DECIMAL_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Exact intermediate type: 20 integer digits and 8 fractional digits.
_EXACT = "decimal(28,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_digits(text: Column | str) -> Column:
    """The text with every '€', ',', 'M' and 'K' deleted and spaces trimmed
    (a character translation, no regular expression)."""
    return F.trim(F.translate(_col(text), STRIPPED_CHARACTERS, ""))


def _is_number(digits: Column) -> Column:
    return digits.rlike(DECIMAL_NUMBER)


def money_magnitude_exact(text: Column | str) -> Column:
    """Unit-less magnitude as an exact decimal, null when not a number."""
    digits = money_digits(text)
    return F.when(_is_number(digits), digits.try_cast(_EXACT))


def money_magnitude(text: Column | str) -> Column:
    """Unit-less magnitude as a double: '€600K' is 600.0, '€5k' is null.
    Numbers of any length convert."""
    digits = money_digits(text)
    return F.when(_is_number(digits), digits.try_cast("double"))


def whole_amount(digits: Column, places: Column | int = 0) -> Column:
    """A decimal number in text, times 10 to the power of ``places``, rounded half
    up to a whole number: decimal(21,0), or null beyond 20 digits.

    The decimal point is moved in the text, so no length of number or fraction
    loses a digit or raises an error."""
    places = F.lit(places) if isinstance(places, int) else places
    unsigned = F.ltrim(digits, F.lit("+-"))
    fraction = F.element_at(F.split(F.concat(unsigned, F.lit(".")), r"\."), 2)
    moved = F.rpad(fraction, places, "0")
    whole = F.concat(F.lit("0"), F.substring_index(unsigned, ".", 1), moved)
    up = F.coalesce(F.substring(fraction, places + 1, F.lit(1)).between("5", "9").cast("int"), F.lit(0))
    amount = whole.try_cast("decimal(20,0)") + up
    return F.when(digits.startswith("-"), -amount).otherwise(amount).try_cast("decimal(21,0)")


def money_fixed_scale(text: Column | str, factor: int) -> Column:
    """Magnitude rounded half up to a whole number, then times ``factor``.

    With factor 1,000 the result is decimal(15,0) and with 1,000,000 it is
    decimal(18,0), the types of the relational load.
    """
    digits = money_digits(text)
    whole = F.when(_is_number(digits), digits.try_cast("decimal(12,0)"))
    return (whole * F.lit(factor)).try_cast("decimal(15,0)" if factor <= 1000 else "decimal(18,0)")


def fixed_scale_wage(text: Column | str) -> Column:
    return money_fixed_scale(text, 1000)


def fixed_scale_value(text: Column | str) -> Column:
    return money_fixed_scale(text, 1000000)


def _unit(text: Column | str, thousand: object, million: object, one: object) -> Column:
    trimmed = F.trim(_col(text))
    return F.when(trimmed.endswith("K"), F.lit(thousand)).when(trimmed.endswith("M"), F.lit(million)).otherwise(F.lit(one))


def unit_factor(text: Column | str) -> Column:
    """1,000 for a trailing 'K', 1,000,000 for a trailing 'M', else 1."""
    return _unit(text, 1000, 1000000, 1)


def money_euros_exact(text: Column | str) -> Column:
    """Unit-aware amount as an exact decimal (not rounded)."""
    return money_magnitude_exact(text) * unit_factor(text)


def money_euros(text: Column | str) -> Column:
    """Unit-aware amount in euros as a double: '€600K' is 600000.0."""
    return F.coalesce(money_euros_exact(text).cast("double"), money_magnitude(text) * unit_factor(text))


def money_whole_euros(text: Column | str) -> Column:
    """Unit-aware amount rounded half up to whole euros, decimal(20,0); null if it
    has more digits."""
    digits = money_digits(text)
    return F.when(_is_number(digits), whole_amount(digits, _unit(text, 3, 6, 0))).try_cast("decimal(20,0)")


def unit_aware_wage(text: Column | str) -> Column:
    """Whole-euro wage for the unit-aware relational load, decimal(15,0)."""
    return money_whole_euros(text).try_cast("decimal(15,0)")


def unit_aware_value(text: Column | str) -> Column:
    """Whole-euro value for the unit-aware relational load, decimal(18,0)."""
    return money_whole_euros(text).try_cast("decimal(18,0)")


# What a typist may have meant as money: an optional currency in front, a number and
# an optional unit, once commas and white space are gone and letters are upper case.
LOOSE_MONEY_TEXT = r"^(?:€|EUR)?([0-9]+(?:[.][0-9]+)?)([KM]?)$"


def repaired_euros(text: Column | str) -> Column:
    """Whole euros, rounded half up, of money text in any spelling that leaves no
    doubt: '€600k', 'EUR 600K' and ' €0.6M ' are all 600000. Null for other text and
    for more than 20 digits."""
    tidy = F.upper(F.regexp_replace(_col(text), r"[\p{IsWhite_Space},]", ""))
    unit = F.regexp_extract(tidy, LOOSE_MONEY_TEXT, 2)
    places = F.when(unit == "K", 3).when(unit == "M", 6).otherwise(0)
    amount = whole_amount(F.regexp_extract(tidy, LOOSE_MONEY_TEXT, 1), places)
    return F.when(tidy.rlike(LOOSE_MONEY_TEXT), amount).try_cast("decimal(20,0)")


# Clean money form: euro sign, digits, optional fraction, optional unit.
CLEAN_MONEY_TEXT = r"^€[0-9]+([.][0-9]+)?[KM]?$"


def is_clean_money_text(text: Column | str) -> Column:
    return _col(text).rlike(CLEAN_MONEY_TEXT)

"""Money and date parsing against plain-Python readings of the same rules,
on generated text."""

import calendar
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.functions.dates import parse_join_date
from touchline.functions.money import fixed_scale_wage, money_magnitude, money_whole_euros

NUMBER = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def magnitude(text):
    if text is None:
        return None
    digits = re.sub("[€,MK]", "", text).strip(" ")
    if not NUMBER.match(digits):
        return None
    try:
        return Decimal(digits)
    except InvalidOperation:
        return None


def euros(text):
    m = magnitude(text)
    if m is None:
        return None
    t = text.strip(" ")
    factor = 1000 if t.endswith("K") else 1000000 if t.endswith("M") else 1
    return (m * factor).quantize(Decimal(1), rounding=ROUND_HALF_UP)


def fixed_wage(text):
    m = magnitude(text)
    if m is None:
        return None
    whole = m.quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return None if abs(whole) >= 10**10 else whole * 1000


def join_date(text):
    m = re.fullmatch(r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{1,2}), ([0-9]{4})", text or "")
    if not m:
        return None
    month, day, year = MONTHS.index(m.group(1)) + 1, int(m.group(2)), int(m.group(3))
    if year < 1 or not 1 <= day <= calendar.monthrange(year, month)[1]:
        return None
    return dt.date(year, month, day)


money_text = st.one_of(
    st.builds(
        lambda pre, num, frac, unit, pad: f"{pad}{pre}{num}{frac}{unit}{pad}",
        st.sampled_from(["€", "EUR ", "", "€€"]),
        st.integers(0, 99999).map(str),
        st.sampled_from(["", ".5", ".05", ".", ",250"]),
        st.sampled_from(["", "K", "M", "k", "m"]),
        st.sampled_from(["", " "]),
    ),
    st.text(alphabet="€0123456789.,KM -", max_size=8),
)
date_text = st.one_of(
    st.builds(
        lambda mon, day, year: f"{mon} {day}, {year}",
        st.sampled_from(MONTHS + ["jul", "Sept"]),
        st.sampled_from(["1", "01", "9", "29", "30", "31", "32", "001"]),
        st.sampled_from(["2004", "2020", "2100", "1900", "204"]),
    ),
    st.text(alphabet="JanFeb0123, ", max_size=12),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(money_text, min_size=150, max_size=150), st.lists(date_text, min_size=150, max_size=150))
def test_parsing_matches_plain_python(spark, texts, dates):
    money = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", money_magnitude("t").alias("m"), money_whole_euros("t").alias("e"), fixed_scale_wage("t").alias("w")
    )
    for row in money.collect():
        want = magnitude(row.t)
        assert (row.m is None) == (want is None), row.t
        if want is not None:
            assert abs(row.m - float(want)) <= 1e-9 * max(1.0, abs(float(want))), row.t
        assert row.e == euros(row.t), row.t
        assert row.w == fixed_wage(row.t), row.t
    parsed = spark.createDataFrame([(d,) for d in dates], "d string").select("d", parse_join_date("d").alias("p"))
    for row in parsed.collect():
        assert row.p == join_date(row.d), row.d

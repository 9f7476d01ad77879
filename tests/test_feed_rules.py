"""The feed date and price rules against plain-Python statements of the same rules.

The inputs are generated: the four layouts with valid and impossible dates, mixed-case
month names, surrounding white space (including tabs and no-break spaces) and junk.
"""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from orderlens.functions.text import parse_date

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
PADS = ["", " ", "  ", "\t", "\u00a0"]


def _expected(text: str | None, max_year: int = 2099) -> dt.date | None:
    if text is None:
        return None
    t = text.strip(" \t\u00a0")

    def make(y: int, m: int, d: int) -> dt.date | None:
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    if m := re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{2})", t):
        year = 2000 + int(m[3])
        day = make(year, int(m[1]), int(m[2]))
        if day is not None and year > max_year:
            day = make(year - 100, int(m[1]), int(m[2]))
        return day
    if m := re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", t):
        return make(int(m[1]), int(m[2]), int(m[3]))
    if m := re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t):
        return make(int(m[3]), int(m[1]), int(m[2]))
    if m := re.fullmatch(r"(\d{2})-([A-Za-z]{3})-(\d{4})", t):
        if m[2].lower() in MONTHS:
            return make(int(m[3]), MONTHS.index(m[2].lower()) + 1, int(m[1]))
    return None


def _case(word: str, rng: random.Random) -> str:
    return "".join(c.upper() if rng.random() < 0.5 else c for c in word)


def _samples(n: int, seed: int = 7) -> list[str | None]:
    rng = random.Random(seed)
    out: list[str | None] = [None, "", "pending", "N/A", "2/30/25", "2/29/24", "2/29/2023"]
    for _ in range(n):
        y4 = rng.randint(1995, 2099)
        mo, d = rng.randint(0, 13), rng.randint(0, 32)
        kind = rng.randrange(5)
        if kind == 0:
            core = f"{mo}/{d}/{y4 % 100:02d}"
        elif kind == 1:
            core = f"{y4}-{mo:02d}-{d:02d}"
        elif kind == 2:
            core = f"{mo}/{d}/{y4}"
        elif kind == 3:
            core = f"{d:02d}-{_case(rng.choice(MONTHS), rng)}-{y4}"
        else:
            core = rng.choice(["12//25", "2025-1-5", "5-Dec-2025", "12/4/025", "Dec 5 2025"])
        out.append(rng.choice(PADS) + core + rng.choice(PADS))
    return out


def test_parse_date_follows_the_layout_rules(spark):
    texts = _samples(600)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_date(F.col("t")).alias("d")).collect()}
    wrong = [(texts[i], got[i], _expected(texts[i])) for i in range(len(texts))
             if got[i] != _expected(texts[i])]
    assert not wrong, wrong[:10]
    assert sum(v is not None for v in got.values()) > 100


def test_two_digit_years_are_in_this_century_unless_limited(spark):
    df = spark.createDataFrame([("3/7/45",)], "t string")
    got = df.select(parse_date(F.col("t")), parse_date(F.col("t"), 2030)).first()
    assert tuple(got) == (dt.date(2045, 3, 7), dt.date(1945, 3, 7))


def test_price_rule_keeps_non_negative_amounts_with_two_decimals(spark):
    from decimal import Decimal

    from orderlens.operators.cleaning import price

    cases = {
        "1234.56": Decimal("1234.56"), "$1,234.56": Decimal("1234.56"), " 12.5 ": Decimal("12.50"),
        "0": Decimal("0.00"), "0.00": Decimal("0.00"), "7": Decimal("7.00"),
        "1.230": Decimal("1.23"), "1.234": None, "-3.00": None, "": None, "N/A": None,
        "12.": None, ".5": Decimal("0.50"), "1.00000000001": None, "1e3": None, "99999999999.99": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "p string")
    amount, valid = price(F.col("p"))
    got = {r.p: (r.a if r.v else None) for r in
           df.select("p", amount.alias("a"), valid.alias("v")).collect()}
    assert got == cases

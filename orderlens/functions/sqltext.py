"""Fragments of DuckDB SQL used to state, independently of Spark, what an analysis returns.

Each analysis module keeps a cross-check query (a ``*_SQL`` constant) beside its Spark code, and
the tests compare the two over the same Parquet tables.  DuckDB divides decimals in floating
point, so these fragments round on ``HUGEINT`` values instead, exactly as the Spark side does:
``sign(n)·((2|n| + |d|) // 2|d|)`` is n/d rounded half away from zero.
"""

from __future__ import annotations


def _int(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def half_up(n: str, d: str) -> str:
    return (f"(CASE WHEN ({d}) <> 0 THEN sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def ratio(num: str, den: str) -> str:
    """num/den rounded half up to 2 places, as DOUBLE."""
    return f"(CAST({half_up(_int(num) + ' * 100', _int(den))} AS DOUBLE) / 100)"


def pct(num: str, den: str) -> str:
    """100·num/den rounded half up to 2 places, as DOUBLE."""
    return f"(CAST({half_up(_int(num) + ' * 10000', _int(den))} AS DOUBLE) / 100)"


def ratio_dec(num: str, den: str) -> str:
    """num/den rounded half up to 2 places, as an exact DECIMAL(38,2)."""
    return f"(CAST({half_up(_int(num) + ' * 100', _int(den))} AS DECIMAL(30,0)) * 0.01)"


def pct_dec(num: str, den: str) -> str:
    return f"(CAST({half_up(_int(num) + ' * 10000', _int(den))} AS DECIMAL(30,0)) * 0.01)"


def growth(new: str, old: str) -> str:
    return pct(f"({new}) - ({old})", old)


def growth_dec(new: str, old: str) -> str:
    return pct_dec(f"({new}) - ({old})", old)


def aov(price: str = "usd_price") -> str:
    return ratio(f"sum({price})", f"count({price})")


def aov_dec(price: str = "usd_price") -> str:
    return ratio_dec(f"sum({price})", f"count({price})")


def region(col: str = "region") -> str:
    return f"upper(regexp_replace({col}, '[\\s\\p{{Z}}]', '', 'g'))"


def money(x: str) -> str:
    return f"CAST({x} AS DECIMAL(22,2))"


# Orders with exact repeats counted once; the CTE name avoids clashing with other views.
ORDERS_ONCE = "so AS (SELECT DISTINCT * FROM shop_orders)"


# Every white-space character, as in the Spark rules (RE2 and Java agree on this class).
WS = r"[\s\p{Z}]"


def trim_space(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def name_key(x: str) -> str:
    return f"lower(trim(regexp_replace({x}, '{WS}+', ' ', 'g')))"


def code_key(x: str) -> str:
    return f"upper({trim_space(x)})"


def parse_date(x: str, max_year: int = 2099) -> str:
    """The four feed layouts; ``M/d/yy`` is 20yy, moved back a century past ``max_year``."""
    t = trim_space(x)
    short = (f"try_strptime(regexp_replace({t}, '^(\\d{{1,2}})/(\\d{{1,2}})/(\\d{{2}})$', "
             f"'\\1/\\2/20\\3'), '%m/%d/%Y')")
    short = (f"CASE WHEN year({short}) > {max_year} THEN {short} - INTERVAL 100 YEAR "
             f"ELSE {short} END")
    return (f"CAST(CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN {short} "
            f"WHEN regexp_full_match({t}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d') "
            f"WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') "
            f"THEN try_strptime({t}, '%m/%d/%Y') "
            f"WHEN regexp_full_match({t}, '\\d{{2}}-[A-Za-z]{{3}}-\\d{{4}}') "
            f"THEN try_strptime({t}, '%d-%b-%Y') END AS DATE)")

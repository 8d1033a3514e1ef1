"""Column expressions shared by the pipelines; all run inside whole-stage codegen."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MACHINE_EPSILON = 2.220446049250313e-16

# Draw games: workbook file name -> game name.
GAME_FILES = {
    "Fantasy 5 jackpot sales by draw.xlsx": "Fantasy 5",
    "Mega Millions jackpot sales by draw.xlsx": "Mega Millions",
    "PowerBall_All.xlsx": "Powerball",
    "The Pick Jackpot sales by draw.xlsx": "The Pick",
    "Triple Twist Jackpot sales by draw.xlsx": "Triple Twist",
}

# Per-game jackpot response: (jackpot exponent, draw weekdays with Monday 0,
# whether the previous draw's jackpot power is a feature).
GAME_PARAMS = {
    "Fantasy 5": (1.0, [0, 1, 2, 3, 4, 5], False),
    "Mega Millions": (1.66, [1, 4], True),
    "Powerball": (1.61, [0, 2, 5], False),
    "The Pick": (0.88, [2, 5], False),
    "Triple Twist": (0.33, [0, 1, 2, 3, 4, 5], False),
}
DEFAULT_GAME_PARAMS = (1.0, [0, 1, 2, 3, 4, 5, 6], False)
KNOWN_GAMES = sorted(GAME_PARAMS)

PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL (Spark orders NaN above every number)."""
    c = col(c).cast("double")
    return F.nanvl(c, F.lit(None).cast("double"))


def strip_ws(c) -> Column:
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def plain_decimal(c) -> Column:
    """Parse a plain decimal numeral; anything else (separators, text) is null."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def iso_date(c) -> Column:
    """Parse strict ``YYYY-MM-DD`` text; anything else is null."""
    s = strip_ws(c)
    return F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def round_money(c, digits: int = 2) -> Column:
    """Round half away from zero (Spark's HALF_UP on the decimal value)."""
    return F.round(col(c), digits)


def safe_div(n, d) -> Column:
    """Division that yields null instead of failing on a zero denominator."""
    return F.try_divide(col(n).cast("double"), col(d).cast("double"))


def fiscal_year_july(d) -> Column:
    """Fiscal year that starts in July: calendar year, plus one from July on."""
    return F.year(F.add_months(col(d), 6))


def weekday_monday0(d) -> Column:
    return F.weekday(col(d))


def _map_of(values: dict) -> Column:
    items = []
    for k, v in values.items():
        items += [F.lit(k), v if isinstance(v, Column) else F.lit(v)]
    return F.create_map(*items)


def game_of_file(file_name) -> Column:
    return _map_of(GAME_FILES)[col(file_name)]


def game_exponent(game) -> Column:
    m = _map_of({g: float(p[0]) for g, p in GAME_PARAMS.items()})
    return F.coalesce(m[col(game)], F.lit(float(DEFAULT_GAME_PARAMS[0])))


def game_draw_days(game) -> Column:
    m = _map_of({g: F.array(*[F.lit(d) for d in p[1]]) for g, p in GAME_PARAMS.items()})
    return F.coalesce(m[col(game)], F.array(*[F.lit(d) for d in DEFAULT_GAME_PARAMS[1]]))


def game_uses_prior(game) -> Column:
    m = _map_of({g: p[2] for g, p in GAME_PARAMS.items()})
    return F.coalesce(m[col(game)], F.lit(DEFAULT_GAME_PARAMS[2]))


def null_safe_pow(base, exponent) -> Column:
    """``max(base, 0) ** exponent``, null when the base is null."""
    b = col(base)
    return F.when(b.isNotNull(), F.pow(F.greatest(b, F.lit(0.0)), exponent))


def ratio_to_n(cond: Column, n: Column) -> Column:
    """Share of rows meeting ``cond`` among ``n`` rows; 0 when n is 0."""
    return F.coalesce(safe_div(F.count_if(cond), n), F.lit(0.0))


TWO_PI = 2.0 * math.pi

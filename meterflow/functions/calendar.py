"""Calendar column expressions: ISO weeks, weekday names and codes, the
holiday calendar and the occupancy class rules.

All of these are plain column expressions, so they stay inside whole-stage
code generation wherever they are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# English weekday names, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                 "Saturday", "Sunday"]

# Fixed-date holidays as (month, day): New Year, Freedom Day, Labour Day,
# the local municipal holiday, Corpus Christi as a fixed date, Portugal Day,
# Assumption, Republic Day, All Saints, Restoration of Independence,
# Immaculate Conception and Christmas.
FIXED_HOLIDAYS = [(1, 1), (4, 25), (5, 1), (5, 22), (6, 8), (6, 10), (8, 15),
                  (10, 5), (11, 1), (12, 1), (12, 8), (12, 25)]

# Movable holidays as day offsets from Easter Sunday: Good Friday and Easter.
EASTER_OFFSETS = [-2, 0]


def iso_weekday(day: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(day) + F.lit(1)


def weekday_name(day: Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, F.weekday(day))


def weekday_code(day: Column) -> Column:
    """7 for Monday down to 1 for Sunday."""
    return F.lit(7) - F.weekday(day)


def week_end(day: Column) -> Column:
    """The Sunday closing the Monday-to-Sunday week that holds ``day``."""
    return F.date_add(day, F.lit(6) - F.weekday(day))


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday by the anonymous (Meeus/Jones/Butcher) rule."""
    y = year.cast("int")
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100).cast("int")
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4).cast("int")
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4).cast("int")
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451).cast("int")
    march22 = F.make_date(y, F.lit(3), F.lit(22))
    return F.date_add(march22, (h + l_ - 7 * m).cast("int"))


def holiday_dates(years: DataFrame, year_col: str = "year") -> DataFrame:
    """One row per distinct holiday date of the given years: (day, year)."""
    fixed = F.array(*[F.make_date(F.col(year_col), F.lit(m), F.lit(d))
                      for m, d in FIXED_HOLIDAYS])
    easter = easter_sunday(F.col(year_col))
    movable = F.array(*[F.date_add(easter, off) for off in EASTER_OFFSETS])
    return (years.select(F.col(year_col).cast("int").alias("year"))
            .distinct()
            .select(F.explode(F.concat(fixed, movable)).alias("day"), "year")
            .distinct())


def occupancy_class(day: Column, is_holiday: Column) -> Column:
    """Occupancy class 0-4 by the first matching calendar rule."""
    m = F.month(day)
    d = F.dayofmonth(day)
    return (F.when(is_holiday, 1)
            .when((m == 9) & (d <= 10), 4)
            .when(m.between(2, 5) | m.between(9, 12), 3)
            .when(((m == 1) & (d <= 24)) | ((m == 6) & (d <= 20)), 2)
            .when(m == 8, 1)
            .otherwise(0))

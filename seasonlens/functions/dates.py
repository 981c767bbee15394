"""Date and season expressions.

Dates arrive as ``day.month.year`` text with one- or two-digit day and month.
Anything else (ISO dates, empty text, impossible dates such as 31.02) does not
parse and yields NULL; callers decide whether to quarantine such rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonlens.config import DEFAULT

DMY_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(c) -> Column:
    """``d.m.yyyy`` text to a date; NULL when the text is not a real date in that form."""
    c = _col(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "d.M.yyyy"))


def season_of(date, start_month: int = DEFAULT.season_start_month) -> Column:
    """Season of a date: its year, plus one from the season's start month on."""
    d = _col(date)
    return (F.year(d) + (F.month(d) >= start_month).cast("int")).cast("int")


def season_start(season, start_month: int = DEFAULT.season_start_month) -> Column:
    """First day of a season: the start month of the previous calendar year."""
    return F.make_date(_col(season) - 1, F.lit(start_month), F.lit(1))


def season_end(season, start_month: int = DEFAULT.season_start_month) -> Column:
    """Last day of a season."""
    return F.date_sub(F.make_date(_col(season), F.lit(start_month), F.lit(1)), 1)


def days_into_season(date, season, start_month: int = DEFAULT.season_start_month) -> Column:
    """Whole days from the first day of ``season`` to ``date``; not clamped."""
    return F.datediff(_col(date), season_start(season, start_month))

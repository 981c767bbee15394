"""History snapshots over the previous seasons and the features derived from them.

A snapshot row describes an entity at a target season ``y`` through its lags:
lag ``k`` is season ``y - k``.  On the dense panel a lag is a plain ``lag``
window: 0 when the entity was inactive, NULL when the season precedes the data.
All features are column arithmetic on the lag columns, so one window exchange
per entity serves every feature.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlens.operators.panel import entity_window


def lag_name(measure: str, k: int) -> str:
    return f"{measure}_lag{k}"


def lag_snapshot(panel: DataFrame, entity: str, measures: dict[str, str], lags: int) -> DataFrame:
    """Adds ``<name>_lag<k>`` for k = 1..lags for each ``name -> panel column``.

    Keeps every panel row; ``season`` is read as the target season and
    ``label`` = 1 when the entity is active in it.
    """
    w = entity_window(entity)
    cols = {"label": F.col("active")}
    for name, column in measures.items():
        for k in range(1, lags + 1):
            cols[lag_name(name, k)] = F.lag(column, k).over(w)
    return panel.withColumns(cols)


def lag_cols(measure: str, lags: int) -> list[Column]:
    return [F.col(lag_name(measure, k)) for k in range(1, lags + 1)]


def _sum(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in cols])


def _count_present(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [c.isNotNull().cast("int") for c in cols])


def active_flags(measure: str, lags: int) -> list[Column]:
    """Flag per lag, newest first: 1 when the lag's value is > 0 (NULL lags give 0)."""
    return [F.coalesce((c > 0).cast("int"), F.lit(0)) for c in lag_cols(measure, lags)]


def activity_stats(lags: int, qty: str = "qty", lines: str | None = "lines") -> dict[str, Column]:
    """Activity counts and sum / mean / max statistics over the non-NULL lags."""
    q = lag_cols(qty, lags)
    present = _count_present(q)
    active = reduce(lambda a, b: a + b, active_flags(qty, lags))
    out = {
        "active_lags": active.cast("int"),
        "inactive_lags": (F.lit(lags) - active).cast("int"),
    }
    if lines:
        n = lag_cols(lines, lags)
        out["lines_sum"] = _sum(n).cast("long")
        out["lines_mean"] = F.try_divide(_sum(n).cast("double"), F.nullif(present, F.lit(0)).cast("double"))
    qty_sum = _sum(q).cast("double")
    qty_mean = F.try_divide(qty_sum, F.nullif(present, F.lit(0)).cast("double"))
    qty_max = F.greatest(*q).cast("double")
    out.update(
        {
            "qty_sum": qty_sum,
            "qty_mean": qty_mean,
            "qty_max": qty_max,
            "qty_diff_max_mean": qty_max - qty_mean,
        }
    )
    return out


def lag_differences(measure: str, lags: int, prefix: str) -> dict[str, Column]:
    """Older minus newer: ``d_1 = x_1`` and ``d_k = x_k - x_(k-1)`` for k >= 2."""
    x = lag_cols(measure, lags)
    out = {f"{prefix}_lag1": x[0]}
    for k in range(2, lags + 1):
        out[f"{prefix}_lag{k}"] = x[k - 1] - x[k - 2]
    return out


def peak_shares(measure: str, lags: int, prefix: str) -> dict[str, Column]:
    """Each lag divided by the largest non-NULL lag; NULL when that peak is 0."""
    x = lag_cols(measure, lags)
    peak = F.nullif(F.greatest(*x).cast("double"), F.lit(0.0))
    return {f"{prefix}_lag{k}": F.try_divide(x[k - 1].cast("double"), peak) for k in range(1, lags + 1)}


def recent_ratio(measure: str) -> Column:
    """``x_1 / x_2``; when ``x_2`` is 0 or NULL, 1 if ``x_1`` is non-zero else 0."""
    x1, x2 = F.col(lag_name(measure, 1)).cast("double"), F.col(lag_name(measure, 2)).cast("double")
    fallback = F.when(F.coalesce(x1, F.lit(0.0)) != 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(x2.isNotNull() & (x2 != 0), F.try_divide(x1, x2)).otherwise(fallback)


def _runs(flags: list[Column]) -> tuple[Column, Column]:
    """Longest run of 1s and the run ending at the last flag, oldest flag first."""
    # Plain arithmetic on the few flags compiles; a fold over an array is interpreted row by row.
    current, longest = F.lit(0), [F.lit(0)]
    for flag in flags:
        current = (current + 1) * flag
        longest.append(current)
    return F.greatest(*longest), current


def _changes(older: list[Column], newer: list[Column], up: bool) -> Column:
    """Number of positions where the flag goes 0 -> 1 (``up``) or 1 -> 0 from older to newer."""
    terms = []
    for o, n in zip(older, newer):
        cond = (o == 0) & (n == 1) if up else (o == 1) & (n == 0)
        terms.append(cond.cast("int"))
    return reduce(lambda a, b: a + b, terms) if terms else F.lit(0)


def loyalty_streaks(lags: int, qty: str = "qty") -> dict[str, Column]:
    """Longest and current active run over lags L..1 and the number of departures (1 then 0)."""
    f = active_flags(qty, lags)  # f[0] is lag 1
    oldest_first = list(reversed(f))
    longest, current = _runs(oldest_first)
    left = _changes(oldest_first[:-1], oldest_first[1:], up=False)
    return {"longest_streak": longest.cast("int"), "current_streak": current.cast("int"), "times_left": left.cast("int")}


def loyalty_streaks_literal(lags: int, qty: str = "qty", label: str = "label") -> dict[str, Column]:
    """The historical streak features with their off-by-one windows.

    Longest run over lags L-1..1 plus the target season itself (which is not
    known at scoring time); current run over lags L-1..2; and arrivals, counted
    as lag k active with lag k+1 inactive for k = 2..L-1.
    """
    f = active_flags(qty, lags)  # f[k-1] is lag k
    f0 = F.coalesce(F.col(label).cast("int"), F.lit(0))
    longest, _ = _runs(list(reversed(f[: lags - 1])) + [f0])
    _, current = _runs(list(reversed(f[1 : lags - 1])))
    arrivals = reduce(
        lambda a, b: a + b,
        [((f[k - 1] == 1) & (f[k] == 0)).cast("int") for k in range(2, lags)],
        F.lit(0),
    )
    return {"longest_streak": longest.cast("int"), "current_streak": current.cast("int"), "times_left": arrivals.cast("int")}

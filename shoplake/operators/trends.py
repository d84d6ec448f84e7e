"""Sudden changes in daily revenue."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions.columns import clean_text
from shoplake.operators.sales import priced, units_by

Tables = Mapping[str, DataFrame]


def level_shifts(values: np.ndarray, penalty: float) -> list[int]:
    """First positions of the new periods when ``values`` are cut at the lowest total cost.

    The cost is the squared distance of each value from its period's mean, plus for
    each cut ``penalty * ln(n)`` times the variance that day-to-day changes suggest.
    Of equally good cuttings one with the fewest cuts is taken.
    """
    n = len(values)
    if n < 2:
        return []
    cut = penalty * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    centred = values - values.mean()
    sums = np.concatenate([[0.0], np.cumsum(centred)])
    squares = np.concatenate([[0.0], np.cumsum(centred**2)])
    slack = 1e-12 * squares[-1]
    best, cuts, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0], cuts[0] = -cut, -1
    for end in range(1, n + 1):
        lo = np.arange(end)
        spread = squares[end] - squares[lo] - (sums[end] - sums[lo]) ** 2 / (end - lo)
        total = best[:end] + cut + np.maximum(spread, 0)
        good = np.flatnonzero(total <= total.min() + slack)
        start[end] = good[np.argmin(cuts[good])]
        best[end], cuts[end] = total[start[end]], cuts[start[end]] + 1
    found, end = [], n
    while start[end] > 0:
        end = start[end]
        found.append(int(end))
    return found[::-1]


def revenue_level_shifts(t: Tables, penalty: float = 5) -> DataFrame:
    """Days on which a category's daily revenue moved to another level.

    Spark sums revenue per category and day; what is left is one number a day, so
    a category's whole series fits a task.  Every series covers the days from the
    first to the last sale of any category, 0 where nothing was sold.
    """
    units = units_by(t, day=F.to_date("order_date")).where(F.col("day").isNotNull() & F.col("units").isNotNull())
    daily = (
        priced(units, t, "category").where(F.col("category").isNotNull())
        .groupBy(clean_text("category").alias("category"), "day")
        .agg(F.sum("amount").cast("double").alias("revenue"))
    )
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span["first"] is None:
        return t["orders"].sparkSession.createDataFrame([], _SHIFTS)
    days = pd.date_range(span["first"], span["last"])

    def cut(category: pd.DataFrame) -> pd.DataFrame:
        series = category.set_index(pd.to_datetime(category["day"]))["revenue"]
        values = series.reindex(days, fill_value=0.0).to_numpy()
        starts = level_shifts(values, penalty)
        means = [part.mean() for part in np.split(values, starts)]
        return pd.DataFrame({
            "category": category["category"].iloc[0],
            "shift_date": pd.Series([days[i].date() for i in starts], dtype=object),
            "mean_before": means[:-1], "mean_after": means[1:],
        })

    return daily.groupBy("category").applyInPandas(cut, _SHIFTS)


_SHIFTS = "category string, shift_date date, mean_before double, mean_after double"

"""Days on which the mood around a tag shifted.

A tag's days are cut into periods so that scores lie close to the mean of their
period, while every period has a price.  Spark sums the scores of each tag and
day; what is left of a tag is one row for each day, and the best cut is found
exactly, from the last day back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumtone.functions.timestamps import missing_timestamp, utc_date
from forumtone.plans.reports import post_tags

# Price of a period, in variances of all scores.
PENALTY = 8.0


def best_periods(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, price: float) -> list[int]:
    """Where each period starts, so that squared differences from the periods' means, plus ``price`` for each, are least.

    Among equal sums the fewest periods win, then the earliest starts.
    """
    days = len(counts)
    n, s, q = (np.concatenate(([0.0], np.cumsum(x))) for x in (counts, sums, squares))
    slack = 1e-9 * (q[-1] + price)  # sums that differ by rounding only are equal
    cost, periods, ends = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for first in range(days - 1, -1, -1):
        size, total = n[first + 1:] - n[first], s[first + 1:] - s[first]
        whole = np.maximum(q[first + 1:] - q[first] - total * total / size, 0) + price + cost[first + 1:]
        equal = np.flatnonzero(whole <= whole.min() + slack)
        end = equal[np.argmin(periods[first + 1 + equal])]
        cost[first], periods[first], ends[first] = whole[end], periods[first + 1 + end] + 1, first + 1 + end
    starts, at = [], 0
    while at < days:
        starts.append(at)
        at = int(ends[at])
    return starts


def mood_changes(posts: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The periods of every tag: their number, first and last day with scores, scores and mean.

    Posts without a score or a creation date don't count.  Repeated rows of a post count once.
    """
    dated = posts.where(F.col("avg_score").isNotNull() & (utc_date(F.col("creationDateTime")) != utc_date(missing_timestamp())))
    scores = post_tags(dated, "postId", utc_date(F.col("creationDateTime")).alias("day"), "avg_score").distinct()
    score = F.col("avg_score").cast("double")
    variance = scores.select("postId", "day", "avg_score").distinct().agg(F.var_pop(score)).first()[0] or 0.0
    # one row for each day: a tag's group can't grow beyond the days there are
    daily = scores.groupBy("tag", "day").agg(F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        starts = best_periods(days.n.to_numpy(float), days.total.to_numpy(), days.squares.to_numpy(), penalty * variance)
        of = np.searchsorted(starts, np.arange(len(days)), side="right")
        found = days.groupby(of).agg(first_day=("day", "first"), last_day=("day", "last"), scores=("n", "sum"), total=("total", "sum"))
        return found.assign(tag=days.tag[0], period=found.index, mean_score=found.total / found.scores)[
            ["tag", "period", "first_day", "last_day", "scores", "mean_score"]]

    return daily.groupBy("tag").applyInPandas(
        cut, "tag STRING, period INT, first_day DATE, last_day DATE, scores BIGINT, mean_score DOUBLE")

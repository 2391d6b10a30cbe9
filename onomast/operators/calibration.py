"""What a stated confidence is worth: the share of such labels that reviewers confirm."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.session import ship_package


def rising_means(means: list[float], weights: list[float]) -> list[float]:
    """The never-falling values with the least weighted squared distance from ``means``.

    Neighbours that fall are pooled into their common mean until none do.
    """
    pools: list[list[float]] = []
    for mean, weight in zip(means, weights, strict=True):
        pools.append([mean * weight, weight, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, weight, count = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + weight, pools[-1][2] + count]
    return [total / weight for total, weight, count in pools for _ in range(int(count))]


def calibrated_confidence(scored: DataFrame) -> DataFrame:
    """Per route and confidence: reviews, correct ones, and the confidence that these support.

    ``scored`` is the scored evaluation set. Confidence is kept to four decimals, so a route has at most
    10,001 rows when they are calibrated, whatever the number of reviews.
    """
    ship_package(scored.sparkSession)
    counted = scored.groupBy(F.col("route").alias("prediction_source"), F.round("confidence", 4).alias("confidence")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("hybrid_label") == F.col("truth")).alias("correct")
    )

    def calibrate(route: pd.DataFrame) -> pd.DataFrame:
        route = route.sort_values("confidence")
        return route.assign(calibrated=rising_means((route["correct"] / route["reviews"]).tolist(), route["reviews"].tolist()))

    schema = "prediction_source string, confidence double, reviews bigint, correct bigint, calibrated double"
    return counted.groupBy("prediction_source").applyInPandas(calibrate, schema)

"""House price growth a year ahead, from a linear function fitted on the metro panel."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.functions.dates import parse_quarter, quarter_index
from metroscope.plans.scoring import panel_rows, rank_desc
from metroscope.sources.files import store
from metroscope.sources.tables import read_table

log = logging.getLogger("metroscope")

PREDICTORS = ["firms_founded_yoy", "industry_count_new", "top_industry_share_new", "fhfa_yoy"]


def forecast_rows(panel: DataFrame, min_year: int = 2010) -> DataFrame:
    """Metro-quarters with all predictors, and their price growth four quarters later if known."""
    year, quarter, _ = parse_quarter("yq")
    rows = (panel_rows(panel, min_year).dropDuplicates(["cbsa_code", "yq"])
            .withColumn("period", quarter_index(year, quarter)).where("period is not null"))
    later = Window.partitionBy("cbsa_code").orderBy("period").rangeBetween(4, 4)
    return (rows.select("cbsa_code", "yq", "period", *PREDICTORS, F.max("fhfa_yoy").over(later).alias("outcome"))
            .dropna(subset=PREDICTORS))


def fit_linear(rows: DataFrame, predictors: list[str], outcome: str) -> Column:
    """The linear function of ``predictors`` with the least squared error on rows with an outcome.

    Means and covariances are one aggregation over all rows; only these few numbers
    reach the driver. Without any such row the function is 0.
    """
    names = [*predictors, outcome]
    sums = rows.where(F.col(outcome).isNotNull()).agg(
        F.array(*[F.avg(c) for c in names]).alias("mean"),
        F.array(*[F.covar_pop(a, b) for a in predictors for b in names]).alias("spread")).first()
    if sums["mean"][0] is None:
        return F.lit(0.0)
    mean, spread = np.array(sums["mean"]), np.array(sums["spread"]).reshape(len(predictors), len(names))
    scale = np.sqrt(np.diag(spread))
    scale[scale == 0] = 1.0
    slopes = np.linalg.pinv(spread[:, :-1] / np.outer(scale, scale)) @ (spread[:, -1] / scale) / scale
    return sum((F.col(c) * float(w) for c, w in zip(predictors, slopes)), F.lit(float(mean[-1] - slopes @ mean[:-1])))


def past_error(rows: DataFrame) -> tuple[int | None, float | None]:
    """The last year whose outcomes are known, and the error there of a fit on earlier years.

    The error is the root of the mean squared difference; None where either part is empty.
    """
    known = rows.where("outcome is not null").withColumn("year", F.floor(F.col("period") / 4))
    last = known.agg(F.max("year")).first()[0]
    earlier = known.where(F.col("year") < F.lit(last))
    if last is None or earlier.isEmpty():
        return last, None
    miss = fit_linear(earlier, PREDICTORS, "outcome") - F.col("outcome")
    return last, known.where(F.col("year") == last).agg(F.sqrt(F.avg(miss * miss))).first()[0]


def metro_growth_forecast(spark: SparkSession, data_dir: str, min_year: int = 2010) -> DataFrame:
    """Metros ranked by forecast price growth; the error on a past year left out of its fit is logged."""
    rows = store(forecast_rows(read_table(spark, data_dir, "metro_quarterly"), min_year), "forecast-rows")
    log.info("forecast error of base year %s, fitted without it: %s", *past_error(rows))
    latest = rows.groupBy("cbsa_code").agg(F.max_by(F.struct("yq", *PREDICTORS), "period").alias("_v"))
    forecast = latest.select("cbsa_code", "_v.*").withColumn("predicted_fhfa_yoy", fit_linear(rows, PREDICTORS, "outcome"))
    return rank_desc(forecast, "predicted_fhfa_yoy").select("rank", "cbsa_code", F.col("yq").alias("base_yq"),
                                                            "predicted_fhfa_yoy")

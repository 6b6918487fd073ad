"""Metro opportunity scoring and rankings from the metro-quarter panel.

Per metro, quarterly metrics are averaged since a cutoff year. Four
components are derived from the means (firm growth, industry diversity,
house price growth, affordability), min-max scaled across metros and
combined with weights into a composite score. Metros are ranked by that
score and, separately, by the correlation of firm formation growth with
house price index growth.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroscope.functions.dates import quarter_sort_key
from metroscope.functions.numbers import finite
from metroscope.operators.dominance import dominance_counts
from metroscope.operators.ranking import competition_rank, sequential_rank
from metroscope.operators.scaling import minmax_scale, zscore_scale
from metroscope.operators.stats import group_corr
from metroscope.session import default_output_dir
from metroscope.sources.files import report_count, store, write_table
from metroscope.sources.tables import read_table

log = logging.getLogger("metroscope")

METRICS = ["firms_founded_yoy", "industry_count_new", "top_industry_share_new", "fhfa_yoy",
           "zillow_yoy", "fhfa_index", "zillow_price_q"]
COMPONENTS = ["company_growth", "industry_diversity", "housing_price_growth", "housing_affordability"]
SCALED = [c + "_n" for c in COMPONENTS]
EQUAL_WEIGHTS = (0.25, 0.25, 0.25, 0.25)
# Named weight sets (growth, diversity, price growth, affordability) that
# show how the order trades growth against affordability.
SCENARIOS = {
    "equal": (0.25, 0.25, 0.25, 0.25),
    "growth": (0.4, 0.2, 0.3, 0.1),
    "affordable": (0.15, 0.15, 0.2, 0.5),
}
SCORE_DECIMALS = 9  # scores equal to this many places tie


def panel_rows(panel: DataFrame, min_year: int = 2010) -> DataFrame:
    """Panel rows since ``min_year``; NaN and infinite metrics become null.

    The year filter is pushed into the Parquet scan. Repeated rows stay.
    """
    missing = [c for c in ["cbsa_code", "metro_name", "year", "yq", *METRICS[:2], *METRICS[3:]]
               if c not in panel.columns]
    if missing:
        raise ValueError(f"panel lacks required columns {missing}")
    metrics = [finite(c).alias(c) if c in panel.columns else F.lit(None).cast("double").alias(c)
               for c in METRICS]
    return panel.where(F.col("year") >= min_year).select("cbsa_code", "metro_name", "year", "yq", *metrics)


def _first_name() -> Column:
    """The earliest row that has a name, as a struct that holds it."""
    return F.min(F.when(F.col("metro_name").isNotNull(),
                        F.struct("year", quarter_sort_key("yq").alias("q"), "metro_name")))


def metro_metrics_from(panel: DataFrame, min_year: int = 2010) -> DataFrame:
    """One row per metro: the mean of each metric and the metro's name.

    The name is the first non-null name by year, then quarter, then name.
    Metros whose seven means are all null are dropped. One hash-partitioned
    aggregation; partial aggregates are combined per metro.
    """
    rows = panel_rows(panel, min_year)
    metro = rows.groupBy("cbsa_code").agg(*[F.avg(c).alias(c) for c in METRICS], _first_name().alias("_first"))
    return (metro.select("cbsa_code", *METRICS, F.col("_first.metro_name").alias("metro_name"))
            .dropna(how="all", subset=METRICS))


def with_components(metro: DataFrame, diversity: str = "count") -> DataFrame:
    """Add the four raw components; fallbacks apply to the metro means."""
    if diversity == "count":
        div = F.coalesce(F.col("industry_count_new"), F.lit(0.0))
    elif diversity == "top_share":
        div = F.coalesce(1 - F.col("top_industry_share_new"), F.lit(0.0))
    else:
        raise ValueError(f"unknown diversity measure {diversity!r}")
    return metro.select(
        "*",
        F.col("firms_founded_yoy").alias("company_growth"),
        div.alias("industry_diversity"),
        F.coalesce("fhfa_yoy", "zillow_yoy").alias("housing_price_growth"),
        (-F.coalesce("zillow_price_q", "fhfa_index")).alias("housing_affordability"))


def weighted_score(weights=EQUAL_WEIGHTS, parts=SCALED):
    """Weighted sum of the scaled parts; null when any part is null."""
    w = list(weights)
    return (F.lit(w[0]) * F.col(parts[0]) + F.lit(w[1]) * F.col(parts[1])
            + F.lit(w[2]) * F.col(parts[2]) + F.lit(w[3]) * F.col(parts[3]))


def scored_metros_from(panel: DataFrame, min_year: int = 2010, weights=EQUAL_WEIGHTS,
                       diversity: str = "count") -> DataFrame:
    """Every metro with means, components, scaled components and score.

    Scaling runs over all metros before incomplete ones are dropped, so they
    still set the bounds. The means are stored first: summed anew in another order
    they could differ in the last digit, and the bounds would miss the scaled rows.
    """
    metro = store(with_components(metro_metrics_from(panel, min_year), diversity), "metro-components")
    scaled = minmax_scale(metro, COMPONENTS)
    return scaled.withColumn("composite_score", weighted_score(weights))


def rank_desc(df: DataFrame, value: str, rank_col: str = "rank") -> DataFrame:
    """Positions 1..N by ``value`` descending (nulls last), ties by cbsa_code."""
    order = [F.round(F.col(value), SCORE_DECIMALS).desc_nulls_last(), F.col("cbsa_code").asc()]
    return sequential_rank(df, order, rank_col)


def firm_housing_corr_from(panel: DataFrame, min_year: int = 2010, min_pairs: int = 8) -> DataFrame:
    """Per metro: complete (firm growth, index growth) rows and their correlation."""
    rows = panel_rows(panel, min_year)
    return group_corr(rows, ["cbsa_code"], "firms_founded_yoy", "fhfa_yoy", min_pairs,
                      pairs_col="pairs", corr_col="firm_housing_corr")


def rank_by_score_from(panel: DataFrame, min_year: int = 2010, weights=EQUAL_WEIGHTS) -> DataFrame:
    scored = scored_metros_from(panel, min_year, weights).where(F.col("composite_score").isNotNull())
    return rank_desc(scored, "composite_score").select(
        "rank", "metro_name", "composite_score", *SCALED)


def scored_with_corr_from(panel: DataFrame, min_year: int = 2010, weights=EQUAL_WEIGHTS,
                          min_pairs: int = 8) -> DataFrame:
    """Metros with a score, joined one-to-one with their firm/house-price correlation."""
    scored = scored_metros_from(panel, min_year, weights).where(F.col("composite_score").isNotNull())
    corr = firm_housing_corr_from(panel, min_year, min_pairs).select("cbsa_code", "firm_housing_corr")
    return scored.join(corr, "cbsa_code", "left")


def scorecard_from(panel: DataFrame, min_year: int = 2010, weights=EQUAL_WEIGHTS,
                   min_pairs: int = 8) -> DataFrame:
    """Scored metros with their correlation and a tie-aware correlation rank."""
    with_corr = scored_with_corr_from(panel, min_year, weights, min_pairs)
    ranked = competition_rank(with_corr, "firm_housing_corr", "corr_rank")
    return ranked.select("cbsa_code", *METRICS, "metro_name", *COMPONENTS, *SCALED,
                         "composite_score", "firm_housing_corr", "corr_rank")


def rank_by_correlation_from(scored: DataFrame) -> DataFrame:
    """Scored metros numbered by correlation, descending, nulls last."""
    return rank_desc(scored, "firm_housing_corr").select(
        "rank", "metro_name", "firm_housing_corr", "industry_diversity_n", "composite_score")


def rank_history_from(panel: DataFrame, min_year: int = 2010, constant: float = 0.5,
                      weights=EQUAL_WEIGHTS) -> DataFrame:
    """Metros scored and ranked within every year, with the places moved since the year before.

    Means, scaling bounds and ranks are those of the year alone. A component that
    is equal for all metros of a year counts as ``constant``.
    """
    yearly = panel_rows(panel, min_year).groupBy("cbsa_code", "year").agg(
        *[F.avg(c).alias(c) for c in METRICS], _first_name().alias("_first"))
    name = F.min("_first").over(Window.partitionBy("cbsa_code")).getField("metro_name")
    yearly = store(with_components(yearly.withColumn("metro_name", name).drop("_first")
                                   .dropna(how="all", subset=METRICS)),
                   "yearly-metros")
    scored = (minmax_scale(yearly, COMPONENTS, constant=constant, group_cols=["year"])
              .withColumn("composite_score", weighted_score(weights)).where("composite_score is not null"))
    order = [F.round("composite_score", SCORE_DECIMALS).desc(), F.col("cbsa_code").asc()]
    ranked = sequential_rank(scored, order, "rank", group_cols=["year"])
    before = F.max("rank").over(Window.partitionBy("cbsa_code").orderBy("year").rangeBetween(-1, -1))
    return ranked.withColumn("previous_rank", before).select(
        "year", "rank", "cbsa_code", "metro_name", "composite_score", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("rank_change"))


def tradeoff_frontier_from(panel: DataFrame, min_year: int = 2010) -> DataFrame:
    """Scored metros with the number of metros that beat them, and that they beat, whatever the weights."""
    scored = store(scored_metros_from(panel, min_year).where(F.col("composite_score").isNotNull())
                   .select("cbsa_code", "metro_name", *SCALED), "scored-metros")
    # adding 0.0 makes one zero of -0.0 and 0.0
    rounded = {f"_{c}": F.round(c, SCORE_DECIMALS) + F.lit(0.0) for c in SCALED}
    scored = scored.withColumns(rounded)
    return (scored.join(dominance_counts(scored, list(rounded)), list(rounded))
            .select("cbsa_code", "metro_name", *SCALED, "beaten_by", "beats",
                    (F.col("beaten_by") == 0).alias("on_frontier")))


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metro_quarterly")


# ---- jobs over the raw tables -------------------------------------------------

def metro_metrics(spark: SparkSession, data_dir: str, min_year: int = 2010) -> DataFrame:
    """Per metro: the seven metric means since ``min_year`` and the metro name."""
    return metro_metrics_from(_panel(spark, data_dir), min_year)


def scaled_metro_components(spark: SparkSession, data_dir: str, min_year: int = 2010) -> DataFrame:
    """Raw and min-max scaled components of every metro, none dropped."""
    scored = scored_metros_from(_panel(spark, data_dir), min_year)
    return scored.select("cbsa_code", *COMPONENTS, *SCALED)


def metro_rank_by_score(spark: SparkSession, data_dir: str, min_year: int = 2010,
                        weights=EQUAL_WEIGHTS, out_dir: str | None = None) -> DataFrame:
    """Flagship: metros ranked by the weighted opportunity score.

    Writes the ranking (ordered by rank) and logs the ranked metro count;
    returns the stored rows.
    """
    out_dir = out_dir or default_output_dir(spark, "metro_rank_by_score")
    ranking = rank_by_score_from(_panel(spark, data_dir), min_year, weights)
    stored = write_table(ranking, f"{out_dir}/metro_rank_overall", order_by=["rank"])
    report_count("metros ranked by score", stored)
    return stored


def metro_firm_housing_corr(spark: SparkSession, data_dir: str, min_year: int = 2010,
                            min_pairs: int = 8) -> DataFrame:
    """Per metro in the panel: complete pairs and the firm/house-price correlation."""
    return firm_housing_corr_from(_panel(spark, data_dir), min_year, min_pairs)


def metro_scorecard(spark: SparkSession, data_dir: str, min_year: int = 2010,
                    weights=EQUAL_WEIGHTS, min_pairs: int = 8, out_dir: str | None = None) -> DataFrame:
    """Full scorecard of the scored metros; written as a table and returned."""
    out_dir = out_dir or default_output_dir(spark, "metro_scorecard")
    card = scorecard_from(_panel(spark, data_dir), min_year, weights, min_pairs)
    return write_table(card, f"{out_dir}/metro_scorecard")


def metro_rank_by_correlation(spark: SparkSession, data_dir: str, min_year: int = 2010,
                              weights=EQUAL_WEIGHTS, min_pairs: int = 8,
                              out_dir: str | None = None) -> DataFrame:
    """Scored metros ranked by firm/house-price correlation; written and returned."""
    out_dir = out_dir or default_output_dir(spark, "metro_rank_by_correlation")
    ranking = rank_by_correlation_from(scored_with_corr_from(_panel(spark, data_dir), min_year, weights, min_pairs))
    return write_table(ranking, f"{out_dir}/metro_rank_by_correlation", order_by=["rank"])


def metro_opportunity_report(spark: SparkSession, data_dir: str, min_year: int = 2010,
                             weights=EQUAL_WEIGHTS, min_pairs: int = 8,
                             out_dir: str | None = None) -> DataFrame:
    """The whole scoring run: scorecard plus both rankings, all written.

    The scorecard is computed once and stored; both rankings are derived
    from the stored rows, so all three tables hold the same metros.
    """
    out_dir = out_dir or default_output_dir(spark, "metro_opportunity_report")
    card = write_table(scorecard_from(_panel(spark, data_dir), min_year, weights, min_pairs),
                       f"{out_dir}/metro_scorecard")
    by_score = rank_desc(card, "composite_score").select("rank", "metro_name", "composite_score", *SCALED)
    by_score = write_table(by_score, f"{out_dir}/metro_rank_by_score", order_by=["rank"])
    by_corr = write_table(rank_by_correlation_from(card), f"{out_dir}/metro_rank_by_correlation",
                          order_by=["rank"])
    report_count("metros ranked by score", by_score)
    report_count("metros ranked by correlation", by_corr)
    return card


def metro_rank_history(spark: SparkSession, data_dir: str, min_year: int = 2010,
                       constant: float = 0.5) -> DataFrame:
    """Each year's opportunity ranking and how every metro moved since the year before."""
    return rank_history_from(_panel(spark, data_dir), min_year, constant)


def metro_tradeoff_frontier(spark: SparkSession, data_dir: str, min_year: int = 2010) -> DataFrame:
    """Which metros no other beats on growth, diversity, price growth and affordability together."""
    return tradeoff_frontier_from(_panel(spark, data_dir), min_year)


def metro_rank_by_zscore(spark: SparkSession, data_dir: str, min_year: int = 2010,
                         weights=EQUAL_WEIGHTS) -> DataFrame:
    """Opportunity ranking with z-scored instead of min-max scaled components."""
    metro = with_components(metro_metrics_from(_panel(spark, data_dir), min_year))
    z = zscore_scale(metro, COMPONENTS)
    zs = [c + "_z" for c in COMPONENTS]
    scored = z.withColumn("composite_score", weighted_score(weights, zs)).where(F.col("composite_score").isNotNull())
    return rank_desc(scored, "composite_score").select("rank", "cbsa_code", "metro_name", "composite_score", *zs)


def metro_rank_top_share_diversity(spark: SparkSession, data_dir: str, min_year: int = 2010,
                                   weights=EQUAL_WEIGHTS) -> DataFrame:
    """Opportunity ranking with diversity = 1 - the top industry's share."""
    scored = scored_metros_from(_panel(spark, data_dir), min_year, weights, diversity="top_share")
    scored = scored.where(F.col("composite_score").isNotNull())
    return rank_desc(scored, "composite_score").select(
        "rank", "cbsa_code", "metro_name", "composite_score", "industry_diversity_n")


def metro_rank_penalized_affordability(spark: SparkSession, data_dir: str, min_year: int = 2010,
                                       threshold: float = 0.8, penalty: float = 0.5,
                                       weights=EQUAL_WEIGHTS) -> DataFrame:
    """Opportunity ranking that lowers affordability where scaled price growth is very high."""
    scored = scored_metros_from(_panel(spark, data_dir), min_year, weights)
    adj = F.col("housing_affordability_n") - F.lit(penalty) * F.greatest(
        F.col("housing_price_growth_n") - F.lit(threshold), F.lit(0.0))
    scored = scored.withColumn("affordability_adj", adj)
    parts = ["company_growth_n", "industry_diversity_n", "housing_price_growth_n", "affordability_adj"]
    scored = scored.withColumn("composite_score", weighted_score(weights, parts)).where(
        F.col("composite_score").isNotNull())
    return rank_desc(scored, "composite_score").select(
        "rank", "cbsa_code", "metro_name", "composite_score", "affordability_adj")


def metro_rank_scale_before_fallback(spark: SparkSession, data_dir: str, min_year: int = 2010,
                                     weights=EQUAL_WEIGHTS) -> DataFrame:
    """Opportunity ranking where price level and index level are scaled apart.

    Affordability is the scaled distance below the highest price level when
    a metro has one, else the same on the index level, so index points are
    never compared with dollars.
    """
    metro = with_components(metro_metrics_from(_panel(spark, data_dir), min_year))
    scaled = minmax_scale(metro, COMPONENTS[:3])
    levels = scaled.agg(F.struct(F.min("zillow_price_q").alias("p0"), F.max("zillow_price_q").alias("p1"),
                                 F.min("fhfa_index").alias("f0"), F.max("fhfa_index").alias("f1"))).scalar()
    scaled = scaled.withColumn("_levels", levels)

    def headroom(x, lo, hi):
        lo, hi = F.col(f"_levels.{lo}"), F.col(f"_levels.{hi}")
        return F.when(hi == lo, F.lit(0.0)).otherwise((hi - F.col(x)) / (hi - lo))

    afford = F.when(F.col("zillow_price_q").isNotNull(), headroom("zillow_price_q", "p0", "p1")) \
        .otherwise(headroom("fhfa_index", "f0", "f1"))
    scored = scaled.withColumn("housing_affordability_n", afford).drop("_levels")
    scored = scored.withColumn("composite_score", weighted_score(weights)).where(F.col("composite_score").isNotNull())
    return rank_desc(scored, "composite_score").select("rank", "metro_name", "composite_score", *SCALED)


def metro_rank_scenarios(spark: SparkSession, data_dir: str, min_year: int = 2010,
                         scenarios: dict | None = None) -> DataFrame:
    """Rank metros under several named weight sets at once.

    The weight sets become one small literal array; each metro row is
    expanded into one row per scenario by a generator, then ranked within
    its scenario.
    """
    scenarios = scenarios or SCENARIOS
    scaled = scored_metros_from(_panel(spark, data_dir), min_year)
    sets = F.array(*[F.struct(F.lit(name).alias("scenario"), *[F.lit(float(w)).alias(f"w{i}")
                                                               for i, w in enumerate(ws)])
                     for name, ws in scenarios.items()])
    expanded = scaled.select("cbsa_code", "metro_name", *SCALED, F.explode(sets).alias("s")).select(
        "cbsa_code", "metro_name", *SCALED, "s.*")
    score = sum((F.col(f"w{i}") * F.col(p) for i, p in enumerate(SCALED)), F.lit(0.0))
    expanded = expanded.withColumn("composite_score", score).where(F.col("composite_score").isNotNull())
    order = [F.round(F.col("composite_score"), SCORE_DECIMALS).desc(), F.col("cbsa_code").asc()]
    ranked = sequential_rank(expanded, order, "rank", group_cols=["scenario"])
    return ranked.select("scenario", "rank", "cbsa_code", "metro_name", "composite_score")

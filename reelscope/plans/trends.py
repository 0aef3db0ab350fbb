"""What drives social issues and genres: lasting shifts over the years, and the weight of each trait."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.operators.versions import current_titles
from reelscope.plans.current import attributes, clean_titles, is_issue_title
from reelscope.schema import VERSION_FIELDS
from reelscope.session import reliable_checkpoint
from reelscope.sources import catalog


def level_periods(titles: np.ndarray, subject: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series of yearly counts into periods of constant share; returns their (first, last) positions.

    The best cut has the least sum of each period's deviance and a charge of 2 * ln(years).
    Ties go to fewer periods, then to the shorter first period that differs.
    """
    years = len(titles)
    n, k = (np.append(0, np.cumsum(x)) for x in (titles, subject))
    best: list[tuple[float, int, int]] = [(0.0, 0, 0)] * (years + 1)
    part = lambda x, whole: np.where(x > 0, x * np.log(np.where(x > 0, x, 1) / whole), 0.0)
    for i in range(years - 1, -1, -1):
        size, hits = n[i + 1:] - n[i], k[i + 1:] - k[i]
        costs = 2 * math.log(years) - 2 * (part(hits, size) + part(size - hits, size)) + [b[0] for b in best[i + 1:]]
        least = costs.min() + 1e-9 * max(1.0, abs(costs.min()))
        periods, end = min((best[j + 1][1] + 1, j) for j in range(i, years) if costs[j - i] <= least)
        best[i] = (float(costs[end - i]), periods, end)
    out, i = [], 0
    while i < years:
        out.append((i, best[i][2]))
        i = best[i][2] + 1
    return out


def _period_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for r in frame.itertuples(index=False):
            years = sorted((y["year"], y["n"]) for y in r.years)
            hits = {y["year"]: y["n"] for y in r.hits}
            year, titles = (np.array(x) for x in zip(*years))
            subject = np.array([hits.get(int(y), 0) for y in year])
            for a, b in level_periods(titles, subject):
                n, k = int(titles[a:b + 1].sum()), int(subject[a:b + 1].sum())
                rows.append((r.platform, r.attribute, r.value, int(year[a]), int(year[b]), n, k, 100 * k / n))
        yield pd.DataFrame(rows, columns=_PERIODS.replace(",", "").split()[::2])


_PERIODS = ("platform string, attribute string, value string, from_year int, to_year int, titles long, "
            "subject_titles long, pct double")


def genre_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a genre, or titles on social issues, held a constant share of a platform's titles.

    One row per platform, subject and period; a new period begins where the share lastingly changed.
    """
    titles = clean_titles(current_titles(catalog.titles(spark, data_dir), *VERSION_FIELDS)).where("release_year is not null")
    subjects = F.concat(attributes("all", F.array(F.lit("all"))), attributes("genre", F.col("genres")),
                        attributes("issue", F.array(F.when(is_issue_title(), "issue"))))
    counts = (titles.select("platform", F.col("release_year").alias("year"), F.explode(subjects).alias("subject"))
              .groupBy("platform", "subject", "year").agg(F.count(F.lit(1)).alias("n")))
    series = reliable_checkpoint(counts.groupBy("platform", "subject.attribute", "subject.value")
                                 .agg(F.collect_list(F.struct("year", "n")).alias("hits")))
    years = series.where("attribute = 'all'").select("platform", F.col("hits").alias("years"))
    return (series.where("attribute != 'all'").join(F.broadcast(years), "platform")
            .select("platform", "attribute", "value", "years", "hits").mapInPandas(_period_rows, _PERIODS))


def issue_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each trait of a title changes the odds that it addresses social issues, all else being equal.

    Traits are platform, type, documentary form, decade and country.  A regularised logistic
    regression weighs them.  Titles with equal traits are counted first, so it trains on one
    row per combination.
    """
    titles = clean_titles(current_titles(catalog.titles(spark, data_dir), *VERSION_FIELDS))
    docu = F.when(F.exists("genres", lambda g: g.contains("Docu")), "yes")
    decade = (F.col("release_year") - F.pmod("release_year", F.lit(10))).cast("string")
    traits = F.array_sort(F.concat(
        attributes("platform", F.array("platform")), attributes("type", F.array("type")),
        attributes("documentary", F.array(docu)), attributes("decade", F.array(decade)), attributes("country", F.col("countries"))))
    rows = reliable_checkpoint(titles.select(traits.alias("traits"), is_issue_title().cast("int").alias("issue"))
                               .groupBy("traits", "issue").agg(F.count(F.lit(1)).alias("n")))
    counted = [F.sum("n").alias("titles"), F.coalesce(F.sum(F.when(F.col("issue") == 1, F.col("n"))), F.lit(0)).alias("issue_titles")]
    known = (rows.select(F.explode("traits").alias("trait"), "issue", "n").groupBy("trait").agg(*counted)
             .orderBy("trait").collect())
    total = rows.agg(*counted).first()
    odds = [None] * (len(known) + 1)
    if total.titles and 0 < total.issue_titles < total.titles:
        names = F.array(*[F.struct(F.lit(r.trait.attribute).alias("attribute"), F.lit(r.trait.value).alias("value")) for r in known])
        vectors = rows.select(array_to_vector(F.transform(names, lambda t: F.array_contains("traits", t).cast("double"))).alias("features"),
                              "issue", "n")
        model = LogisticRegression(labelCol="issue", weightCol="n", regParam=1 / total.titles, standardization=False,
                                   maxIter=1000, tol=1e-10).fit(vectors)
        odds = [math.exp(w) for w in (*model.coefficients, model.intercept)]
    out = [(*r.trait, r.titles, r.issue_titles, o) for r, o in zip(known, odds)]
    if total.titles:
        out.append(("base", "all", total.titles, total.issue_titles, odds[-1]))
    return spark.createDataFrame(out, "attribute string, value string, titles long, issue_titles long, odds_ratio double")

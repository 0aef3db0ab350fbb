"""Titles on social issues that no keyword finds, learned from those that keywords do find."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.functions.text import word_list
from reelscope.operators.topics import load_topics, with_topic_ids
from reelscope.operators.versions import KEY, current_titles
from reelscope.plans.text_mining import MODEL_WORDS
from reelscope.session import reliable_checkpoint
from reelscope.sources import catalog


def score_unseen(titles: DataFrame) -> DataFrame:
    """Add to titles with ``words``, ``found`` and ``half`` the chance that other titles with such words were found.

    Each half of the titles is scored by a model of the other half, so no title's own label tells.  ``telling_words`` are up to
    five of its words that speak most for it.  A half without titles of both kinds teaches nothing: the other half gets no score.
    """
    scored = []
    for half in (0, 1):
        known = titles.where(F.col("half") != half)
        rest = titles.where(F.col("half") == half)
        if known.select("found").distinct().count() < 2 or not known.where("size(words) > 0").head(1):
            scored.append(rest.select("*", F.lit(None).cast("double").alias("score"), F.array().cast("array<string>").alias("telling_words")))
            continue
        counts = Pipeline(stages=[StopWordsRemover(inputCol="words", outputCol="terms"),
                                  CountVectorizer(inputCol="terms", outputCol="features", binary=True, vocabSize=MODEL_WORDS)]).fit(known)
        vectors = counts.transform(known).select("features", F.col("found").cast("int").alias("label")).persist()
        try:
            model = LogisticRegression(regParam=0.01, maxIter=200).fit(vectors)
        finally:
            vectors.unpersist()
        weights = titles.sparkSession.createDataFrame(
            [(w, float(c)) for w, c in zip(counts.stages[1].vocabulary, model.coefficients) if c > 0], "word string, weight double")
        rest = counts.transform(rest)
        reasons = (rest.select(*KEY, F.explode("words").alias("word")).join(F.broadcast(weights), "word").groupBy(*KEY)
                   .agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("weight")).alias("order"), "word"))), 1, 5)["word"].alias("reasons")))
        scored.append(model.transform(rest).join(reasons, KEY, "left").select(
            *titles.columns, vector_to_array("probability")[1].alias("score"),
            F.coalesce("reasons", F.array().cast("array<string>")).alias("telling_words")))
    return scored[0].union(scored[1])


def find_missed_issue_titles(spark: SparkSession, data_dir: str, least_score: float = 0.5) -> DataFrame:
    """Current titles that match no topic, though most titles with such descriptions match one.

    The topics' own words are hidden from the model, so it learns which other words go with them.  Its promise is checked:
    of all titles with at least ``least_score``, none of which it had seen, that share must match a topic.  Otherwise no
    other words go with the topics, and the result is empty.  Titles without a description are left out.
    """
    topics = load_topics(catalog.topic_terms(spark, data_dir))
    titles = current_titles(catalog.titles(spark, data_dir), "title", "description").where("description is not null")
    own = word_list(F.lit(" ".join(term for _, _, *terms in topics for term in terms if term)))
    other_words = F.filter(F.array_distinct(word_list("description")), lambda w: ~F.exists(own, lambda t: w.contains(t)))
    rows = with_topic_ids(titles, topics, keep=[*KEY, "title", "description"]).select(
        *KEY, "title", "description", other_words.alias("words"), (F.size("topic_ids") > 0).alias("found"),
        F.pmod(F.xxhash64(*KEY), F.lit(2)).alias("half"))
    likely = reliable_checkpoint(score_unseen(reliable_checkpoint(rows)).where(F.col("score") >= least_score))
    share = likely.agg(F.avg(F.col("found").cast("int"))).first()[0]
    return (likely.where(~F.col("found") & F.lit(share is not None and share >= least_score))
            .select(*KEY, "title", "description", "score", "telling_words"))

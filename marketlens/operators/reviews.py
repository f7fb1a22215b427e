"""Satisfaction metrics over cleaned reviews (first complete row per review id).

Those that only use the scores also take :func:`review_scores`, which several results can share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import check_sql as sql
from marketlens.functions.merged import MERGED, merge_alike, row_count
from marketlens.functions.numbers import pct, ratio, round_ratio
from marketlens.functions.times import parse_time, zoneless_seconds


def review_scores(reviews: DataFrame) -> DataFrame:
    """The reviews merged by score: one row for each."""
    return merge_alike(reviews, ["review_score"])


def satisfaction_score(reviews: DataFrame, threshold: int = 4) -> DataFrame:
    """Share of reviews scoring ``threshold`` or more; counts 0 and rate NULL with no reviews."""
    agg = reviews.agg(
        row_count(reviews).alias("total_reviews"),
        row_count(reviews, F.col("review_score") >= threshold).alias("positive_scores"),
    )
    return agg.select(
        "total_reviews", "positive_scores", pct("positive_scores", "total_reviews").alias("csat_pct")
    )


def _nps(reviews: DataFrame, promoter, passive, detractor) -> DataFrame:
    s = F.col("review_score")
    agg = reviews.agg(
        row_count(reviews, promoter(s)).alias("promoters"),
        row_count(reviews, detractor(s)).alias("detractors"),
        row_count(reviews, passive(s)).alias("passives"),
        row_count(reviews).alias("_total"),
    )
    return agg.select(
        "promoters",
        "detractors",
        "passives",
        pct("promoters", "_total").alias("promoters_pct"),
        pct("detractors", "_total").alias("detractors_pct"),
        pct(F.col("promoters") - F.col("detractors"), "_total").alias("nps"),
    )


def nps_ten_point(reviews: DataFrame) -> DataFrame:
    """Net promoter score with ten-point bands: promoters 9-10, passives 7-8, detractors 1-6.

    Every row is in the denominator, including scores in no band; on 1-5 scores it is -100.
    """
    return _nps(
        reviews,
        promoter=lambda s: s.isin(9, 10),
        passive=lambda s: s.isin(7, 8),
        detractor=lambda s: s.between(1, 6),
    )


def nps_five_point(reviews: DataFrame) -> DataFrame:
    """Net promoter score on the 1-5 scale: promoters 5, passives 4, detractors 1-3."""
    return _nps(
        reviews,
        promoter=lambda s: s == 5,
        passive=lambda s: s == 4,
        detractor=lambda s: s.between(1, 3),
    )


def review_score_stats(reviews: DataFrame) -> DataFrame:
    """Exact mean and sample standard deviation of the scores, rounded to 2 places."""
    scores = reviews if MERGED in reviews.columns else review_scores(reviews)
    score, times, n = F.col("review_score").cast("decimal(12,0)"), F.col(MERGED).cast("decimal(14,0)"), F.col("_n")
    agg = scores.where(score.isNotNull()).agg(
        F.sum(score * times).alias("_sum"), F.sum(score * score * times).alias("_squares"), F.sum(times).alias("_n")
    )
    spread = (n * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast("double")
    deviation = F.when(n > 1, F.sqrt(spread / (n * (n - 1)).cast("double")))
    return agg.select(
        ratio("_sum", "_n").alias("avg_review_score"),
        F.round(deviation, 2).alias("stddev_review_score"),
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """Each review with a word in it: ``positive`` (a score of four or more) and ``words``, its
    different words. A word is a run of letters and combining marks in title or message."""
    found = [F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), F.lit(0)) for c in ("review_comment_title", "review_comment_message")]
    return reviews.select((F.col("review_score") >= 4).alias("positive"), F.array_distinct(F.concat(*found)).alias("words")).where(F.size("words") > 0)


def complaint_words(reviews: DataFrame) -> DataFrame:
    """How many unhappy and happy buyers use each word: ``word, negative_reviews, positive_reviews``
    and each as a percentage of all reviews of its kind that have words."""
    worded = review_words(reviews)
    kinds = worded.agg(F.struct(F.count_if(~F.col("positive")).alias("negative"), F.count_if("positive").alias("positive"))).scalar()
    counts = worded.select("positive", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if(~F.col("positive")).alias("negative_reviews"), F.count_if("positive").alias("positive_reviews")
    )
    return counts.select(
        "*",
        pct("negative_reviews", kinds.getField("negative")).alias("negative_pct"),
        pct("positive_reviews", kinds.getField("positive")).alias("positive_pct"),
    )


# DuckDB statements of what each query returns, used by the tests.
_KEPT = sql.kept_reviews()

SATISFACTION_SCORE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_reviews,
       CAST(count(*) FILTER (WHERE review_score >= 4) AS BIGINT) AS positive_scores,
       {sql.pct('count(*) FILTER (WHERE review_score >= 4)', 'count(*)')} AS csat_pct
FROM {_KEPT}
"""

REVIEW_SCORE_STATS_SQL = f"""
SELECT {sql.scaled_round('sum(review_score)', 'count(*)', 100)} AS avg_review_score,
       round(stddev_samp(review_score), 2) AS stddev_review_score
FROM {_KEPT}
"""


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per score of cleaned reviews: reviews, those with valid creation and answer times, and
    the mean hours from creation to answer (exact mean of whole seconds, 2 places)."""
    created = parse_time("review_creation_date")
    answered = parse_time("review_answer_timestamp")
    seconds = zoneless_seconds(answered) - zoneless_seconds(created)
    per = reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(seconds).alias("answered"),
        F.sum(seconds).alias("_seconds"),
    )
    return per.select(
        "review_score",
        "reviews",
        "answered",
        round_ratio("_seconds", F.col("answered") * 3600).alias("mean_hours_to_answer"),
    ).orderBy("review_score")


REVIEW_RESPONSE_TIME_SQL = f"""
WITH t AS (
  SELECT review_score,
         epoch({sql.valid_time('review_answer_timestamp')}) - epoch({sql.valid_time('review_creation_date')}) AS s
  FROM {_KEPT})
SELECT review_score, CAST(count(*) AS BIGINT) AS reviews, CAST(count(s) AS BIGINT) AS answered,
       {sql.scaled_round('sum(s)', 'count(s) * 3600', 100)} AS mean_hours_to_answer
FROM t GROUP BY 1 ORDER BY 1
"""

COMPLAINT_WORDS_SQL = f"""
WITH worded AS (
  SELECT review_score >= 4 AS positive,
         list_distinct(regexp_extract_all(lower(coalesce(review_comment_title, '')), '[\\p{{L}}\\p{{M}}]+')
                       || regexp_extract_all(lower(coalesce(review_comment_message, '')), '[\\p{{L}}\\p{{M}}]+')) AS words
  FROM {sql.kept_reviews()}),
kinds AS (SELECT count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n FROM worded WHERE len(words) > 0),
counts AS (SELECT word, count(*) FILTER (NOT positive) AS n, count(*) FILTER (positive) AS p
           FROM (SELECT positive, unnest(words) AS word FROM worded) GROUP BY 1)
SELECT word, c.n AS negative_reviews, c.p AS positive_reviews,
       {sql.pct('c.n', 'kinds.n')} AS negative_pct, {sql.pct('c.p', 'kinds.p')} AS positive_pct
FROM counts c, kinds
"""

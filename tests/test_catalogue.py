"""Repeated entries, similar movies and recommendations against brute force."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
import pandas as pd
import pytest
from reelstat.plans import jobs
from reelstat.session import fresh_dir


def test_recommendations_beat_movie_means_and_are_unseen(spark, sf001):
    folder = f"{fresh_dir(spark, 'test')}/{uuid.uuid4().hex}"
    predicted = pd.DataFrame(map(tuple, jobs.movie_recommender(spark, sf001, folder).collect()), columns=["id", "user", "movie", "r", "p"])
    ratings = pd.DataFrame(
        map(tuple, jobs.clean_ratings(spark, sf001).select("ratingId", "userId", "movieId", "rating").collect()),
        columns=["id", "user", "movie", "r"],
    ).astype({"r": float})
    learned = ratings[~ratings.id.isin(predicted.id)]
    means = predicted.movie.map(learned.groupby("movie").r.mean()).fillna(learned.r.mean())
    error = lambda p: float(np.sqrt(((p - predicted.r.astype(float)) ** 2).mean()))
    assert predicted.p.between(0.5, 5).all() and error(predicted.p) < 0.97 * error(means)

    best = spark.read.parquet(folder).toPandas()
    seen = ratings.groupby("user").movie.agg(set)
    movies = {r[0] for r in jobs.clean_movies(spark, sf001).select("movieId").collect()}
    assert set(best.userId) == set(seen.index)
    for user, own in best.groupby("userId"):
        assert not seen[user] & set(own.movieId) and len(own) == min(10, len(movies - seen[user]))

"""reelstat: a Spark-native cleaning and analytics engine for movie-ratings catalogues.

Six raw sources (movies, ratings, tags, external-id links, a tag dictionary and
tag relevance scores) are cleaned into eight validated tables and analysed by
parameterised reports, all as lazy DataFrame plans that run unchanged on a
laptop or a cluster.
"""

__version__ = "0.1.0"

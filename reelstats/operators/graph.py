"""Connected components of a graph of members (movies) tied by hubs (users).

Vertices are users and movies, edges are (user, movie) pairs. Each movie
starts with its own id as label; labels are always movie ids of the same
component and only ever decrease. A round

* gives every user the smallest label among its movies, and lets every movie
  see the smallest label among its users;
* hands the smallest label seen by any bearer of a label to the movie which
  that label names, so whole labelled regions merge at once;
* replaces every label by the label of the movie it names (pointer jumping).

Regions merge pairwise or faster whatever the order of the ids, so the number
of rounds grows with the logarithm of a component's size. Each round joins the
edges with the small label tables; the tables are staged on the shared
checkpoint folder and dropped as soon as the next round has its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import StagedTables


def _smallest(df: DataFrame, key: str, value: str = "label") -> DataFrame:
    return df.groupBy(key).agg(F.min(value).alias(value))


def bipartite_components(edges: DataFrame) -> DataFrame:
    """``kind, id, component`` for every user and movie of ``user_id, movie_id`` edges.

    ``component`` is the smallest movie id of the connected group. Runs until
    no label changes. Edges with a null end tie nothing and are left out.
    """
    staged = StagedTables("components")
    pairs = edges.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    e = staged.write(pairs.select("user_id", "movie_id").distinct())
    movies = staged.write(e.select("movie_id").distinct().withColumn("label", F.col("movie_id")))
    while True:
        users = _smallest(e.join(movies, "movie_id"), "user_id")
        seen = staged.write(
            _smallest(e.join(users, "user_id"), "movie_id").withColumnRenamed("label", "seen").join(movies, "movie_id")
        )
        named = seen.groupBy(F.col("label").alias("movie_id")).agg(F.min("seen").alias("label"))
        own = seen.select("movie_id", F.least("label", "seen").alias("label"))
        hooked = staged.write(_smallest(own.unionByName(named), "movie_id"))
        parents = hooked.select(F.col("movie_id").alias("label"), F.col("label").alias("parent"))
        after = staged.write(hooked.join(parents, "label").select("movie_id", F.least("label", "parent").alias("label")))
        before = movies.withColumnRenamed("label", "before")
        moved = after.join(before, "movie_id").where(F.col("label") < F.col("before")).limit(1).count()
        for done in (seen, hooked, movies):
            staged.drop(done)
        movies = after
        if not moved:
            break
    users = staged.write(_smallest(e.join(movies, "movie_id"), "user_id"))
    staged.drop(e)
    return users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), F.col("label").alias("component")).unionByName(
        movies.select(F.lit("movie").alias("kind"), F.col("movie_id").alias("id"), F.col("label").alias("component"))
    )

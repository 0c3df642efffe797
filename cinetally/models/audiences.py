"""Cluster users into audiences by the mix of genres they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from cinetally.models.genre_space import GenreSpace
from cinetally.plans.views import links
from cinetally.sources.scratch import materialize


def assign_clusters(genre_mixes: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means on the users' genre `mix` vectors and add the assigned `cluster_id`."""
    genre_mixes = materialize(genre_mixes, "mixes")
    if genre_mixes.isEmpty():
        return genre_mixes.withColumn("cluster_id", lit(0))
    features = genre_mixes.withColumn("features", array_to_vector(col("mix")))
    k_means = KMeans(k=num_clusters, predictionCol="cluster_id", tol=1e-3, seed=0)
    return k_means.fit(features).transform(features).drop("features")


def cluster_user_tastes(
    ratings: DataFrame, movies: DataFrame, genre_names: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Return each user's cluster and the squared `distance` from their genre mix to its centroid.

    Users who rated no labelled movie have no genre mix and are excluded.
    """
    space = GenreSpace.of_allowed_genres(movies, genre_names)
    mix = space.vector("mentions[{i}] / mention_count").alias("mix")
    interactions = materialize(links(ratings), "links")
    genre_mixes = space.user_mentions(interactions).select(
        "userid", "mention_count", mix
    )
    clustered = assign_clusters(genre_mixes, num_clusters)
    centroids = clustered.groupBy("cluster_id").agg(
        space.vector("avg(mix[{i}])").alias("centre")
    )
    distance = space.total("pow(mix[{i}] - centre[{i}], 2)").alias("distance")
    with_centroids = clustered.join(broadcast(centroids), "cluster_id")
    return with_centroids.select("userid", "mention_count", "cluster_id", distance)

"""nearbite: a Spark-native, location-aware restaurant recommender.

Starting from a business directory and user reviews, the package finds
restaurants by category and ellipsoidal distance, builds id dictionaries and
sparse rating matrices, trains and tunes alternating-least-squares factor
models, clusters users and serves top-k recommendations. Every step is a
DataFrame or MLlib job, so the work is partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"

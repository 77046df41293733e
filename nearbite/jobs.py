"""Every job of the package by name, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from nearbite.plans import backtest, directory, discovery, keywords, model, newcomers, ratings, restaurants, serving, tastes
from nearbite.sources import csv, profiles, ratings_store
from nearbite.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Restaurants and distances.
    "restaurant_catalog": restaurants.restaurant_catalog,
    "nearby_restaurants": restaurants.nearby_restaurants_ranked,
    "nearby_restaurants_5km": restaurants.nearby_restaurants_5km,
    "geodesic_distance": restaurants.business_distances,
    "haversine_distance": restaurants.business_haversine_distances,
    "radius_method_disagreement": restaurants.radius_method_disagreement,
    "nearby_by_origin": restaurants.nearby_by_origin,
    "nearest_restaurants_per_origin": restaurants.nearest_restaurants_per_origin,
    "approx_distance_quantiles": restaurants.distance_quantiles,
    "duplicate_businesses": restaurants.duplicate_businesses,
    "coordinate_validation": restaurants.coordinate_validation,
    "funnel_counts": restaurants.funnel_counts,
    "local_ratings": restaurants.local_ratings_job,
    "local_restaurant_summary": restaurants.local_restaurant_summary,
    "directory_refresh": directory.directory_refresh,
    "top_rated_nearby": restaurants.top_rated_nearby,
    "origin_review_demand": restaurants.origin_review_demand,
    # Ingest.
    "business_ingest": csv.business_ingest,
    "business_csv_split": csv.business_csv_split,
    "review_ingest": csv.review_ingest,
    "review_csv_roundtrip": csv.review_csv_roundtrip,
    "profile_ingest": profiles.profile_ingest,
    "profile_quarantine": profiles.profile_quarantine,
    "profile_ratings_merge": ratings_store.profile_ratings_merge,
    # Ratings.
    "table_profile": ratings.table_profile,
    "restaurant_ratings": ratings.restaurant_ratings,
    "restaurant_ratings_sample": ratings.restaurant_ratings_sample,
    "local_ratings_indexed": ratings.local_ratings_indexed,
    "combined_ratings": ratings.combined_ratings,
    "rating_split": ratings.rating_split,
    "encode_users_sorted": ratings.encode_users_sorted,
    "encode_businesses_by_frequency": ratings.encode_businesses_by_frequency,
    "rating_matrix": ratings.rating_matrix,
    "user_rating_vectors": ratings.user_rating_vectors,
    "rating_histogram": ratings.rating_histogram,
    "monthly_rating_trend": ratings.monthly_rating_trend,
    "ratings_summary": ratings.ratings_summary,
    "reviewer_summary": ratings.reviewer_summary,
    "orphan_reviews": ratings.orphan_reviews,
    "requested_user_ratings": ratings.requested_user_ratings,
    "approx_distinct_reviewers": ratings.approx_distinct_reviewers,
    "approx_reviewers_per_restaurant": ratings.approx_reviewers_per_restaurant,
    # Models.
    "train_and_evaluate": model.train_and_evaluate,
    "train_and_evaluate_regularized": model.train_and_evaluate_regularized,
    "mean_baseline_rmse": model.mean_baseline_rmse,
    "cold_start_report": model.cold_start_report,
    "fit_factors": model.fit_factors,
    "fit_factors_nonnegative": model.fit_factors_nonnegative,
    "test_predictions": model.test_predictions,
    "top_k_all_users": model.top_k_all_users,
    "recommend_requested_users": model.recommend_requested_users,
    "train_and_save_model": model.train_and_save_model,
    "als_grid_search": model.als_grid_search,
    "best_model_report": model.best_model_report,
    "yearly_backtest": backtest.yearly_backtest,
    "ranking_evaluation": backtest.ranking_evaluation,
    # Serving.
    "cluster_users": serving.cluster_users,
    "cluster_taste_profile": tastes.cluster_taste_profile,
    "similar_restaurants": discovery.similar_restaurants,
    "recommend_around_users": discovery.recommend_around_users,
    "introduce_new_restaurants": newcomers.introduce_new_restaurants,
    "restaurant_keywords": keywords.restaurant_keywords,
    "recommend_new_user": serving.recommend_new_user,
    "recs_json_export": serving.recs_json_export,
    "recs_csv_export": serving.recs_csv_export,
    "recs_publish": serving.recs_publish,
    # Streams (run until caught up).
    "local_ratings_stream": streams.local_ratings_stream,
    "profile_stream_ingest": streams.profile_stream_ingest,
    "restaurant_review_counts_stream": streams.restaurant_review_counts_stream,
    "new_user_stream_recommend": streams.new_user_stream_recommend,
}

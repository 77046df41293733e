"""Column expressions for ratings: safe star casts and the deterministic train/test split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = "42"
TRAIN_PERCENT = 80


def truncate_stars(stars) -> Column:
    """Stars truncated toward zero to an int; null for null or unparseable values.

    Goes through double first, so ``'4.5'`` and ``4.9`` both give 4, and uses
    ``try_cast`` so a bad value never fails the job under ANSI mode.
    """
    c = F.col(stars) if isinstance(stars, str) else stars
    as_double = c.try_cast("double")
    finite = as_double.isNotNull() & ~F.isnan(as_double)
    return F.when(finite, F.when(as_double >= 0, F.floor(as_double)).otherwise(F.ceil(as_double))).try_cast("int")


def split_hash(user_id="user_id", business_id="business_id", seed: str = SPLIT_SEED) -> Column:
    """The unsigned integer of the first 8 hex digits of md5(seed|user|business).

    Depends only on the pair, never on partitioning, so every rating of a pair
    lands on the same side and reruns agree.
    """
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    b = F.col(business_id) if isinstance(business_id, str) else business_id
    digest = F.md5(F.concat(F.lit(seed + "|"), u, F.lit("|"), b))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def is_training(user_id="user_id", business_id="business_id", train_percent: int = TRAIN_PERCENT) -> Column:
    """True for the training side of the hash split (bucket below ``train_percent``)."""
    return (split_hash(user_id, business_id) % 100) < train_percent


def fold_of(user_id="user_id", business_id="business_id", folds: int = 3) -> Column:
    """Cross-validation fold of a training rating: the split hash modulo ``folds``."""
    return (split_hash(user_id, business_id) % folds).cast("int")

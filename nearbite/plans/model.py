"""Factor-model jobs: alternating least squares on local ratings, evaluation and top-k.

Ratings keep their string ids; a ``Recommender`` holds the fitted
``ALSModel`` with both id dictionaries, so callers never see integer ids.
Dictionaries are ranked by frequency over all input ratings before the
train/test split, so an id does not imply a trained factor; held-out rows
whose user or business has no factor are dropped from scoring and counted.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.functions.ratings import fold_of, is_training
from nearbite.operators.encode import frequency_dictionary
from nearbite.operators.joins import keyed_join
from nearbite.plans.ratings import SPLIT_BUCKET_SQL
from nearbite.plans.restaurants import LOCAL_RATINGS_SQL, local_ratings
from nearbite.session import freeze, rename_new, scratch_path
from nearbite.sources.tables import Tables


@dataclass(frozen=True)
class ALSSettings:
    """Hyper-parameters of an explicit-rating ALS fit; seeded and blocked for repeatability."""

    rank: int = 10
    max_iter: int = 5
    reg_param: float = 0.01
    nonnegative: bool = False
    seed: int = 42
    # Factor blocks per side, each solved by one task. The starting factors are
    # drawn per block, so these counts belong to the model like the seed: they
    # never follow the cluster. Raise them when a block outgrows a task's memory.
    user_blocks: int = 10
    item_blocks: int = 10
    checkpoint_interval: int = 10

    def estimator(self) -> ALS:
        return ALS(
            rank=self.rank,
            maxIter=self.max_iter,
            regParam=self.reg_param,
            nonnegative=self.nonnegative,
            seed=self.seed,
            numUserBlocks=self.user_blocks,
            numItemBlocks=self.item_blocks,
            checkpointInterval=self.checkpoint_interval,
            implicitPrefs=False,
            userCol="user_idx",
            itemCol="item_idx",
            ratingCol="stars",
            coldStartStrategy="drop",
        )


# The classic preset (5 iterations, regularization 0.01) and a better-regularized one.
BASE_SETTINGS = ALSSettings()
REGULARIZED_SETTINGS = ALSSettings(max_iter=10, reg_param=0.1)

# The tuning grid: rank x iterations x regularization.
GRID_RANKS = (12, 13, 14)
GRID_ITERATIONS = (18, 19, 20)
GRID_REGULARIZATION = (0.17, 0.18, 0.19)
FOLDS = 3
# Grid fits run side by side, so each needs fewer blocks than a fit of its own.
GRID_BLOCKS = 2


@dataclass
class Recommender:
    """A fitted ALS model with the dictionaries that map its ids back to strings."""

    model: ALSModel
    users: DataFrame  # user_id, user_idx
    items: DataFrame  # business_id, item_idx

    def save(self, path: str) -> int:
        """Save factors and both dictionaries as a new version under ``path``.

        The version is written to a fresh folder and renamed into place as
        ``path/v=N``; ``load`` reads the newest one, so saving again replaces
        the served model without deleting the earlier versions. Returns N.
        """
        spark = self.users.sparkSession
        version = _latest_model_version(spark, path) + 1
        attempt = f"{path}/_attempts/{version:06d}-{uuid.uuid4().hex[:12]}"
        self.model.write().save(f"{attempt}/als")
        self.users.select("user_id", "user_idx").write.mode("errorifexists").parquet(f"{attempt}/users")
        self.items.select("business_id", "item_idx").write.mode("errorifexists").parquet(f"{attempt}/items")
        if not rename_new(spark, attempt, f"{path}/v={version:06d}"):
            raise RuntimeError(f"model version {version} at {path} was saved concurrently; save again")
        return version

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: int | None = None) -> Recommender:
        """Load a saved version (default: the newest) of the model and its dictionaries."""
        v = _latest_model_version(spark, path) if version is None else version
        if v == 0:
            raise FileNotFoundError(f"no saved model under {path}")
        base = f"{path}/v={v:06d}"
        return cls(
            ALSModel.load(f"{base}/als"),
            spark.read.parquet(f"{base}/users"),
            spark.read.parquet(f"{base}/items"),
        )

    def top_k_all(self, k: int) -> DataFrame:
        """Top ``k`` businesses for every user with factors: user_id, rank, business_id, score."""
        return self._long_form(self.model.recommendForAllUsers(k))

    def top_k_for(self, users: DataFrame, k: int) -> DataFrame:
        """Top ``k`` for the given ``user_id`` rows only; unknown users give no rows."""
        subset = users.select("user_id").distinct().join(self.users, "user_id").select("user_idx")
        return self._long_form(self.model.recommendForUserSubset(subset, k))

    def answer(self, requests: DataFrame) -> DataFrame:
        """Top ``n`` for every row of ``request_id, user_id, n``: with rank, business_id, score.

        Users without factors get no rows. Requests are grouped by size, each group up
        to four times as long as the one before. So a very long list is worked out only for
        those who ask for one, and once per user however often they ask.
        """
        trained = self.users.join(self.model.userFactors, F.col("user_idx") == F.col("id"), "left_semi").select("user_id")
        limit = self.model.itemFactors.count()
        known = requests.join(trained, "user_id", "left_semi").withColumn("n", F.least("n", F.lit(limit)).cast("int"))
        known = freeze(known.withColumn("size", F.greatest(F.lit(2), F.ceil(F.log("n") / math.log(4)))))
        answers = known.sparkSession.createDataFrame([], "request_id bigint, user_id string, rank int, business_id string, score float")
        for (size,) in sorted(known.select("size").distinct().collect()):  # at most 16 sizes
            group = known.where(F.col("size") == size)
            lists = self.top_k_for(group, min(4**size, limit)).groupBy("user_id")
            nested = lists.agg(F.array_sort(F.collect_list(F.struct("rank", "business_id", "score"))).alias("recs"))
            picked = group.join(nested, "user_id").select("request_id", "user_id", F.inline(F.expr("slice(recs, 1, n)")))
            answers = answers.unionByName(picked)
        return answers

    def _long_form(self, nested: DataFrame) -> DataFrame:
        flat = nested.select("user_idx", F.posexplode("recommendations").alias("pos", "rec"))
        flat = flat.select(
            "user_idx",
            (F.col("pos") + 1).cast("int").alias("rank"),
            F.col("rec.item_idx").alias("item_idx"),
            F.col("rec.rating").cast("float").alias("score"),
        )
        return (
            flat.join(self.users, "user_idx")
            .join(self.items, "item_idx")
            .select("user_id", "rank", "business_id", "score")
        )

    def factors(self) -> DataFrame:
        """Latent factors of every user and business: side, id, features."""
        users = self.model.userFactors.join(
            self.users, F.col("id") == F.col("user_idx")
        ).select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
        items = self.model.itemFactors.join(
            self.items, F.col("id") == F.col("item_idx")
        ).select(F.lit("business").alias("side"), F.col("business_id").alias("id"), "features")
        return users.unionByName(items)


def _hadoop_path(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _latest_model_version(spark: SparkSession, path: str) -> int:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return 0
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    return max((int(n[2:]) for n in names if n.startswith("v=")), default=0)


@dataclass
class PreparedRatings:
    """Ratings with non-null stars, a split flag and frequency-ranked integer ids."""

    rows: DataFrame  # business_id, user_id, stars, is_train, user_idx, item_idx
    users: DataFrame
    items: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("is_train"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(~F.col("is_train"))


def prepare(ratings: DataFrame, always_train: DataFrame | None = None) -> PreparedRatings:
    """Split ``ratings`` by the pair hash, add rows that always train, and encode ids.

    ``ratings`` and ``always_train`` have business_id, user_id, stars. Null
    stars are dropped first. The encoded table is checkpointed: the fit scans
    it many times and its lineage includes distance and join work.
    """
    rated = ratings.where(F.col("stars").isNotNull()).select(
        "business_id", "user_id", "stars", is_training().alias("is_train")
    )
    if always_train is not None:
        extra = always_train.where(
            F.col("stars").isNotNull()
            & F.col("user_id").isNotNull()
            & F.col("business_id").isNotNull()
        ).select("business_id", "user_id", "stars", F.lit(True).alias("is_train"))
        rated = rated.unionByName(extra)
    rated = freeze(rated)
    users = frequency_dictionary(rated, "user_id", "user_idx").select("user_id", "user_idx")
    items = frequency_dictionary(rated, "business_id", "item_idx").select("business_id", "item_idx")
    rows = freeze(
        keyed_join(keyed_join(rated, users, "user_id"), items, "business_id").select(
            "business_id", "user_id", F.col("stars").cast("float").alias("stars"),
            "is_train", "user_idx", "item_idx",
        )
    )
    return PreparedRatings(rows, users, items)


def fit(prepared: PreparedRatings, settings: ALSSettings = BASE_SETTINGS, rows: DataFrame | None = None) -> Recommender:
    """Fit ALS on the training rows (or on ``rows``) of ``prepared``."""
    data = prepared.train if rows is None else rows
    model = settings.estimator().fit(data.select("user_idx", "item_idx", "stars"))
    return Recommender(model, prepared.users, prepared.items)


def predictions(rec: Recommender, rows: DataFrame) -> DataFrame:
    """ALS predictions for encoded rows; rows without a user or item factor are dropped."""
    return rec.model.transform(rows)


# Ratings' worth of trust in an offset of zero: a business or user with few ratings stays near the mean.
ITEM_SHRINKAGE, USER_SHRINKAGE = 25, 10


def offset_predictions(prepared: PreparedRatings, settings: ALSSettings) -> DataFrame:
    """Test rows with ``prediction`` = training mean + business offset + user offset + factor product.

    Most users have one or two ratings, from which factors alone would have to
    learn the general level as well. So the level is taken out first: offsets are
    shrunken mean residuals, and the factors are fitted to what they leave.
    Rows whose user or business has no training row are dropped.
    """
    train = prepared.train.select("user_idx", "item_idx", "stars")
    mean = train.agg(F.avg("stars")).first()[0]
    if mean is None:
        return prepared.test.withColumn("prediction", F.lit(None).cast("double")).limit(0)

    def offsets(rows: DataFrame, key: str, name: str, shrinkage: int) -> DataFrame:
        return freeze(rows.groupBy(key).agg((F.sum("rest") / (F.count("rest") + shrinkage)).alias(name)))

    rest = train.withColumn("rest", F.col("stars") - F.lit(mean))
    items = offsets(rest, "item_idx", "item_offset", ITEM_SHRINKAGE)
    rest = rest.join(items, "item_idx").withColumn("rest", F.col("rest") - F.col("item_offset"))
    users = offsets(rest, "user_idx", "user_offset", USER_SHRINKAGE)
    rest = rest.join(users, "user_idx").select(
        "user_idx", "item_idx", (F.col("rest") - F.col("user_offset")).cast("float").alias("stars")
    )
    model = settings.estimator().fit(freeze(rest))
    scored = model.transform(prepared.test).join(items, "item_idx").join(users, "user_idx")
    level = F.lit(mean) + F.col("item_offset") + F.col("user_offset")
    return scored.withColumn("prediction", level + F.col("prediction")).drop("item_offset", "user_offset")


def rmse_table(scored: DataFrame, label: str = "stars", prediction: str = "prediction") -> DataFrame:
    """One row: scored count and root-mean-square error (null when nothing is scored)."""
    err = F.pow(F.col(label).cast("double") - F.col(prediction).cast("double"), 2)
    return scored.agg(
        F.count(F.lit(1)).alias("scored_rows"), F.sqrt(F.avg(err)).alias("rmse")
    )


def evaluation(prepared: PreparedRatings, scored_test: DataFrame) -> DataFrame:
    """train_rows, test_rows, scored_rows, dropped_rows and rmse, given the scored test rows."""
    counts = prepared.rows.agg(
        F.count(F.when(F.col("is_train"), 1)).alias("train_rows"),
        F.count(F.when(~F.col("is_train"), 1)).alias("test_rows"),
    )
    scored = rmse_table(scored_test)
    row_c = counts.first()
    row_s = scored.first()
    spark = prepared.rows.sparkSession
    return spark.createDataFrame(
        [(row_c["train_rows"], row_c["test_rows"], row_s["scored_rows"],
          row_c["test_rows"] - row_s["scored_rows"], row_s["rmse"])],
        "train_rows bigint, test_rows bigint, scored_rows bigint, dropped_rows bigint, rmse double",
    )


def local_prepared(spark: SparkSession, tables_dir: str) -> PreparedRatings:
    t = Tables(spark, tables_dir)
    return prepare(local_ratings(t.reviews, t.businesses))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables.
# ---------------------------------------------------------------------------


def train_and_evaluate(
    spark: SparkSession,
    tables_dir: str,
    settings: ALSSettings = BASE_SETTINGS,
    output_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Fit on the training local ratings and report held-out RMSE with scored/dropped counts.

    Also writes every training user's top ``k`` under ``output_dir`` (default:
    a fresh folder in the shared checkpoint storage).
    """
    prepared = local_prepared(spark, tables_dir)
    rec = fit(prepared, settings)
    out = output_dir or scratch_path(spark, "train_and_evaluate")
    rec.top_k_all(k).write.mode("errorifexists").parquet(f"{out}/top_{k}")
    return evaluation(prepared, predictions(rec, prepared.test))


def train_and_evaluate_regularized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE of mean and offsets plus factors, with 10 iterations and regularization 0.1."""
    prepared = local_prepared(spark, tables_dir)
    return evaluation(prepared, offset_predictions(prepared, REGULARIZED_SETTINGS))


def mean_baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE of predicting the training mean for every held-out local rating."""
    prepared = local_prepared(spark, tables_dir)
    mean = prepared.rows.agg(F.avg(F.when(F.col("is_train"), F.col("stars"))).alias("train_mean"))
    test = prepared.test.select("stars")
    m = mean.first()["train_mean"]
    err = F.pow(F.col("stars").cast("double") - F.lit(m).cast("double"), 2)
    out = test.agg(F.count(F.lit(1)).alias("test_rows"), F.sqrt(F.avg(err)).alias("rmse"))
    return out.select(F.lit(m).cast("double").alias("train_mean"), "test_rows", "rmse")


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out local ratings by whether their user and business occur in training."""
    prepared = local_prepared(spark, tables_dir)
    train = prepared.train
    seen_users = train.select("user_id").distinct().withColumn("_u", F.lit(True))
    seen_items = train.select("business_id").distinct().withColumn("_b", F.lit(True))
    test = prepared.test.join(seen_users, "user_id", "left").join(seen_items, "business_id", "left")
    u, b = F.col("_u").isNotNull(), F.col("_b").isNotNull()
    counts = test.agg(
        F.count(F.when(u & b, 1)).alias("scored"),
        F.count(F.when(~u & b, 1)).alias("unseen_user"),
        F.count(F.when(u & ~b, 1)).alias("unseen_business"),
        F.count(F.when(~u & ~b, 1)).alias("unseen_both"),
    )
    return counts.selectExpr(
        "stack(4, 'scored', scored, 'unseen_user', unseen_user, "
        "'unseen_business', unseen_business, 'unseen_both', unseen_both) as (reason, rows)"
    ).select("reason", F.col("rows").cast("long").alias("rows"))


def fit_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training user's and business's latent factors."""
    rec = fit(local_prepared(spark, tables_dir), BASE_SETTINGS)
    return rec.factors()


def fit_factors_nonnegative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latent factors of a fit constrained to non-negative values."""
    rec = fit(local_prepared(spark, tables_dir), replace(BASE_SETTINGS, nonnegative=True))
    return rec.factors()


def test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted stars for every held-out local rating whose user and business were trained."""
    prepared = local_prepared(spark, tables_dir)
    rec = fit(prepared, BASE_SETTINGS)
    scored = predictions(rec, prepared.test)
    return scored.select(
        "user_id", "business_id", F.col("stars").cast("int").alias("stars"),
        F.col("prediction").cast("float").alias("prediction"),
    )


def top_k_all_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` recommended businesses for every training user, in long form."""
    rec = fit(local_prepared(spark, tables_dir), BASE_SETTINGS)
    return rec.top_k_all(k)


def recommend_requested_users(spark: SparkSession, tables_dir: str, default_k: int = 5) -> DataFrame:
    """Answer each request with its user's top k (k null means ``default_k``)."""
    t = Tables(spark, tables_dir)
    rec = fit(local_prepared(spark, tables_dir), BASE_SETTINGS)
    return rec.answer(sized_requests(t.rec_requests, default_k))


def sized_requests(requests: DataFrame, default_k: int = 5) -> DataFrame:
    """``request_id, user_id, n``: requests for ``n`` > 0 businesses, ``default_k`` where ``k`` is null."""
    sized = requests.select("request_id", "user_id", F.coalesce("k", F.lit(default_k)).alias("n"))
    return sized.where("n > 0")


def train_and_save_model(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit on local ratings and save the model with both dictionaries.

    A save under an existing ``model_dir`` adds a newer version that serving
    then loads. Returns per side the dictionary size, the number of factor
    rows and the rank.
    """
    path = model_dir or scratch_path(spark, "model")
    prepared = local_prepared(spark, tables_dir)
    rec = fit(prepared, BASE_SETTINGS)
    rec.save(path)
    saved = Recommender.load(spark, path)
    users = saved.users.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    items = saved.items.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    user_factors = saved.model.userFactors.count()
    item_factors = saved.model.itemFactors.count()
    return spark.createDataFrame(
        [("user", users, user_factors, saved.model.rank), ("business", items, item_factors, saved.model.rank)],
        "side string, dictionary_size bigint, factor_rows bigint, rank int",
    )


def recommend_from_saved(
    spark: SparkSession, model_dir: str, k: int = 5, output_dir: str | None = None
) -> DataFrame:
    """Top ``k`` for every user from a saved model and dictionaries, without training."""
    rec = Recommender.load(spark, model_dir)
    recs = rec.top_k_all(k)
    out = output_dir or scratch_path(spark, "recommendations")
    recs.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Tuning.
# ---------------------------------------------------------------------------


def grid_settings(
    ranks=GRID_RANKS, iterations=GRID_ITERATIONS, regs=GRID_REGULARIZATION, blocks: int = GRID_BLOCKS
) -> list[ALSSettings]:
    return [
        replace(BASE_SETTINGS, rank=r, max_iter=i, reg_param=g, user_blocks=blocks, item_blocks=blocks)
        for r in ranks
        for i in iterations
        for g in regs
    ]


def _result_name(s: ALSSettings, fold: int, data: str) -> str:
    """A folder name that is another one for other training rows or any other setting."""
    digest = hashlib.md5(f"{data} {json.dumps(asdict(s), sort_keys=True)}".encode()).hexdigest()
    return f"rank={s.rank}_iter={s.max_iter}_reg={s.reg_param}_fold={fold}_{digest[:16]}"


def cross_validate(
    prepared: PreparedRatings,
    settings: list[ALSSettings],
    results_dir: str,
    folds: int = FOLDS,
    parallelism: int = 4,
) -> DataFrame:
    """Mean fold RMSE per setting; each (setting, fold) result is stored as it finishes.

    Training rows fall in fold ``hash mod folds``. A fit trains on the other
    folds and scores the held-out fold's rows that have both factors. Results
    of the same rows and settings in ``results_dir`` are reused, so a stopped run
    resumes where it left off. Fits run concurrently as separate Spark jobs.
    """
    spark = prepared.rows.sparkSession
    train = freeze(prepared.train.withColumn("fold", fold_of()))
    done = _finished(spark, results_dir)
    row_hash = F.xxhash64("user_id", "business_id", "stars", "fold").cast("decimal(38,0)")
    data = str(tuple(train.agg(F.count("*"), F.sum(row_hash)).first()))
    names = {(s, f): _result_name(s, f, data) for s in settings for f in range(folds)}
    todo = [fit_on for fit_on, name in names.items() if name not in done]

    def run(item):
        s, f = item
        model = s.estimator().fit(train.where(F.col("fold") != f).select("user_idx", "item_idx", "stars"))
        row = rmse_table(model.transform(train.where(F.col("fold") == f))).first()
        result = {**asdict(s), "fold": f, "rmse": row["rmse"], "scored_rows": row["scored_rows"]}
        spark.createDataFrame([(json.dumps(result),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{results_dir}/{names[item]}")
        return result

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(run, todo))
    results = spark.read.json([f"{results_dir}/{name}" for name in names.values()], schema=(
        "rank int, max_iter int, reg_param double, fold int, rmse double, scored_rows bigint"
    ))
    return results.groupBy("rank", "max_iter", "reg_param").agg(F.avg("rmse").alias("mean_rmse"))


def _finished(spark: SparkSession, results_dir: str) -> set[str]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(results_dir)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return set()
    names = set()
    for status in fs.listStatus(jvm_path):
        child = status.getPath()
        if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            names.add(child.getName())
    return names


def als_grid_search(
    spark: SparkSession, tables_dir: str, results_dir: str | None = None, parallelism: int = 8
) -> DataFrame:
    """3-fold cross-validated RMSE for each of the 27 grid settings."""
    prepared = local_prepared(spark, tables_dir)
    out = results_dir or scratch_path(spark, "grid")
    return cross_validate(prepared, grid_settings(), out, parallelism=parallelism)


def best_model_report(
    spark: SparkSession,
    tables_dir: str,
    results_dir: str | None = None,
    output_dir: str | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """The best cross-validated setting, refit on all training rows, with held-out RMSE.

    Also writes the refit model's top 10 per user under ``output_dir``.
    """
    prepared = local_prepared(spark, tables_dir)
    out = results_dir or scratch_path(spark, "grid")
    grid = cross_validate(prepared, grid_settings(), out, parallelism=parallelism)
    best = grid.orderBy(
        F.col("mean_rmse").asc_nulls_last(), "rank", "max_iter", "reg_param"
    ).first()
    settings = replace(
        BASE_SETTINGS, rank=best["rank"], max_iter=best["max_iter"], reg_param=best["reg_param"]
    )
    rec = fit(prepared, settings)
    top_dir = output_dir or scratch_path(spark, "best_model")
    rec.top_k_all(10).write.mode("errorifexists").parquet(f"{top_dir}/top_10")
    scored = rmse_table(predictions(rec, prepared.test)).first()
    return spark.createDataFrame(
        [(best["rank"], best["max_iter"], best["reg_param"], best["mean_rmse"], scored["rmse"], scored["scored_rows"])],
        "rank int, max_iter int, reg_param double, cv_rmse double, test_rmse double, scored_rows bigint",
    )



# Equivalent SQL (DuckDB, over views named after the input tables) stating what
# the deterministic jobs above return; the test suite compares each job with it.

_SPLIT_RATINGS_SQL = f"""
SELECT *, {SPLIT_BUCKET_SQL} % 100 < 80 AS is_train
FROM ({LOCAL_RATINGS_SQL}) WHERE stars IS NOT NULL
"""

MEAN_BASELINE_RMSE_SQL = f"""
WITH s AS ({_SPLIT_RATINGS_SQL}),
m AS (SELECT avg(stars) AS train_mean FROM s WHERE is_train)
SELECT m.train_mean, count(s.stars) AS test_rows,
       sqrt(avg(pow(s.stars - m.train_mean, 2))) AS rmse
FROM m LEFT JOIN s ON NOT s.is_train
GROUP BY m.train_mean
"""

COLD_START_REPORT_SQL = f"""
WITH s AS ({_SPLIT_RATINGS_SQL}),
tu AS (SELECT DISTINCT user_id FROM s WHERE is_train),
tb AS (SELECT DISTINCT business_id FROM s WHERE is_train),
t AS (
    SELECT CASE
        WHEN s.user_id IN (SELECT user_id FROM tu) AND s.business_id IN (SELECT business_id FROM tb) THEN 'scored'
        WHEN s.business_id IN (SELECT business_id FROM tb) THEN 'unseen_user'
        WHEN s.user_id IN (SELECT user_id FROM tu) THEN 'unseen_business'
        ELSE 'unseen_both' END AS reason
    FROM s WHERE NOT s.is_train
),
reasons AS (SELECT unnest(['scored', 'unseen_user', 'unseen_business', 'unseen_both']) AS reason)
SELECT r.reason, count(t.reason) AS rows FROM reasons r LEFT JOIN t USING (reason) GROUP BY r.reason
"""

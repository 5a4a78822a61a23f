"""Segmentation, classification and model-selection jobs on customer accounts.

Segments live in the plane (income, annual_revenue / 1000). Response models
use the labelled customers (``responded`` known, all four measures present);
customers whose id is divisible by 5 are held out for testing.
"""

from __future__ import annotations

import json
import math
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tafelwerk.operators.clustering import grid_silhouette, lloyd_fits, lloyd_step, nearest_centre
from tafelwerk.operators.evaluate import auc, regression_quality
from tafelwerk.operators.forest import DEEPEST, cell_counts, forest_scores, with_cells
from tafelwerk.operators.mlp import Adam, Network, forward, loss_and_gradient
from tafelwerk.operators.ordered import prefix_totals
from tafelwerk.operators.records import attach
from tafelwerk.session import materialize
from tafelwerk.sources.tables import read_table

# Given segment centres in (income, annual revenue in thousands), numbered 1..4.
CENTRES = [(30.0, 2.0), (50.0, 5.0), (80.0, 3.0), (120.0, 15.0)]
FEATURES = ["income", "annual_revenue", "age", "visits"]


def customer_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """(customer_id, x, y) = (income, annual_revenue / 1000) where both exist."""
    df = read_table(spark, data_dir, "customer_accounts")
    return df.where(F.col("income").isNotNull() & F.col("annual_revenue").isNotNull()).select(
        "customer_id", F.col("income").cast("double").alias("x"),
        (F.col("annual_revenue") / 1000.0).alias("y"))


def assign_nearest_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the four given centres per customer, with its distance."""
    p = customer_points(spark, data_dir)
    best = nearest_centre(F.col("x"), F.col("y"), CENTRES)
    return p.select("customer_id", best["centre"].cast("int").alias("centre"),
                    best["distance"].alias("distance"))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, mean centre and radius (largest member distance to the mean)."""
    p = customer_points(spark, data_dir).withColumn(
        "centre", nearest_centre(F.col("x"), F.col("y"), CENTRES)["centre"])
    means = p.groupBy("centre").agg(F.count(F.lit(1)).alias("size"), F.avg("x").alias("mx"),
                                    F.avg("y").alias("my"))
    x = attach(p, means, ["centre"])
    r = x.groupBy("centre").agg(
        F.first("size").alias("size"), F.first("mx").alias("mx"), F.first("my").alias("my"),
        F.max(F.sqrt((F.col("x") - F.col("mx")) ** 2 + (F.col("y") - F.col("my")) ** 2))
        .alias("radius"))
    return r.select(F.col("centre").cast("int").alias("centre"), "size", "mx", "my", "radius")


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the nearest-centre segmentation. The
    exact value needs all point pairs; this uses a summary of each cluster in
    small cells, so the work does not grow with the square of the number of
    customers."""
    p = customer_points(spark, data_dir).select(
        "x", "y", nearest_centre(F.col("x"), F.col("y"), CENTRES)["centre"].alias("cluster"))
    return grid_silhouette(p)


def decision_grid(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Nearest-centre label of every point of a 100 × 100 grid spanning the
    padded income-revenue range."""
    rng = customer_points(spark, data_dir).agg(
        (F.min("x") - 1).alias("x0"), (F.max("x") + 1).alias("x1"),
        (F.min("y") - 1).alias("y0"), (F.max("y") + 1).alias("y1"))
    g = spark.range(size * size).select(
        (F.floor(F.col("id") / size) + 1).cast("int").alias("i"),
        (F.col("id") % size + 1).cast("int").alias("j"))
    g = attach(g, rng)
    x = F.col("x0") + (F.col("i") - 1) * (F.col("x1") - F.col("x0")) / (size - 1)
    y = F.col("y0") + (F.col("j") - 1) * (F.col("y1") - F.col("y0")) / (size - 1)
    g = g.select("i", "j", x.alias("x"), y.alias("y"))
    return g.select("i", "j", "x", "y",
                    nearest_centre(F.col("x"), F.col("y"), CENTRES)["centre"].cast("int")
                    .alias("centre"))


def kmeans_trace(spark: SparkSession, data_dir: str, max_iterations: int = 50) -> DataFrame:
    """Lloyd iterations from the four given centres: centres, sizes and the
    number of reassigned points per iteration, until nothing moves. Each
    iteration is one aggregate over the cached points; only the four centres
    travel between iterations."""
    points = customer_points(spark, data_dir).select("x", "y").persist()
    try:
        rows = []
        centres = list(CENTRES)
        previous = None
        for it in range(max_iterations + 1):
            stats = {r["c"]: r for r in lloyd_step(points, centres, previous)}
            moved = None if previous is None else int(sum(r["moved"] for r in stats.values()))
            for c, (cx, cy) in enumerate(centres, start=1):
                size = int(stats[c]["size"]) if c in stats else 0
                rows.append((it, c, float(cx), float(cy), size, moved))
            if moved == 0:
                break
            previous = centres
            centres = [(stats[c]["sx"] / stats[c]["size"], stats[c]["sy"] / stats[c]["size"])
                       if c in stats and stats[c]["size"] > 0 else centres[c - 1]
                       for c in range(1, len(centres) + 1)]
    finally:
        points.unpersist()
    return spark.createDataFrame(rows, "iteration int, centre int, cx double, cy double, "
                                       "size bigint, reassigned bigint")


def kmeans_segment_sweep(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 10,
                         starts: int = 10) -> DataFrame:
    """k-means segmentation for k = 2..10, best of ten seeded k-means||
    starts per k by inertia, with the Euclidean silhouette of the best model.
    The starts are drawn in concurrent Spark jobs; all fits then share their
    passes over the customers."""
    pts = customer_points(spark, data_dir)
    data = pts.select(array_to_vector(F.array("x", "y")).alias("features"), "x", "y").persist()
    try:
        def start(fit: tuple[int, int]) -> np.ndarray:
            k, seed = fit
            model = KMeans(k=k, seed=seed, maxIter=0, initMode="k-means||").fit(data)
            return np.array(model.clusterCenters())

        tried = [(k, seed) for k in range(k_min, k_max + 1) for seed in range(1, starts + 1)]
        with ThreadPoolExecutor(max_workers=8) as ex:
            fits = lloyd_fits(data, list(ex.map(start, tried)), max_iterations=30, tolerance=1e-4)
        out = []
        for k in range(k_min, k_max + 1):
            cost, seed, centres = min(((cost, seed, centres) for (of, seed), (centres, cost) in zip(tried, fits)
                                       if of == k), key=lambda f: (float(f"{f[0]:.10g}"), f[1]))
            labelled = data.select("x", "y", nearest_centre(F.col("x"), F.col("y"), centres)["centre"].alias("cluster"))
            sil = grid_silhouette(labelled).first()["silhouette"]
            out.append((k, starts, cost, float(sil) if sil is not None else None, seed))
    finally:
        data.unpersist()
    return spark.createDataFrame(out, "k int, starts int, inertia double, silhouette double, "
                                      "best_seed int")


def polynomial_degree_comparison(spark: SparkSession, data_dir: str,
                                 max_degree: int = 10) -> DataFrame:
    """Training RMSE and R² of least-squares polynomials of annual revenue in
    income for degrees 1..10.

    Income is mapped to [-1, 1] and expanded in Legendre polynomials, which
    keeps the normal equations well conditioned; one aggregate gives the
    Gram matrix and right-hand sides, the (d+1)² systems are solved on the
    driver, and a second aggregate gives every degree's exact residual sum."""
    df = read_table(spark, data_dir, "customer_accounts").where(
        F.col("income").isNotNull() & F.col("annual_revenue").isNotNull()).select(
        F.col("income").cast("double").alias("x"), F.col("annual_revenue").cast("double").alias("y"))
    s = df.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
               F.avg("y").alias("my")).first()
    n, lo, hi, my = s["n"], s["lo"], s["hi"], s["my"]
    if not n:
        return spark.createDataFrame([], "degree int, n bigint, rmse double, r2 double")
    half = (hi - lo) / 2 or 1.0
    u = (F.col("x") - F.lit((hi + lo) / 2)) / F.lit(half)
    # Legendre values P_0..P_d of u, built by the three-term recurrence in
    # one array expression per row.
    legendre = F.aggregate(
        F.sequence(F.lit(1), F.lit(max_degree - 1)), F.array(F.lit(1.0), u),
        lambda acc, k: F.concat(acc, F.array(
            ((2 * k + 1) * u * F.element_at(acc, k + 1) - k * F.element_at(acc, k)) / (k + 1))))
    df = df.withColumn("_P", legendre)
    basis = [F.col("_P")[i] for i in range(max_degree + 1)]
    yc = F.col("y") - F.lit(my)
    m = max_degree + 1
    aggs = [F.sum(basis[i] * basis[j]).alias(f"g{i}_{j}") for i in range(m) for j in range(i, m)]
    aggs += [F.sum(basis[i] * yc).alias(f"b{i}") for i in range(m)]
    r = df.agg(*aggs).first()
    gram = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            gram[i, j] = gram[j, i] = r[f"g{i}_{j}"]
    rhs = np.array([r[f"b{i}"] for i in range(m)])
    coefs = []
    for d in range(1, max_degree + 1):
        beta, *_ = np.linalg.lstsq(gram[:d + 1, :d + 1], rhs[:d + 1], rcond=1e-13)
        coefs.append(beta)
    fits = []
    for d, beta in enumerate(coefs, start=1):
        fit = sum((F.lit(float(beta[i])) * basis[i] for i in range(d + 1)), F.lit(0.0))
        fits.append(F.sum((yc - fit) ** 2).alias(f"sse{d}"))
    e = df.agg(F.sum(yc * yc).alias("sst"), *fits).first()
    rows = [(d, int(n), math.sqrt(e[f"sse{d}"] / n),
             (1 - e[f"sse{d}"] / e["sst"]) if e["sst"] else None)
            for d in range(1, max_degree + 1)]
    return spark.createDataFrame(rows, "degree int, n bigint, rmse double, r2 double")


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers with split (`test` when customer_id % 5 == 0) and
    features z_* standardised with the training mean and population sd."""
    df = read_table(spark, data_dir, "customer_accounts").dropna(
        subset=["responded"] + FEATURES).select("customer_id", "responded", *FEATURES)
    df = df.withColumn("split", F.when(F.col("customer_id") % 5 == 0, "test").otherwise("train"))
    train = df.where(F.col("split") == "train")
    stats = train.agg(*[F.avg(c).alias(f"{c}_m") for c in FEATURES],
                      *[F.stddev_pop(c).alias(f"{c}_s") for c in FEATURES])
    x = attach(df, stats)
    return x.select("customer_id", "responded", "split", *[
        F.try_divide(F.col(c) - F.col(f"{c}_m"), F.col(f"{c}_s")).alias(f"z_{c}")
        for c in FEATURES])


Z = [f"z_{c}" for c in FEATURES]


def _scored(model_df: DataFrame, score) -> DataFrame:
    return model_df.select("customer_id", "split", score.alias("score"),
                           F.when(score > 0, 1).otherwise(0).alias("predicted"))


def linear_svm_classifier(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Soft-margin linear classifier (hinge loss, C = 1) on standardised
    features; scores every labelled customer. C per row against half the
    squared norm equals MLlib's mean hinge loss with regParam = 1 / (C n)."""
    data = labelled_customers(spark, data_dir).withColumn(
        "features", array_to_vector(F.array(*Z))).withColumn("label", F.col("responded").cast("double"))
    train = data.where(F.col("split") == "train")
    n = train.count()
    model = LinearSVC(regParam=1.0 / (c * n), standardization=False, maxIter=100, tol=1e-6,
                      fitIntercept=True).fit(train)
    scored = model.transform(data)
    return _scored(scored, vector_to_array("rawPrediction")[1])


RFF_FEATURES = 400
RFF_SEED = 7


def fourier_features(columns: list[str], gamma: float) -> Column:
    """Random features whose scalar product approximates exp(-gamma |u - v|²)."""
    rng = np.random.default_rng(RFF_SEED)
    w = rng.normal(0.0, math.sqrt(2 * gamma), size=(RFF_FEATURES, len(columns)))
    b = rng.uniform(0.0, 2 * math.pi, size=RFF_FEATURES)
    weights = [F.array(*[F.lit(float(v)) for v in w[:, j]]) for j in range(len(columns))]
    bias = F.array(*[F.lit(float(v)) for v in b])
    scale = math.sqrt(2.0 / RFF_FEATURES)
    return F.transform(F.sequence(F.lit(0), F.lit(RFF_FEATURES - 1)), lambda k: F.lit(scale) * F.cos(
        sum((F.element_at(weights[j], k + 1) * F.col(c) for j, c in enumerate(columns)), F.lit(0.0))
        + F.element_at(bias, k + 1)))


def kernel_svm_classifier(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """RBF-kernel soft-margin classifier: random Fourier features
    (cos(w·z + b) with w ~ N(0, 2 gamma I)) approximate the kernel
    exp(-gamma |u - v|²), then the linear soft-margin fit runs on them.
    gamma = 1 / (d var) with var the variance of all standardised training
    feature values (the `scale` rule)."""
    data = labelled_customers(spark, data_dir)
    train = data.where(F.col("split") == "train")
    var = train.select(F.explode(F.array(*Z)).alias("v")).agg(F.var_pop("v")).first()[0] or 1.0
    gamma = 1.0 / (len(Z) * var)
    data = data.withColumn("features", array_to_vector(fourier_features(Z, gamma))).withColumn(
        "label", F.col("responded").cast("double"))
    train = data.where(F.col("split") == "train")
    n = train.count()
    model = LinearSVC(regParam=1.0 / (c * n), standardization=False, maxIter=100, tol=1e-6,
                      fitIntercept=True).fit(train.persist())
    train.unpersist()
    return _scored(model.transform(data), vector_to_array("rawPrediction")[1])


def logistic_regression(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression (0.5 |w|² + C Σ log-loss, intercept not
    penalised) on standardised features: MLlib's mean log-loss with
    regParam = 1 / (C n). Returns the fitted coefficients."""
    data = labelled_customers(spark, data_dir).where(F.col("split") == "train").select(
        array_to_vector(F.array(*Z)).alias("features"), F.col("responded").cast("double").alias("label"))
    n = data.count()
    model = LogisticRegression(regParam=1.0 / (c * n), elasticNetParam=0.0, standardization=False,
                               fitIntercept=True, maxIter=1000, tol=1e-12).fit(data)
    rows = [("intercept", float(model.intercept))] + [
        (f, float(v)) for f, v in zip(FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def random_forest(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """Forest of 100 bootstrapped trees, two candidate features per split, grown to a depth
    of 30; score = mean leaf probability.

    Trees grow in parallel from class counts per cell of the binned features, and return the
    scores of cells: neither the driver nor a task holds the forest, which would grow with
    the number of customers."""
    data = labelled_customers(spark, data_dir).withColumn("fold", F.when(F.col("split") == "train", 1).otherwise(0))
    data = materialize(with_cells(data, Z).select("customer_id", "split", "cell", "fold",
                                                  F.col("responded").alias("label")))
    scores = forest_scores(cell_counts(data), len(Z), held=[0], sizes=[trees], depths=[DEEPEST], seed=seed)
    return data.join(scores, "cell").select("customer_id", "split", "score",
                                            F.when(F.col("score") > 0.5, 1).otherwise(0).alias("predicted"))


# The fixed response network: two inputs, three ReLU hidden units, sigmoid output.
START = Network(w1=np.array([[0.5, -0.3], [0.8, 0.2], [-0.4, 0.9]]), b1=np.array([0.1, 0.0, -0.2]),
                w2=np.array([1.2, -0.7, 0.5]), b2=-0.3)
MLP_INPUTS = ["income", "annual_revenue"]


def _mlp_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """z1, z2: income and revenue standardised over each column's non-null
    values in the whole table (population sd)."""
    df = read_table(spark, data_dir, "customer_accounts")
    stats = df.agg(*[F.avg(c).alias(f"{c}_m") for c in MLP_INPUTS],
                   *[F.stddev_pop(c).alias(f"{c}_s") for c in MLP_INPUTS])
    x = attach(df.where(F.col("income").isNotNull() & F.col("annual_revenue").isNotNull()), stats)
    return x.select("customer_id", "responded", *[
        F.try_divide(F.col(c) - F.col(f"{c}_m"), F.col(f"{c}_s")).alias(f"z{i + 1}")
        for i, c in enumerate(MLP_INPUTS)])


def mlp_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hidden activations and response probability of the fixed network."""
    x = _mlp_inputs(spark, data_dir)
    h, p = forward(START, [F.col("z1"), F.col("z2")])
    return x.select("customer_id", *[h[k].alias(f"h{k + 1}") for k in range(3)], p.alias("p"))


def network_rows(g: np.ndarray) -> list[tuple]:
    net = Network.from_flat(g, 3, 2)
    rows = [("W1", i + 1, j + 1, float(net.w1[i, j])) for i in range(3) for j in range(2)]
    rows += [("b1", i + 1, 0, float(net.b1[i])) for i in range(3)]
    rows += [("W2", 1, j + 1, float(net.w2[j])) for j in range(3)]
    rows += [("b2", 1, 0, float(net.b2))]
    return rows


def mlp_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy gradient of every weight over the labelled customers."""
    x = _mlp_inputs(spark, data_dir).where(F.col("responded").isNotNull())
    _, g = loss_and_gradient(x, START, ["z1", "z2"], "responded")
    return spark.createDataFrame(network_rows(g), "param string, i int, j int, grad double")


def mlp_train(spark: SparkSession, data_dir: str, steps: int = 100, rate: float = 0.05) -> DataFrame:
    """Full-batch Adam from the fixed start; the loss after every step. Each
    step is one distributed aggregate over the cached inputs."""
    x = _mlp_inputs(spark, data_dir).where(F.col("responded").isNotNull()).select(
        "z1", "z2", "responded").persist()
    try:
        w = START.flat()
        opt = Adam(rate=rate)
        losses = []
        for t in range(steps + 1):
            loss, g = loss_and_gradient(x, Network.from_flat(w, 3, 2), ["z1", "z2"], "responded")
            losses.append((t, loss))
            if t < steps:
                w = opt.step(w, g)
    finally:
        x.unpersist()
    return spark.createDataFrame(losses, "step int, loss double")


def _hash_rank(df: DataFrame, by: list[str], seed: int) -> DataFrame:
    """0-based rank of each row within its group by a seeded hash of
    customer_id (a function of id and seed only), computed with bucketed
    running counts so that a large class is not ranked in one task."""
    h = df.withColumn("_h", F.xxhash64(F.col("customer_id"), F.lit(seed))) \
        .withColumn("_one", F.lit(1))
    ranked = prefix_totals(h, by, "_h", ["_one"])
    return ranked.withColumnRenamed("_one_before", "_rank").drop("_one")


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.25,
                     seed: int = 42) -> DataFrame:
    """Exactly ceil(0.25 n_c) test rows within each response class, chosen by
    a seeded hash of customer_id."""
    df = read_table(spark, data_dir, "customer_accounts").where(
        F.col("responded").isNotNull()).select("customer_id", "responded")
    r = _hash_rank(df, ["responded"], seed)
    sizes = df.groupBy("responded").agg(F.count(F.lit(1)).alias("_n"))
    r = attach(r, sizes, ["responded"])
    test = F.col("_rank") < F.ceil(F.lit(test_share) * F.col("_n"))
    return r.select("customer_id", "responded", F.when(test, "test").otherwise("train").alias("split"))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five folds balanced within each response class (sizes differ by at
    most one), from a seeded hash of customer_id."""
    df = read_table(spark, data_dir, "customer_accounts").where(
        F.col("responded").isNotNull()).select("customer_id", "responded")
    r = _hash_rank(df, ["responded"], seed)
    return r.select("customer_id", "responded", (F.col("_rank") % k + 1).cast("int").alias("fold"))


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """Exactly min(n, rows) customers chosen by the smallest seeded hashes of
    customer_id: every row has the same chance and the sample does not depend
    on partitioning or order. A distributed top-n (each task keeps n)."""
    df = read_table(spark, data_dir, "customer_accounts")
    key = F.xxhash64(F.col("customer_id"), F.lit(seed))
    return df.orderBy(key, F.col("customer_id")).limit(n)


def hyperparameter_search(spark: SparkSession, data_dir: str, folds: int = 5,
                          seed: int = 42, random_candidates: int = 4) -> DataFrame:
    """Grid and random cross-validated search of the L2 logistic response
    model's C on the training customers: train and test AUC and accuracy per
    candidate and fold, the best candidate per method and the elapsed time.
    Folds are stratified hash folds; fits of one search run as concurrent
    Spark jobs. The rows are rebalanced first: every pass of a fit has a task
    per partition, and each task reports to the driver."""
    data = labelled_customers(spark, data_dir).where(F.col("split") == "train")
    fold_of = stratified_folds(spark, data_dir, folds, seed).select("customer_id", "fold")
    data = materialize(data.join(fold_of, "customer_id").select(
        "customer_id", "fold", array_to_vector(F.array(*Z)).alias("features"),
        F.col("responded").cast("double").alias("label")).hint("rebalance"))
    n_total = data.count()
    grid = [("grid", i + 1, cval) for i, cval in enumerate([0.01, 0.1, 1.0, 10.0])]
    rng = np.random.default_rng(seed)
    draws = 10 ** rng.uniform(-3, 2, size=random_candidates)
    rand = [("random", i + 1, float(cval)) for i, cval in enumerate(draws)]

    def run(task):
        method, cand, cval, fold = task
        train = data.where(F.col("fold") != fold)
        n = max(int(n_total * (folds - 1) / folds), 1)
        t0 = time.time()
        model = LogisticRegression(regParam=1.0 / (cval * n), standardization=False,
                                   maxIter=100, tol=1e-6).fit(train)
        fit_s = time.time() - t0
        scored = model.transform(data).select(
            "fold", "label", vector_to_array("probability")[1].alias("p"), "prediction")
        scored = scored.withColumn("split", F.when(F.col("fold") == fold, "test").otherwise("train"))
        a = auc(scored, ["split"], F.col("label") == 1, F.col("p")).select("split", "auc")
        acc = scored.groupBy("split").agg(F.avg((F.col("prediction") == F.col("label"))
                                                .cast("double")).alias("accuracy"))
        res = a.join(acc, "split").collect()
        params = json.dumps({"C": cval})
        return [(method, cand, params, fold, r["split"], metric, float(r[metric]), fit_s)
                for r in res for metric in ("auc", "accuracy") if r[metric] is not None]

    rows = []
    elapsed = {}
    for method, cands in (("grid", grid), ("random", rand)):
        t0 = time.time()
        tasks = [(m, c, cv, f) for m, c, cv in cands for f in range(1, folds + 1)]
        with ThreadPoolExecutor(max_workers=8) as ex:
            for part in ex.map(run, tasks):
                rows.extend(part)
        elapsed[method] = time.time() - t0
    out = spark.createDataFrame(rows, "method string, candidate int, params string, fold int, "
                                      "split string, metric string, value double, fit_seconds double")
    mean_test = (out.where((F.col("split") == "test") & (F.col("metric") == "auc"))
                 .groupBy("method", "candidate").agg(F.avg("value").alias("mean_test_auc")))
    best = mean_test.withColumn("best", F.row_number().over(
        Window.partitionBy("method").orderBy(F.col("mean_test_auc").desc(), "candidate")) == 1)
    times = spark.createDataFrame(list(elapsed.items()), "method string, elapsed_seconds double")
    return out.join(best, ["method", "candidate"]).join(times, "method")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return; tests compare each job with its statement.

POINTS_CTE = """
WITH pts AS (SELECT customer_id, CAST(income AS DOUBLE) AS x, annual_revenue / 1000.0 AS y
             FROM customer_accounts WHERE income IS NOT NULL AND annual_revenue IS NOT NULL)
, d AS (SELECT *, [sqrt(power(x - 30, 2) + power(y - 2, 2)), sqrt(power(x - 50, 2) + power(y - 5, 2)),
                   sqrt(power(x - 80, 2) + power(y - 3, 2)), sqrt(power(x - 120, 2) + power(y - 15, 2))] AS ds
        FROM pts)
, a AS (SELECT *, CAST(list_position(ds, list_min(ds)) AS INTEGER) AS centre, list_min(ds) AS distance FROM d)
"""

ASSIGN_NEAREST_CENTER_SQL = POINTS_CTE + """
SELECT customer_id, centre, distance FROM a
"""

CLUSTER_PROFILE_SQL = POINTS_CTE + """
, m AS (SELECT centre, count(*) AS size, avg(x) AS mx, avg(y) AS my FROM a GROUP BY centre)
SELECT centre, any_value(size) AS size, any_value(mx) AS mx, any_value(my) AS my,
       max(sqrt(power(x - mx, 2) + power(y - my, 2))) AS radius
FROM a JOIN m USING (centre) GROUP BY centre
"""

DECISION_GRID_SQL = POINTS_CTE + """
, r AS (SELECT min(x) - 1 AS x0, max(x) + 1 AS x1, min(y) - 1 AS y0, max(y) + 1 AS y1 FROM pts)
, g AS (SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, x0 + (i - 1) * (x1 - x0) / 99 AS gx,
               y0 + (j - 1) * (y1 - y0) / 99 AS gy FROM r, range(1, 101) t(i), range(1, 101) u(j))
, gd AS (SELECT *, [sqrt(power(gx - 30, 2) + power(gy - 2, 2)), sqrt(power(gx - 50, 2) + power(gy - 5, 2)),
                    sqrt(power(gx - 80, 2) + power(gy - 3, 2)), sqrt(power(gx - 120, 2) + power(gy - 15, 2))] AS ds
         FROM g)
SELECT i, j, gx AS x, gy AS y, CAST(list_position(ds, list_min(ds)) AS INTEGER) AS centre FROM gd
"""

MLP_INPUTS_CTE = """
WITH s AS (SELECT avg(income) AS mi, stddev_pop(income) AS si, avg(annual_revenue) AS mr,
                  stddev_pop(annual_revenue) AS sr FROM customer_accounts)
, z AS (SELECT customer_id, responded, (income - mi) / si AS z1, (annual_revenue - mr) / sr AS z2
        FROM customer_accounts, s WHERE income IS NOT NULL AND annual_revenue IS NOT NULL)
, h AS (SELECT *, 0.5 * z1 - 0.3 * z2 + 0.1 AS a1, 0.8 * z1 + 0.2 * z2 AS a2, -0.4 * z1 + 0.9 * z2 - 0.2 AS a3 FROM z)
, f AS (SELECT *, greatest(a1, 0) AS h1, greatest(a2, 0) AS h2, greatest(a3, 0) AS h3 FROM h)
, o AS (SELECT *, 1 / (1 + exp(-(1.2 * h1 - 0.7 * h2 + 0.5 * h3 - 0.3))) AS p FROM f)
"""

MLP_SCORE_SQL = MLP_INPUTS_CTE + """
SELECT customer_id, h1, h2, h3, p FROM o
"""

MLP_GRADIENTS_SQL = MLP_INPUTS_CTE + """
, d AS (SELECT *, p - responded AS e FROM o WHERE responded IS NOT NULL)
, g AS (SELECT avg(e * 1.2 * (a1 > 0)::INT * z1) AS w11, avg(e * 1.2 * (a1 > 0)::INT * z2) AS w12,
               avg(e * -0.7 * (a2 > 0)::INT * z1) AS w21, avg(e * -0.7 * (a2 > 0)::INT * z2) AS w22,
               avg(e * 0.5 * (a3 > 0)::INT * z1) AS w31, avg(e * 0.5 * (a3 > 0)::INT * z2) AS w32,
               avg(e * 1.2 * (a1 > 0)::INT) AS b11, avg(e * -0.7 * (a2 > 0)::INT) AS b12,
               avg(e * 0.5 * (a3 > 0)::INT) AS b13,
               avg(e * h1) AS v1, avg(e * h2) AS v2, avg(e * h3) AS v3, avg(e) AS b2 FROM d)
SELECT * FROM (
  SELECT 'W1' AS param, 1 AS i, 1 AS j, w11 AS grad FROM g UNION ALL SELECT 'W1', 1, 2, w12 FROM g
  UNION ALL SELECT 'W1', 2, 1, w21 FROM g UNION ALL SELECT 'W1', 2, 2, w22 FROM g
  UNION ALL SELECT 'W1', 3, 1, w31 FROM g UNION ALL SELECT 'W1', 3, 2, w32 FROM g
  UNION ALL SELECT 'b1', 1, 0, b11 FROM g UNION ALL SELECT 'b1', 2, 0, b12 FROM g
  UNION ALL SELECT 'b1', 3, 0, b13 FROM g
  UNION ALL SELECT 'W2', 1, 1, v1 FROM g UNION ALL SELECT 'W2', 1, 2, v2 FROM g
  UNION ALL SELECT 'W2', 1, 3, v3 FROM g UNION ALL SELECT 'b2', 1, 0, b2 FROM g)
"""


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of annual revenue on income, age and visits
    on the training customers, predict every customer and report RMSE and
    R² (squared correlation) per dataset, tagged with the model name."""
    from pyspark.ml.regression import LinearRegression
    df = read_table(spark, data_dir, "customer_accounts").dropna(
        subset=["annual_revenue", "income", "age", "visits"])
    df = df.select(array_to_vector(F.array(*[F.col(c).cast("double") for c in
                                             ("income", "age", "visits")])).alias("features"),
                   F.col("annual_revenue").cast("double").alias("label"),
                   F.when(F.col("customer_id") % 5 == 0, "test").otherwise("train").alias("dataset"))
    model = LinearRegression(maxIter=100, regParam=0.0).fit(df.where(F.col("dataset") == "train"))
    return regression_quality(model, df, "label", ["dataset"]).select(
        F.lit("linear_income_age_visits").alias("model"), "dataset", "metric", "value", "n")


def polynomial_regression(spark: SparkSession, data_dir: str, degrees=(1, 3, 10),
                          points: int = 300) -> DataFrame:
    """Least-squares polynomial fits of annual revenue on income and their
    curves on a 300-point grid over the income range, per degree."""
    df = read_table(spark, data_dir, "customer_accounts").where(
        F.col("income").isNotNull() & F.col("annual_revenue").isNotNull()).select(
        F.col("income").cast("double").alias("x"), F.col("annual_revenue").cast("double").alias("y"))
    s = df.agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"),
               F.avg("y").alias("my")).first()
    if not s["n"]:
        return spark.createDataFrame([], "degree int, point int, x double, fit double")
    lo, hi, my = s["lo"], s["hi"], s["my"]
    top = max(degrees)
    half = (hi - lo) / 2 or 1.0
    basis_of = lambda u: F.aggregate(
        F.sequence(F.lit(1), F.lit(max(top - 1, 1))), F.array(F.lit(1.0), u),
        lambda acc, k: F.concat(acc, F.array(
            ((2 * k + 1) * u * F.element_at(acc, k + 1) - k * F.element_at(acc, k)) / (k + 1))))
    u = (F.col("x") - F.lit((hi + lo) / 2)) / F.lit(half)
    x = df.withColumn("_P", basis_of(u))
    m = top + 1
    r = x.agg(*[F.sum(F.col("_P")[i] * F.col("_P")[j]).alias(f"g{i}_{j}")
                for i in range(m) for j in range(i, m)],
              *[F.sum(F.col("_P")[i] * (F.col("y") - my)).alias(f"b{i}") for i in range(m)]).first()
    gram = np.zeros((m, m))
    for i in range(m):
        for j in range(i, m):
            gram[i, j] = gram[j, i] = r[f"g{i}_{j}"]
    rhs = np.array([r[f"b{i}"] for i in range(m)])
    grid = spark.range(points).select((F.col("id") + 1).cast("int").alias("point"),
                                      (F.lit(lo) + F.col("id") * (hi - lo) / (points - 1)).alias("x"))
    grid = grid.withColumn("_P", basis_of((F.col("x") - F.lit((hi + lo) / 2)) / F.lit(half)))
    curves = []
    for d in degrees:
        beta, *_ = np.linalg.lstsq(gram[:d + 1, :d + 1], rhs[:d + 1], rcond=1e-13)
        fit = sum((F.lit(float(beta[i])) * F.col("_P")[i] for i in range(d + 1)), F.lit(my))
        curves.append(grid.select(F.lit(d).alias("degree"), "point", "x", fit.alias("fit")))
    out = curves[0]
    for c in curves[1:]:
        out = out.unionByName(c)
    return out

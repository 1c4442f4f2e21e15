"""Model-based anomaly detection: isolation forest, density clustering (DBSCAN)
and grouping of anomalous customers."""

from __future__ import annotations

import functools
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salescope.functions.quantiles import exact_quantiles
from salescope.functions.ranking import global_rank
from salescope.functions.session import checkpoint_dir
from salescope.functions.vectors import standardized
from salescope.operators.anomalies import top_share_flags
from salescope.operators.clustering import RFM, kmeans_assign

_EULER = 0.5772156649015329


def average_path_length(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + _EULER) - 2.0 * (n - 1.0) / n


def _grow(x: np.ndarray, depth: int, limit: int, rng: np.random.Generator, nodes: list) -> int:
    idx = len(nodes)
    nodes.append([-1, 0.0, -1, -1, len(x)])
    if depth >= limit or len(x) <= 1:
        return idx
    lo, hi = x.min(0), x.max(0)
    usable = np.flatnonzero(hi > lo)
    if usable.size == 0:
        return idx
    q = int(rng.choice(usable))
    thr = float(rng.uniform(lo[q], hi[q]))
    left = _grow(x[x[:, q] <= thr], depth + 1, limit, rng, nodes)
    right = _grow(x[x[:, q] > thr], depth + 1, limit, rng, nodes)
    nodes[idx][:4] = [q, thr, left, right]
    return idx


def fit_isolation_forest(df: DataFrame, features: list[str], key_cols: list[str], n_trees: int = 100,
                         sample_size: int = 256, seed: int = 42) -> dict:
    """Grow ``n_trees`` isolation trees, each on ``sample_size`` rows drawn without replacement.

    A uniform pool of at most n_trees x sample_size rows is drawn with a salted
    hash (a bounded top-n), and each tree samples from it, so the driver only
    ever holds the pool and the trees.
    """
    n = df.count()
    psi = int(min(sample_size, n))
    pool_size = int(min(n, n_trees * psi))
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    pool = (df.select(*[F.col(c).cast("double").alias(c) for c in features], key.alias("_k"))
            .orderBy("_k").limit(pool_size).toPandas())
    x_pool = pool[features].to_numpy(dtype=float)
    rng = np.random.default_rng(seed)
    limit = int(math.ceil(math.log2(max(psi, 2))))
    trees = []
    for _ in range(n_trees):
        pick = rng.choice(len(x_pool), size=psi, replace=False) if len(x_pool) > psi else np.arange(len(x_pool))
        nodes: list = []
        _grow(x_pool[pick], 0, limit, rng, nodes)
        arr = np.array(nodes, dtype=float)
        trees.append({"feature": arr[:, 0].astype(int), "threshold": arr[:, 1], "left": arr[:, 2].astype(int),
                      "right": arr[:, 3].astype(int),
                      "leaf_extra": np.array([average_path_length(v) for v in arr[:, 4]])})
    return {"trees": trees, "psi": psi, "features": list(features)}


def path_lengths(forest: dict, x: np.ndarray) -> np.ndarray:
    """Mean path length (depth plus the expected length below the leaf) over the trees."""
    total = np.zeros(len(x))
    for t in forest["trees"]:
        node = np.zeros(len(x), dtype=int)
        depth = np.zeros(len(x))
        while True:
            feat = t["feature"][node]
            inner = feat >= 0
            if not inner.any():
                break
            go_left = x[np.arange(len(x)), np.where(inner, feat, 0)] <= t["threshold"][node]
            nxt = np.where(go_left, t["left"][node], t["right"][node])
            node = np.where(inner, nxt, node)
            depth = depth + inner
        total += depth + t["leaf_extra"][node]
    return total / len(forest["trees"])


def isolation_scores(df: DataFrame, forest: dict) -> DataFrame:
    """Add ``raw`` = -2^(-mean path / c(psi)) for every row (scored in Arrow batches)."""
    feats = forest["features"]
    spark = df.sparkSession
    forest_b = spark.sparkContext.broadcast(forest)
    c = average_path_length(forest["psi"])
    schema = StructType(list(df.schema.fields) + [StructField("raw", DoubleType())])

    def score(batches):
        fo = forest_b.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            pdf = pdf.copy()
            pdf["raw"] = -np.power(2.0, -path_lengths(fo, x) / c) if len(pdf) else np.zeros(0)
            yield pdf

    return df.mapInPandas(score, schema)


def profile_anomalies(profiles: DataFrame, contamination: float = 0.05, seed: int = 42) -> DataFrame:
    """Isolation-forest score and flag of every customer on raw R, F, M.

    score = raw - the exact contamination percentile of raw; flagged below 0.
    """
    feats = RFM
    data = profiles.select("customer_id", *[F.col(c).cast("double").alias(c) for c in feats])
    forest = fit_isolation_forest(data, feats, ["customer_id"], seed=seed)
    checkpoint_dir(data.sparkSession)
    scored = isolation_scores(data, forest).checkpoint(eager=True)  # read for the cut and again for the result
    cut = exact_quantiles(scored, ["raw"], [contamination], tie_col="customer_id").select(
        F.col("value").alias("_cut"))
    out = scored.crossJoin(F.broadcast(cut)).withColumn("score", F.col("raw") - F.col("_cut"))
    return out.select("customer_id", "score", (F.col("score") < 0).alias("is_anomaly"))


LINE_FEATURES = ["quantity", "unit_price", "revenue", "hour", "weekday"]


def transaction_anomalies(sales: DataFrame, contamination: float = 0.01, seed: int = 42,
                          accuracy: int = 100_000) -> DataFrame:
    """Flagged sale lines by an isolation forest on quantity, price, revenue, hour and
    weekday (Monday 0). The cut is an approximate percentile (rank error at most
    n / accuracy), so no sort of all lines is needed."""
    lines = sales.select("invoice_no", "line_no", "customer_id", "stock_code", "ts", "quantity", "unit_price",
                         "revenue", F.hour("ts").cast("double").alias("hour"),
                         F.weekday("ts").cast("double").alias("weekday"))
    feats = LINE_FEATURES
    data = lines.select("*", *[F.col(c).cast("double").alias(f"_f_{c}") for c in feats])
    fcols = [f"_f_{c}" for c in feats]
    forest = fit_isolation_forest(data, fcols, ["invoice_no", "line_no", "customer_id", "stock_code", "ts"], seed=seed)
    checkpoint_dir(data.sparkSession)
    scored = isolation_scores(data, forest).checkpoint(eager=True)  # read for the cut and again for the result
    cut = scored.agg(F.percentile_approx("raw", contamination, accuracy).alias("_cut"))
    out = scored.crossJoin(F.broadcast(cut)).withColumn("score", F.col("raw") - F.col("_cut"))
    return out.filter(F.col("score") < 0).select("invoice_no", "line_no", "customer_id", "stock_code", "ts",
                                                 "quantity", "unit_price", "revenue", "score")


def anomaly_groups(flagged: DataFrame, k: int = 3, seed: int = 42) -> DataFrame:
    """k-means groups of the anomalous customers (standardised among themselves),
    named by how each group centre compares with the plain mean of the centres."""
    odd = flagged.filter("is_anomaly")
    if odd.limit(k).count() < k:
        return flagged.sparkSession.createDataFrame([], "customer_id bigint, group int, name string")
    assigned = kmeans_assign(standardized(odd, RFM), [f"z_{c}" for c in RFM], k, seed)
    centres = assigned.groupBy("cluster").agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in RFM])
    overall = centres.agg(*[F.avg(c).alias(f"_o_{c}") for c in RFM])
    r, f, m = F.col("recency"), F.col("frequency"), F.col("monetary")
    name = (F.when((m > 1.5 * F.col("_o_monetary")) & (f < 0.8 * F.col("_o_frequency")), F.lit("Whale"))
            .when(r > 1.5 * F.col("_o_recency"), F.lit("Abandoned Valuable"))
            .when(f > 1.5 * F.col("_o_frequency"), F.lit("Hyperactive"))
            .otherwise(F.concat(F.lit("Anomaly Group "), (F.col("cluster") + 1).cast("string"))))
    names = centres.crossJoin(overall).select("cluster", name.alias("name"))
    return (assigned.select("customer_id", "cluster").join(F.broadcast(names), "cluster")
            .select("customer_id", F.col("cluster").cast("int").alias("group"), "name"))


def anomaly_stand_in(profiles: DataFrame, share: float = 0.05) -> DataFrame:
    """Stand-in flags: the top ``share`` of customers by monetary."""
    return top_share_flags(profiles, share)


# --- density clustering --------------------------------------------------------

_OFF = 1 << 20


def _cell_key(cx, cy, cz) -> F.Column:
    return ((cx + _OFF) * F.lit(1 << 42) + (cy + _OFF) * F.lit(1 << 21) + (cz + _OFF)).cast("long")


AXES = range(3)
DIRECT = 20  # pairs that may be compared per point, before nodes are divided instead


def _node_key(level: int) -> list[F.Column]:
    """Place of a point in its cell's tree: every level cuts a node in four along each axis."""
    return [F.floor(F.col(f"_v{i}") * 4 ** level).cast("long").alias(f"_k{i}") for i in AXES]


def _tree_nodes(points: DataFrame, level: int, by: list[str]) -> DataFrame:
    """Bounding box, size and one point of every node of a level."""
    return (points.select(*by, *_node_key(level), *[f"_x{i}" for i in AXES])
            .groupBy(*by, "_k0", "_k1", "_k2")
            .agg(F.count(F.lit(1)).alias("_size"), *[F.min(f"_x{i}").alias(f"_lo{i}") for i in AXES],
                 *[F.max(f"_x{i}").alias(f"_hi{i}") for i in AXES], F.min(F.struct(*[f"_x{i}" for i in AXES])).alias("_some")))


def _renamed(df: DataFrame, suffix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*[F.col(c).alias(c if c in keep else c + suffix) for c in df.columns])


def _parents(df: DataFrame, suffix: str) -> DataFrame:
    """Nodes or points with the keys of the level above, named like the nodes there."""
    return df.withColumns({f"_p{i}{suffix}": F.shiftright(f"_k{i}{suffix}", 2) for i in AXES})


def _near(left: DataFrame, right: DataFrame, adjacent: DataFrame, eps: float, need: int | None = None) -> DataFrame:
    """Which groups of points on the left have points of neighbouring cells within ``eps``.

    ``left`` has ``group``, ``cell`` and a place, ``right`` a ``cell`` and a place. Without
    ``need``: every (``group``, ``nb_cell``) with at least one such pair. With it, and
    one point per group: ``group`` and ``near``, its number of such points, which is
    exact below ``need`` and at least ``need`` otherwise.

    Cells are compared as trees of boxes. Boxes too far apart are dropped, and those
    that settle the question end it, so crowded cells are never compared point by
    point; the rest is, once it is little.
    """
    limit = DIRECT * (left.count() + right.count())
    gap = sum(F.greatest(F.lit(0.0), F.col(f"_lo{i}_b") - F.col(f"_hi{i}_a"), F.col(f"_lo{i}_a") - F.col(f"_hi{i}_b")) ** 2 for i in AXES)
    reach = sum(F.greatest(F.col(f"_hi{i}_b") - F.col(f"_lo{i}_a"), F.col(f"_hi{i}_a") - F.col(f"_lo{i}_b")) ** 2 for i in AXES)
    some = sum((F.col(f"_some_a._x{i}") - F.col(f"_some_b._x{i}")) ** 2 for i in AXES)
    points = sum((F.col(f"_x{i}_a") - F.col(f"_x{i}_b")) ** 2 for i in AXES)
    answer = ["group", "nb_cell"] if need is None else ["group"]
    parts, waiting, level = [], None, 0
    while True:
        a = _renamed(_tree_nodes(left, level, ["group", "cell"]), "_a", ("group", "cell"))
        b = _renamed(_tree_nodes(right, level, ["cell"]).withColumnRenamed("cell", "nb_cell"), "_b", ("nb_cell",))
        if waiting is None:
            pairs = a.join(adjacent, "cell").join(b, "nb_cell")
        else:
            pairs = (waiting.join(_parents(a, "_a"), ["group", "cell", *[f"_p{i}_a" for i in AXES]])
                     .join(_parents(b, "_b"), ["nb_cell", *[f"_p{i}_b" for i in AXES]]))
        settled = some <= eps * eps if need is None else reach <= eps * eps
        pairs = pairs.filter(gap <= eps * eps).withColumn("_settled", settled).checkpoint(eager=True)
        done = pairs.filter("_settled")
        parts.append(done.select(*answer).distinct() if need is None else done.groupBy("group").agg(F.sum("_size_b").alias("near")))
        known = parts[-1] if need is None else _total(parts).filter(F.col("near") >= need)
        waiting = (pairs.filter("not _settled").join(known, answer, "left_anti")
                   .select("group", "cell", "nb_cell", "_size_a", "_size_b", *[F.col(f"_k{i}_{s}").alias(f"_p{i}_{s}") for i in AXES for s in "ab"]))
        rest = waiting.agg(F.sum(F.col("_size_a") * F.col("_size_b"))).first()[0] or 0
        if rest <= limit:
            break
        waiting, level = waiting.drop("_size_a", "_size_b").checkpoint(eager=True), level + 1
    if rest:
        x = [f"_x{i}" for i in AXES]
        a = _renamed(left.select("group", "cell", *x, *[k.alias(f"_p{i}") for i, k in enumerate(_node_key(level))]), "_a", ("group", "cell"))
        b = _renamed(right.select(F.col("cell").alias("nb_cell"), *x, *[k.alias(f"_p{i}") for i, k in enumerate(_node_key(level))]), "_b", ("nb_cell",))
        close = (waiting.join(a, ["group", "cell", *[f"_p{i}_a" for i in AXES]]).join(b, ["nb_cell", *[f"_p{i}_b" for i in AXES]])
                 .filter(points <= eps * eps))
        parts.append(close.select(*answer).distinct() if need is None else close.groupBy("group").agg(F.count(F.lit(1)).alias("near")))
    return _total(parts) if need else functools.reduce(DataFrame.unionByName, parts).distinct()


def _total(parts: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, parts).groupBy("group").agg(F.sum("near").alias("near"))


def dbscan(points: DataFrame, cols: list[str], eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """DBSCAN (a point counts as its own neighbour) on a grid of cells of diameter eps.

    Points sharing a cell are always neighbours, so all points of a cell with
    ``min_samples`` are core without counting, and the core points of a cell are one
    node of the cluster graph; two cells are linked by one close pair. Core cells
    are joined into clusters by iterative minimum-label propagation. Returns
    ``customer_id``, ``cluster`` (-1 for noise) and ``is_noise``.
    """
    assert len(cols) == 3
    spark = points.sparkSession
    checkpoint_dir(spark)
    side = eps / math.sqrt(3.0)
    reach = int(math.ceil(eps / side))
    pts = points.select("customer_id", *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
    pts = pts.withColumns({f"_v{i}": F.col(f"_x{i}") / side for i in AXES})
    pts = pts.withColumns({f"_c{i}": F.floor(f"_v{i}").cast("long") for i in AXES})
    pts = pts.withColumn("cell", _cell_key(F.col("_c0"), F.col("_c1"), F.col("_c2"))).checkpoint(eager=True)
    cells = pts.groupBy("cell", "_c0", "_c1", "_c2").agg(F.count(F.lit(1)).alias("cell_n"))
    offs = [(a, b, c) for a in range(-reach, reach + 1) for b in range(-reach, reach + 1)
            for c in range(-reach, reach + 1) if (a, b, c) != (0, 0, 0)]
    offsets = spark.createDataFrame(offs, "o0 int, o1 int, o2 int")
    adjacent = (cells.crossJoin(F.broadcast(offsets))
                .select(F.col("cell"), _cell_key(F.col("_c0") + F.col("o0"), F.col("_c1") + F.col("o1"),
                                                 F.col("_c2") + F.col("o2")).alias("nb_cell")))
    adjacent = adjacent.join(cells.select(F.col("cell").alias("nb_cell")), "nb_cell", "left_semi").checkpoint(eager=True)
    place = ["cell", *[f"_{v}{i}" for v in "xv" for i in AXES]]
    sized = pts.join(cells.select("cell", "cell_n"), "cell")
    sparse = sized.filter(F.col("cell_n") < min_samples)
    near = _near(sparse.select(F.col("customer_id").alias("group"), *place), pts.select(*place), adjacent, eps, min_samples)
    core = F.col("cell_n") + F.coalesce("near", F.lit(0)) >= min_samples
    marked = (sized.join(near.withColumnRenamed("group", "customer_id"), "customer_id", "left")
              .select("customer_id", *place, core.alias("core")).checkpoint(eager=True))
    cores = marked.filter("core").select(F.col("cell").alias("group"), *place)
    core_cells = cores.select("cell").distinct()
    links = _near(cores, cores.drop("group"), adjacent.filter("cell < nb_cell"), eps)  # one direction tells both
    edges = links.select(F.col("group").alias("src"), F.col("nb_cell").alias("dst"))
    edges = edges.union(edges.select("dst", "src")).checkpoint(eager=True)
    labels = cell_components(edges, core_cells)
    # border points: in a cell with a core point, or next to a core point in another cell
    others = marked.filter("not core")
    beside = _near(others.select(F.col("customer_id").alias("group"), *place), cores.drop("group"), adjacent, eps)
    border = (others.select("customer_id", "cell").union(beside.select("group", "nb_cell")).join(labels, "cell")
              .groupBy("customer_id").agg(F.min("label").alias("label")))
    assigned = marked.filter("core").join(labels, "cell").select("customer_id", "label").unionByName(border)
    ids = assigned.select("label").distinct()
    ids = global_rank(ids, ["label"], rank_col="_cid")
    out = (pts.select("customer_id").join(assigned, "customer_id", "left")
           .join(ids, "label", "left"))
    return out.select("customer_id", F.coalesce(F.col("_cid") - 1, F.lit(-1)).cast("int").alias("cluster"),
                      F.col("label").isNull().alias("is_noise"))


def cell_components(edges: DataFrame, cells: DataFrame) -> DataFrame:
    """Connected components of the core-cell graph as (cell, label = smallest cell id).

    Every cell takes the smallest label among its neighbours, and then the label
    of the cell that its label names, so that labels cross long chains in few
    steps. It ends when no label changes. ``edges`` lists each pair both ways.
    """
    labels = cells.select("cell", F.col("cell").alias("label"))
    while True:
        near = (edges.join(labels.withColumnRenamed("cell", "src"), "src")
                .groupBy(F.col("dst").alias("cell")).agg(F.min("label").alias("_near")))
        lower = labels.join(near, "cell", "left").select("cell", F.col("label").alias("_old"), F.least("label", "_near").alias("label"))
        named = lower.select(F.col("cell").alias("label"), F.col("label").alias("_next"))
        labels = lower.join(named, "label", "left").select("cell", "_old", F.least("label", "_next").alias("label")).checkpoint(eager=True)
        settled = labels.filter(F.col("label") != F.col("_old")).isEmpty()
        labels = labels.drop("_old")
        if settled:
            return labels


def density_anomalies(profiles: DataFrame, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """DBSCAN on population-standardised R, F, M; noise customers are the anomalies."""
    z = standardized(profiles, RFM)
    return dbscan(z, [f"z_{c}" for c in RFM], eps, min_samples)

"""k-means over hashed bigram vectors: train, score, store and load models.

A model is a short ordered list of centres plus the settings needed to turn a
text into the same vector space: the bucket scheme, the vector width and
whether vectors are scaled to unit length. Scoring never needs Spark ML: the
centres become part of one column expression,

    cluster = argmin_c  |c|^2 - 2 * x.c       (|x|^2 is the same for every c)

where ``x.c`` is a sum over the row's own non-zero buckets. In the ``poly31``
scheme numpy takes it for many texts at once. Scoring is
therefore a narrow map with no shuffle and no join, and it runs unchanged on
streams. Ties go to the lowest cluster id; with whole-number centres and raw
counts the arithmetic is exact.

Training compares several seedings on a bounded sample with Spark ML's ``KMeans``
and then fits the best of them once on all sparse vectors.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.mllib.clustering import KMeans as SeededKMeans
from pyspark.mllib.clustering import KMeansModel as Seeding
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as tx
from ..session import spread
from . import features as ft
from .relational import keyed_sample

# A model is compiled into every task's expression, so its size is bounded.
MAX_MODEL_VALUES = 4_000_000

# Characters whose bigrams a task counts at a time. A longer text is taken alone.
CHARACTERS_AT_ONCE = 1_000_000

# Seedings are compared on so many rows; at most about twice as many are drawn.
SEEDING_ROWS = 5_000

# Vectors that one task holds in training, about. More rows than this are dealt out evenly first.
VECTORS_TOGETHER = 50_000

MODEL_MARKER = "_tesserae_model"
_VERSION_RE = re.compile(r"^v-(\d{6})\.committed$")

CENTRES_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("scheme", T.StringType(), False),
    T.StructField("num_features", T.IntegerType(), False),
    T.StructField("normalized", T.BooleanType(), False),
    T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
    T.StructField("name", T.StringType()),
])


@dataclass(frozen=True)
class CentreModel:
    """Ordered k-means centres and the feature settings they were built in.

    ``names`` says what each cluster stands for, once someone has found out.
    """

    centres: tuple[tuple[float, ...], ...]
    cluster_ids: tuple[int, ...]
    scheme: str = ft.POLY31
    num_features: int = ft.DEFAULT_NUM_FEATURES
    normalized: bool = False
    names: tuple[str | None, ...] = ()

    def __post_init__(self) -> None:
        if len(self.centres) != len(self.cluster_ids):
            raise ValueError("one cluster id per centre is required")
        if self.names and len(self.names) != len(self.centres):
            raise ValueError("one name per centre is required")
        if len(set(self.cluster_ids)) != len(self.cluster_ids):
            raise ValueError("cluster ids must be unique")
        if not self.centres:
            raise ValueError("a model needs at least one centre")
        if self.scheme not in ft.SCHEMES:
            raise ValueError(f"unknown bucket scheme {self.scheme!r}")
        for c in self.centres:
            if len(c) != self.num_features:
                raise ValueError("every centre must have num_features values")
        if len(self.centres) * self.num_features > MAX_MODEL_VALUES:
            raise ValueError("model too large to compile into a scoring expression")

    @property
    def k(self) -> int:
        return len(self.centres)

    def centres_frame(self, spark: SparkSession) -> DataFrame:
        """The centres as rows ``cluster, scheme, num_features, normalized, center, name``."""
        names = self.names or (None,) * self.k
        rows = [(cid, self.scheme, self.num_features, self.normalized, list(c), name)
                for cid, c, name in zip(self.cluster_ids, self.centres, names)]
        return spark.createDataFrame(rows, CENTRES_SCHEMA)

    def name_of(self, cluster: Column | str) -> Column:
        """The name of a cluster id; null if it has none."""
        pairs = [F.lit(x) for pair in zip(self.cluster_ids, self.names) if pair[1] is not None for x in pair]
        return F.try_element_at(F.create_map(*pairs), F.col(cluster) if isinstance(cluster, str) else cluster) if pairs else F.lit(None).cast("string")


def _double_array_literal(values: tuple[float, ...]) -> Column:
    # One SQL literal per centre; repr() round-trips every finite double exactly.
    return F.expr("array(" + ",".join(f"CAST('{v!r}' AS DOUBLE)" for v in values) + ")")


def _dot(buckets: Column, counts: Column, centre: Column) -> Column:
    products = F.zip_with(buckets, counts, lambda b, c: c.cast("double") * F.get(centre, b))
    return F.aggregate(products, F.lit(0.0), lambda acc, p: acc + p)


def _scored(model: CentreModel, buckets: Column, counts: Column, norm: Column | None) -> Column:
    """``array<struct<d, cluster>>``: the distance part and id for every centre."""
    entries = []
    order = sorted(range(model.k), key=lambda i: model.cluster_ids[i])
    for i in order:
        centre = model.centres[i]
        norm2 = math.fsum(v * v for v in centre)
        dot = _dot(buckets, counts, _double_array_literal(centre))
        if norm is not None:
            dot = F.when(norm > 0, dot / norm).otherwise(F.lit(0.0))
        d = F.lit(norm2) - F.lit(2.0) * dot
        entries.append(F.struct(d.alias("d"), F.lit(model.cluster_ids[i]).alias("cluster")))
    return F.array(*entries)


def _nearest(model: CentreModel, text: Column, measured: bool) -> Column:
    """``struct<d, cluster, length2>`` of the nearest centre in the ``poly31`` scheme, as :func:`_scored` has it.

    numpy counts the bigrams of many texts at once. Products are added up in the
    order of the buckets, so equal centres tie exactly. ``length2``, the squared
    length of the counts, is 0 unless it is ``measured``.
    """
    order = sorted(range(model.k), key=lambda i: model.cluster_ids[i])
    ids = np.array([model.cluster_ids[i] for i in order], np.int32)
    centres = np.array([model.centres[i] for i in order])
    norms2 = [math.fsum(v * v for v in model.centres[i]) for i in order]
    width, normalized, at_once = model.num_features, model.normalized, CHARACTERS_AT_ONCE

    def score(texts: pd.Series) -> pd.DataFrame:
        units = np.frombuffer(b"".join(texts), "<u2").astype(np.int64)
        sizes = texts.str.len().to_numpy() // 2
        row = np.repeat(np.arange(len(texts)), sizes)
        # The last unit of a text begins no pair, unless it is alone.
        last = np.cumsum(sizes)[sizes > 0] - 1
        alone = last[sizes[sizes > 0] == 1]
        buckets = np.zeros(len(units), np.int64)
        buckets[:-1] = (units[:-1] * 31 + units[1:]) % width
        buckets[alone] = units[alone] % width
        counted = np.ones(len(units), bool)
        counted[last], counted[alone] = False, True
        found, counts = np.unique(row[counted] * width + buckets[counted], return_counts=True)
        row, bucket = found // width, found % width
        length2 = np.bincount(row, counts * counts, len(texts)) if measured else np.zeros(len(texts))
        norm = np.where(length2 > 0, np.sqrt(length2), 1.0) if normalized else 1.0
        d = np.array([norm2 - 2.0 * (np.bincount(row, counts * centre[bucket], len(texts)) / norm) for centre, norm2 in zip(centres, norms2)])
        best = d.argmin(axis=0)
        return pd.DataFrame({"d": d[best, np.arange(len(texts))], "cluster": ids[best], "length2": length2.astype(np.int64)})

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            texts = texts.fillna(b"")
            part = texts.str.len().cumsum() // (2 * at_once)
            yield pd.concat([score(some) for _, some in texts.groupby(part, sort=False)], ignore_index=True) if len(texts) else score(texts)

    return F.pandas_udf(scores, "d double, cluster int, length2 long")(F.encode(text, "UTF-16LE"))


def with_clusters(df: DataFrame, model: CentreModel, text_col: str = "text",
                  cluster_col: str = "cluster", distance_col: str | None = None) -> DataFrame:
    """Add the id of the nearest centre (ties to the lowest id) for each text.

    Texts are featurized in the model's own scheme, width and scaling. An
    empty text is the zero vector and gets the centre nearest the origin. With
    ``distance_col`` the squared Euclidean distance to that centre is added
    too. A null text gets a null cluster.
    """
    if model.scheme == ft.POLY31:
        vecs = df.withColumn("_kn", _nearest(model, F.col(text_col), model.normalized or distance_col is not None))
        vecs, best = vecs.withColumn("_kx2", F.col("_kn")["length2"]), F.col("_kn")
    else:
        vecs = ft.with_term_counts(df, text_col, model.scheme, model.num_features, "_kb", "_kc")
        vecs = vecs.withColumn("_kx2", tx.sum_of_squares("_kc"))
        norm = F.sqrt(F.col("_kx2").cast("double")) if model.normalized else None
        best = F.array_min(_scored(model, F.col("_kb"), F.col("_kc"), norm))
    out = vecs.withColumn("_kbest", F.when(F.col(text_col).isNotNull(), best))
    out = out.withColumn(cluster_col, F.col("_kbest")["cluster"])
    if distance_col:
        out = out.withColumn(distance_col, _distance(model, F.col("_kx2"), F.col("_kbest")))
    return out.drop("_kb", "_kc", "_kn", "_kx2", "_kbest")


def _distance(model: CentreModel, length2: Column, best: Column) -> Column:
    """Squared distance to the ``best`` centre of a text whose counts have the squared length ``length2``."""
    x2 = F.when(length2 > 0, F.lit(1.0)).otherwise(F.lit(0.0)) if model.normalized else length2.cast("double")
    return F.greatest(x2 + best["d"], F.lit(0.0))


def with_clusters_of_each(df: DataFrame, models: dict[int, CentreModel], text_col: str = "text",
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep..., model, cluster, distance``: every text labelled by each of several models.

    The models share scheme, width and scaling, so each text is turned into a
    vector once. Null texts are left out.
    """
    first = next(iter(models.values()))
    if any((m.scheme, m.num_features, m.normalized) != (first.scheme, first.num_features, first.normalized) for m in models.values()):
        raise ValueError("the models use different vectors")
    vecs = ft.with_term_counts(df.select(*dict.fromkeys((*keep, text_col))).where(F.col(text_col).isNotNull()), text_col,
                               first.scheme, first.num_features, "_kb", "_kc").withColumn("_kx2", tx.sum_of_squares("_kc"))
    norm = F.sqrt(F.col("_kx2").cast("double")) if first.normalized else None
    best = [F.struct(F.lit(key).alias("model"), F.array_min(_scored(m, F.col("_kb"), F.col("_kc"), norm)).alias("best")) for key, m in models.items()]
    found = vecs.select(*keep, "_kx2", F.inline(F.array(*best)))
    return found.select(*keep, "model", F.col("best.cluster").alias("cluster"), _distance(first, F.col("_kx2"), F.col("best")).alias("distance"))


def assign_clusters(df: DataFrame, model: CentreModel, text_col: str = "text",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep..., cluster`` for every row (``keep`` defaults to all columns)."""
    cols = list(keep) if keep else [c for c in df.columns]
    scored = with_clusters(df.select(*dict.fromkeys(cols + [text_col])), model, text_col)
    return scored.select(*cols, "cluster")


def clustering_cost(df: DataFrame, model: CentreModel, text_col: str = "text") -> DataFrame:
    """One row ``lines, cost``: row count and the sum of squared distances to
    the nearest centres (the k-means objective)."""
    scored = with_clusters(df.select(text_col), model, text_col, distance_col="_dist")
    return scored.agg(F.count(F.lit(1)).alias("lines"),
                      F.sum(F.coalesce(F.col("_dist"), F.lit(0.0))).alias("cost"))


def sample_predictions(df: DataFrame, model: CentreModel, key: str, text_col: str = "text",
                       fraction: float = 0.1) -> DataFrame:
    """``key, text, cluster`` for a repeatable keyed sample of the rows."""
    return assign_clusters(keyed_sample(df.select(key, text_col), key, fraction), model,
                           text_col, keep=(key, text_col))


def _seeding_sample(vectors: DataFrame, seed: int) -> DataFrame:
    """A weighted sample of ``features`` on which any centres cost about what they cost on all rows.

    Half of a row's chance is the same for all, half grows with its squared
    length, because the few longest texts make up most of the cost. Up to
    ``SEEDING_ROWS`` rows are all taken.
    """
    length2 = F.aggregate(F.unwrap_udt("features")["values"], F.lit(0.0), lambda total, v: total + v * v)
    measured = vectors.withColumn("length2", length2)
    rows, whole = measured.agg(F.count("*"), F.sum("length2")).first()
    if not rows:
        raise ValueError("cannot train on empty input")
    chance = F.least(F.lit(1.0), SEEDING_ROWS * (1 / rows + F.col("length2") / (whole or 1.0)))
    drawn = measured.withColumn("chance", chance).where(F.rand(seed) < F.col("chance"))
    # Only the drawn rows go to one task, in the order of the input.
    placed = drawn.select("features", (1 / F.col("chance")).alias("weight"), F.monotonically_increasing_id().alias("at"))
    return placed.repartition(1).sortWithinPartitions("at").drop("at")


def _dealt_out(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of at most about ``VECTORS_TOGETHER``, however few the input has.

    Training reads each partition many times, and a large file can have few
    parts. Fewer rows than that stay as they are.
    """
    parts = math.ceil(rows.count() / VECTORS_TOGETHER)
    return spread(rows, max(parts, rows.sparkSession.sparkContext.defaultParallelism)) if parts > 1 else rows


def kmeans_fits(df: DataFrame, ks: list[int], text_col: str = "text", max_iter: int = 20, seed: int = 42,
                scheme: str = ft.POLY31, num_features: int = ft.DEFAULT_NUM_FEATURES, normalize: bool = False,
                restarts: int = 8) -> dict[int, CentreModel]:
    """One k-means model for each number of clusters in ``ks``, all from one set of cached vectors.

    For each of them ``restarts`` seedings (``seed``, ``seed + 1``, ...) are compared on a bounded
    sample; the one with the lowest cost there is fitted on all rows.
    """
    if min(ks) < 2:
        raise ValueError("k must be at least 2")
    if restarts < 1:
        raise ValueError("restarts must be at least 1")
    rows = _dealt_out(df.select(text_col).where(F.col(text_col).isNotNull()))
    vectors = ft.with_feature_vector(rows, text_col, scheme, num_features, normalize, "features").select("features").persist()
    sample = None
    try:
        sample = _seeding_sample(vectors, seed).persist()

        def seeding(task: tuple[int, int]) -> tuple[float, int, list]:
            k, attempt = task
            found = KMeans(k=k, maxIter=max_iter, seed=seed + attempt, weightCol="weight").fit(sample)
            return found.summary.trainingCost, attempt, found.clusterCenters()

        def fit(k: int) -> CentreModel:
            _, _, start = min((s for (of, _), s in zip(tasks, seedings) if of == k), key=lambda s: s[:2])
            fitted = SeededKMeans.train(points, len(start), maxIterations=max_iter, initialModel=Seeding(start))
            centres = tuple(tuple(float(v) for v in c) for c in fitted.clusterCenters)
            return CentreModel(centres, tuple(range(len(centres))), scheme, num_features, normalize)

        # The seedings are small, independent jobs. Side by side they keep the cluster busy.
        tasks = [(k, attempt) for k in ks for attempt in range(restarts)]
        with ThreadPoolExecutor(max_workers=8) as pool:
            seedings = list(pool.map(seeding, tasks))
            points = MLUtils.convertVectorColumnsFromML(vectors, "features").rdd.map(lambda row: row[0])
            return dict(zip(ks, pool.map(fit, ks)))
    finally:
        vectors.unpersist()
        if sample:
            sample.unpersist()


def kmeans_train(df: DataFrame, text_col: str = "text", k: int = 4, **options) -> CentreModel:
    """Fit k-means on the bigram vectors of every row of ``df``, with the options of :func:`kmeans_fits`.

    Each row is one sample (repeats count); an empty text is the zero vector.
    There may be fewer than ``k`` centres when there are fewer distinct points,
    so callers must not assume ``k``.
    """
    return kmeans_fits(df, [k], text_col, **options)[k]


def models_from_table(centres: DataFrame, model_id_col: str = "model_id") -> dict[int, CentreModel]:
    """Build models from a centres table with columns
    ``model_id, cluster, scheme, num_features, normalized, center``.

    Filter a table of many models to the wanted ones first: their size is
    checked before they are brought to the driver.
    """
    values = centres.agg(F.sum(F.size("center"))).first()[0] or 0
    if values > 4 * MAX_MODEL_VALUES:
        raise ValueError(f"centres too large to load as models ({values} values)")
    grouped: dict[int, dict] = {}
    for r in centres.collect():
        grouped.setdefault(r[model_id_col], {})[r["cluster"]] = r  # Repeated rows are equal.
    models = {}
    for mid, by_cluster in grouped.items():
        rs = [by_cluster[c] for c in sorted(by_cluster)]
        first = rs[0]
        names = tuple(r["name"] for r in rs) if "name" in centres.columns else ()
        models[mid] = CentreModel(tuple(tuple(float(v) for v in r["center"]) for r in rs),
                                  tuple(int(r["cluster"]) for r in rs), first["scheme"],
                                  int(first["num_features"]), bool(first["normalized"]),
                                  names if any(n is not None for n in names) else ())
    return models


# ---------------------------------------------------------------- storage

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _committed_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        m = _VERSION_RE.match(status.getPath().getName())
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def _write_small_file(spark: SparkSession, path: str, content: str) -> None:
    fs, p, _ = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(bytearray(content.encode("utf-8")))
    finally:
        stream.close()


def is_model_path(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a model written by :func:`model_save`."""
    fs, p, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, MODEL_MARKER)))


def model_save(spark: SparkSession, model: CentreModel, path: str) -> int:
    """Store ``model`` at ``path`` and make it the current model there.

    Each save writes a new numbered version next to the older ones and marks
    it committed only after its files are complete, so a failed save leaves
    the previous model current and nothing is ever deleted. A path that
    exists but does not hold one of our models is refused. Returns the
    version number.
    """
    fs, p, jvm = _fs(spark, path)
    if fs.exists(p) and not is_model_path(spark, path):
        raise ValueError(f"{path} exists and does not hold a stored model; refusing to overwrite")
    versions = _committed_versions(spark, path)
    version = (versions[-1] + 1) if versions else 1
    target = f"{path.rstrip('/')}/v-{version:06d}"
    while fs.exists(jvm.org.apache.hadoop.fs.Path(target)):  # left by a failed save
        version += 1
        target = f"{path.rstrip('/')}/v-{version:06d}"
    # The marker comes first, so that a save can be repeated if it fails from here on.
    if not is_model_path(spark, path):
        _write_small_file(spark, f"{path.rstrip('/')}/{MODEL_MARKER}",
                          json.dumps({"format": 1, "kind": "kmeans-centres"}))
    model.centres_frame(spark).coalesce(1).write.mode("errorifexists").parquet(target)
    _write_small_file(spark, f"{target}.committed", json.dumps({"version": version}))
    return version


def model_load(spark: SparkSession, path: str) -> CentreModel:
    """Load the current model stored at ``path``; ids come from the stored cluster numbers."""
    if not is_model_path(spark, path):
        raise FileNotFoundError(f"no stored model at {path}")
    versions = _committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no committed model version at {path}")
    table = spark.read.schema(CENTRES_SCHEMA).parquet(f"{path.rstrip('/')}/v-{versions[-1]:06d}")
    return models_from_table(table.withColumn("model_id", F.lit(0)))[0]


def model_centres_table(spark: SparkSession, path: str) -> DataFrame:
    """The current stored centres at ``path`` as a DataFrame (no driver round trip)."""
    versions = _committed_versions(spark, path)
    if not versions or not is_model_path(spark, path):
        raise FileNotFoundError(f"no stored model at {path}")
    return spark.read.schema(CENTRES_SCHEMA).parquet(f"{path.rstrip('/')}/v-{versions[-1]:06d}")


def train_or_load(spark: SparkSession, train_data: DataFrame | None = None,
                  model_path: str | None = None, k: int = 4, text_col: str = "text",
                  **train_options) -> CentreModel:
    """Train (and save, when a path is given) if training data is given, else load.

    Training wins when both are given; ``k`` is ignored on load. With
    neither, a ``ValueError`` is raised and nothing is written.
    """
    if train_data is not None:
        model = kmeans_train(train_data, text_col, k=k, **train_options)
        if model_path:
            model_save(spark, model, model_path)
        return model
    if model_path:
        return model_load(spark, model_path)
    raise ValueError("either training data or a model path must be given")


def explode_centres(centres: DataFrame, keep: tuple[str, ...] = ("model_id", "cluster")) -> DataFrame:
    """One row per non-zero centre weight: ``keep..., bucket, value`` (bucket 0-based)."""
    return (centres.select(*keep, F.posexplode("center").alias("bucket", "value"))
            .where(F.col("value") != 0.0)
            .select(*keep, F.col("bucket").cast("int").alias("bucket"), "value"))

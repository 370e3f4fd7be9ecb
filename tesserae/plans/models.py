"""Jobs that train, store, load and apply k-means text models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering as cl
from ..operators import features as ft
from ..session import scratch_path
from ..sources import files
from .corpus import corpus, language_of

RAW_MODEL = 1
TIED_MODEL = 2
NORMALIZED_MODEL = 3


def stored_model(spark: SparkSession, base_dir: str, model_id: int) -> cl.CentreModel:
    """One model of the ``model_centers`` table."""
    centres = files.read_table(spark, base_dir, "model_centers")
    models = cl.models_from_table(centres.where(F.col("model_id") == model_id))
    if model_id not in models:
        raise KeyError(f"no model {model_id} in model_centers")
    return models[model_id]


def _label_corpus(spark: SparkSession, base_dir: str, model: cl.CentreModel,
                  keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    lines = corpus(spark, base_dir, *dict.fromkeys(keep + ("text",)))
    return cl.assign_clusters(lines, model, "text", keep=keep)


def assign_clusters_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, cluster`` under the stored raw-count ``poly31`` model."""
    return _label_corpus(spark, base_dir, stored_model(spark, base_dir, RAW_MODEL))


def assign_clusters_tied_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, cluster`` under a stored model with identical centres (ties to lowest id)."""
    return _label_corpus(spark, base_dir, stored_model(spark, base_dir, TIED_MODEL))


def assign_clusters_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """``line_id, cluster`` under the stored unit-length ``murmur3`` model."""
    return _label_corpus(spark, base_dir, stored_model(spark, base_dir, NORMALIZED_MODEL))


def cluster_sizes_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """``cluster, lines``: corpus lines per cluster of the stored raw-count model."""
    labels = _label_corpus(spark, base_dir, stored_model(spark, base_dir, RAW_MODEL))
    return labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("lines"))


def _crosstab(labels: DataFrame) -> DataFrame:
    return (labels.groupBy(language_of("source_file").alias("language"), "cluster")
            .agg(F.count(F.lit(1)).alias("lines")))


def cluster_language_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """``language, cluster, lines``: stored-model clusters against file languages."""
    labels = _label_corpus(spark, base_dir, stored_model(spark, base_dir, RAW_MODEL),
                           keep=("source_file",))
    return _crosstab(labels)


def kmeans_cost_supplied(spark: SparkSession, base_dir: str) -> DataFrame:
    """``lines, cost``: the k-means objective of the corpus under the stored raw-count model."""
    return cl.clustering_cost(corpus(spark, base_dir, "text"),
                              stored_model(spark, base_dir, RAW_MODEL), "text")


def sample_predictions(spark: SparkSession, base_dir: str, fraction: float = 0.1) -> DataFrame:
    """``line_id, text, cluster`` for a keyed 10% sample under the stored raw-count model."""
    lines = files.read_table(spark, base_dir, "corpus_lines").select("line_id", "text")
    return cl.sample_predictions(lines, stored_model(spark, base_dir, RAW_MODEL), "line_id",
                                 "text", fraction)


def model_centers_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """``model_id, cluster, bucket, value``: the non-zero weights of every stored centre."""
    return cl.explode_centres(files.read_table(spark, base_dir, "model_centers"))


def save_and_reload(spark: SparkSession, models: dict[int, cl.CentreModel],
                    root: str, older: cl.CentreModel | None = None) -> DataFrame:
    """Save each model under ``<root>/model-<id>`` (over ``older`` when given) and
    load it back: ``model_id, cluster, scheme, num_features, normalized, center``."""
    frames = []
    for mid, model in sorted(models.items()):
        path = f"{root}/model-{mid}"
        if older is not None:
            cl.model_save(spark, older, path)
        cl.model_save(spark, model, path)
        loaded = cl.model_load(spark, path)
        if loaded != model:
            raise AssertionError(f"model {mid} changed in a save and load")
        frames.append(cl.model_centres_table(spark, path).select(
            F.lit(mid).cast("long").alias("model_id"), "cluster", "scheme", "num_features",
            "normalized", "center"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def model_save_load_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every model of ``model_centers`` over an older model and read it back."""
    models = cl.models_from_table(files.read_table(spark, base_dir, "model_centers"))
    older = cl.CentreModel(((0.0,) * ft.DEFAULT_NUM_FEATURES, (1.0,) * ft.DEFAULT_NUM_FEATURES),
                           (0, 1))
    return save_and_reload(spark, models, scratch_path(spark, "models"), older)


def model_train_or_load(spark: SparkSession, base_dir: str,
                        model_path: str | None = None) -> DataFrame:
    """``cluster, center`` of the model that :func:`train_or_load` returns with no training data.

    Without ``model_path``, the stored raw-count model is first saved to a new
    path under the session's shared folder.
    """
    if model_path is None:
        model_path = scratch_path(spark, "model")
        cl.model_save(spark, stored_model(spark, base_dir, RAW_MODEL), model_path)
    model = cl.train_or_load(spark, None, model_path)
    return model.centres_frame(spark).select("cluster", "center")


def train_corpus_model(spark: SparkSession, base_dir: str, normalize: bool, k: int = 4,
                       seed: int = 42, model_path: str | None = None) -> tuple[cl.CentreModel, str]:
    """Train a ``poly31`` model on every corpus line and save it; returns (model, path)."""
    path = model_path or scratch_path(spark, "trained-model")
    model = cl.train_or_load(spark, corpus(spark, base_dir, "text"), path, k=k, seed=seed,
                             scheme=ft.POLY31, normalize=normalize)
    return model, path


def _train_and_label(spark: SparkSession, base_dir: str, normalize: bool,
                     keep: tuple[str, ...], preview: bool) -> DataFrame:
    model, path = train_corpus_model(spark, base_dir, normalize)
    saved = cl.model_load(spark, path)
    lines = corpus(spark, base_dir, *dict.fromkeys(keep + ("line_id", "text")))
    if preview:
        # The whole labelled sample is a table beside the model; a few of its lines are shown.
        sample = cl.sample_predictions(lines.select("line_id", "text"), saved, "line_id", "text")
        sample.write.parquet(f"{path}-sample")
        print(f"Lines and their clusters, from the sample in {path}-sample:")
        spark.read.parquet(f"{path}-sample").select("text", "cluster").show(20)
    return cl.assign_clusters(lines, saved, "text", keep=keep)


def language_model_train(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train k=4 on raw bigram counts, save, show sample labels; ``line_id, cluster``."""
    return _train_and_label(spark, base_dir, normalize=False, keep=("line_id",), preview=True)


def kmeans_train_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train k=4 on unit-length bigram vectors, save; ``line_id, cluster``."""
    return _train_and_label(spark, base_dir, normalize=True, keep=("line_id",), preview=False)


def trained_cluster_language_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """``language, cluster, lines`` for a freshly trained unit-length model."""
    labels = _train_and_label(spark, base_dir, normalize=True, keep=("source_file",),
                              preview=False)
    return _crosstab(labels)


def language_purity(crosstab: DataFrame) -> float:
    """Share of lines that sit in their cluster's majority language."""
    per_cluster = crosstab.groupBy("cluster").agg(F.max("lines").alias("top"),
                                                  F.sum("lines").alias("all"))
    row = per_cluster.agg(F.sum("top").alias("top"), F.sum("all").alias("all")).collect()[0]
    return float(row["top"]) / float(row["all"]) if row["all"] else 0.0


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables, stating what the jobs above return.

def _labels(model_id: int, key: str = "line_id", extra: str = "") -> str:
    from .chat import nearest_centre_duckdb_cte
    source = f"(SELECT {key}, text{extra} FROM corpus_lines)"
    return "WITH src AS " + source + "," + nearest_centre_duckdb_cte("src", key, model_id)


ASSIGN_CLUSTERS_CORPUS_SQL = _labels(1) + "SELECT line_id, cluster::INT AS cluster FROM labels"
ASSIGN_CLUSTERS_TIED_MODEL_SQL = _labels(2) + "SELECT line_id, cluster::INT AS cluster FROM labels"
CLUSTER_SIZES_CORPUS_SQL = _labels(1) + """
SELECT cluster::INT AS cluster, count(*)::BIGINT AS lines FROM labels GROUP BY cluster"""
CLUSTER_LANGUAGE_CROSSTAB_SQL = _labels(1) + """
SELECT split_part(c.source_file, '/', 2) AS language, l.cluster::INT AS cluster,
       count(*)::BIGINT AS lines
FROM labels l JOIN corpus_lines c USING (line_id) GROUP BY 1, 2"""
KMEANS_COST_SUPPLIED_SQL = _labels(1) + """
SELECT count(*)::BIGINT AS lines, sum(d)::DOUBLE AS cost FROM labels"""
SAMPLE_PREDICTIONS_SQL = _labels(1) + """
SELECT c.line_id, c.text, l.cluster::INT AS cluster
FROM labels l JOIN corpus_lines c USING (line_id)
WHERE ('0x' || left(md5(c.line_id::VARCHAR), 8))::BIGINT / 4294967296.0 < 0.1"""
MODEL_CENTERS_EXPLODE_SQL = """
SELECT model_id, cluster, bucket::INT AS bucket, value FROM (
  SELECT model_id, cluster, unnest(range(0, len(center))) AS bucket, unnest(center) AS value
  FROM (SELECT DISTINCT model_id, cluster, center FROM model_centers))
WHERE value <> 0"""
MODEL_SAVE_LOAD_ROUNDTRIP_SQL = """
SELECT DISTINCT model_id, cluster, scheme, num_features, normalized, center FROM model_centers"""
MODEL_TRAIN_OR_LOAD_SQL = "SELECT DISTINCT cluster, center FROM model_centers WHERE model_id = 1"

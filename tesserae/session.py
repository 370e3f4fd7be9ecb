"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tesserae",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Return a session configured for the jobs in this package.

    Adaptive execution stays on so that shuffle partition counts, skewed
    joins and join strategies are re-planned at run time from real sizes.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Keeps the state of long-running streams on disk instead of in the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. A local session without it gets
    a fresh local folder; on a cluster, where executors could not see such a
    folder, it must be set.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared folder for one run."""
    return f"{shared_dir(spark)}/tesserae/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever storage it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


SPREAD_CONF = "spark.tesserae.inputPartitions"


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal an input out to ``partitions`` tasks before heavy per-row work.

    The count comes from the caller or from the session setting
    ``spark.tesserae.inputPartitions``. Without either, the scan's own
    partitions are kept, which is right for tables of many files or row groups.
    Streaming inputs are returned unchanged.
    """
    partitions = partitions or int(df.sparkSession.conf.get(SPREAD_CONF, "0"))
    return df.repartition(partitions) if partitions and not df.isStreaming else df

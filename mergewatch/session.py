"""Session settings the jobs rely on, and where they keep intermediate data."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes. UTC makes day and month buckets UTC days; AQE
# re-plans joins from measured sizes and splits skewed shuffle partitions;
# microsecond Parquet timestamps keep min/max statistics usable for pushdown.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "mergewatch", **conf) -> SparkSession:
    """Create (or get) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    startup = {
        "spark.ui.enabled": "false",
        # Remove checkpoint files of materialized intermediates once unreferenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    for key, value in {**RECOMMENDED_CONF, **startup, **conf}.items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that store intermediate tables or streaming progress put them here, so
    they survive the loss of an executor. It is never a machine-local default:
    when the setting is missing the job stops and asks for it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running this job"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/mergewatch/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Store ``df`` in the checkpoint folder and cut its lineage.

    Used before a result is read several times (for example once per
    organisation being written), so that it is computed once and a lost
    executor does not force a recomputation from the sources.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/mergewatch-rdd")
    return df.checkpoint(eager=True)


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings for the duration of a block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

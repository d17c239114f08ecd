"""Where jobs put what they write.

Jobs write reports, graded datasets, checkpoints and streaming progress into
one shared folder that every executor can reach. The folder comes from the
session: ``spark.lotlens.outputDir`` when set, else a ``lotlens`` folder
inside the cluster's ``spark.checkpoint.dir``. Nothing here falls back to a
machine-local temporary folder: on a cluster that would lose data when an
executor goes away.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.lotlens.outputDir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = _context_checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        f"no shared folder configured: set {CHECKPOINT_DIR_CONF} (or {OUTPUT_DIR_CONF}) "
        "to a location every executor can reach"
    )


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Spark Connect sessions have no SparkContext; the server's
        # spark.checkpoint.dir applies.
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``Dataset.checkpoint`` use the configured shared folder."""
    try:
        context = spark.sparkContext
    except Exception:
        return
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(spark))


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark) + "/lotlens"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder below the output root."""
    return "/".join([output_root(spark), *[p.strip("/") for p in parts]])


def source_tag(source: str) -> str:
    """A short stable name for an input location, so outputs of different
    inputs do not overwrite each other."""
    return hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]

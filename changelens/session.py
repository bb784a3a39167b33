"""Session-level helpers: the shared working folder for checkpoints and tables."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and intermediate tables live there so
    that every executor can reach them and a lost executor loses nothing.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        # Only a local run gets a folder of its own.
        path = tempfile.mkdtemp(prefix="changelens-")
        log.warning("%s is unset; using %s for this session", CHECKPOINT_CONF, path)
        spark.conf.set(CHECKPOINT_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """SQL settings that hold for the plans built inside the block."""
    before = {k: spark.conf.get(k, None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of the job ``name``."""
    return f"{shared_dir(spark)}/changelens/{name}-{uuid.uuid4().hex[:12]}"


def unique_name(name: str) -> str:
    """A streaming query name that cannot clash with another active query of the same job."""
    return f"{name}_{uuid.uuid4().hex[:8]}"

"""Shared scratch storage and catalog databases for jobs that write.

Written tables, checkpoints and stream state go under the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach. Only when a session has
no such setting (a laptop or a test) is a private folder created and set, once.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written data and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
    if not root:
        if sc is None:
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("on a cluster, set spark.checkpoint.dir to a folder all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="relkit-"))
        return sc.getCheckpointDir().rstrip("/")
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of one job."""
    return f"{work_root(spark)}/relkit/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Each action on a table made in here removes its shuffle files when it ends.

    Otherwise a job of many actions keeps them all until the driver collects its garbage.
    Make tables that leave the block outside it, as a second action on one made in here
    has to shuffle again."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def session_tag(spark: SparkSession) -> str:
    """A tag fixed for the life of one session, naming its folders."""
    tag = spark.conf.get("relkit.session.tag", None)
    if not tag:
        tag = uuid.uuid4().hex[:12]
        spark.conf.set("relkit.session.tag", tag)
    return tag


def ensure_database(spark: SparkSession, name: str) -> str:
    """Create catalog database ``name`` (if the catalog lacks it) with its files in
    a folder of this session under the work root, so tables of a session-scoped
    catalog never collide with files an earlier session left."""
    if not spark.catalog.databaseExists(name):
        location = f"{work_root(spark)}/relkit/warehouse/{session_tag(spark)}/{name}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name

"""Where jobs keep what they store: the cluster's shared checkpoint folder.

A job that stores tables has one place per input folder, with two versions in it. A run writes the
one that isn't current and then makes it current, by a contents table that Spark commits as one file.
So readers find a whole set of tables at any time, a failed run changes nothing for them, and runs
don't pile up: the next one writes over the version before the last.

Jobs that store tables or cut lineage need a folder every executor can reach. It is read from
the session (``spark.checkpoint.dir``, or the context's checkpoint folder). Only when neither is
set, as in a local session, is one placed under the SQL warehouse folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_VERSIONS = ("a", "b")
_CONTENTS = "version long, folder string"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for stored results; also sets the context's checkpoint folder if unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_marketlens_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/marketlens/{job}/{uuid.uuid4().hex}"


def job_place(spark: SparkSession, job: str, data_dir: str) -> str:
    """The place of ``job`` for one input folder, the same in every run."""
    return f"{checkpoint_root(spark)}/marketlens/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _current(spark: SparkSession, place: str) -> tuple[int, str | None]:
    """Number and folder of the current version; 0 and none before the first."""
    found = []
    for name in _VERSIONS:
        try:
            found += spark.read.schema(_CONTENTS).parquet(f"{place}/{name}/_contents").collect()
        except AnalysisException:  # not written yet
            continue
    last = max(found, default=None)
    return (last.version, f"{place}/{last.folder}") if last else (0, None)


def current_version(spark: SparkSession, place: str) -> str | None:
    """The folder with the latest complete set of tables of ``place``, if there is one."""
    return _current(spark, place)[1]


def replace_version(spark: SparkSession, place: str, write: Callable[[str], DataFrame]) -> DataFrame:
    """Run ``write`` on the folder of a new version of ``place``, then make that version current.

    Returns what ``write`` returns, which may read the new version: it stays as it is until the run
    after the next. Two runs must not write to one place at the same time.
    """
    number, folder = _current(spark, place)
    name = next(v for v in _VERSIONS if folder != f"{place}/{v}")
    result = write(f"{place}/{name}")
    contents = spark.createDataFrame([(number + 1, name)], _CONTENTS)
    contents.coalesce(1).write.mode("overwrite").parquet(f"{place}/{name}/_contents")
    return result

"""Session settings and the shared work folder.

Jobs never pick a machine-local folder on their own: intermediate and output
tables of the registered jobs go under the shared folder that the cluster names
in ``spark.checkpoint.dir``. Only a local-mode session that names none gets a
fresh temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that make results independent of the caller and plans adaptive.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "ledgerlens", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for ``DataFrame.checkpoint``.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a
    local-mode session gets a new temporary folder; any other master must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's tables under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), "ledgerlens", *parts)


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle has in this session."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_in_place(df: DataFrame, parts: int | None = None) -> DataFrame:
    """A checkpoint that remembers how its rows are partitioned, so that later joins by the same columns leave them where they are.

    Spark forgets this about a result that it planned adaptively, and then every join shuffles the whole table again. Tables in
    another number of partitions than the session's shuffles have must name it as ``parts``, or they are shuffled again as well.
    """
    conf = df.sparkSession.conf
    wanted = {"spark.sql.adaptive.enabled": "false"} | ({"spark.sql.shuffle.partitions": str(parts)} if parts else {})
    before = {name: conf.get(name) for name in wanted}
    for name, value in wanted.items():
        conf.set(name, value)
    try:
        return df.checkpoint()
    finally:
        for name, value in before.items():
            conf.set(name, value)

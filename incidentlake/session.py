"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that must write intermediate or published tables without an explicit
output folder use a fresh subfolder of the folder named by
``spark.checkpoint.dir``. It is read from the running session; the library never
picks a machine-local folder itself, because on a cluster every executor must
see the same files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session: its checkpoint folder.

    Raises ``NoSharedFolder`` when the session names none; set
    ``spark.checkpoint.dir`` (or call ``SparkContext.setCheckpointDir``) first.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder that every executor can reach")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/incidentlake/{name}-{uuid.uuid4().hex[:12]}"


def cluster_settings(total_cores: int, input_bytes: int) -> dict:
    """Session settings for a run over ``input_bytes`` of delivery tables.

    Adaptive execution re-plans joins from runtime sizes (a side broadcast only
    when it proves small), splits skewed join and write partitions, and merges
    small shuffle partitions; the initial shuffle width targets about 128 MiB
    per partition and at least three tasks per core.
    """
    target = 128 * 1024 * 1024
    partitions = max(3 * total_cores, input_bytes // target)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }

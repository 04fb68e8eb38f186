"""Where jobs keep the tables they write: the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or the context's checkpoint dir).

    Jobs that write intermediate or output tables put them here, so every
    executor sees them and a lost executor loses nothing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/boardlake/{job}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, wherever Spark can reach it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write df once as Parquet in the shared folder and read it back.

    Cuts lineage: later steps read files that every executor sees, so neither a
    lost executor nor a second branch of a plan computes df again.
    """
    path = new_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_scratch: set[str] = set()


def build_session(master: str | None = None, app_name: str = "estatelens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster, leave ``master`` as None and let spark-submit decide.  The
    web UI stays off: jobs here are batch jobs and need no server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder used to cut lineage and to stage written tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder of its own under the system
    temporary directory; a cluster session without it is an error, because a
    machine-local folder is invisible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="estatelens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder for a table a job writes."""
    base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _scratch.add(path)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    The lineage ends there, so a lost executor costs a re-read, and later steps
    read only the columns they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_scratch(spark: SparkSession, paths: list[str] | None = None) -> int:
    """Delete scratch tables that this process wrote (``paths``, or all), and return how many.

    Call it once a job's result has been written elsewhere: a frame that reads a
    scratch table cannot be read again afterwards.  Paths that this process did
    not hand out are left alone.
    """
    done = 0
    for path in list(_scratch if paths is None else _scratch.intersection(paths)):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        _scratch.discard(path)
        done += 1
    return done


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Python tasks (``mapInPandas``, Pandas UDFs) unpickle functions of this
    package, so the workers must import it; this does what ``--py-files``
    does, once per Spark context: the package is zipped on the driver and
    handed to ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    if getattr(sc, "_estatelens_shipped", False):
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="estatelens-pyfiles-"), "estatelens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    sc._estatelens_shipped = True

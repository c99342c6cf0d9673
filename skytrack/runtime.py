"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on: UTC times and adaptive execution."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only
    a local session without the setting gets a fresh folder of its own.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc is not None else None)
    if root:
        return root.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "local")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = sc.applicationId if sc is not None else "remote"
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="skytrack-")
        if sc is not None:
            sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of a job, unique so that runs never collide."""
    path = os.path.join(checkpoint_root(spark), "skytrack", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


# Tables that the innermost ``temporary_tables`` block of this thread has written.
_TEMPORARY: ContextVar[list[str] | None] = ContextVar("temporary_tables", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete, when the block ends, every table that ``materialize`` wrote inside it.

    For batches of a long-running job, which would otherwise fill the shared
    folder. Nothing read after the block may depend on those tables. A remote
    session has no access to the file system and leaves them.
    """
    written: list[str] = []
    token = _TEMPORARY.set(written)
    try:
        yield
    finally:
        _TEMPORARY.reset(token)
        sc = _context(spark)
        for path in written if sc is not None else []:
            folder = sc._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input
    only once and gives later plans a columnar scan that filters and column
    selections push into. Files have at most ``rows_per_file`` rows; 0 sets no limit.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    if (written := _TEMPORARY.get()) is not None:
        written.append(path)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return spark.read.parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs now.

    It does so when the driver's JVM collects their plans, which a driver with
    memory to spare may put off for long. Worth a call after a large job whose
    result has been written, before the next one fills the disks.
    """
    sc = _context(spark)
    if sc is not None:
        gc.collect()  # Python objects hold plans as well
        sc._jvm.System.gc()


# Materialized datasets of this process, by Spark application and key.
_MATERIALIZED: dict[tuple, str] = {}


def _local_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _local_files(path: str) -> list[tuple]:
    """(path, size, modification time) of a local file or of every file under a local folder."""
    local = _local_path(path)
    if not os.path.exists(local):
        return [(path, -1, -1)]
    if not os.path.isdir(local):
        st = os.stat(local)
        return [(local, st.st_size, st.st_mtime_ns)]
    found = []
    for folder, _, names in os.walk(local):
        for name in names:
            st = os.stat(os.path.join(folder, name))
            found.append((os.path.join(folder, name), st.st_size, st.st_mtime_ns))
    return found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system (local files for a remote session)."""
    sc = _context(spark)
    if sc is None:
        return os.path.exists(_local_path(path))
    jvm = sc._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).exists(hadoop_path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path`` and the path as it names it."""
    sc = _context(spark)
    if sc is None:
        raise RuntimeError("writing named files needs a session with access to Hadoop's file system")
    name = sc._jvm.org.apache.hadoop.fs.Path(path)
    return name.getFileSystem(sc._jsc.hadoopConfiguration()), name


def store_texts(texts: DataFrame, folder: str) -> None:
    """Write each row's ``text`` to the file ``file_name`` in ``folder``, replacing that file only.

    A file holds exactly the text in UTF-8. Tasks write the texts; as Spark ends
    each with a line break, the files are then copied without their last byte
    under a passing name and renamed, so a reader sees the old or the new file.
    """
    spark = texts.sparkSession
    written = run_folder(spark, "texts")
    texts.repartition("file_name").select("text", "file_name").write.partitionBy("file_name").text(written)
    fs, source = _file_system(spark, written)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    target, goal = _file_system(spark, folder)
    target.mkdirs(goal)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    names = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.getUri(), conf)
    files = fs.listFiles(source, True)
    while files.hasNext():
        status = files.next()
        label, _, name = status.getPath().getParent().getName().partition("=")
        if label == "file_name" and status.getPath().getName().startswith("part-"):
            passing = jvm.org.apache.hadoop.fs.Path(goal, f".{name}.{uuid.uuid4().hex}")
            text, copy = fs.open(status.getPath()), target.create(passing)
            jvm.org.apache.commons.io.IOUtils.copyLarge(text, copy, 0, status.getLen() - 1)
            text.close()
            copy.close()
            names.rename(passing, jvm.org.apache.hadoop.fs.Path(goal, name), options)
    fs.delete(source, True)


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version under ``root``; None if there is none."""
    fs, marks = _file_system(spark, os.path.join(root, "current"))
    names = [status.getPath().getName() for status in fs.listStatus(marks)] if fs.exists(marks) else []
    return os.path.join(root, "versions", max(names)) if names else None


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """A fresh folder under ``root`` that becomes the current version if the block ends without an error.

    Readers that ask for :func:`current_version` switch from one complete
    version to the next; a failed build changes nothing for them. Earlier
    versions stay.
    """
    latest = current_version(spark, root)
    number = int(os.path.basename(latest).split("-")[0]) + 1 if latest else 1
    name = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    yield os.path.join(root, "versions", name)
    fs, mark = _file_system(spark, os.path.join(root, "current", name))
    fs.create(mark, False).close()


def files_signature(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, size, modification time) of every file under the given paths.

    Two equal signatures mean the inputs were not rewritten in between.
    """
    sc = _context(spark)
    if sc is None:
        return tuple(sorted(entry for path in paths for entry in _local_files(path)))
    jvm = sc._jvm
    conf = sc._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(conf)
        if not fs.exists(hadoop_path):
            found.append((path, -1, -1))
            continue
        files = fs.listFiles(hadoop_path, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def materialize_once(spark: SparkSession, key: tuple, build, name: str) -> DataFrame:
    """Materialize ``build()`` once per Spark application and ``key``.

    ``key`` must include everything the dataset depends on (for example the
    input files' signature and the parameters). A later call with an equal
    key reads the written table again instead of recomputing it; a missing
    table is rebuilt.
    """
    sc = _context(spark)
    full_key = (sc.applicationId if sc is not None else "remote",) + tuple(key)
    path = _MATERIALIZED.get(full_key)
    if path is not None and path_exists(spark, path):
        return spark.read.parquet(path)
    path = run_folder(spark, name)
    build().write.parquet(path)
    _MATERIALIZED[full_key] = path
    return spark.read.parquet(path)


def staged(df: DataFrame) -> DataFrame:
    """``materialize`` under a generic name, for use with ``DataFrame.transform``."""
    return materialize(df, "stage")


def staged_texts(df: DataFrame) -> DataFrame:
    """``staged`` for rows with long texts: a file each, as Parquet is written and read many rows at a time."""
    return materialize(df, "texts", rows_per_file=1)

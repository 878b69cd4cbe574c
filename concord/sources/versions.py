"""Tables that are replaced without ever being missing.

Every write goes to a new sub-folder, and readers take the newest one that was
written completely.  A run that dies halfway leaves the former version in
place.

``replace_table`` makes the given folder itself hold only what was written last,
for readers that know nothing of versions.  What was there before moves below
``_former``, which Spark's readers skip.  Nothing is deleted: ``former_outputs``
lists what the owner of the storage may remove.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_version(path: str) -> str:
    """A folder for the next version of what is at ``path``."""
    return f"{path.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions below ``path``, oldest first.  Like
    Spark's readers, it takes ``*`` in a path for any name."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(str(entry.getPath().getParent()) for entry in found or [])


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``; None before the
    first one."""
    versions = complete_versions(spark, path)
    return spark.read.parquet(versions[-1]) if versions else None


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path``; ``df`` may
    read the version before it."""
    folder = new_version(path)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def visible(spark: SparkSession, path: str) -> list[str]:
    """Names in the folder ``path`` that Spark's readers see."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(where)] if files.exists(where) else []
    return sorted(name for name in names if not name.startswith(("_", ".")))


def move(spark: SparkSession, name: str, source: str, target: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path(target))
    if not files.rename(path(path(source), name), path(path(target), name)):
        raise OSError(f"cannot move {name} from {source} to {target}")


def folder_to_place(spark: SparkSession, path: str) -> str:
    """A hidden folder to write what ``place`` is to put into ``path``.  It is an
    error if ``path`` holds data that was not written in this way."""
    hidden = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_new")
    known = hidden.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hidden)
    foreign = [name for name in visible(spark, path) if not name.startswith("v-")]
    if foreign and not known:
        raise FileExistsError(f"{path} holds other data: {foreign[0]}")
    return new_version(str(hidden))


def place(spark: SparkSession, written: str, path: str, keep_others: bool = False) -> None:
    """Move what is in ``written`` to ``path``, in the place of what is there.  With
    ``keep_others`` only entries of the same name give way."""
    path, run = path.rstrip("/"), written.rsplit("/", 1)[1]
    fresh = visible(spark, written)
    for name in visible(spark, path):
        if name in fresh or not keep_others:
            move(spark, name, path, f"{path}/_former/{run}")
    for name in fresh:
        move(spark, name, written, path)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` so that the folder ``path`` holds its rows and no others."""
    spark = df.sparkSession
    written = folder_to_place(spark, path)
    df.write.parquet(written)
    place(spark, written, path)
    return spark.read.schema(df.schema).parquet(path)


def former_outputs(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` that no reader uses any more: versions that a newer
    one has replaced, and what moved aside.  They may be removed."""
    aside = f"{path.rstrip('/')}/_former"
    where = spark._jvm.org.apache.hadoop.fs.Path(aside)
    held = where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)
    return [f"{aside}/{name}" for name in (visible(spark, aside) if held else [])] + complete_versions(spark, path)[:-1]


def write_batch(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Add a stream's batch to the table at ``path``.  A batch that is run
    again after a failure counts once: its newest version is read."""
    return write_version(batch, f"{path.rstrip('/')}/batch-{batch_id:012d}")


def read_batch_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the last batch before ``batch_id`` wrote; None for the first one."""
    earlier = [folder for folder in complete_versions(spark, f"{path.rstrip('/')}/batch-*")
               if folder.rsplit("/", 2)[1] < f"batch-{batch_id:012d}"]
    return spark.read.parquet(earlier[-1]) if earlier else None


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every batch written to the table at ``path``."""
    newest = {folder.rsplit("/", 1)[0]: folder for folder in complete_versions(spark, f"{path.rstrip('/')}/batch-*")}
    return spark.read.parquet(*newest.values())

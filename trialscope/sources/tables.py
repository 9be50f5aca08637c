"""Table access: named parquet tables in a folder, versioned atomic writes.

A job that replaces a table writes a complete new version folder next to the
older ones; Spark's job commit drops a ``_SUCCESS`` marker only after every
file is in place.  Readers pick the newest version that carries the marker,
so they see the old table or the new one, never a mix, and a failed write
leaves the previous version current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from the folder ``tables_dir``; of a table written in versions, the newest."""
    path = table_path(tables_dir, name)
    return spark.read.parquet(current_version(spark, path) or path)


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.checkpoint.dir``, else under the warehouse folder.

    Both are cluster-wide locations configured for the session; jobs never
    fall back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/trialscope-runs"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{scratch_root(spark)}/{label}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, for results that several later steps read."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return its path."""
    version = f"{table_dir.rstrip('/')}/version={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a table, or None when there is none."""
    p, fs = _fs(spark, f"{table_dir.rstrip('/')}/version=*/_SUCCESS")
    statuses = fs.globStatus(p)
    if not statuses:
        return None
    return sorted(str(s.getPath().getParent().toString()) for s in statuses)[-1]


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """Read the newest committed version of a versioned table."""
    path = current_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    """Folder holding what micro-batch ``batch_id`` wrote under ``root``."""
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def committed_batches(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(batch_id, folder) of every micro-batch output under ``root`` whose write committed."""
    p, fs = _fs(spark, f"{root.rstrip('/')}/batch=*/_SUCCESS")
    statuses = fs.globStatus(p) or []
    out = []
    for s in statuses:
        folder = str(s.getPath().getParent().toString())
        out.append((int(folder.rsplit("batch=", 1)[1]), folder))
    return sorted(out)


def newest_parts(spark: SparkSession, root: str, below: int | None = None) -> dict[int, str]:
    """Folder of the newest version of each ``part=<n>`` that micro-batches wrote under ``root`` (only ids < ``below`` when given)."""
    committed = {b for b, _ in committed_batches(spark, root) if below is None or b < below}
    p, fs = _fs(spark, f"{root.rstrip('/')}/batch=*/part=*")
    found = {}
    for path in sorted(str(s.getPath().toString()) for s in fs.globStatus(p) or []):
        batch, part = (int(name.rsplit("=", 1)[1]) for name in path.split("/")[-2:])
        if batch in committed:
            found[part] = path
    return found


def read_batches(spark: SparkSession, root: str, schema, below: int | None = None) -> DataFrame:
    """Union of the committed micro-batch outputs under ``root`` (only ids < ``below`` when given)."""
    folders = [f for b, f in committed_batches(spark, root) if below is None or b < below]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def stream_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` as a file-stream source.

    A stream source lists a folder; a table stored as one parquet file is
    not one.  Writing the last character as a one-letter glob class makes
    the path a pattern that matches exactly that file (or that folder), and
    Spark lists whatever the pattern matches.
    """
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder ``DataFrame.checkpoint()`` writes to, set from ``scratch_root`` when the context has none."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = f"{scratch_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root

"""File-system helpers that work on any file system Spark reaches (local, HDFS, object stores).

Listings go through the Hadoop FileSystem API of the session, the way Spark's own file
index lists folders. Small state documents (a saved schema) are written and read with
Spark itself.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names directly under `folder` (empty when it does not exist)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def list_file_status(spark: SparkSession, folder: str) -> list[tuple[str, str, int, int]]:
    """(location, name, bytes, modified ms) of every file under `folder`, recursively."""
    fs, jpath = _fs(spark, folder)
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        out.append((p.toString(), p.getName(), int(st.getLen()), int(st.getModificationTime())))
    return out


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file under `folder`, empty ones included: path, name, bytes, modified_at.

    Names starting with `_` or `.` are kept; callers decide what they ignore. Listing a
    folder is metadata work done by the driver, as Spark's own file index does.
    """
    rows = [(p, n, b, m) for p, n, b, m in list_file_status(spark, folder)]
    df = spark.createDataFrame(rows, "path string, name string, bytes bigint, modified_ms bigint")
    return df.select("path", "name", "bytes", F.timestamp_millis("modified_ms").alias("modified_at"))


def relative_path(location, folder: str):
    """A file location (URI text, escaped) as a path relative to `folder`, unescaped.

    Works on a Column: the scheme and `folder` prefix are removed and %-escapes decoded.
    """
    prefix = folder.rstrip("/") + "/"
    decoded = F.url_decode(F.regexp_replace(location, r"\+", "%2B"))
    no_scheme = F.regexp_replace(decoded, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return F.when(F.startswith(no_scheme, F.lit(prefix)),
                  F.substring(no_scheme, len(prefix) + 1, 1 << 30)).otherwise(no_scheme)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create the small file `path` holding `text`; fails if it exists.

    On object stores the file appears whole when it is closed, so a reader sees it
    complete or not at all.
    """
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_document(spark: SparkSession, path: str, doc: dict) -> None:
    """Write a small JSON document as a one-line text folder (fails if it exists)."""
    spark.createDataFrame([(json.dumps(doc),)], "value string").coalesce(1) \
        .write.mode("errorifexists").text(path)


def read_document(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])

"""Minimal Hadoop file-system access through the session (works for any Hadoop-supported store)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Name, length and modification time of every file under ``path``, as one text."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return f"{path}:missing"
    parts = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "\n".join(sorted(parts))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with its files; for folders that the caller made itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def finished_children(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` whose Spark job committed (they hold ``_SUCCESS``), sorted by name."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        if st.isDirectory():
            child = st.getPath().toString()
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child + "/_SUCCESS")):
                out.append(child)
    return sorted(out)


def folders(spark: SparkSession, path: str) -> list[str]:
    """All sub-folders of ``path``, sorted by name."""
    fs, hpath = _fs_and_path(spark, path)
    return sorted(st.getPath().toString() for st in fs.listStatus(hpath) if st.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly in ``path``."""
    fs, hpath = _fs_and_path(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()]
    return sorted(n for n in names if not n.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file and move it into place in one step, over any earlier one."""
    fs, target = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    fresh = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(fresh, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(fs.makeQualified(fresh), fs.makeQualified(target), options)

"""Fitted models and parameters stored under the shared work root.

A fit is keyed by a fingerprint of its inputs (paths, sizes and modification
times of the source files) and its settings, so later jobs on unchanged data
load the stored result instead of fitting again, and changed data gets a new
key. Works on any Hadoop-compatible file system.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from buyerlens.sources.tables import work_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: list[str], settings: str = "") -> str:
    """Hash of the files under ``paths`` (name, size, modification time) and the settings."""
    h = hashlib.sha1(settings.encode())
    for path in sorted(paths):
        p, fs = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"missing:{path}".encode())
            continue
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def model_path(spark: SparkSession, kind: str, key: str) -> str:
    return f"{work_root(spark)}/buyerlens/models/{kind}-{key}"

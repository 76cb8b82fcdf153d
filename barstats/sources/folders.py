"""Looking at folders on whatever file system a path names."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    files, place = _file_system(spark, path)
    return files.exists(place)


def numbered(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of the folders ``name=n`` in ``path``, rising; none if ``path`` is absent."""
    files, place = _file_system(spark, path)
    if not files.exists(place):
        return []
    jvm = spark.sparkContext._jvm
    # All names in one string: one call to the JVM, however many folders there are.
    listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(files.listStatus(place)))
    return sorted(int(n) for n in re.findall(rf"/{name}=(\d+)(?=[,}}])", listed))

"""Thin access to the Hadoop file system of the session.

Paths are handed to Hadoop as they are, so ``file:``, ``hdfs:``, ``s3a:``
and ``http(s):`` locations all work wherever the cluster has the connector.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def jpath(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    return jpath(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of ``path`` (``/a/b`` becomes ``file:/a/b``).

    A final slash is kept, so that a prefix still ends with its folder.
    """
    p = jpath(spark, path)
    uri = p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()
    return uri + "/" if path.endswith("/") and not uri.endswith("/") else uri


def exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(jpath(spark, path)))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder."""
    statuses = filesystem(spark, path).listStatus(jpath(spark, path))
    return [s.getPath().getName() for s in statuses]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    if not filesystem(spark, src).rename(jpath(spark, src), jpath(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def mkdirs(spark: SparkSession, path: str) -> None:
    filesystem(spark, path).mkdirs(jpath(spark, path))


def delete_tree(spark: SparkSession, path: str) -> None:
    filesystem(spark, path).delete(jpath(spark, path), True)

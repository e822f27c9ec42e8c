"""Numbered output folders that are committed by Spark's `_SUCCESS` marker.

Tables that are appended to or replaced are kept as numbered folders
`<parent>/<prefix>=<000001>-<token>/`. A folder counts once Spark's job
commit has written its `_SUCCESS` file; a folder without it is an attempt that
failed part-way and is ignored by readers. A retry takes the same number with
a fresh token, so it never writes into, or removes, earlier output: the
newest complete folder wins. Listing goes through the Hadoop FileSystem of
the path, so the same code works on local disk, HDFS or an object store; a
session without a JVM (Spark Connect) can list local folders only.
"""

from __future__ import annotations

import glob
import os
import re
import uuid
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession

_NAME = re.compile(r"^(?P<prefix>[A-Za-z_]+)=(?P<seq>\d+)-(?P<token>[0-9a-f]+)$")


@dataclass(frozen=True, order=True)
class Folder:
    seq: int
    token: str
    path: str

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]


def _jvm_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem of `path`, or None when the session has no JVM (Spark Connect)."""
    try:
        context = spark.sparkContext
        jvm = context._jvm
    except Exception:
        return None
    if jvm is None:
        return None
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(context._jsc.hadoopConfiguration()), jpath


def _local(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme not in ("", "file"):
        raise RuntimeError(f"listing {path} needs a classic Spark session")
    return unquote(parsed.path) if parsed.scheme else path


def exists(spark: SparkSession, path: str) -> bool:
    found = _jvm_fs(spark, path)
    if found is None:
        return os.path.exists(_local(path))
    fs, jpath = found
    return bool(fs.exists(jpath))


def _success_folders(spark: SparkSession, pattern: str) -> list[tuple[str, str]]:
    found = _jvm_fs(spark, pattern)
    if found is None:
        return [(os.path.basename(os.path.dirname(p)), os.path.dirname(p)) for p in glob.glob(_local(pattern))]
    fs, jpattern = found
    return [(s.getPath().getParent().getName(), s.getPath().getParent().toString()) for s in fs.globStatus(jpattern) or []]


def committed(spark: SparkSession, parent: str, prefix: str) -> list[Folder]:
    """Complete numbered folders under `parent`, oldest first."""
    found = []
    for name, path in _success_folders(spark, f"{parent.rstrip('/')}/{prefix}=*/_SUCCESS"):
        match = _NAME.match(name)
        if match and match.group("prefix") == prefix:
            found.append(Folder(int(match.group("seq")), match.group("token"), path))
    return sorted(found)


def latest(spark: SparkSession, parent: str, prefix: str) -> Folder | None:
    done = committed(spark, parent, prefix)
    return done[-1] if done else None


def next_name(spark: SparkSession, parent: str, prefix: str, stem: str = "") -> tuple[int, str]:
    """Number and folder name of the next attempt: one past the newest complete folder.

    `stem` (hexadecimal digits) begins the folder's token. What it says about
    the content is committed together with the folder.
    """
    last = latest(spark, parent, prefix)
    seq = 1 if last is None else last.seq + 1
    return seq, f"{prefix}={seq:06d}-{stem}{uuid.uuid4().hex[:12]}"

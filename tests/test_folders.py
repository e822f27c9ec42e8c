"""Committed numbered folders: only folders with Spark's _SUCCESS marker count."""

from __future__ import annotations

import os

import pytest

from typewise.sources import folders


class NoJvmSession:
    """Stands in for a session without a JVM, such as a Spark Connect client."""

    @property
    def sparkContext(self):
        raise RuntimeError("no JVM")


def _folder(root, name, done=True):
    path = os.path.join(root, name)
    os.makedirs(path)
    if done:
        open(os.path.join(path, "_SUCCESS"), "w").close()
    return path


@pytest.mark.parametrize("session", ["jvm", "no-jvm"])
def test_committed_lists_complete_folders_in_order(spark, scratch, session):
    s = spark if session == "jvm" else NoJvmSession()
    _folder(scratch, "batch=000002-bbbb")
    _folder(scratch, "batch=000001-aaaa")
    _folder(scratch, "batch=000003-cccc", done=False)
    _folder(scratch, "other=000004-dddd")
    found = folders.committed(s, scratch, "batch")
    assert [(f.seq, f.token) for f in found] == [(1, "aaaa"), (2, "bbbb")]
    seq, name = folders.next_name(s, scratch, "batch")
    assert seq == 3 and name.startswith("batch=000003-")

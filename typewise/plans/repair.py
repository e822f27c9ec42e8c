"""Repairing a store after imports that lost lessons or ran twice."""

from __future__ import annotations

from pyspark.sql import DataFrame

from typewise import schemas
from typewise.operators.ingest import flatten_keystats, flatten_lessons
from typewise.operators.repair import lost_rows, without_repeats
from typewise.plans.reports import run_concurrently
from typewise.sources.store import KEYS, LESSONS, RawStore

OWNER = ("user_id",)


def repair_store(store: RawStore, exports: DataFrame, folder: str) -> RawStore:
    """Write the repaired lesson and key tables of `store` to the new folder `folder`; returns the store over them.

    Lessons and key rows that the exports have and the store lacks are restored; they have no row id, like all
    imported rows. Of repeated rows one stays. The old store is only read, so a run that stops changes
    nothing, and repairing a repaired store gives the same rows again.
    """
    lessons, keys = store.lessons(), store.keys()
    lost = lost_rows(exports, lessons, keys)
    restored = {
        LESSONS: (lessons, flatten_lessons(lost.where("no_lesson"), OWNER), schemas.LESSON_LOG),
        KEYS: (keys, flatten_keystats(lost.where("no_keys"), OWNER), schemas.KEY_LOG),
    }

    def write(name: str) -> str:
        stored, added, schema = restored[name]
        path = f"{folder.rstrip('/')}/{name}"
        without_repeats(stored.unionByName(schemas.conform_columns(added, schema))).write.parquet(path)
        return path

    lessons_path, keys_path = run_concurrently([lambda: write(LESSONS), lambda: write(KEYS)])
    return RawStore(store.spark, f"{folder.rstrip('/')}/store", [lessons_path], [keys_path])

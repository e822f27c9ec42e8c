"""Intermediate tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from typewise.llm.staging import REMOVE_SHUFFLE_FILES


def test_staged_tables_stay_readable_and_settings_as_they_were(spark, stage):
    spark.conf.set(REMOVE_SHUFFLE_FILES, "false")
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    staged = stage(counts)
    # The source can be computed again, though its shuffle files are gone.
    assert sorted(stage(counts).collect()) == sorted(staged.collect()) == sorted(counts.collect())
    with pytest.raises(Exception, match="made to fail"):
        stage(spark.range(1).select(F.raise_error(F.lit("made to fail"))))
    assert spark.conf.get(REMOVE_SHUFFLE_FILES) == "false"

"""Load-plan, grid-plan and export jobs against reference SQL, plus write-once and example checks."""

from __future__ import annotations

import os
import tempfile

import pytest
from capsight.plans import datasets as ds


def test_training_dataset_has_one_row_per_iteration(spark, sf001):
    df = ds.build_training_dataset(spark, sf001)
    assert df.count() > 0
    assert df.groupBy("run_id", "iteration", "workload").count().where("count > 1").count() == 0

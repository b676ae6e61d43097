"""Report generation: failures are recorded per report, ranges and id filters shape datasets."""

from __future__ import annotations

import datetime as dt
import os
from rxstar.plans import views
from tests.frames import table


def test_purge_defaults_to_the_whole_manifest(spark, data_root, scratch_dir):
    location = os.path.join(data_root, "sf0.01")
    kept = views.purge_reports(spark, location, output=scratch_dir).collect()
    assert all(r.generated_by_user_id != 13 for r in kept)
    refused = spark.read.parquet(os.path.join(scratch_dir, "refused_ids")).count()
    assert refused == len(kept)

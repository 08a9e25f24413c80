"""Jobs write what they leave out next to what they return."""

from __future__ import annotations

import glob
import os

from venuescope.plans import jobs
from venuescope.session import work_dir
from venuescope.sources.tables import Tables


def _written(spark, name):
    found = glob.glob(os.path.join(work_dir(spark), "tables", name, "*"))
    return spark.read.parquet(max(found, key=os.path.getmtime))


def test_every_page_fetch_is_used_or_explained(spark, odd_dir):
    used = jobs.postal_page_rows(spark, odd_dir).select("url").distinct().count()
    left_out = _written(spark, "postal_fetches_without_table")
    assert used and left_out.columns == ["page_id", "url", "http_status", "reason"]
    reasons = jobs.postal_page_quarantine(spark, odd_dir).filter("reason <> 'superseded'")
    assert left_out.select("page_id", "reason").exceptAll(reasons.select("page_id", "reason")).count() == 0
    assert left_out.count() == reasons.count() > 0


def test_unusable_responses_and_points_are_written_aside(spark, odd_dir):
    jobs.venues_from_responses(spark, odd_dir)
    assert _written(spark, "responses_left_out").count() == jobs.response_decode_quarantine(spark, odd_dir).count() > 0
    clean = jobs.postcode_points_clean(spark, odd_dir)
    left_out = _written(spark, "postcode_points_left_out")
    codes = clean.select("postal_code").union(left_out.filter("reason = 'conflict'").select("normalised_code")).distinct()
    usable = Tables(spark, odd_dir).postcode_points.count() - left_out.filter("reason <> 'conflict'").count()
    assert left_out.filter("reason is null").count() == 0 and clean.count() <= codes.count() <= usable

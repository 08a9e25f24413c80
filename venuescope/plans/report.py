"""The whole site-selection analysis as one run.

Starting from the stored postal pages, the postcode coordinates and the venue
version rows, one run builds the area directory, the current catalog, the
area-venue pairs, the segmentation, the competition tables, the three map
layers and the recommended sites.  Every output is written once below a fresh
run folder; later steps read the written files, so each stage's lineage is
cut and a lost executor only recomputes the stage it was working on.

The run returns a manifest with one row per written output: its name, format,
folder and row count.  The counts are computed by Spark over the written
files when the manifest is read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.plans import competition, pipeline, segments
from venuescope.sources import layers
from venuescope.sources.sinks import write_table
from venuescope.sources.tables import Tables
from venuescope.session import new_run_dir


@dataclass
class Report:
    """Written outputs of one run, in the order they were produced."""

    spark: SparkSession
    folder: str
    outputs: list[tuple[str, str, str]] = field(default_factory=list)

    def table(self, frame: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.folder, name)
        written = write_table(frame, name, path)
        self.outputs.append((name, "parquet", path))
        return written

    def layer(self, frame: DataFrame, name: str) -> None:
        path = os.path.join(self.folder, name)
        layers.write_layer(frame, path)
        self.outputs.append((name, "geojson", path))

    def manifest(self) -> DataFrame:
        """One row per output: position, output, format, path, rows."""
        parts = []
        for position, (name, fmt, path) in enumerate(self.outputs, start=1):
            scan = self.spark.read.parquet(path) if fmt == "parquet" else self.spark.read.text(path)
            parts.append(
                scan.agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(position).alias("position"),
                    F.lit(name).alias("output"),
                    F.lit(fmt).alias("format"),
                    F.lit(path).alias("path"),
                    "rows",
                )
            )
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result


def site_selection_report(t: Tables, folder: str | None = None, k: int = segments.CLUSTERS,
                          sites: int = competition.SITES) -> Report:
    """Run the analysis over the tables of ``t`` and write every output
    below ``folder`` (a fresh folder under the work folder by default)."""
    report = Report(t.spark, folder or new_run_dir(t.spark, "reports/site_selection"))

    directory = report.table(pipeline.directory(t), "areas")
    current = report.table(pipeline.current_venues(t), "venues_current")
    pairs = report.table(pipeline.search_pairs(directory, current), "area_venues")

    model = segments.fit_segments(pairs, k)
    report.table(model.profiles, "area_category_profiles")
    report.table(model.ranked, "area_top_categories")
    report.table(model.segmentation.labels, "kmeans_area_labels")
    segmented = report.table(segments.attach_segments(directory, model), "segments")

    competitors = report.table(competition.competitor_density(pairs), "competitor_density")
    restaurants = report.table(competition.restaurant_density(pairs), "restaurant_density")
    report.table(competition.competitor_areas(segmented, competitors), "competitor_areas")
    report.table(competition.competitors_by_cluster(segmented, competitors), "competitors_by_cluster")
    report.table(competition.site_recommendation(segmented, competitors, restaurants, sites),
                 "site_recommendation")

    report.layer(layers.area_point_layer(directory), "area_point_layer")
    cluster_layer = layers.cluster_point_layer(segmented, k)
    report.layer(cluster_layer, "cluster_point_layer")
    report.layer(layers.competitor_overlay_layer(cluster_layer, pairs), "competitor_overlay_layer")
    return report

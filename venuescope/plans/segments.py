"""Area segmentation: profile, rank and cluster area names by venue mix,
then attach the label and ranked categories to every directory row.

The pairs are read several times (vocabulary, profiles, features), so the
caller passes a written or cached table.  Only the vocabulary and the k-means
centres reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.operators.clustering import Segmentation, kmeans_segments
from venuescope.operators.profiles import (
    category_frequency,
    feature_vectors,
    top_n_per_group,
    top_n_wide,
    vocabulary,
)

# Number of clusters and of ranked categories per area.
CLUSTERS = 5
TOP_N = 10

SEGMENT_COLUMNS = (
    "postcode", "borough", "neighbourhood", "latitude", "longitude", "cluster_label",
    *[f"top_{r}" for r in range(1, TOP_N + 1)],
)


@dataclass
class SegmentModel:
    vocab: list[str]
    profiles: DataFrame
    ranked: DataFrame
    wide: DataFrame
    features: DataFrame
    segmentation: Segmentation


def fit_segments(pairs: DataFrame, k: int = CLUSTERS, n: int = TOP_N, key: str = "neighbourhood") -> SegmentModel:
    """Profiles, rankings, feature vectors and the clustering of ``pairs``."""
    vocab = vocabulary(pairs)
    profiles = category_frequency(pairs, key)
    ranked = top_n_per_group(profiles, vocab, n, key, names=pairs)
    wide = top_n_wide(ranked, n, key)
    features = feature_vectors(profiles, vocab, key, names=pairs)
    segmentation = kmeans_segments(features, k, key)
    return SegmentModel(vocab, profiles, ranked, wide, features, segmentation)


def attach_segments(directory: DataFrame, model: SegmentModel, key: str = "neighbourhood",
                    n: int = TOP_N) -> DataFrame:
    """Every directory row with its name's cluster label and top-n columns
    (nulls for names without pairs)."""
    labels = model.segmentation.labels.select(key, "cluster_label")
    joined = directory.join(labels, key, "left").join(model.wide, key, "left")
    tops = [f"top_{r}" for r in range(1, n + 1)]
    return joined.select("postcode", "borough", "neighbourhood", "latitude", "longitude", "cluster_label", *tops)


def cluster_members(segments: DataFrame, label: int = 0, n: int = TOP_N) -> DataFrame:
    """Rows of one cluster: neighbourhood, cluster_label, top_1 .. top_n."""
    tops = [f"top_{r}" for r in range(1, n + 1)]
    return segments.filter(F.col("cluster_label") == label).select("neighbourhood", "cluster_label", *tops)

"""Cluster colours for map layers.

``cluster_palette(k)`` spaces ``k`` colours evenly along a rainbow scale of
256 steps running from violet to red.  Step ``s`` (0 to 255) with
``x = s / 255`` has red ``|2x - 0.5|``, green ``sin(pi x)`` and blue
``cos(pi x / 2)``, each clipped to [0, 1], scaled to 255 and rounded.  A
cluster label ``l`` takes entry ``(l - 1) mod k``, so label 0 gets the last
(red) colour and label 1 the first (violet).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Colour of markers that have no cluster.
NO_CLUSTER_COLOUR = "#808080"


def _rainbow_step(step: int) -> str:
    x = step / 255.0
    channels = (abs(2.0 * x - 0.5), math.sin(math.pi * x), math.cos(math.pi * x / 2.0))
    clipped = [min(1.0, max(0.0, c)) for c in channels]
    return "#" + "".join(f"{round(c * 255):02x}" for c in clipped)


def cluster_palette(k: int) -> list[str]:
    """``k`` hex colours evenly spaced along the rainbow scale."""
    if k <= 0:
        return []
    if k == 1:
        return [_rainbow_step(0)]
    return [_rainbow_step(min(255, math.floor(256 * i / (k - 1)))) for i in range(k)]


def cluster_colour(label: Column | str, k: int) -> Column:
    """Colour of a cluster label: palette entry ``(label - 1) mod k``; grey
    when the label is null."""
    label = F.col(label) if isinstance(label, str) else label
    palette = F.array(*[F.lit(c) for c in cluster_palette(k)])
    return F.coalesce(F.get(palette, F.pmod(label - 1, F.lit(k))), F.lit(NO_CLUSTER_COLOUR))

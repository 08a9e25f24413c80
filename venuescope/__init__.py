"""Location analytics and site selection on Spark.

The package turns stored postal-code pages, a coordinates file, a gazetteer,
stored venue-search responses and a venue catalog into clean area and venue
tables; pairs each area with the venues within a radius; profiles, ranks and
clusters areas by venue mix; measures competition; recommends sites; and
exports GeoJSON layers.  Every step is a DataFrame transformation so that the
work is partitioned and shuffled by Spark.

Subpackages:

* ``sources``   - declared-schema readers, HTML table extraction, JSON
                  response decoding, the venue catalog merge, the gazetteer
                  and the GeoJSON / table sinks.
* ``functions`` - column expressions (great-circle distance, text rules,
                  ordinal labels, colour palette, GeoJSON features).
* ``operators`` - reusable DataFrame operators (radius join, grouping and
                  profiles, ranking, k-means segmentation).
* ``plans``     - the end-to-end analyses, each a function of
                  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the maintenance jobs.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

__all__ = ["__version__"]

__version__ = "0.1.0"

# Functions that run on workers travel with their code, so that workers need
# no installed copy of the package.
register_pickle_by_value(sys.modules[__name__])

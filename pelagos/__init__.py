"""Spark-native marine species atlas.

Species occurrence records are binned into 0.1 degree cells and joined to a
monthly sea-surface-temperature (SST) field built from daily grid tiles. The
package turns those raw tables into per-species footprints, temperature
series, thermal niches, published documents and Web Mercator map tiles.

Layout:

* ``functions``  -- Column expressions (rounding, cell keys, lenient parsing).
* ``sources``    -- declared-schema readers for the landed tables.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- composed jobs and named reports over a tables folder.
* ``streaming``  -- incremental and Structured Streaming maintenance jobs.
* ``sinks``      -- document and image writers.
"""

from pelagos.params import AtlasParams

__all__ = ["AtlasParams"]

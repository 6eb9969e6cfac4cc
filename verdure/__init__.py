"""verdure: vegetation monitoring from open satellite imagery on Apache Spark.

The library turns Landsat-7, Landsat-8 and Sentinel-2 scene catalogs, object
listings and per-pixel band counts into cloud-masked Enhanced Vegetation Index
(EVI) rasters.  Every stage is a function from DataFrames to DataFrames, so
Catalyst plans the whole chain and nothing passes through the driver:

* ``plans.define``   - which unprocessed scenes cover my fields in a date range
* ``plans.validate`` - which of those scenes have all their bands and metadata
* ``plans.download`` - which files go where, and did they all arrive
* ``plans.process``  - cloud masks, EVI, reprojection, tiles, overviews, stats

``streaming`` runs scene selection and completeness checks incrementally.
"""

__version__ = "0.1.0"

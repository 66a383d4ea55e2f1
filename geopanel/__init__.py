"""geopanel: place-by-day activity panels on Spark.

The library counts complaint records and film-permit street closures near
each tax block on each day.  It stages paged feed data, builds a street
intersection gazetteer from a street network, geocodes free-text parking
segments, expands permit intervals into days, joins points to nearby block
polygons with a grid-partitioned distance join and densifies the result into
a block-by-day panel.  Every step is a function from DataFrames to
DataFrames, so Catalyst plans the whole job and nothing passes through the
Spark driver.
"""

from geopanel.config import PanelParams

__all__ = ["PanelParams"]

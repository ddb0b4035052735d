"""poiweave: point-of-interest integration as Spark DataFrame jobs.

Feeds (transit, OpenStreetMap, tourism syndication exports, landed API pages,
catalog sidecars) are mapped to one feature table, normalised, conflated,
checked against rule tables and published per layer.  Every operator is a
plain function from DataFrames to DataFrames so that jobs compose with
``DataFrame.transform`` and Catalyst plans them as a whole.
"""

__version__ = "0.1.0"

"""DataFrame-in, DataFrame-out operators: admission, attributes, OSM tags, joins, aggregations, checks."""

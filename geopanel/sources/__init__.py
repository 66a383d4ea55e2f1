"""Sources and sinks: the paged feed reader, staged tables, GeoJSON and CSV
output and stage-once materialization."""

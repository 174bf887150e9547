"""Sources and sinks: trusted tables, staged archives and the lake layout."""

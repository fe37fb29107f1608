"""Input tables, result sinks and external sources."""

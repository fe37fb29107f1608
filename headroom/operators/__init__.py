"""Generic DataFrame operators: temporal joins, top-1 selection, merges, distributions."""

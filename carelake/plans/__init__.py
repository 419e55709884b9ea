"""Jobs: read the tables of a folder, run operators, write versioned results."""

"""Table-level jobs over DataFrames.  Each function takes and returns
DataFrames and adds no action of its own, so Catalyst sees one plan."""

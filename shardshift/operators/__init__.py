"""DataFrame operators: slicing, constraints, verification, versions, layout, stats, lineage."""

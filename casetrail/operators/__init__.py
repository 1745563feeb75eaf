"""Layer operators: silver parsing, rules, dimensions, lifecycle, mart, quality, catalog, names."""

"""Table operators: parsing, grouping, ranking and statistics."""

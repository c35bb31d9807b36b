"""Table-level operators: grouping, joins, windows and grouped solvers."""

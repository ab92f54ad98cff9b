"""Jobs: compositions of sources, operators and functions, one per question."""

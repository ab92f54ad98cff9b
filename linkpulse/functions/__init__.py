"""Column-level building blocks: JSON field checks, times and ordered folds."""

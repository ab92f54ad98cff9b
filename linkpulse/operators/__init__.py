"""DataFrame operators: window assignment, ordered folds and ordered scans."""

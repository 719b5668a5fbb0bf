"""Event operators over DataFrames: ordered scans, sessions, patterns, running folds and routing."""

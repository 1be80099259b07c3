"""DataFrame-to-DataFrame operators: normalization, rules and findings analytics."""

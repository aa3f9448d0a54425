"""Generic DataFrame operators: latest row per key, window join, as-of sides, checks."""

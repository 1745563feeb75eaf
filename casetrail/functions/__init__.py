"""Column expressions and small building blocks: dates, statistics, keys, pair counting."""

"""Column expressions built from native Spark functions, with no per-row Python calls."""

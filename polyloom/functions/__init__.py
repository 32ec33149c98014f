"""Column expressions built only from native Spark functions, so no Python runs on executors."""

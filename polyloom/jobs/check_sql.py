"""DuckDB SQL helper shared by the job packages' ``check_sql`` modules."""


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage, truncated to three decimals and then rounded half up to two.

    The result is null when ``denominator`` is zero.
    """
    return f"((100000::HUGEINT * ({numerator}) // nullif({denominator}, 0))::INT * 0.001)::DECIMAL(5, 2)"

"""Reference SQL fragments, written for DuckDB, shared by the jobs' reference queries."""


def day_sql(col: str) -> str:
    """DuckDB text for the day given by the first 10 characters of ``col``."""
    s = f"substr({col}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)")


def grid_sql(path: str = "path", row: str = "row") -> str:
    return f"(lpad(CAST({path} AS VARCHAR), 3, '0') || lpad(CAST({row} AS VARCHAR), 3, '0'))"


def file_name_sql(col: str) -> str:
    return f"regexp_extract({col}, '[^/]*$')"


def trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"

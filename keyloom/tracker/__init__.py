"""Data jobs for a video tracker, built from the library's operators.

Every job takes a SparkSession and the directory of the tracker's Parquet files, and returns a
DataFrame. Jobs that write use a new warehouse in the session's shared directory and return the
data read back from it; the input files are never modified.

Where a job can be expressed in SQL, ``sql/<job>.sql`` holds a DuckDB reference query. The tests
compare the two results.
"""

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Load the available DuckDB reference queries, keyed by job name."""
    files = resources.files(__name__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files, key=lambda file: file.name)
    }

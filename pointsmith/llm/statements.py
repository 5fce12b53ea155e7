"""Reference SQL for the corpus reports, in DuckDB's dialect, used by the tests to verify them."""

from pathlib import Path

JACCARD_COMPONENTS = (
    Path(__file__).parent / "sql" / "jaccard_components.sql"
).read_text("utf-8")

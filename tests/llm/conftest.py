import pytest
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block document member row size copies copy cluster spans n_words n_tokens kept sketch words lines home position "
    "group origin target rate example leader ids _digest phrase count items hash window start width tree leaf digest"
).split()


@pytest.fixture
def documents(frame):
    """Build documents from texts or ``(id, text, source)`` tuples, adding columns that expose name collisions."""

    def make_documents(rows):
        rows = [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ]
        df = frame("doc_id bigint, text string, source string", rows).repartition(3)
        return df.withColumns(
            {name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
        )

    return make_documents

import pytest
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts (or (doc_id, text[, source]) tuples), with clashing extra columns."""
    def build(*rows):
        full = []
        for i, row in enumerate(rows):
            row = row if isinstance(row, tuple) else (i, row)
            source = row[2] if len(row) > 2 else "web"
            full.append((row[0], row[1], "en", source, len(row[1] or "")))
        df = spark.createDataFrame(full, DOCS)
        return df.withColumns({"n": F.lit("x"), "row": F.lit(1), "key": F.lit(None).cast("string"), "size": F.lit("y"),
                               "words": F.lit(0), "h": F.lit("z")})
    return build

import random

import pytest


@pytest.fixture()
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) rows, with further columns whose names operators use inside."""
    def build(rows):
        return spark.createDataFrame([(i, t, "en", "site", -1, -2, "r", None) for i, t in rows], "doc_id long, text string, lang string, source string,"
                                     " set_id long, sorted_range int, replaced string, row_id long")
    return build

import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def table(spark):
    """Small tables: ``table("id long, text string", (1, "a"), ...)``."""
    return lambda schema, *rows: spark.createDataFrame(list(rows), schema)

from collections.abc import Iterator

import pytest

from citeweave.llm.tables import BROADCAST_ROWS_KEY
from tests.support import LOW_THRESHOLD_SETTINGS, session_settings


@pytest.fixture
def cluster_paths(spark) -> Iterator[None]:
    """Force salted shuffle joins instead of broadcast joins, and many Arrow batches per task."""
    overrides = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        BROADCAST_ROWS_KEY: "-1",
    }
    with session_settings(spark, LOW_THRESHOLD_SETTINGS | overrides):
        yield

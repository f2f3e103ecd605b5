"""Small corpus fixtures. All text in these tests is synthetic."""

import pytest

from tests.llm.helpers import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_documents(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])

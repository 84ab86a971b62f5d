import pytest

from skillgauge.llm.session import ready


@pytest.fixture(autouse=True)
def _ready(spark):
    ready(spark)

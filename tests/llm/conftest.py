"""Check every corpus test's query plans for cross joins and single-partition windows."""

import pytest


@pytest.fixture(autouse=True)
def only_scalable_plans(request):
    if "spark" in request.fixturenames:
        request.getfixturevalue("scalable_plans")

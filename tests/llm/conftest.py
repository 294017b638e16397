from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest


@pytest.fixture(scope="module")
def side_by_side(request, spark):
    """Run the selected ``case`` functions concurrently, since one alone leaves most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    executor = ThreadPoolExecutor(5)
    cases = (item.callspec.params["case"] for item in selected_items)
    yield {case: executor.submit(case, spark) for case in cases}
    executor.shutdown(cancel_futures=True)

"""Each deterministic job equals its DuckDB reference query on the small and the odd tables."""

from __future__ import annotations

import pytest

from partlife import jobs
from partlife.plans.oracles import ORACLES
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, which, name):
    source = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, source), source, ORACLES[name])

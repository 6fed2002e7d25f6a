"""Monthly users kept by differences, batch by batch, against the count over all sessions."""

from __future__ import annotations

import random
from splitscope.operators import usage
from splitscope.plans.usage_jobs import FIRST_MIDNIGHT_DAY, LAST_MIDNIGHT_DAY
from splitscope.schemas import SESSIONS


def test_new_midnights_of_a_user(spark):
    runs = lambda rows: spark.createDataFrame(rows, "projectId string, userId string, a long, b long")
    spans = runs([("p", "u", 5, 20), ("p", "u", 8, 25), ("p", "u", 40, 41), ("p", "v", 1, 3), ("q", "u", 2, 2)])
    known = runs([("p", "u", 3, 6), ("p", "u", 10, 12), ("p", "u", 26, 30), ("p", "v", 1, 9)])
    found = {tuple(r) for r in usage.newly_active(spans, known).select("projectId", "userId", "a", "b").collect()}
    assert found == {("p", "u", 7, 9), ("p", "u", 13, 25), ("p", "u", 40, 41), ("q", "u", 2, 2)}

"""The reports return the rows that a plain row-by-row version finds, in the
order of their sort columns."""

from __future__ import annotations

import pandas as pd
import pytest

import larder.queries as queries
from tests import plain
from tests.compare import frames_match

#: Columns that each report is sorted by.
SORTED_BY = {"nearest_supplier_report": [2, 1], "nearest_supplier_report_unrounded": [2, 1], "preference_recipe_report": [1],
             "top_orders_report": [1, 0], "top_orders_report_by_part_key": [1, 0], "top_orders_report_complete_only": [1, 0]}


@pytest.mark.parametrize("name", sorted(plain.REPORTS))
@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_report_matches_plain_version(spark, request, scale, name):
    root = request.getfixturevalue(scale)
    got = queries.__dict__[name](spark, root)
    found, want = [tuple(r) for r in got.collect()], plain.REPORTS[name](root)
    frame = lambda rows: pd.DataFrame(rows, columns=got.columns, dtype=object)
    ok, message = frames_match(frame(found), frame(want))
    assert ok, message
    keys = SORTED_BY.get(name, [])
    assert [[r[k] for k in keys] for r in found] == [[r[k] for k in keys] for r in want] or not keys

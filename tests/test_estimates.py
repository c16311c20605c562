"""Compare approximate aggregation jobs with exact counts."""

from __future__ import annotations

import numpy as np
import pytest
from landbase.plans import editions
from tests.support.compare import query, rows


@pytest.mark.parametrize("zone", ["awkward_zone", "large_zone"])
def test_approx_holding_counts_are_within_tolerance_at_every_cube_level(
    request, spark, zone
):
    data_dir = request.getfixturevalue(zone)
    exact_counts_sql = """
        SELECT ['municipality_edition', 'municipality', 'edition', 'all'][grouping(concelho_1, edition) + 1],
               concelho_1, edition, count(*), count(DISTINCT decnif_num)
        FROM past_parcels
        WHERE decnif_num IS NOT NULL
        GROUP BY CUBE (concelho_1, edition)"""
    exact = {row[:4]: row[4] for row in rows(query(data_dir, exact_counts_sql))}
    estimated = {
        row[:4]: row[4]
        for row in rows(editions.approx_holdings_by_territory(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=2)

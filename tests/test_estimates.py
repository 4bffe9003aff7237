"""Sketch-based estimates stay inside their error bands."""

import pytest

from mergewatch import jobs
from mergewatch.operators import reviews

from oracle import duckdb_rows


def _by_key(rows):
    return {r[0]: r[1] for r in rows}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_turnaround_percentiles_are_percentiles(spark, tables, which):
    folder = tables[which]
    got = {r.repo_id: r for r in jobs.review_turnaround_by_repo(spark, folder).collect()}
    _, lists = duckdb_rows(folder, reviews.TURNAROUND_HOURS_SQL)
    lists = _by_key(lists)
    assert got.keys() == lists.keys()
    for repo, hours in lists.items():
        row = got[repo]
        assert row.prs == len(hours)
        for q, v in ((0.5, row.median_hours), (0.9, row.p90_hours)):
            below = sum(h <= v + 1e-9 for h in hours) / len(hours)
            above = sum(h >= v - 1e-9 for h in hours) / len(hours)
            assert below >= q - 0.01 and above >= 1 - q - 0.01, (repo, q, v)

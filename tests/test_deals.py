"""Patents followed through deals, against plain replays of all deals and direct counts."""

from __future__ import annotations

import brute_force as ref
import pytest
from compare import duckdb_rows

from patlink.operators.ownership import last_deals

SCALES = ["odd", "sf0.001"]


def usable(tables: str) -> list[tuple]:
    """(patent_id, assignee_name, year, people) of the patent rows with an id and a year."""
    _, rows = duckdb_rows(tables, "SELECT patent_id, assignee_name, patent_year, inventor_ids FROM patents")
    return [(p, name, ref.typed_year(year), {x for x in people or () if x is not None})
            for p, name, year, people in rows if p and p.strip(" ") and ref.typed_year(year) is not None]


def keys(tables: str, table: str, column: str) -> dict:
    return {name: key for name, (key, _) in ref.keyed(tables, table, column).items()}


def test_long_chains_of_deals(spark):
    count = 70
    rows = [(i, (i // 3, i), 2000, f"c{i + 1:03}", f"c{i:03}") for i in range(count)] + [(900, (0, 900), 2000, "c000", "x")]
    deals = spark.createDataFrame(rows, "row_id long, at struct<day:int,row:long>, year int, buyer string, target string")
    found = {r.row_id: (r.last_row_id, r.n_deals, r.owner) for r in last_deals(deals).collect()}
    expected = {i: (count - 1, count - i, f"c{count:03}") for i in range(count)}
    # The last row's deal is of the first day but entered later, so the company it buys for was sold before.
    assert found == expected | {900: (900, 1, "c000")}

"""Master records against a plain merge of the clusters, on the dirty tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tapline.plans import breweries, silver
from tapline.sources.tables import read_published


@pytest.fixture(scope="module")
def merged(spark, odd_dir, tmp_path_factory):
    current = breweries.settled_breweries(silver.landing_table(spark, odd_dir)).checkpoint()
    components = breweries.linked_places(current).checkpoint()
    path = f"{tmp_path_factory.mktemp('places')}/members"
    return current.collect(), components.collect(), breweries.merge_places(current, components, path).collect(), path


def test_masters_equal_a_plain_merge(merged):
    current, components, masters, _ = merged
    place = {r.vertex: r.component for r in components}
    members = defaultdict(list)
    for row in current:
        members[place.get(row.id, row.id)].append(row)
    assert len(masters) == len(members) < len(current)
    text = lambda v: v is not None and v.strip() != ""
    for master in masters:
        rows = sorted(members[master.master_id], key=lambda r: (-r.fetched_at.timestamp(), r.id))
        assert (master.survivor_id, master.members) == (rows[0].id, len(rows))
        assert master.master_id == min(r.id for r in rows)
        assert (master.name, master.country, repr(master.latitude)) == (rows[0].name, rows[0].country, repr(rows[0].latitude))
        for field in ("phone", "website_url"):
            assert master[field] == next((r[field] for r in rows if text(r[field])), None)


def test_every_id_leads_to_its_master(spark, merged):
    current, _, masters, path = merged
    leads = read_published(spark, path, spark.createDataFrame([], "id string, master_id string").schema).collect()
    assert sorted(r.id for r in leads) == sorted(r.id for r in current)
    assert {r.master_id for r in leads} == {r.master_id for r in masters}

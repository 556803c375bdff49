import json
import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from swipeworks import schemas
from swipeworks.jobs import card_documents, lookups, poi_documents
from swipeworks.plans import defaults
from swipeworks.plans.documents import export_cards_json
from swipeworks.plans.questions import (
    cards_visiting_both_documents,
    cards_visiting_both_from_lookup,
)
from swipeworks.plans.questions_sql import CARDS_VISITING_BOTH
from swipeworks.reports import two_pois
from swipeworks.sources.extracts import read_extract
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    physical_plan,
    rows,
    values,
)


@pytest.fixture
def read(spark, odd_dir):
    return lambda name: read_extract(spark, odd_dir, name)


def test_hot_card_is_stored_in_consecutive_bounded_chunks(read, warehouse, cramped):
    card_documents.build_card_documents(read("swipes"), warehouse)
    chunks = warehouse.cards.read().filter("card_id = 'staff'")
    total = read("swipes").filter("card_id = 'staff'").count()
    expected = [(start, min(20, total - start), total) for start in range(0, total, 20)]
    assert rows(chunks, "first_position", "size(swipes)", "entry_count") == expected


def test_nested_and_flat_two_poi_results_match(read, warehouse, either_route):
    card_documents.build_card_documents(read("swipes"), warehouse)
    columns = ["card_id", *schemas.CARD_ENTRY.names]
    for poi_a, poi_b in [(defaults.CASTLE, defaults.BASILICA), ("🎠", "🎠")]:
        nested = two_pois.chunks_visiting_both(warehouse.cards.read(), poi_a, poi_b)
        flat = rows(
            two_pois.swipes_visiting_both(read("swipes"), poi_b, poi_a), *columns
        )
        assert flat
        assert rows(card_documents.card_entries(nested), *columns) == flat


def test_exploded_two_poi_documents_match_reference_sql(spark, odd_dir):
    nested = cards_visiting_both_documents(
        spark, odd_dir, defaults.BASILICA, defaults.RIVER_TOUR
    )
    entries = nested.selectExpr("card_id", "posexplode(swipes) AS (position, entry)")
    flat = entries.select("card_id", "position", "entry.*")
    assert_matches_sql(flat, odd_dir, CARDS_VISITING_BOTH)


def test_merge_is_idempotent_and_preserves_empty_documents(
    read, warehouse, either_route
):
    updates = read("swipe_updates").filter("card_id <> 'C1'")
    warehouse.cards.replace(card_documents.to_card_chunks(read("card_docs")))
    card_documents.merge_card_documents(updates, warehouse)
    after_first_merge = rows(card_documents.card_entries(warehouse.cards.read()))
    card_documents.merge_card_documents(updates, warehouse)
    assert (
        rows(card_documents.card_entries(warehouse.cards.read())) == after_first_merge
    )
    empty_document = warehouse.cards.read().filter("card_id = 'C1'")
    assert rows(empty_document, "swipes", "entry_count") == [(None, 0)]


def test_merging_one_card_writes_only_its_document(read, warehouse):
    warehouse.cards.replace(card_documents.to_card_chunks(read("card_docs")))
    stamp_before = warehouse.cards.stamp()
    mtimes_before = get_file_mtimes(warehouse.cards.folders())
    card_documents.merge_card_documents(
        read("swipe_updates").filter("card_id = 'staff'"), warehouse
    )
    assert set(values(warehouse.cards.rows_changed_since(stamp_before), "card_id")) == {
        "staff"
    }
    assert mtimes_before.items() < get_file_mtimes(warehouse.cards.folders()).items()
    merged = rows(card_documents.card_entries(warehouse.cards.read()))
    warehouse.cards.compact()
    assert rows(card_documents.card_entries(warehouse.cards.read())) == merged


def test_lookup_query_does_not_shuffle_documents(spark, odd_dir, cramped):
    plan = physical_plan(cards_visiting_both_from_lookup(spark, odd_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert shuffle_inputs and not any("swipes" in columns for columns in shuffle_inputs)


def test_only_large_poi_documents_are_chunked(read, cramped):
    documents = poi_documents.poi_documents(read("swipes"))
    sizes = rows(documents, "entry_count", "size(swipes)")
    assert max(total for total, _ in sizes) > 60
    assert all(
        chunk_size == total if total <= 20 else chunk_size < 40
        for total, chunk_size in sizes
    )


def test_rebuilding_poi_year_does_not_rewrite_other_partitions(read, warehouse):
    poi_documents.initialize_poi_table(read("poi_docs"), warehouse)
    assert warehouse.pois.read().count() == read("poi_docs").count()
    mtimes_before = get_file_mtimes(warehouse.pois.folders([2014, 2016]))
    swipes = read("swipes").filter("source_year <> 2017")
    poi_documents.build_poi_documents(swipes, warehouse, [2017])
    assert warehouse.pois.read([2017]).isEmpty()
    assert get_file_mtimes(warehouse.pois.folders([2014, 2016])) == mtimes_before


def test_creating_and_dropping_lookups_is_idempotent(read, warehouse):
    snapshots = []
    for _ in range(2):
        lookups.create_poi_day_lookup(read("poi_docs"), warehouse)
        lookups.create_poi_card_lookup(
            read("card_docs"), warehouse, [defaults.CASTLE, ""]
        )
        snapshots.append(
            (rows(warehouse.poi_days.read()), rows(warehouse.poi_cards.read()))
        )
    assert snapshots[0] == snapshots[1]
    assert set(values(warehouse.poi_cards.read(), "poi_name")) == {defaults.CASTLE, ""}
    for _ in range(2):
        lookups.drop_poi_day_lookup(warehouse)
        lookups.drop_poi_card_lookup(warehouse)
    assert not warehouse.poi_days.exists() and not warehouse.poi_cards.exists()


def test_partial_card_lookup_raises_on_unindexed_poi(read, warehouse):
    lookups.create_poi_card_lookup(read("card_docs"), warehouse, [defaults.CASTLE])
    assert "staff" in values(
        lookups.find_cards_at_all_pois(warehouse, [defaults.CASTLE]), "card_id"
    )
    with pytest.raises(LookupError, match=defaults.TOWER):
        lookups.find_cards_at_all_pois(warehouse, [defaults.CASTLE, defaults.TOWER])


def test_exported_json_matches_source_documents(spark, odd_dir):
    exported = export_cards_json(spark, odd_dir).collect()
    cards = {
        c["card_id"]: c
        for c in pq.read_table(f"{odd_dir}/card_docs.parquet").to_pylist()
    }
    assert sorted(row.card_id for row in exported) == sorted(cards)
    for row in exported:
        card = cards[row.card_id]
        document = dict(zip(schemas.CARD_JSON.names, card.values(), strict=True))
        assert json.loads(row.json) == json.loads(
            json.dumps(document, default=date.isoformat)
        )
        assert (row.card_type, row.card_activation) == (
            card["card_type"],
            card["card_activation"],
        )
        assert row.entry_count == (
            None if card["swipes"] is None else len(card["swipes"])
        )

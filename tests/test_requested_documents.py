"""Tests for answering batches of two-POI requests directly from card documents."""

from swipeworks import schemas
from swipeworks.jobs.card_documents import card_documents
from swipeworks.reports import requests
from swipeworks.sources.scratch import materialize
from tests.support import make_frame, rows, swipe, swipes_frame
from tests.task_sizes import count_shuffles


def test_document_query_matches_flat_query_without_shuffle(spark):
    simultaneous = [swipe(card, poi) for card in "AB" for poi in ("Arena", "Tower")]
    later = [swipe(card, "Tower", time="11:00:00") for card in "BC"]
    swipes = swipes_frame(
        spark, [*simultaneous, *later, swipe("C", "Arena"), swipe("C", None)]
    )
    poi_pairs = [
        ("Arena", "Tower"),
        ("Tower", "Tower"),
        ("Arena", "Kiosk"),
        ("Arena", None),
    ]
    records = [
        {"request_id": n, "question": "both", "poi_name": a, "other_poi_name": b}
        for n, (a, b) in enumerate(poi_pairs)
    ]
    requests_df = make_frame(spark, schemas.REPORT_REQUESTS, records)
    doc_result = requests.answer_visiting_both_from_documents(
        requests_df, materialize(card_documents(swipes))
    )
    assert count_shuffles(doc_result) == 0
    for result in (doc_result, requests.answer_visiting_both(requests_df, swipes)):
        assert rows(result, "request_id", "card_id") == [(0, "B"), (0, "C"), (1, "B")]

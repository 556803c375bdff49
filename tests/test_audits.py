from datetime import date

from swipeworks.reports import audits
from tests.support import rows, swipe, swipes_frame


def test_name_variants_map_to_most_frequent_spelling(spark):
    canonical = "Große Öde"
    variants = ["GROSSE ÖDE", "GroßeÖde", " große öde ", "Große Öde", "Grosse Ode"]
    names = [canonical, canonical, *variants, "Große Öde 2", "", " ", None]
    result = audits.find_poi_name_variants(
        swipes_frame(spark, [swipe("1", name) for name in names])
    )
    assert rows(result) == sorted(
        [(" ", "", 1), *((name, canonical, 1) for name in variants)]
    )


def test_reader_outage_is_reported_only_while_poi_is_active(spark):
    days_by_device = {"north": [1, 2, 3, 4, 20], "south": [1, 4, 20]}
    records = [
        swipe("1", "Arena", f"2016-08-{day:02}", poi_device=device)
        for device, active_days in days_by_device.items()
        for day in 10 * active_days
    ]
    assert rows(audits.find_reader_outages(swipes_frame(spark, records))) == [
        ("Arena", "south", date(2016, 8, 2), date(2016, 8, 3), 20, 7.5)
    ]

"""Small, low-cardinality tables with frequent ties, duplicates, nulls and boundary values.

All data is synthetic, including the deliberately malformed CSV lines.
"""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from swipeworks.plans import defaults
from tests.support import format_time

QUERIED_POIS = [
    defaults.AMPHITHEATRE,
    defaults.BASILICA,
    defaults.CASTLE,
    defaults.LANTERN_HOUSE,
    defaults.RIVER_TOUR,
    defaults.TOWER,
]
# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
POIS = 3 * QUERIED_POIS + [
    "",
    " ",
    "MossCastle",
    'The "Red", Hall\\',
    "a > b",
    "～",
    "🎠",
    None,
]
CARDS = ["", "7", "007", "staff", "STAFF", "～", "🎠"] + [f"C{i}" for i in range(70)]
DAYS = [
    date.fromisoformat(day)
    for day in """2000-01-01 2013-12-31 2014-01-01 2014-02-26 2015-07-01 2015-07-31 2015-12-31
                  2016-01-01 2016-02-29 2016-03-27 2016-08-09 2016-08-09 2016-08-10 2016-08-18
                  2018-12-20 2019-05-05 2020-07-15 2020-12-31 2031-07-09""".split()
]
TIMES = """00:00:00 00:00:29 00:59:59 02:30:00 09:05:00 09:05:00 09:05:30 09:05:31 09:06:00 09:06:01
           10:05:00 12:05:00 12:05:01 23:00:00 23:59:59 090500 9:05:00 09:05 24:00:00""".split()
TIMES += ["", " 09:05:00"]
PROFILES = ["pass-24h", "48 hours", "family, 72h", "until-2024-72h"]
BAD_PROFILES = ["", "annual", "２４h"]
BAD_DATES = [
    "",
    "31-02-16",
    "2016-08-09",
    "1-1-16",
    "09-08-16 ",
    "01-01-0000",
    "０９-08-16",
]
BAD_LINES = [
    "",
    "   ",
    "\t",
    "day,time",
    '09-08-16,10:00:00,"a,b,c,d,e,f,24"',
    7 * ",",
    8 * ",",
]


def build(seed=1):
    rng = Random(seed)
    swipes = [_make_swipe(rng) for _ in range(700)]
    swipes += (
        _make_skewed_swipes(rng)
        + _make_text_key_collisions(rng)
        + _make_boundary_swipes(rng)
    )
    rng.shuffle(swipes)
    updates = [
        record | {"update_id": i, "batch_no": rng.randint(1, 3)}
        for i, record in enumerate(_make_swipe_updates(rng, swipes))
    ]
    return {
        "swipes": [record | {"seq": 3 * i - 50} for i, record in enumerate(swipes)],
        "swipe_updates": updates + rng.sample(updates, 40),
        "swipe_lines": _make_csv_lines(rng, swipes),
        "card_docs": [_make_card_document(rng, card) for card in CARDS[:60]],
        "poi_docs": [_make_poi_document(rng, doc_id) for doc_id in range(80)],
        "report_requests": [_make_request(rng, request_id) for request_id in range(90)],
    }


def _make_swipe(rng, **overrides):
    return {
        "source_year": rng.choice([2014, 2016, 2016, 2017, 2020, 2021]),
        "card_id": rng.choice(CARDS),
        "card_type": rng.choice(["24", "48", "72", "96"]),
        "card_activation": rng.choice([*DAYS, None]),
        "poi_name": rng.choice(POIS),
        "poi_device": rng.choice(["1", "1", "", None]),
        "swipe_date": rng.choice(DAYS),
        "swipe_time": rng.choice(TIMES),
    } | overrides


def _make_skewed_swipes(rng):
    day = date(2016, 8, 9)
    hot_card = [_make_swipe(rng, card_id="staff") for _ in range(250)]
    hot_card_day = [_make_swipe(rng, card_id="7", swipe_date=day) for _ in range(120)]
    duplicates = 60 * [
        _make_swipe(rng, poi_name=defaults.CASTLE, swipe_time="09:05:00")
    ]
    bursts = [
        _make_swipe(rng, card_id=card, poi_name=poi, poi_device="1", swipe_date=day)
        | {"swipe_time": format_time(40_000 + rng.randrange(70))}
        for poi in QUERIED_POIS[:5]
        for card in rng.sample(CARDS, 35)
    ]
    new_card_swipes = [
        _make_swipe(rng, card_id=f"N{i % 12}", swipe_date=rng.choice(DAYS[-4:]))
        for i in range(40)
    ]
    return hot_card + hot_card_day + duplicates + bursts + new_card_swipes


def _make_text_key_collisions(rng):
    return [
        _make_swipe(
            rng,
            source_year=year,
            swipe_date=date(2016, 8, 9),
            card_id=card,
            swipe_time=time,
        )
        for year in (2014, 2020)
        for card, time in [("K", "1_20160809_2"), ("K_20160809_1", "2")]
    ]


def _make_boundary_swipes(rng):
    """Generate swipes just below, at and just above each time limit, starting on New Year's Eve."""

    def make_swipe_at(offset_seconds, card, poi):
        timestamp = datetime(2017, 12, 31, 23, 59, 59) + timedelta(
            seconds=offset_seconds
        )
        time_fields = {
            "swipe_date": timestamp.date(),
            "swipe_time": timestamp.time().isoformat(),
        }
        return _make_swipe(
            rng, card_id=card, poi_name=poi, poi_device="1", **time_fields
        )

    gaps = [limit + delta for limit in (60, 3_600, 10_800) for delta in (-1, 0, 1)]
    gaps += [days * 86_400 for days in (7, 8, 9)]
    repeat_visits = [
        make_swipe_at(offset, f"back after {gap}", f"Gate {gap}")
        for gap in gaps
        for offset in (0, gap)
    ]
    card_pair_swipes = [
        make_swipe_at(offset, f"{offset} of {gap}", f"Stop {stop} of {gap}")
        for gap in (29, 30, 31)
        for offset in (0, gap)
        for stop in range(3)
    ]
    daily_swipes = [make_swipe_at(day * 86_400, "regular", "Pier") for day in range(24)]
    swipes_around_outage = 6 * [
        record | {"poi_device": "2"} for record in daily_swipes[::23]
    ]
    return repeat_visits + card_pair_swipes + daily_swipes + swipes_around_outage


def _make_swipe_updates(rng, swipes):
    for record in rng.choices(swipes, k=250):
        time = rng.choice([record["swipe_time"], record["swipe_time"].replace(":", "")])
        yield record | {"poi_name": rng.choice(POIS), "swipe_time": time}
    for _ in range(100):
        yield _make_swipe(rng)


def _make_csv_lines(rng, swipes):
    lines = []
    for record in swipes:
        year = {2021: 2013}.get(record["source_year"], record["source_year"])
        inject_errors = year in (2013, 2016) and rng.random() < 0.2
        date_format = rng.choice(["%d-%m-%y", "%d/%m/%Y", "%d,%m🎠%y", "%d0%m0%y"])
        day = record["swipe_date"].strftime(date_format)
        fields = [
            rng.choice([day, *BAD_DATES]) if inject_errors else day,
            *(
                record[name] or ""
                for name in ("swipe_time", "poi_name", "poi_device", "card_id")
            ),
            rng.choice([day, day, *BAD_DATES]),
            "0",
            "desk 24",
            rng.choice(PROFILES + BAD_PROFILES if inject_errors else PROFILES),
            *rng.choice([[], [], [""], ["x", "y"]]),
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        lines.append((year, buffer.getvalue()))
    lines += [(2016, line) for line in 2 * BAD_LINES]
    return [(7 * i, year, line) for i, (year, line) in enumerate(lines)]


def _make_entries(rng, num_swipes, field_names):
    entries = []
    for _ in range(num_swipes):
        record = _make_swipe(
            rng, swipe_date=rng.choice(DAYS[4:6] + DAYS[9:12] + DAYS[15:16])
        )
        entry = {
            name: None if rng.random() < 0.2 else record[name] for name in field_names
        }
        entries += rng.choice([[entry], [entry], [entry], [entry, entry], [None]])
    return entries


def _make_card_document(rng, card):
    num_swipes = 400 if card == "staff" else rng.choice([0, 2, 4, 8])
    entries = _make_entries(rng, num_swipes, ["swipe_date", "swipe_time", "poi_name"])
    return _make_swipe(rng, card_id=card) | {
        "swipes": None if card in ("C1", "C2") else entries
    }


def _make_poi_document(rng, doc_id):
    field_names = ["swipe_date", "swipe_time", "card_id", "poi_device"]
    entries = _make_entries(rng, rng.choice([0, 1, 5, 30]), field_names)
    return _make_swipe(rng) | {
        "doc_id": doc_id,
        "swipes": entries if doc_id % 9 else None,
    }


def _make_request(rng, request_id):
    return {
        "request_id": request_id,
        "question": rng.choice(["daily", "least", "both"]),
        "poi_name": rng.choice([*POIS, "Nowhere"]),
        "other_poi_name": rng.choice(POIS),
        "ask_year": rng.choice([None, 1899, 1900, 2016, 2016, 2016, 9999, 10000]),
        "ask_month": rng.choice([None, 0, 2, 8, 8, 12, 13]),
        "ask_date": rng.choice([*DAYS, date(2017, 1, 1), None]),
        "with_zeros": rng.choice([True, False, None]),
    }

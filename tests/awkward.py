"""Small synthetic input tables in which nearly every row is an edge case."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from functools import cache

from tests.brute_force import geohash

# Towns on the equator and prime meridian, at the poles, on the 180th meridian and on a cell corner.
TOWNS = [
    (0.0, 0.0),
    (89.99, 30.0),
    (-90.0, -180.0),
    (-16.5, 180.0),
    (-16.5, -179.99),
    (45.0, 11.25),
    (48.87, 2.3),
]
INVALID_COORDINATES = [
    (None, 2.3),
    (48.87, None),
    (math.nan, 2.3),
    (48.87, math.inf),
    (90.01, 0.0),
    (0.0, -180.01),
]
INVALID_DATES = [
    None,
    "",
    "2023-02-29",
    "2023-6-1",
    "2023-06-01\n",
    " 2023-06-01",
    "2023-06-01T00:00",
    "２０２３-06-01",
]
BOUNDARY_DATES = [
    "0001-01-01",
    "1582-10-10",
    "2024-02-29",
    "2023-04-30",
    "2023-05-01",
    "2023-07-31",
    "9999-12-31",
]
NAMES = [
    "Hotel Alba",
    "hotel alba ",
    "Hotel Albas",
    "Hôtel Älba",
    "HOTEL ALBERT",
    "Inn",
    "I",
    "宿😀",
    "宿",
    " ",
    None,
]

# Deliberately corrupted payloads.
INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "}",
    "junk",
    "42",
    "null",
    '"text"',
    "[]",
    "﻿{}",
    '{"a":01}',
    '{"a":"\n"}',
]
EDGE_CASE_VALUES = [
    None,
    True,
    "",
    "n/a",
    "NaN",
    "1,5",
    "+1",
    "1d",
    "0x10",
    "\t1",
    "1e999",
    " 12.5 ",
    "007",
    [1],
    {"raw": 1},
]
EXTRA_FIELDS = [
    {"Stars": [4, 5]},
    {"Stars": "four"},
    {"Stars": None},
    {"Rooms": {"Name": 'a "b"\\\n', "count": 12, "kinds": [{"beds": 2}, {}]}},
    {"": 1.5, "a.b": False, "été": "😀", "back`tick": {}},
    {"id": "shadowed", "Lat": 1},
    {"note": "long " * 5000},
]


class _DatasetBuilder(random.Random):
    def rarely(self, default, edge_cases, probability=0.08):
        return self.choice(edge_cases) if self.random() < probability else default

    def place(self, spreads=(0, 0.0005, 0.004, 0.03, 0.3, 2)) -> tuple[float, float]:
        (lat, lng), spread = self.choice(TOWNS + TOWNS[-1:] * 6), self.choice(spreads)
        if spread:
            lat = round(max(-90.0, min(90.0, lat + self.uniform(-spread, spread))), 5)
            lng = round((lng + self.uniform(-spread, spread) + 180) % 360 - 180, 5)
        return lat, lng

    def hotel(self) -> dict:
        lat, lng = self.place(spreads=(0, 0.0005, 0.004, 0.03, 0.03, 0.1))
        cell = geohash(lat, lng)
        edge_case_cells = [
            None,
            "",
            cell[:3],
            cell[:4],
            geohash(lat, lng, 7),
            cell.upper(),
            f" {cell}",
            f"{cell} ",
            "zzzzz",
        ]
        edge_case_cells += [
            cell[:3] + "éa",
            cell[:4] + "😀",
            cell[:2] + "😀",
            geohash(lng, lat),
        ]
        latitude, longitude = self.rarely((lat, lng), INVALID_COORDINATES, 0.04)
        return {
            "name": self.choice(NAMES),
            "country": self.choice(["FR", "FR", "fr", "", "FJ", None]),
            "city": self.choice(["Alba", "alba", "", None]),
            "address": self.choice(["1 Main St", None]),
            "latitude": latitude,
            "longitude": longitude,
            "geohash": self.rarely(cell, edge_case_cells, 0.25),
        }

    def readings(self, start_date: date, count: int) -> list[dict]:
        sites = [self.place() for _ in range(70)] + [
            (-0.0, 0.0),
            (-1e-18, -1e-18),
            (math.nextafter(45, 0), 11.25),
        ]
        sites += [(10.0, 170.0), (-30.0, -150.0), (10.0001, 175.0), (90.0, 180.0)]
        rows = []
        for _ in range(count):
            lat, lng = self.rarely(
                self.rarely(self.choice(sites), sites[:1], 0.33),
                INVALID_COORDINATES,
                0.03,
            )
            day = start_date + timedelta(days=self.randrange(24))
            celsius = round(self.gauss(22, 7), 1)
            sent_offset_hours = 24 + self.choice([0, 0, 6, 12, 23.75, 24, 36, 500])
            rows.append(
                {
                    "lng": lng,
                    "lat": lat,
                    "avg_tmpr_f": self.rarely(
                        round(celsius * 1.8 + 32, 1), [None, math.nan, 0.0]
                    ),
                    "avg_tmpr_c": self.rarely(
                        celsius, [None, math.nan, -math.inf, 25.0, -0.0]
                    ),
                    "wthr_date": self.rarely(
                        day.isoformat(), INVALID_DATES + BOUNDARY_DATES
                    ),
                    "year": self.rarely(day.year, [None, 1999]),
                    **dict(
                        zip(
                            ("month", "day"),
                            self.rarely(
                                (day.month, day.day), [(day.day, day.month), (None, 1)]
                            ),
                        )
                    ),
                    "sent_at": datetime(day.year, day.month, day.day, tzinfo=UTC)
                    + timedelta(hours=sent_offset_hours),
                }
            )
        return rows

    def payload(self, document: dict) -> str | None:
        document = {
            name: self.rarely(value, EDGE_CASE_VALUES, 0.02)
            for name, value in document.items()
        }
        document = {
            name: value for name, value in document.items() if self.random() > 0.01
        }
        return self.spelling(document | self.rarely({}, EXTRA_FIELDS, 0.15))

    def spelling(self, document: dict) -> str | None:
        text = json.dumps(document, separators=(",", ":"), ensure_ascii=False)
        variants = [
            json.dumps(dict(reversed(document.items())), indent=1),
            f" {text}\n",
        ]
        variants += ['{"lat":1,"geohash":"stale","Id":"x",' + text[1:]]
        corrupted = [
            text[:-5],
            text + "x",
            text + text,
            text + "]",
            text[:-1] + ",}",
            text.replace('"', "'"),
        ]
        return self.rarely(
            self.rarely(text, variants, 0.15),
            [*corrupted, f"[{text}]", *INVALID_PAYLOADS],
            0.06,
        )

    def weather_records(self) -> list[dict]:
        rows = []
        for reading in self.readings(date(2023, 8, 20), 900):
            sent_at = reading.pop("sent_at")
            key = self.choice([None, "", " ", "busy", "busy", *"abcdefghijklmnop"])
            row = {"key": key, "value": self.payload(reading)}
            rows.append(self.rarely(row, rows[:5] or [row], 0.2) | {"sent_at": sent_at})
        return rows

    def hotel_records(self) -> list[dict]:
        payloads = []
        for _ in range(90):
            hotel, hotel_id = self.hotel(), self.randrange(60)
            document = {
                "Id": self.rarely(str(hotel_id), [hotel_id, None, 1.5], 0.2),
                "geohash": hotel.pop("geohash"),
            }
            document |= {
                name.capitalize(): value and str(value) for name, value in hotel.items()
            }
            payloads += [
                self.payload(document),
                *(self.spelling(document) for _ in range(self.randrange(3))),
            ]
        start_time = datetime(2023, 8, 20, tzinfo=UTC)
        return [
            {"value": value, "sent_at": start_time + timedelta(days=self.randrange(24))}
            for value in payloads
        ]

    def changes(self, hotel_count: int) -> list[dict]:
        rows = []
        for change_id in range(240):
            deleted = self.random() < 0.35
            changed_at = datetime(2023, 6, 18, tzinfo=UTC) + timedelta(
                hours=12 * self.randrange(50)
            )
            hotel_id = self.rarely(self.randrange(-5, hotel_count + 20), [7], 0.33)
            row = {
                "change_id": change_id,
                "hotel_id": hotel_id,
                "changed_at": changed_at,
                "deleted": deleted,
            }
            rows.append(row if deleted else row | self.hotel())
        return self.sample(rows + rows[:20], len(rows) + 20)


def _add_sequential_ids(rows: list[dict], id_column: str, first: int = 1) -> list[dict]:
    return [row | {id_column: row_id} for row_id, row in enumerate(rows, start=first)]


@cache
def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of all five tables, keyed by table name."""
    builder = _DatasetBuilder(seed)
    hotels = [builder.hotel() for _ in range(400)]
    return {
        "weather_records": _add_sequential_ids(builder.weather_records(), "record_id"),
        "hotel_records": _add_sequential_ids(builder.hotel_records(), "record_id"),
        "weather_readings": _add_sequential_ids(
            builder.readings(date(2023, 6, 19), 1500), "reading_id"
        ),
        "hotels": _add_sequential_ids(hotels, "hotel_id", first=-3),
        "hotel_changes": builder.changes(len(hotels)),
    }

"""Brute-force reference implementations for verifying the library's results."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator

GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
RENAMED_FIELDS = ("Id", "Name", "Longitude", "Latitude", "Address", "City", "Country")


def geohash(lat: float | None, lng: float | None, length: int = 5) -> str | None:
    if lat is None or lng is None or not (abs(lat) <= 90 and abs(lng) <= 180):
        return None
    axes, bits = [[lng, -180.0, 180.0], [lat, -90.0, 90.0]], ""
    for step in range(5 * length):
        axis = axes[step % 2]
        midpoint = (axis[1] + axis[2]) / 2
        in_upper_half = axis[0] >= midpoint
        axis[1 if in_upper_half else 2] = midpoint
        bits += "01"[in_upper_half]
    return "".join(
        GEOHASH_ALPHABET[int(bits[i : i + 5], 2)] for i in range(0, len(bits), 5)
    )


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lng_a), (lat_b, lng_b) = (map(math.radians, point) for point in (a, b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lng_term)))
    )


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        previous, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(min(previous[j] + (x != y), previous[j + 1] + 1, costs[j] + 1))
    return costs[-1]


def connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def parse_object(text: str | None) -> dict | None:
    """Strictly parse a JSON object, normalizing whole numbers to integers. Return None for any other input."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse_number(literal: str) -> float | int:
        return int(float(literal)) if float(literal).is_integer() else float(literal)

    try:
        document = json.loads(
            text or "", parse_constant=reject_constant, parse_float=parse_number
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def canonical_json(document: object) -> str:
    return json.dumps(document, sort_keys=True)


def as_number(value: object) -> float | None:
    if isinstance(value, str) and re.fullmatch(
        r" *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *", value, re.ASCII
    ):
        return float(value)
    return float(value) if type(value) in (int, float) else None


def as_text(value: object) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def lowercase_hotel_fields(hotel: dict) -> dict:
    other_fields = {
        name: value for name, value in hotel.items() if name not in RENAMED_FIELDS
    }
    return other_fields | {name.lower(): hotel.get(name) for name in RENAMED_FIELDS}


def distinct_hotels(hotel_records: list[dict]) -> list[dict]:
    parsed = (parse_object(row["value"]) or {} for row in hotel_records)
    valid_hotels = [
        lowercase_hotel_fields(h)
        for h in parsed
        if isinstance(h.get("geohash"), str) and len(h["geohash"]) >= 4
    ]
    return list({canonical_json(hotel): hotel for hotel in valid_hotels}.values())


def forecasts(
    weather_records: list[dict], hotel_records: list[dict]
) -> Iterator[tuple[str | None, dict]]:
    """Yield the key and parsed value of every expected forecast record."""
    hotels = distinct_hotels(hotel_records)
    for row in weather_records:
        weather = parse_object(row["value"]) or {}
        cell = geohash(as_number(weather.get("lat")), as_number(weather.get("lng")))
        candidates = [
            hotel for hotel in hotels if cell and hotel["geohash"].startswith(cell[:3])
        ]
        precisions = [
            3 + hotel["geohash"].startswith(cell[:4]) + (hotel["geohash"] == cell)
            for hotel in candidates
        ]
        for hotel, precision in zip(candidates, precisions):
            if precision == max(precisions):
                yield row["key"], {
                    "weather": weather | {"geohash": cell},
                    "hotel": hotel,
                    "precision": precision,
                }

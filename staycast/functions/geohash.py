"""Geohash encoding and cell geometry, as built-in expressions.

A geohash halves the longitude and latitude ranges in turn, longitude first, and spells every five
decisions as one character. A prefix therefore names the enclosing cell.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash digits, in order of value.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

MAX_LENGTH = 12
_AXIS_BITS = MAX_LENGTH * 5 // 2


def _interleave_bits(three: int, two: int) -> int:
    """Weave the bits ``abc`` and ``xy`` into ``axbyc``."""
    return (
        (three & 4) << 2
        | (two & 2) << 2
        | (three & 2) << 1
        | (two & 1) << 1
        | three & 1
    )


# Each character holds three bits of one axis and two of the other; this is indexed by both.
_CHARACTER_BY_AXES = "".join(
    ALPHABET[_interleave_bits(three, two)] for three in range(8) for two in range(4)
)


def _in_range_sql(lat: str, lng: str) -> str:
    return f"abs(`{lat}`) <= 90D AND abs(`{lng}`) <= 180D"


def _grid_index_sql(coordinate: str, span: float) -> str:
    """The coordinate's position on the finest grid.

    Dividing before shifting the origin is exact, so the double just below an edge stays below it.
    """
    steps = 1 << _AXIS_BITS
    return (
        f"least(floor(`{coordinate}` / {span / steps!r}D) + {steps // 2}, {steps - 1})"
    )


def has_valid_coordinates(lat: str, lng: str) -> Column:
    """Whether the named columns hold a place on Earth; never true for null or NaN."""
    return F.expr(_in_range_sql(lat, lng))


def encode(lat: str, lng: str, length: int = 5) -> Column:
    """The geohash of the named columns, or null if they hold no place.

    A point on an edge belongs to the cell north or east of it.
    """
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"a geohash has 1 to {MAX_LENGTH} characters, not {length}")
    axes = [
        f"IF({_in_range_sql(lat, lng)}, {_grid_index_sql(*axis)}, NULL)"
        for axis in ((lng, 360), (lat, 180))
    ]
    unread = [_AXIS_BITS, _AXIS_BITS]

    def next_bits(axis: int, count: int) -> str:
        unread[axis] -= count
        return f"(shiftright({axes[axis]}, {unread[axis]}) & {(1 << count) - 1})"

    offsets = [
        f"{next_bits(i % 2, 3)} * 4 + {next_bits(1 - i % 2, 2)}" for i in range(length)
    ]
    characters = [
        f"get(split('{_CHARACTER_BY_AXES}', ''), INT({offset}))" for offset in offsets
    ]
    return F.expr(f"concat({', '.join(characters)})")


def is_valid_geohash(cell: str, shortest: int = 1, longest: int = MAX_LENGTH) -> Column:
    """Whether the named column spells a geohash of a length in the given range."""
    return F.col(cell).rlike(rf"\A[{ALPHABET}]{{{shortest},{longest}}}\z")


def digit_at(cell: str, position: int) -> Column:
    """The value, 0 to 31, of the cell's character at a 1-based position; -1 if it has none."""
    return F.expr(
        f"instr('{ALPHABET}', rpad(substring(`{cell}`, {position}, 1), 1, '?')) - 1"
    )


def cell_size(length: int) -> tuple[float, float]:
    """The height and the width, in degrees, of a cell of this length."""
    return 180 / 2 ** (5 * length // 2), 360 / 2 ** ((5 * length + 1) // 2)


def bounds(cell: str, longest: int = 5) -> dict[str, Column]:
    """The exact ``south``, ``north``, ``west`` and ``east`` edges of a valid cell, in degrees.

    The cell may have up to ``longest`` characters.
    """
    corners = [["-180D"], ["-90D"]]
    spans = [360.0, 180.0]
    for i in range(longest):
        offset = f"(instr('{_CHARACTER_BY_AXES}', substring(rpad(`{cell}`, {longest}, '0'), {i + 1}, 1)) - 1)"
        for axis, step, parts in (
            (i % 2, f"shiftright({offset}, 2)", 8),
            (1 - i % 2, f"({offset} & 3)", 4),
        ):
            spans[axis] /= parts
            corners[axis].append(f"{step} * {spans[axis]!r}D")
    west, south = (" + ".join(terms) for terms in corners)
    height = f"180D / shiftleft(1L, INT(5 * length(`{cell}`) DIV 2))"
    width = f"360D / shiftleft(1L, INT((5 * length(`{cell}`) + 1) DIV 2))"
    edges = {
        "south": south,
        "north": f"{south} + {height}",
        "west": west,
        "east": f"{west} + {width}",
    }
    return {name: F.expr(edge) for name, edge in edges.items()}

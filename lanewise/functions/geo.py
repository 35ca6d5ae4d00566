"""Great-circle distances and the bounding box of the road network."""

import math
from dataclasses import dataclass

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive coordinate bounds in degrees. Must not include a pole or the antimeridian."""

    south: float
    north: float
    west: float
    east: float

    def holds(self, latitude: str = "latitude", longitude: str = "longitude") -> str:
        """Build a predicate that checks whether the box contains a point."""
        return (
            f"({latitude} BETWEEN {self.south} AND {self.north}"
            f" AND {longitude} BETWEEN {self.west} AND {self.east})"
        )

    @property
    def shortest_degree_m(self) -> float:
        """Metres per degree of longitude on the side nearest a pole."""
        return _metres_per_longitude_degree(max(abs(self.south), abs(self.north)))

    @property
    def longest_degree_m(self) -> float:
        """Metres per degree of longitude nearest the equator."""
        return _metres_per_longitude_degree(min(max(self.south, 0), self.north))


NETWORK_BOUNDS = BoundingBox(south=50, north=54, west=3, east=8)


def _metres_per_longitude_degree(latitude: float) -> float:
    return METRES_PER_DEGREE * math.cos(math.radians(latitude))


def haversine_metres(
    latitude_delta: str, longitude_delta: str, cosine_product: str
) -> str:
    """Compute the haversine distance from deltas in degrees and the product of the latitudes' cosines."""
    haversine = (
        f"pow(sin(radians({latitude_delta}) / 2), 2)"
        f" + {cosine_product} * pow(sin(radians({longitude_delta}) / 2), 2)"
    )
    return f"(2 * {EARTH_RADIUS_M} * asin(sqrt({haversine})))"


def distance_metres(a: str, b: str) -> str:
    """Compute the distance between two structs with ``latitude`` and ``longitude`` fields."""
    return haversine_metres(
        f"{b}.latitude - {a}.latitude",
        f"{b}.longitude - {a}.longitude",
        f"cos(radians({a}.latitude)) * cos(radians({b}.latitude))",
    )

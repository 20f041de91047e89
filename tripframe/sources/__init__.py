"""Readers and writers for raw pings, stored trips and regions."""

from tripframe.sources.pings import RAW_PING_SCHEMA, read_pings
from tripframe.sources.regions import read_regions, region_wkt_by_name

__all__ = [
    "RAW_PING_SCHEMA", "read_pings", "read_regions",
    "region_wkt_by_name",
]

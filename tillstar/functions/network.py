"""Column functions for IP addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit, rlike, split, when

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def ipv4_to_number(address: Column | str) -> Column:
    """Convert an IPv4 address to an integer; null for whitespace, leading zeros, IPv6 or malformed input."""
    octets = split(address, r"\.").try_cast("array<bigint>")
    ip_number = aggregate(
        octets, lit(0).cast("bigint"), lambda acc, octet: acc * 256 + octet
    )
    return when(rlike(address, lit(_IPV4)), ip_number)

"""Client-address helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dotted IPv4 address: four decimal parts.
_IPV4 = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"


def strip_space(text: Column) -> Column:
    """Remove white space around a value (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def ip_origin(ip: Column) -> Column:
    """'Internal' for private IPv4 addresses, 'External' for other addresses.

    Private means 10.0.0.0/8, 172.16.0.0/12 or 192.168.0.0/16; the shared
    100.64.0.0/10 range counts as external. Any value holding ':' is an IPv6
    address and external. Null, '-', 'unknown' and other text give null.
    """
    addr = strip_space(ip)
    parts = [F.regexp_extract(addr, _IPV4, i).try_cast("int") for i in (1, 2, 3, 4)]
    is_ipv4 = addr.rlike(_IPV4)
    for p in parts:
        is_ipv4 = is_ipv4 & (p <= 255)
    a, b = parts[0], parts[1]
    private = (
        (a == 10)
        | ((a == 172) & (b >= 16) & (b <= 31))
        | ((a == 192) & (b == 168))
    )
    return (
        F.when(addr.contains(":"), F.lit("External"))
        .when(is_ipv4 & private, F.lit("Internal"))
        .when(is_ipv4, F.lit("External"))
        .otherwise(F.lit(None).cast("string"))
    )


def address_bits(address: Column) -> Column:
    """An address as text of 32 (IPv4) or 128 (IPv6) binary digits; null for other text.

    IPv6 may be written in any valid way: upper-case, with ``::`` for a run of
    zeros, or with an IPv4 address at its end. Zones are not allowed.
    """
    def v4_bits(text: Column) -> Column:
        parts = F.transform(F.split(text, r"\."), lambda p: p.try_cast("int"))
        valid = text.rlike(_IPV4) & F.forall(parts, lambda p: p <= 255)
        return F.when(valid, F.array_join(F.transform(parts, lambda p: F.lpad(F.bin(p.cast("long")), 8, "0")), ""))

    # An IPv4 address at the end becomes the last two groups.
    tail = v4_bits(F.regexp_extract(address, r":(\d+\.\d+\.\d+\.\d+)$", 1))
    groups = F.when(address.contains("."), F.concat(
        F.regexp_extract(address, r"^(.*:)[^:]*$", 1), F.conv(F.substring(tail, 1, 16), 2, 16), F.lit(":"),
        F.conv(F.substring(tail, 17, 16), 2, 16))).otherwise(address)
    sides = F.split(groups, "::")
    left, right = (F.filter(F.split(F.coalesce(F.get(sides, F.lit(i)), F.lit("")), ":", -1),
                            lambda g: g != "") for i in (0, 1))
    given = F.size(left) + F.size(right)
    well_formed = groups.rlike(r"^(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})*)?(?:::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})*)?)?$")
    complete = F.when(F.size(sides) == 2, given <= 7).otherwise(given == 8)
    every = F.concat(left, F.array_repeat(F.lit("0"), 8 - given), right)
    v6_bits = F.array_join(F.transform(every, lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), "")
    return F.when(address.contains(":"), F.when(well_formed & complete, v6_bits)).otherwise(v4_bits(address))

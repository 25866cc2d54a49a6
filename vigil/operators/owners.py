"""Who owns the addresses that clients call from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.network import address_bits, strip_space


def client_owners(requests: DataFrame, networks: DataFrame) -> DataFrame:
    """Every client address with its traffic and the most specific registered network that holds it.

    ``networks`` has (cidr, network, owner). Addresses and networks meet on their
    leading bits: each distinct address is looked up once for every prefix
    length in the register (at most 33 for IPv4 and 129 for IPv6), so this is an
    equality join however many networks there are. Of equally specific networks
    the one with the smallest ``cidr`` counts. Entries without a valid prefix length
    hold no address.
    """
    clients = requests.filter("ip is not null").groupBy("ip").agg(
        F.count("*").alias("requests"), F.count_if(F.col("is_error")).cast("long").alias("errors"))
    clients = clients.withColumn("bits", address_bits(strip_space(F.col("ip"))))

    length = F.regexp_extract("cidr", r"^[^/]*/(\d{1,3})$", 1).try_cast("int")
    known = networks.select("*", address_bits(F.substring_index("cidr", "/", 1)).alias("bits"), length.alias("length")).filter(
        "length <= length(bits)").select(
        F.length("bits").alias("width"), "length", F.substring(F.col("bits"), F.lit(1), F.col("length")).alias("prefix"),
        "cidr", "network", "owner")
    narrowest = known.groupBy("width", "length", "prefix").agg(F.min_by(F.struct("cidr", "network", "owner"), "cidr").alias("net"))
    lengths = {width: [] for width in (32, 128)}
    for row in narrowest.select("width", "length").distinct().collect():
        lengths[row.width].append(row.length)

    def tried(width: int):
        return F.array(*[F.lit(n) for n in sorted(lengths[width])]).cast("array<int>")

    wanted = clients.select("ip", "bits", F.length("bits").alias("width"), F.explode(
        F.when(F.length("bits") == 32, tried(32)).otherwise(tried(128))).alias("length")).filter("bits is not null")
    found = wanted.withColumn("prefix", F.substring(F.col("bits"), F.lit(1), F.col("length"))).join(
        narrowest, ["width", "length", "prefix"]).groupBy("ip").agg(F.max_by("net", "length").alias("net"))
    return clients.join(found, "ip", "left").select("ip", "net.cidr", "net.network", "net.owner", "requests", "errors")

"""Predict the country of a client IP from the countries reported by addresses with the same network prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    lower,
    md5,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from linkflow.operators.requests import client_ip_or_null
from linkflow.plans.scratch import stage
from linkflow.plans.skew import skew_aware_join

# Maximum length of a network prefix, in address groups (IPv4 octets or IPv6 hextets).
NETWORK_GROUPS = 4


def predict_country_from_address(requests: DataFrame) -> DataFrame:
    """Return each IP's most frequently reported ``country``, its ``held_out`` flag and its ``predicted`` country.

    A hash-based split holds out 3/16 of the addresses from training, so the output can be used to evaluate the model.
    """
    is_held_out = md5("client_ip").substr(1, 1).isin("0", "1", "2")
    clients = stage(
        get_most_claimed_countries(requests).withColumn("held_out", is_held_out)
    )
    model = fit_network_countries(clients.filter(~col("held_out")))
    return clients.join(predict_countries(clients, model), "client_ip", "left")


def get_most_claimed_countries(requests: DataFrame) -> DataFrame:
    """Return each IP's most frequent non-empty ``country``, or null if it has none. Ties go to the lowest value."""
    country_counts = (
        requests.filter(client_ip_or_null().isNotNull())
        .groupBy("client_ip", "country")
        .count()
    )
    sort_key = when(col("country") != "", struct(-col("count"), "country"))
    return country_counts.groupBy("client_ip").agg(
        F.min(sort_key)["country"].alias("country")
    )


def fit_network_countries(labelled: DataFrame) -> DataFrame:
    """Return the majority country of each ``network`` as ``predicted``, with a ``confidence`` score.

    The confidence is the Wilson lower bound of the majority's share, so a large network with many agreeing
    addresses scores higher than a small one with a single address.
    """
    votes = (
        labelled.filter(col("country").isNotNull())
        .select(_network_prefixes(), "country")
        .groupBy("network", "country")
    )
    majorities = (
        votes.count()
        .groupBy("network")
        .agg(
            F.min(struct(-col("count"), "country"))["country"].alias("predicted"),
            F.max("count").alias("agreeing"),
            F.sum("count").alias("voters"),
        )
    )
    top_votes = col("agreeing")
    total_votes = col("voters")
    confidence = (
        top_votes + 2 - 2 * sqrt(top_votes * (1 - top_votes / total_votes) + 1)
    ) / (total_votes + 4)
    return majorities.select("network", "predicted", confidence.alias("confidence"))


def predict_countries(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """Return the ``predicted`` country of each ``client_ip``, using the matching network with the highest confidence."""
    matches = skew_aware_join(
        addresses.select("client_ip", _network_prefixes()),
        model,
        "network",
        spread_by=["client_ip"],
    )
    return matches.groupBy("client_ip").agg(
        F.max(struct("confidence", "predicted"))["predicted"].alias("predicted")
    )


def _network_prefixes() -> Column:
    """Explode an IPv4 or IPv6 address into its network prefixes, from the empty prefix to the longest."""
    groups = split(lower("client_ip"), "[.:]")
    prefix_lengths = sequence(lit(0), least(size(groups) - 1, lit(NETWORK_GROUPS)))
    return explode(
        transform(prefix_lengths, lambda length: F.slice(groups, 1, length))
    ).alias("network")

"""Who uses which phone: groups of members that share devices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.operators.components import connected_components
from panelcraft.session import materialize

# What phones send that have no id of their own.
NO_HARDWARE = ("", "0" * 16)


def shared_device_groups(logins: DataFrame) -> DataFrame:
    """Groups of members linked by phones that several of them signed in on,
    directly or through others: households, and people with several accounts.

    One row per member of a group of two or more: ``p_id``, ``group_id`` (the
    smallest member id in it), ``members`` and ``phones``, the group's distinct
    members and phones. Hardware ids are compared without regard to case.
    Sign-ins without a member or a hardware id don't count.

    A phone links each of its users to the smallest one, so a shop's demo phone
    adds one link for each user and not one for each pair.
    """
    used = materialize(logins.where(F.col("login_p_id").isNotNull())
                       .select(F.col("login_p_id").alias("p_id"), F.translate("hardware_id", "ABCDEF", "abcdef").alias("phone"))
                       .where(F.col("phone").isNotNull() & ~F.col("phone").isin(*NO_HARDWARE)).distinct())
    first = used.groupBy("phone").agg(F.min("p_id").alias("first"))
    groups = connected_components(used.join(first, "phone").select(F.col("p_id").alias("a"), F.col("first").alias("b")))
    members = groups.select(F.col("id").alias("p_id"), F.col("component").alias("group_id"))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    phones = (used.join(members, "p_id").select("group_id", "phone").distinct()
              .groupBy("group_id").agg(F.count(F.lit(1)).alias("phones")))
    return members.join(sizes, "group_id").join(phones, "group_id").select("p_id", "group_id", "members", "phones")

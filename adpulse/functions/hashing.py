"""Stable hashing of campaign keys to shards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def campaign_key_text(tenant_id: Column, campaign_id: Column) -> Column:
    """Injective text encoding of (tenant_id, campaign_id).

    The tenant is length-prefixed, so ('a', 'bc') and ('ab', 'c') differ,
    and a null campaign is its own value, distinct from any text.
    """
    return F.concat(F.length(tenant_id).cast("string"), F.lit(":"), tenant_id, F.lit("|"),
                    F.coalesce(F.concat(F.lit("v"), campaign_id), F.lit("n")))


def shard_of(tenant_id: Column | str, campaign_id: Column | str, n: int) -> Column:
    """Shard in [0, n) from the first 32 bits of the MD5 of the campaign key.

    MD5 is used so that any engine can reproduce the assignment.
    """
    t = F.col(tenant_id) if isinstance(tenant_id, str) else tenant_id
    c = F.col(campaign_id) if isinstance(campaign_id, str) else campaign_id
    head = F.conv(F.substring(F.md5(campaign_key_text(t, c)), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(n)).cast("int")

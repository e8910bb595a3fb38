"""Deterministic hash buckets for repeatable splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(key: str | Column, salt: str = "123", buckets: int = 10000) -> Column:
    """Bucket of a key: the first 8 hex digits of MD5('<salt>:' || key), unsigned, mod ``buckets``.

    The value depends only on the key's text, so every engine, rerun and partitioning
    agrees on it, and equal keys always share a bucket.  NULL keys give NULL.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")

"""Join helpers: size-checked broadcast and address lookups against the base."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast by ``bounded_broadcast`` unless ``spark.carnet.broadcast.maxRows`` says otherwise.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialise a small derived table once and broadcast it only if its size is checked.

    The table is written with a reliable checkpoint (to the shared checkpoint folder, so a
    lost executor does not lose it), counted, and hinted for broadcast when it has at most
    ``max_rows`` rows. Larger tables are returned unhinted and join by shuffle.
    """
    spark = df.sparkSession
    if max_rows is None:
        max_rows = int(spark.conf.get("spark.carnet.broadcast.maxRows", str(BROADCAST_MAX_ROWS)))
    small = df.checkpoint(eager=True)
    return F.broadcast(small) if small.count() <= max_rows else small


def known_addresses(contacts: DataFrame) -> DataFrame:
    """``(email, contact_id)`` keyed by lower-cased base address; on a clash the smallest id."""
    return contacts.groupBy(F.lower("email").alias("email")).agg(F.min("contact_id").alias("contact_id"))


def addresses_among(emails: DataFrame, contacts: DataFrame) -> DataFrame:
    """``known_addresses`` of the distinct ``emails`` alone. Few of them are sent to the contacts, which stay in place."""
    addresses = contacts.select(F.lower("email").alias("email"), "contact_id")
    return addresses.join(emails, "email", "left_semi").groupBy("email").agg(F.min("contact_id").alias("contact_id"))


def hash_owners(hashes: DataFrame) -> DataFrame:
    """``(md5, contact_id)``: the smallest contact per stored hash."""
    return hashes.groupBy("md5").agg(F.min("contact_id").alias("contact_id"))


def mark_existing(left: DataFrame, right: DataFrame, keys: list[str], flag_exist: str = "exist", flag_new: str = "new") -> DataFrame:
    """Left join adding the right side's columns and complementary exist / new flags.

    Keys compare null-safely (null matches null); repeated right keys multiply rows.
    """
    r = right.withColumn("_hit", F.lit(True))
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[k])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "left")
    rest = [r[c] for c in right.columns if c not in keys]
    return joined.select(
        *[left[c] for c in left.columns],
        *rest,
        F.coalesce(r["_hit"], F.lit(False)).alias(flag_exist),
        (~F.coalesce(r["_hit"], F.lit(False))).alias(flag_new),
    )

"""A copy of the investor tables for sharing: pseudonyms in place of identifiers, and no personal details."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon import config
from txmon.sources.store import run_folder
from txmon.sources.tables import Registry

#: The identifiers that become pseudonyms, and the columns that are emptied, per table.
IDENTIFIERS = {"fund_txns": ["txn_no", "holder_id"], "txn_amendments": ["txn_no"], "unit_holders": ["holder_id"], "holder_extra_info": ["holder_id"]}
EMPTIED = {"txn_amendments": ["reason"], "unit_holders": ["holder_name", "residence_country", "opened_on"]}


def pseudonym(value: str, secret: bytes) -> Column:
    """HMAC-SHA-256 of a column's text: equal texts give equal pseudonyms, and only the secret's holder can tell whose they are."""
    key = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.col(value).cast("binary")), 256))), 256)


def known_words(remarks: str) -> Column:
    """Which of the words that decide on admission the remarks contain, in their fixed order; NULL stays NULL."""
    text = F.upper(remarks)
    found = F.concat_ws(" ", *[F.when(text.contains(word), word) for word in config.EXCLUDED_REMARK_WORDS])
    return F.when(F.col(remarks).isNotNull(), found)


def released(table: DataFrame, name: str, secret: bytes) -> DataFrame:
    """Table ``name`` with pseudonyms and without personal details, one row per stored row."""
    new = {c: pseudonym(c, secret) for c in IDENTIFIERS[name]}
    new |= {c: F.lit(None).cast(table.schema[c].dataType) for c in EMPTIED.get(name, [])}
    if name == "fund_txns":
        new["remarks"] = known_words("remarks")
    return table.select(*[new.get(c, F.col(c)).alias(c) for c in table.columns])


def shareable_release_job(spark: SparkSession, folder: str, out: str | None = None, secret: bytes | None = None) -> DataFrame:
    """Writes the released investor tables and returns the transactions; without a ``secret``, a new one is drawn and forgotten."""
    reg, base, secret = Registry(spark, folder), out or run_folder(spark, "release"), secret or secrets.token_bytes(32)
    for name in IDENTIFIERS:
        released(getattr(reg, name), name, secret).write.mode("overwrite").parquet(f"{base}/{name}.parquet")
    return Registry(spark, base).fund_txns

"""Deal documents into shards by weighted hash draws over regions, racks and shards.

Each shard draws a waiting time for a key, in proportion to its weight, and the shortest wins. The wait of a rack or region is
the shortest in it, which is a draw in proportion to its total weight, so the key goes down the tree to the winning region,
rack and shard. A changed weight or a new shard changes its own draws alone: keys only move into or out of that subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from txmon.llm.tables import stored, table

#: Weights of shards, by region, rack and shard number.
Tree = dict[int, dict[int, dict[int, float]]]


def shard_tree(shards: int, rack: int = 4, region: int = 2) -> Tree:
    """Shards of equal weight, ``rack`` of them in a rack and ``region`` racks in a region."""
    tree: Tree = {}
    for shard in range(shards):
        own = shard // rack
        tree.setdefault(own // region, {}).setdefault(own, {})[shard] = 1.0
    return tree


def _wait(key: Column, shard: int, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(1)) / F.lit(float(2**53 + 1))
    return -F.log(uniform) / F.lit(float(weight))


def _shortest(draws: list[Column]) -> Column:
    return F.least(*draws) if len(draws) > 1 else draws[0]


def place_of(key: Column, tree: Tree) -> Column:
    """The region, rack and shard of a key, with its wait. Key, weights and shard numbers alone decide; NULL counts as one more key.

    A shard of weight 0 gets no keys.
    """
    key = F.coalesce(key.cast("string"), F.lit(""))
    regions = []
    for region, racks in tree.items():
        drawn = [_shortest([F.struct(_wait(key, shard, weight).alias("wait"), F.lit(region).alias("region"), F.lit(rack).alias("rack"),
                                     F.lit(shard).alias("shard")) for shard, weight in shards.items() if weight > 0])
                 for rack, shards in racks.items() if any(weight > 0 for weight in shards.values())]
        regions += [_shortest(drawn)] if drawn else []
    return _shortest(regions)


def shard_of(key: Column, tree: Tree) -> Column:
    return place_of(key, tree)["shard"]


def sharded(docs: DataFrame, tree: Tree, grown: Tree, key: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with its shard in ``tree``, its slot in the shard, and its shard in the tree as it will be next.

    Adds ``size`` (UTF-8 bytes of the text plus 1; a NULL text has none), ``text_crc32``, ``law``, ``shard``,
    ``slot`` (from 0 without gaps), ``grown_shard``, ``region`` and ``rack``; same-named columns are replaced. Equal keys, NULL
    included, share a shard; repeated rows get a slot each. Slots are numbered within the rows of each input task
    and offset by the counts of the tasks before it, so no task sees a whole shard.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    dealt = stored(docs.select(
        F.col(key), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), place_of(F.col(key), tree).alias("__at"),
        shard_of(F.col(key), grown).alias("grown_shard"),
        F.spark_partition_id().alias("__task")).select("*", "__at.region", "__at.rack", "__at.shard").drop("__at"), "shards")
    before = (dealt.groupBy("shard", "__task").count()
              .withColumn("__before", F.sum("count").over(
                  Window.partitionBy("shard").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)))
              .select("shard", "__task", F.coalesce("__before", F.lit(0)).alias("__before")))
    place = F.row_number().over(Window.partitionBy("shard", "__task").orderBy(key, "text_crc32", "size"))
    return (dealt.withColumn("__place", place).join(before, ["shard", "__task"])
            .select(key, "size", "text_crc32", "law", "shard", (F.col("__before") + F.col("__place") - 1).alias("slot"),
                    "grown_shard", "region", "rack"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards of equal weight, and where they would go with one more."""
    return sharded(table(spark, folder, "documents"), shard_tree(16), shard_tree(17))

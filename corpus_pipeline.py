"""Turn raw documents into tokenized training text: filter, deduplicate, decontaminate and encode.

``STAGES`` names the steps in order; each takes the session, the documents that its predecessor kept, and the folder of
the other tables. ``run`` writes every step's result to the shared folder and goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm import bpe, decontamination, neardup, repeats, toxicity
from txmon.llm.tables import stored, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity."""
    return toxicity.scored(docs, toxicity.toxicity_machine(spark, folder, docs), COLUMNS).where("score < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and documents without an id."""
    dropped = neardup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those with nothing left go."""
    left = repeats.without_repeats(docs, ["doc_id", "lang", "source"])
    return (left.where("n_removed = 0 or text <> ''")
            .select("doc_id", "text", "lang", "source", F.char_length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = decontamination.matches(docs, table(spark, folder, "benchmark"), keep=COLUMNS)
    return decontamination.contaminated(found).where("not contaminated").select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with a check that they decode to its text."""
    vocabulary = bpe.Vocabulary(spark, bpe.default_ranks())
    tokens = bpe.decoded(bpe.encoded(docs, vocabulary, COLUMNS), vocabulary)
    exact = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return tokens.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), exact.alias("exact"), "lang", "source")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

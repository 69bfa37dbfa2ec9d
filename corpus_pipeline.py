"""Prepare a text corpus for training, stage by stage.

Every stage takes the session, the documents its predecessor kept and the folder
of tables.  Its result is written as Parquet and read again before the next
stage, so a lost executor repeats one stage at most.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.decontaminate import contamination
from panelcast.llm.packing import pack_sequences
from panelcast.llm.queries import TOXIC_FROM, held_out, table, tokenizer
from panelcast.llm.repeats import remove_repeats
from panelcast.llm.simhash import first_of_near_duplicates
from panelcast.llm.toxicity import fit_toxicity, toxicity_scores
from panelcast.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model finds clean."""
    model = fit_toxicity(docs.filter(~held_out()), table(spark, sf_dir, "labels"))
    return toxicity_scores(docs, model, carry=COLUMNS).filter(F.col("score") < TOXIC_FROM).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, that with the smallest id."""
    return first_of_near_duplicates(docs.select(COLUMNS), shingle_words=3, max_distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once."""
    cut = remove_repeats(docs, length=200, carry=["lang", "source"], whole="characters")
    text = F.col("kept").cast("string")
    return cut.select("doc_id", text.alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no noticeable part of the benchmark."""
    found = contamination(docs, table(spark, sf_dir, "benchmark"), size=13, carry=COLUMNS)
    return found.filter("not contaminated").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents end to end in sequences of 2,048 ids."""
    return pack_sequences(docs, tokenizer("byte_bpe_50k.json"), end_id=1, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

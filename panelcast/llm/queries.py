"""The text operators applied to a folder of tables, one function per job.

Each function takes the session and the folder and returns one row per text (or
per piece of one).  Digests stand in for long values, so that results are small
and easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.attention import fit_quality, quality_scores
from panelcast.llm.compression import compression_rules
from panelcast.llm.decontaminate import contamination
from panelcast.llm.direct_codes import read_token_files, write_token_files
from panelcast.llm.licenses import find_licenses
from panelcast.llm.packing import pack_sequences
from panelcast.llm.periodic import periodic_runs
from panelcast.llm.phrases import collocations
from panelcast.llm.repeats import remove_repeats
from panelcast.llm.simhash import near_duplicate_groups
from panelcast.llm.toxicity import fit_toxicity, toxicity_scores
from panelcast.session import ship_package, work_path

TOXIC_FROM = 0.3
GOOD_FROM = 0.3
TEXTS_AT_ONCE = 1000  # texts that Spark hands to a Python worker at a time


def tokenizer(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder.  Text rows are large, so Python workers get fewer at once."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_AT_ONCE))
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(key: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """One in ``parts`` documents, chosen by a checksum, never used for fitting."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document is, or states in a line or paragraph."""
    return find_licenses(table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document from a model fitted on those not held out."""
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs.filter(~held_out()), table(spark, data_dir, "labels"))
    scored = toxicity_scores(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in training sequences of 2,048 ids."""
    pieces = pack_sequences(table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, compression ratios and verdict for every document."""
    return compression_rules(table(spark, data_dir, "documents"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as directly addressable token files and read them back."""
    path = work_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer("word_bpe_49k.json"), end_id=2)
    ids = read_token_files(spark, path)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    cut = remove_repeats(table(spark, data_dir, "documents"), length=200)
    return cut.select(
        "doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items whose passages occur in each document."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), size=13)
    digest = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: their number, the longest, and digests of all runs and of the text without them."""
    found = periodic_runs(docs)
    by_length = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length")))
    longest = F.array_min(by_length)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    named = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "collapsed")
    length, period = F.col("longest.length"), F.col("longest.period")
    return named.select(
        "doc_id",
        "n_runs",
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model fitted on those not held out."""
    docs, kept_back = table(spark, data_dir, "documents"), held_out(parts=5, part=0)
    model = fit_quality(docs.filter(~kept_back), table(spark, data_dir, "labels"))
    scored = quality_scores(docs, model)
    return scored.select("doc_id", kept_back.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))

"""Text jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfline.llm import decontamination, mixing, quality, repeated_lines, simhash, spot_signatures, suffix_tree, token_files
from shelfline.llm.common import written
from shelfline.session import shared_dir

# Sources of weight 5 lead the first half of a training run, the others the second.
CURRICULUM = {
    5.0: (mixing.Phase(0.5, 1.5), mixing.Phase(1.0, 0.5)),
    2.0: (mixing.Phase(0.5, 0.5), mixing.Phase(1.0, 1.5)),
    1.0: (mixing.Phase(0.5, 0.5), mixing.Phase(1.0, 1.5)),
}
# A document is rejected below this probability of being good.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept out of training, by the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels to learn from: those of documents that are not held out."""
    return table(spark, root, "labels").where(~held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a weighted mix takes, in training order."""
    planned = mixing.plan_mix(table(spark, root, "documents"), schedules=CURRICULUM)
    return planned.select("doc_id", "size", "source_size", "target", "taken", "positions").orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without lines that occur earlier, word for word or nearly."""
    return repeated_lines.without_repeated_lines(table(spark, root, "documents"))


def score_texts(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a suffix tree and under word frequencies."""
    return suffix_tree.score_texts(table(spark, root, "documents"), held_out(7, 2))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def rate_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    scored = quality.score(docs, quality.fit(docs, quality_labels(spark, root)))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Spot-signature fingerprints of every document and of an edited copy, compared."""
    return spot_signatures.compare_with_edits(table(spark, root, "documents"))


def tokenize_documents(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents to binary files, and report what these hold.

    tokenizer: path of a JSON file of the tokenizers library on the driver; if not given,
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        model = file.read()
    folder = f"{shared_dir(spark)}/token-ids-{uuid.uuid4().hex}"
    token_files.write(table(spark, root, "documents"), folder, model, end_id)
    found = token_files.read(spark, folder).select("task", "file", "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    return token_files.with_starts(written(found)).select("doc_id", "start", "n_tokens", "ids_crc32")

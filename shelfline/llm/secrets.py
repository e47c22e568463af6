"""Scanning texts for secrets, with a random forest that removes false positives."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

# A candidate is a run of so many characters that keys and tokens are made of.
CANDIDATE = r"[A-Za-z0-9+/_\-]{16,}"
# Words and word parts that fill ordinary long words and identifiers.
DICTIONARY = """
    able age and ant are arr ate bar ber cion con das day del der die ein ell end ent erie est eur file for from ful gen hand heit
    ier ing ion ist keit les lich like line ment mente name ness not one only other ous over par por pour que sch set side sion some
    string ter test that the time tion tre ung use user ver ward was ways with work
""".split()
SECRET_WORDS = "secret|token|passw|pwd|key|auth|credential|bearer|private"
HARMLESS_WORDS = "sha|hash|commit|checksum|digest|uuid|md5|revision|example|sample"
SAMPLE_PATHS = "test|example|sample|fixture|lock|vendor|docs?/"
FEATURES = ["length", "transitions", "digits", "coverage", "in_path", "sample_path", "secret_near", "harmless_near", "assigned"]


def candidates(docs: DataFrame, path: Column) -> DataFrame:
    """All candidates in the whole texts of docs, with what the forest looks at.

    Returns ``doc_id``, ``at`` (the number of the word, from 0), ``candidate`` and the
    features: its length, how often the kind of character changes, its shares of digits
    and of dictionary words, whether it is part of a path, and what the document's path,
    the two words before it and the one after it say.
    """
    word = lambda i: F.lower(F.coalesce(F.get("words", i), F.lit("")))
    # Each long word takes its neighbours along, so that no row carries the whole text.
    spot = lambda w, i: F.struct(i.alias("at"), w.alias("word"), F.concat_ws(" ", word(i - 2), word(i - 1), word(i + 1)).alias("around"))
    long_words = F.filter(F.transform("words", lambda w, i: F.when(F.length(w) >= 16, spot(w, i))), lambda found: found.isNotNull())
    found = (
        docs.where("text IS NOT NULL")
        .select("doc_id", path.alias("path"), F.split(F.ltrim("text", F.lit(" \t\n\v\f\r")), r"[ \t-\r]+").alias("words"))
        .select("doc_id", "path", F.inline(long_words))
        .withColumn("candidate", F.explode(F.regexp_extract_all("word", F.lit(CANDIDATE), F.lit(0))))
        .withColumn("near", F.concat_ws(" ", "around", F.expr("substring_index(lower(word), lower(candidate), 1)")))
    )
    length = F.length("candidate")
    rest = F.length(F.regexp_replace(F.lower("candidate"), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    says = lambda text, words: F.coalesce(F.lower(text).rlike(words), F.lit(False)).cast("double")
    return found.select(
        "doc_id",
        "at",
        "candidate",
        length.cast("double").alias("length"),
        (F.regexp_count("candidate", F.lit(r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])")) / length).alias("transitions"),
        (F.regexp_count("candidate", F.lit("[0-9]")) / length).alias("digits"),
        (1 - rest / length).alias("coverage"),
        says(F.col("word"), r"://|/.*/|\\.*\\").alias("in_path"),
        says(F.col("path"), SAMPLE_PATHS).alias("sample_path"),
        says(F.col("near"), SECRET_WORDS).alias("secret_near"),
        says(F.col("near"), HARMLESS_WORDS).alias("harmless_near"),
        says(F.col("near"), r"[=:]").alias("assigned"),
    )


def assembled(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def fit(docs: DataFrame, findings: DataFrame, path: Column | None = None, most_documents: int = 5000, trees: int = 20) -> RandomForestClassificationModel:
    """Train the forest from labelled findings of at most ``most_documents`` documents.

    findings: ``doc_id``, ``candidate`` and ``is_secret`` (boolean); a candidate labelled
    both ways counts as a secret.  The documents are drawn by a hash of their doc_id.
    Raises ValueError if no labelled finding is among the candidates.
    """
    drawn = findings.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    labels = findings.where("is_secret IS NOT NULL").groupBy("doc_id", "candidate").agg(F.max(F.col("is_secret").cast("double")).alias("label"))
    chosen = docs.join(F.broadcast(drawn), "doc_id", "left_semi")
    training = assembled(candidates(chosen, F.lit(None).cast("string") if path is None else path)).join(labels, ["doc_id", "candidate"]).select("features", "label").cache()
    try:
        if training.isEmpty():
            raise ValueError("no labelled finding is among the candidates of these documents")
        return RandomForestClassifier(numTrees=trees, maxDepth=6, seed=11).fit(training)
    finally:
        training.unpersist()


def scan(docs: DataFrame, model: RandomForestClassificationModel, path: Column | None = None, least: float = 0.5) -> DataFrame:
    """The candidates that the forest takes for secrets, one row per place.

    Returns ``doc_id``, ``at``, ``length``, ``shown`` (the first four characters),
    ``sha256`` of the secret and its ``probability``, so that the result holds no secret.
    NULL texts have none; repeated rows are each reported.
    """
    found = model.transform(assembled(candidates(docs, F.lit(None).cast("string") if path is None else path)))
    return (
        found.withColumn("probability", F.element_at(vector_to_array("probability"), -1))
        .where(F.col("probability") >= least)
        .select("doc_id", "at", F.col("length").cast("int").alias("length"), F.left("candidate", F.lit(4)).alias("shown"), F.sha2("candidate", 256).alias("sha256"), "probability")
    )

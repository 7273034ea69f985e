"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as Parquet and read again as the
next stage's ``docs``, so that a lost executor never costs more than the stage at work. All but the last keep the columns
of ``documents``. Rows may have nulls in any column; repeated rows count as copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm import decontamination, language_id, packing, repeated_spans, simhash
from stallwise.llm.common import read, stored, text_key, tokenizer_path
from stallwise.llm.queries import with_contamination


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no language explains better than the others together.

    If no document names its language, there are none to choose from, and only the letters count.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_language(F.col("text"), model)
    return docs.where((found.lang_pred != language_id.UNDETERMINED) & (found.score >= 0.5))


def with_key(docs: DataFrame, key: Column) -> DataFrame:
    """``key`` beside each whole row, whose columns may have any names."""
    return docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; of rows that repeat it whole, one.

    Null text counts as empty, and texts without a word are near-duplicates of each other. A null id is the smallest.
    """
    named = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit("")))
    keyed = with_key(docs, text_key(named))
    found = simhash.near_duplicates(keyed.select(F.struct("row.doc_id", "key").alias("doc_id"), "row.text"))
    kept = found.where("doc_id = component_id").select("doc_id.key").distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that stand elsewhere, and drop documents of which nothing is left.

    Documents without text have no passages and stay. Of a character that a cut runs through nothing stays, or U+FFFD if
    the text has that mark already.
    """
    found = repeated_spans.remove_repeats(docs.select("text", F.struct(*docs.columns).alias("row")))
    changed = F.col("n_removed") > 0
    left, mark = F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd")
    found = found.select("row", changed.alias("changed"), F.when(changed, F.when(
        F.contains("row.text", mark), left).otherwise(F.replace(left, mark, F.lit("")))).alias("left"))
    size = F.length("left").cast(docs.schema["n_chars"].dataType)
    new = {"text": F.when(F.col("changed"), F.col("left")).otherwise(F.col("row.text")),
           "n_chars": F.when(F.col("changed"), size).otherwise(F.col("row.n_chars"))}
    return found.where("not changed or trim(left) != ''").select(
        *(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items. Documents without words stay."""
    keyed = with_key(docs, text_key(F.col("text")))
    index = decontamination.index_documents(keyed.select("key", "row.text"), id_column="key")
    found = decontamination.search_index(index, read(spark, data_dir, "benchmark"), id_column="key")
    dropped = stored(with_contamination(found).where("contaminated").select("key").distinct(), "contaminated")
    return keyed.join(dropped, "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, laid into sequences of 2,048; a document without text is its end token alone."""
    return packing.pack_documents(docs, tokenizer_path(None))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``data_dir``; each result is stored under the shared folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs

"""Corpus jobs over the tables of one folder, each ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallwise.llm import (alignment, decontamination, language_id, neighbours, packing, pieces, quality, repeated_spans,
                           simhash, token_counts, url_reputation, whitening)
from stallwise.llm.common import held_out, read, tokenizer_path

#: Verdict and host/path of the rules that stand above a host's reputation.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
             ("block", "net/fr/"))
TOKEN_LIMIT = 512
GOOD_SCORE = 0.7
#: Vectors in a shard's graph, which one task holds in memory, and shards that are searched side by side at least.
SHARD_VECTORS, LEAST_SHARDS = 250_000, 16
#: A document is contaminated if at least one in this many of its words is in benchmark text.
CONTAMINATED_WORDS = 20


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = language_id.identify_language(F.col("text"), model)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def packed_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_path(vocabulary))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def with_contamination(found: DataFrame) -> DataFrame:
    """Counts and verdict from what ``search_index`` returns."""
    hits, words = F.size("hits").cast("long"), F.col("n_words")
    return found.withColumns({
        "n_hit": hits, "n_items": F.size("items").cast("long"),
        "items_sha256": F.sha2(F.array_join(F.array_sort("items"), ","), 256),
        "contaminated": (hits > 0) & (hits * CONTAMINATED_WORDS >= words)})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, by windows of 13 words."""
    index = decontamination.index_documents(read(spark, data_dir, "documents"))
    found = with_contamination(decontamination.search_index(index, read(spark, data_dir, "benchmark")))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by URL rules and host reputation.

    A page's outcome is known if the document that its path names is labelled: bad if of low quality or toxic.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    named = F.regexp_extract(url_reputation.url_path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    outcomes = (pages.select(url_reputation.url_host(F.col("url")).alias("host"),
                             named.try_cast("long").alias("doc_id"))
                .join(read(spark, data_dir, "labels"), "doc_id")
                .select("host", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")))
    return url_reputation.judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Length of every document in bytes and tokens."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = read(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        token_counts.token_count(F.col("text"), tokenizer_path(vocabulary)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that stand elsewhere in the corpus."""
    found = repeated_spans.remove_repeats(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("text_bytes").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from trusted and unlabelled documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    known = docs.where(~held_out(F.col("doc_id")))
    labels = read(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    model = quality.fit_quality_model(known, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others.

    The number of shards follows that of the vectors: every query brings results from each shard, so more shards than
    memory and parallel work call for would only add rows to merge.
    """
    vectors = read(spark, data_dir, "embeddings")
    shards = max(LEAST_SHARDS, vectors.count() // SHARD_VECTORS + 1)
    index = neighbours.build_index(vectors, shards)
    return neighbours.nearest(index, vectors.where("vec_id % 20 = 0"), shards)


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, and as the text that they give back."""
    found = pieces.encode_pieces(F.col("text"), tokenizer_path(model, "piece_bpe_32k.model"))
    return read(spark, data_dir, "documents").select("doc_id", found.alias("found")).select(
        "doc_id", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"), F.sha2(F.col("found.back").cast("binary"), 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, data_dir: str, vocabulary: str | None = None,
                    model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual the linked pairs are."""
    aligned = alignment.align_tokens(read(spark, data_dir, "documents"), tokenizer_path(vocabulary),
                                     tokenizer_path(model, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 strongest components of all, in whole 64ths so that sums are exact.

    ``deviation`` is how far an embedding is from the mean, squared and times ``n`` squared; null if that exceeds a long.
    """
    # A component without a finite value becomes null, and its row is left out.
    whole = F.transform("embedding", lambda c: F.when(F.abs(c) < float("inf"), F.floor(c.cast("double") * 64) + 1_000_000))
    found = whitening.whiten(read(spark, data_dir, "embeddings").select("vec_id", whole.alias("vector")))
    apart = F.zip_with("vector", "sums", lambda x, total: F.col("n") * x - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda so_far, d: F.try_add(so_far, F.try_multiply(d, d)))
    one_each = found.withColumn("deviation", deviation).select(
        "vec_id", F.posexplode(F.arrays_zip("whitened", "explained")), "n", "deviation", "identity_error")
    return one_each.select("vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", "col.whitened",
                           "col.explained", "identity_error")

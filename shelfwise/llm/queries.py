"""The corpus operators, each applied to a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    byte_bpe, chat_format, decontamination, lexical_search, repeated_text, sharding, simhash, toxicity,
    url_rules, vector_codes, warc)
from shelfwise.llm.corpus import read_corpus, written
from shelfwise.sources.tables import small_table

TOXIC_SCORE = 0.3
# Labels whose summed errors are broadcast; more are joined by shuffle.
BROADCAST_LABELS = 100_000
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sha256(data: Column) -> Column:
    return F.sha2(data, 256)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones that are not held out."""
    docs = read_corpus(spark, base, "documents")
    labels = read_corpus(spark, base, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.train_toxicity(docs, labels)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode_texts(read_corpus(spark, base, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), sha256(F.col("token_ids")).alias("ids_sha256"),
        sha256(byte_bpe.decode_ids(F.col("token_ids"), ranks)).alias("decoded_sha256"))


def page_captures(spark: SparkSession, base: str) -> DataFrame:
    """The capture index of all pages after a round trip through WARC archives."""
    return warc.archive_pages(spark, read_corpus(spark, base, "pages"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    shards = sharding.shard_by_size(spark, read_corpus(spark, base, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain a benchmark item, also one with other numbers, names or units."""
    return decontamination.contaminated(spark, read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_rules.judge_urls(spark, read_corpus(spark, base, "pages"), URL_RULES)


def without_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document when every repeated string of 400 bytes is removed."""
    result = repeated_text.remove_repeated(spark, read_corpus(spark, base, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return result.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                         sha256(F.col("kept")).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(spark, read_corpus(spark, base, "documents"))


def vector_code_table(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding, its squared error, and the error of all embeddings with its label."""
    coded = vector_codes.compress_vectors(spark, read_corpus(spark, base, "embeddings"), also=("label",))
    rows = written(spark, coded.rows, "vector-codes")
    sums = written(spark, rows.groupBy(F.col("label").alias("summed")).agg(F.sum("error").alias("label_error")), "label-errors")
    books = ",".join(map(str, coded.codebooks.reshape(-1).tolist()))
    return rows.join(small_table(sums, BROADCAST_LABELS), F.col("label").eqNullSafe(F.col("summed"))).select(
        "vec_id", "code", "error", "label_error", sha256(F.lit(books).cast("binary")).alias("codebooks_sha256"))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(spark, read_corpus(spark, base, "documents"), read_corpus(spark, base, "benchmark"))


def conversation_round_trip(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from the written chat format."""
    turn = chat_format.formatted_turn(F.col("role"), chat_format.text_part(F.col("text")))
    formatted = written(spark, turns.select("conv_id", "turn", turn.alias("made")).select("conv_id", "turn", "made.*"), "chat-turns")
    return chat_format.conversation_digests(formatted)

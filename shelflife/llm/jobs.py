"""Jobs over a folder of corpus tables: each takes (spark, folder) and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflife.llm import (
    byte_bpe, fill_in_middle, line_dedup, near_dups, quality, repeated_passages, secret_scan, sharding, source_mix,
    token_alignment, token_files, url_reputation, vector_dups)

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL, by rules and by what its host's pages yielded."""
    pages = _table(spark, folder, "pages")
    return url_reputation.judge_urls(pages, url_reputation.text_outcomes(pages), URL_RULES)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    per_doc, _ = source_mix.mix_sources(_table(spark, folder, "documents"))
    return per_doc.select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, in a uniform shuffle into 40 shards of equal row counts."""
    docs = _table(spark, folder, "documents")
    text = F.col("text")
    rows = docs.select("doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    dealt = sharding.shuffle_into_shards(rows, "doc_id", shards=40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document. A source is an owner; its languages are its repositories."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.scan_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans", "n_examples")


def document_tokens(spark: SparkSession, folder: str, ranks: bytes | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and give digests of both.

    ``ranks`` is a rank file's contents; the default is the multilingual one in the folder TOKENIZER_DIR.
    """
    ranks = ranks or byte_bpe.default_ranks()
    ids = _table(spark, folder, "documents").select("doc_id", byte_bpe.encode_column(F.col("text"), ranks).alias("ids"))
    both = ids.select("doc_id", "ids", byte_bpe.decode_column(F.col("ids"), ranks).alias("decoded"))
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_files(spark: SparkSession, folder: str, definition: str | None = None, end_id: int = 2) -> DataFrame:
    """Write every document's token ids to compressed files and list what the files hold.

    ``definition`` is the JSON of a ``tokenizers`` file; the default is the word vocabulary in
    the folder TOKENIZER_DIR. The files go to a fresh folder under ``spark.checkpoint.dir``.
    """
    to = token_files.new_folder(spark)
    token_files.write_token_files(_table(spark, folder, "documents"), to, definition or token_files.default_tokenizer(), end_id)
    return token_files.read_token_files(spark, to, token_files.crc32, "long").withColumnRenamed("ids", "ids_crc32")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    return near_dups.near_duplicates(_table(spark, folder, "documents"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_dups.near_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier document holds."""
    left = repeated_passages.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_token_alignment(spark: SparkSession, folder: str, ranks: bytes | None = None, model: bytes | None = None) -> DataFrame:
    """How two tokenizers line up in every document.

    ``ranks`` and ``model`` are the contents of a byte-level rank file and a piece model; the defaults
    are those in the folder TOKENIZER_DIR.
    """
    default_ranks, default_model = token_alignment.default_vocabularies() if ranks is None or model is None else (ranks, model)
    found = token_alignment.align_tokens(_table(spark, folder, "documents"), ranks or default_ranks, model or default_model)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")


def documents_with_middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, with digests of it and of the text rebuilt from it."""
    found = fill_in_middle.rearrange(_table(spark, folder, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                        F.sha2(text.cast("binary"), 256).alias("restored_sha256"))

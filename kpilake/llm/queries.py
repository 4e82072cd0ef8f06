"""The corpus jobs over the tables of a folder, each a function of (spark, sf_dir) with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilake.llm import (
    alignment, bpe, byte_dedup, decontamination, fingerprints, html_text, mixing, passage_dedup, quality, simhash, token_store,
)
from kpilake.llm.shared import stored, stored_path, whole_text
from kpilake.sources.tables import read_table

END_OF_TEXT = 2
GOOD_QUALITY = 0.7


def word_tokenizer() -> str:
    """The lower-casing word-end tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents mixed to square-root smoothed source weights."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.mix_sources(docs, stored(mixing.smoothed_weights(docs), "weights"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents hold, one row per document and item."""
    docs, benchmark = (read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_leaks(docs, benchmark).drop("key")


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents written to a token store and read back: position, length and checksum of each."""
    return _tokenized(spark, read_table(spark, sf_dir, "documents"))


def _tokenized(spark: SparkSession, docs: DataFrame, in_order: bool = True) -> DataFrame:
    folder = stored_path(spark, "tokens")
    token_store.write_tokens(docs, folder, word_tokenizer(), END_OF_TEXT, by_word=True, in_order=in_order)
    return token_store.read_documents(spark, folder)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the documents whose labels training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def _quality_model(docs: DataFrame, sf_dir: str) -> quality.ByteNetwork:
    labels = read_table(docs.sparkSession, sf_dir, "labels")
    return quality.fit(docs, labels.where(~held_out()))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of good quality, and whether its label was held out of training."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = quality.with_scores(docs, _quality_model(docs, sf_dir))
    return scored.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract_main_text(read_table(spark, sf_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 100-byte strings that start earlier: what went and a checksum of the rest."""
    found = byte_dedup.remove_repeated_bytes(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the 50-word passages of earlier documents: what went and a checksum of the rest."""
    found = passage_dedup.remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def edit_resistance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, compared with that of an edited copy and of the next document."""
    docs = read_table(spark, sf_dir, "documents")
    return fingerprints.compare_with_edits(docs, fingerprints.rarity_of(fingerprints.level_counts(docs)))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and its group within three bits."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers part every document, and how common the pairs of tokens are that cover the same bytes."""
    docs = read_table(spark, sf_dir, "documents")
    aligned = alignment.align_texts(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digests = aligned.select("key", *alignment.MEASURES, F.sha2("groups", 256).alias("groups_sha256"))
    return alignment.join_to_documents(docs, digests)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), word_tokenizer())
    joined = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(joined, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that the quality classifier rejects."""
    scored = quality.with_scores(docs.select(F.struct("*").alias("doc"), "text"), _quality_model(docs, sf_dir))
    return scored.where(F.col("score") >= GOOD_QUALITY).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that of the smallest doc_id.

    A document without an id goes by a checksum of its text, above all ids. Of rows equal in id and text one stays.
    """
    number = F.shiftrightunsigned(F.xxhash64(whole_text()), 2) + (1 << 62)
    named = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(F.col("doc_id").cast("long"), number).alias("row_id"), "text")
    groups = stored(simhash.near_duplicates(named.select(F.col("row_id").alias("doc_id"), "text")), "near-duplicates")
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_id")).distinct()
    left = named.join(others, "row_id", "left_anti")
    repeated = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("row_id")).count().where("count > 1").select("row_id")
    repeated = stored(repeated, "repeated-ids")
    if not repeated.isEmpty():
        again = left.join(repeated, "row_id", "left_semi").dropDuplicates(["row_id", "text"])
        left = left.join(repeated, "row_id", "left_anti").unionByName(again.select(*left.columns))
    return left.select("doc.*")


def keep_clean_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return decontamination.remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` repeated or thinned out to square-root smoothed source weights, in random order."""
    return mixing.mix_sources(docs, stored(mixing.smoothed_weights(docs), "weights")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` written to a token store in the order that they have; where each begins, its length and its checksum."""
    return _tokenized(spark, docs, in_order=False)

"""Jobs over the corpus tables: each reads whole tables and returns one row per document, piece or match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import bpe, byte_bpe, fingerprints, language, merkle, packing, passages, periodic, quality, suffixes, topk_search, toxicity
from eventlens.llm.text import row_key, table


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = topk_search.integer_vectors(table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(vectors, vectors.where(F.col("id") % 100 == 0))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest document id of its group."""
    found = fingerprints.near_duplicates(table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def _fold(id_col: str, folds: int):
    """A stable number below ``folds`` for every document id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, sf_dir, "documents")
    model = language.fit_languages(docs.where(_fold("doc_id", 4) != 2))
    found = language.identify(docs, model)
    held_out = F.coalesce(_fold("id", 4) == 2, F.lit(False)).alias("held_out")
    return found.select(F.col("id").alias("doc_id"), held_out, F.col("lang").alias("lang_pred"), "score", "accepted")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labels."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold("doc_id", 5) != 0))
    found = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out")
    return found.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, like documents side by side."""
    pieces = packing.pack(table(spark, sf_dir, "documents"))
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    found = bpe.encode_decode(table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    found = quality.judge(table(spark, sf_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(F.col("id").alias("doc_id"), *counts, "base_failed", "kept", "distance2")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without runs of 35 words found anywhere else."""
    found = passages.remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def shared_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier document has."""
    found = suffixes.remove_shared_strings(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def byte_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the bytes that they decode to."""
    found = byte_bpe.decode(byte_bpe.encode(table(spark, sf_dir, "documents")))
    ids = F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256")
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), ids, F.sha2("decoded", 256).alias("decoded_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's number of periodic runs, the one that repeats most often, and digests of all runs and of the text without repeats."""
    turns = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    order = lambda a, b: F.coalesce(*[F.when(x != 0, F.signum(x).cast("int")) for x in (turns(b, a), a["start"] - b["start"], a["period"] - b["period"])], F.lit(0))
    best = F.get(F.array_sort("runs", order), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return periodic.collapse_runs(docs).withColumn("best", best).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def manifest_proofs(docs: DataFrame) -> DataFrame:
    """Each document's place in the manifest, a digest of its proof, and whether its text as received (``received_text``) still proves the root."""
    found = merkle.prove(docs, ["doc_id", "source", "lang", "n_chars", "text"], received={"text": "received_text"})
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    found = found.withColumn("folded_root", merkle.fold(F.col("received"), F.col("proof")))
    return found.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

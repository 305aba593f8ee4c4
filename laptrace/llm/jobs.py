"""Each operator applied to the tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laptrace.llm import contamination, language, license_notices, mixing, neighbours, page_text, personal_data, piece_counts, sharding, simhash, token_store, whitening
from laptrace.session import shared_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_json(spark: SparkSession, name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into range-coded files and report each document as read back from them."""
    return store_tokens(_table(spark, data_dir, "documents"))


def store_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` to new token files in the shared folder and read the files back."""
    spark = docs.sparkSession
    path = shared_dir(spark, f"token-files/{uuid.uuid4().hex}")
    token_store.write_token_files(docs, path, tokenizer_json(spark))
    return token_store.read_token_files(spark, path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits, chained."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, word substitutions tolerated."""
    return contamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in 24 shards of near-equal bytes, equal texts side by side."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    placed = sharding.assign_shards(docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))))
    return placed.select(
        "doc_id", F.col("shard_size").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of the ids, by CRC-32, is held out of training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.train_filter(docs.where(~held_out))
    judged = language.with_language(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    counted = mixing.repetition_counts(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return counted.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return page_text.extract_pages(_table(spark, data_dir, "pages"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and unigram tokens of every document."""
    pieces = piece_counts.unigram_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_counts.with_piece_counts(_table(spark, data_dir, "documents"), pieces)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find e-mail addresses, IP addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in every document, those with small spelling differences too.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` count the
    main phrases where they stand word for word; ``labels`` names all notices.
    ``score`` is the best notice's share of unchanged letters, 0 without any.
    """
    base = [phrase for phrase, _ in license_notices.BASE_NOTICES]
    found = license_notices.find_notices(_table(spark, data_dir, "documents"))
    exact = F.filter("notices", lambda n: n["phrase"].isin(base) & (n["edits"] == 0))
    words = F.transform(exact, lambda n: n["word"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    sure = F.array_max(F.transform("notices", lambda n: F.greatest(1 - n["edits"] / F.length(n["phrase"]), F.lit(0.0))))
    return found.select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), labels(exact).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(sure, F.lit(0.0)).alias("score"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings, their entries rounded down to 64ths; one row for each vector and component.

    ``deviation`` is the squared distance from the mean, times the squared
    number of vectors: a whole number, or null beyond the range of a long.
    """
    rows = whitening.finite_vectors(_table(spark, data_dir, "embeddings"), "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    result = whitening.whiten(rows.select("vec_id", steps.alias("steps")), "steps")
    n, sums = result.fit.n, F.array(*[F.lit(int(s)) for s in result.fit.sums]).cast("array<bigint>")
    apart = F.zip_with("steps", sums, lambda x, s: x * n - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(e)) for e in result.explained]).cast("array<double>")
    # In a step of its own, else the deviation would be worked out again for every component.
    each = result.rows.select("vec_id", "whitened", deviation.alias("deviation"))
    each = each.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "at").alias("explained"), F.lit(result.identity_error).alias("identity_error"),
    )

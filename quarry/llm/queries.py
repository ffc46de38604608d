"""Jobs over the stored tables: each applies one operator of this package to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (decontamination, mixing, page_text, personal_data, phrases, posting_lists, sharding, shingle_join, simhash,
                        suffix_tree, token_store, toxicity, whitening)
from quarry.session import run_dir
from quarry.sources.tables import read_table


def _fold(folds: int):
    """Checksum of the document id as text, modulo ``folds``; documents at 0 are held out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words lie in passages of the benchmark, and which items they come from."""
    found = decontamination.overlap_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def slot_sharding(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight shards of near equal bytes."""
    placed = sharding.assign_shards(read_table(spark, root, "documents"), run_dir(spark, "slot_maps", root), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents")).select("doc_id", "fingerprint", "component_id")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mixture of sources takes from every document."""
    return mixing.draw_mixture(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "passes", "pieces")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document by a model learnt from the labelled ones outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit(docs, read_table(spark, root, "labels").where(_fold(5) != 0))
    return toxicity.score_documents(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(read_table(spark, root, "pages"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document: counts and digest of plain spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("plain", 256).alias("base_sha256"), "spans")


def suffix_tree_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document by a suffix tree and by unigrams, learnt outside the held-out fold."""
    held_out = F.coalesce(_fold(10) == 0, F.lit(False))
    scored = suffix_tree.score_texts(read_table(spark, root, "documents"), ~held_out, run_dir(spark, "suffix_tree", root))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def stored_token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in a newly written store of token ids.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default the environment's ``TOKENIZER_DIR``.
    """
    folder = run_dir(spark, "token_store", root)
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_store(read_table(spark, root, "documents"), folder, file, end_id=2)
    return token_store.read_store(spark, folder, with_ids=False).withColumnRenamed("crc32", "ids_crc32")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return posting_lists.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's coordinates along the 32 strongest components of all vectors, whitened."""
    found = whitening.whiten(read_table(spark, root, "embeddings"), run_dir(spark, "whitening", root))
    placed = F.posexplode(F.arrays_zip("whitened", "explained"))
    return (found.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", placed.alias("at", "part"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error"))


def shingle_overlap_components(spark: SparkSession, root: str) -> DataFrame:
    """Documents joined by links between texts that share nine tenths of their three-word shingles."""
    return shingle_join.shingle_components(read_table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language of the documents."""
    return phrases.collocations(read_table(spark, root, "documents"), run_dir(spark, "phrases", root))

"""Corpus jobs: each applies one operator to its table in a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import (html_text, licenses, overlap, passages, personal_data, pieces, quality, ring, simhash,
                           survival, toxicity, warc)
from riskweave.llm.common import staged
from riskweave.session import job_dir
from riskweave.sources.tables import read_table

TOXIC_FROM = 0.3  # scores from here on count as toxic


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written to archives, equal ones once, and the records read back from them."""
    path = job_dir(spark, "corpus", "archives", unique=True)
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to", "url")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the next best segmentations."""
    return pieces.encode_texts(read_table(spark, tables_dir, "documents"), pieces.read_model(spark))


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents, by a checksum of the id, whose labels no model may learn."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(4)) == 2


def toxicity_network(spark: SparkSession, tables_dir: str) -> toxicity.Network:
    """The network fitted on all labelled documents that are not held out."""
    return toxicity.fit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels").where(~held_out()),
                        "doc_id", "text", "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity.score_texts(read_table(spark, tables_dir, "documents"), toxicity_network(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document and the verdict of the current quality policy."""
    ledger = quality.quality_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality.passes(quality.POLICIES["base"])).alias("base_failed"),
                         quality.passes(quality.POLICIES["v1"]).alias("kept"), "failed")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words repeat passages of benchmark items, and of how many items."""
    found = overlap.benchmark_overlap(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"), window_words=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of documents with equal row counts, and each document's place in them."""
    text = F.coalesce("text", F.lit(""))
    measured = staged(read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), "sizes")
    return ring.assign_shards(measured, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that the corpus holds more than once."""
    cut = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"), window_words=35)
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page, laid out by lines, lists and table columns."""
    return html_text.page_texts(read_table(spark, tables_dir, "pages"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the counts of each kind of personal data and all places where it stands."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[count(k) for k in personal_data.KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


#: Filters of the interaction audit: the condition under which a document fails each.
AUDITED_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_chars",
    "D": "n_symbols > 0",
    "E": "is_copy",
}


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, what each of five filters removes at each step of all their orders."""
    measured = survival.measure_texts(read_table(spark, tables_dir, "documents"), keep=["source"])
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = survival.subset_survivors(
        measured.join(labels, "doc_id", "left"), F.coalesce("source", F.lit("")),
        [F.expr(c) for c in AUDITED_FILTERS.values()], {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    return survival.interaction_report(counts, list(AUDITED_FILTERS))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses and rights notices of every document, and where the standard phrases stand."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda x: x["always"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda x: x["label"]))), ",")

    starts = F.transform(base, lambda x: x["first"])
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(base).alias("base_labels"), labels(F.col("found")).alias("labels"), "score")

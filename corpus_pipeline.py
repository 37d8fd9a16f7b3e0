"""From raw documents to token ids: toxic, repeated and benchmark texts go, personal data is blanked.

Every stage takes the documents that the stage before kept, and all but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm import jobs, overlap, personal_data, pieces, simhash, toxicity
from riskweave.llm.common import staged, unused
from riskweave.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the limit.

    Each row is judged by its own text; null and empty texts score 0 and stay.
    """
    score = unused(docs, "score")
    scored = toxicity.score_texts(docs, jobs.toxicity_network(spark, sf_dir), keep=docs.columns, score_col=score)
    return scored.where(F.col(score) < jobs.TOXIC_FROM).drop(score)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and the name of its column.

    They are written, so that the numbers stay the same in every later step.
    """
    row = unused(docs, "_row")
    return staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the row with the smallest id; one without an id stays only if no other has one.

    Every row is judged by its own text: ids may be missing or shared. Texts
    without words, null ones too, count as copies of each other.
    """
    rows, row = numbered(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "text"), id_col="place", shingle_words=3, max_distance=3)
    copies = groups.where("place.row <> component_id.row").select(F.col("place.row").alias(row))
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item, each row judged by its own text; null ones hold none."""
    rows, row = numbered(docs)
    found = overlap.benchmark_overlap(rows, read_table(spark, sf_dir, "benchmark"), id_col=row, window_words=10)
    return rows.join(found.where("n_hit > 0").select(row), row, "left_anti").select(*docs.columns)


def blank_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew; null texts stay null."""
    blanked = personal_data.redact(docs, personal_data.find_personal_data(docs))
    return blanked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents; null and empty texts have none."""
    return pieces.encode_texts(docs, pieces.read_model(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("benchmark_overlap", drop_benchmark_texts),
    ("personal_data", blank_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each on the written result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs

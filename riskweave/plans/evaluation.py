"""Evaluation jobs over logged hold-out scores of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators import metrics as M
from riskweave.session import job_dir
from riskweave.sources.tables import read_predictions

RUN_MODEL = ["run_id", "model_name"]


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.usable_scores(read_predictions(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classification_metrics(_scores(spark, tables_dir), RUN_MODEL)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.roc_auc(_scores(spark, tables_dir), RUN_MODEL)


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_roc_auc(_scores(spark, tables_dir), RUN_MODEL)


def model_comparison(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Metrics per run and model, appended to the run history table."""
    rows = M.model_comparison(_scores(spark, tables_dir), RUN_MODEL)
    out = history_dir or job_dir(spark, "history", "model_comparison")
    staged = job_dir(spark, "staging", "model_comparison", unique=True)
    rows.write.parquet(staged)
    result = spark.read.parquet(staged)
    result.write.mode("append").parquet(out)
    return result


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    metrics = M.classification_metrics(_scores(spark, tables_dir), RUN_MODEL)
    return M.select_best(metrics)


def score_band_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, model and tenth of the score range: calibration, and the catch and cost of a cut-off there."""
    return M.score_bands(_scores(spark, tables_dir).where(~F.isnan("probability")), RUN_MODEL)


# Reference SQL (DuckDB dialect); the test suite compares.
_USABLE = "SELECT DISTINCT * FROM predictions WHERE label IS NOT NULL AND probability IS NOT NULL"

CLASSIFICATION_METRICS_SQL = f"""
WITH s AS ({_USABLE}),
c AS (SELECT run_id, model_name,
             count_if(probability >= 0.5 AND label = 1) AS tp, count_if(probability >= 0.5 AND label <> 1) AS fp,
             count_if(probability < 0.5 AND label <> 1) AS tn, count_if(probability < 0.5 AND label = 1) AS fn
      FROM s GROUP BY ALL),
r AS (SELECT *, (tp + tn) / (tp + fp + tn + fn) AS accuracy,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM r
"""

ROC_AUC_SQL = f"""
WITH s AS ({_USABLE}),
r AS (SELECT run_id, model_name, label,
             rank() OVER w + (count(*) OVER (PARTITION BY run_id, model_name, probability) - 1) / 2.0 AS midrank
      FROM s WINDOW w AS (PARTITION BY run_id, model_name ORDER BY probability)),
a AS (SELECT run_id, model_name, count_if(label = 1) AS positives, count_if(label = 0) AS negatives,
             sum(CASE WHEN label = 1 THEN midrank ELSE 0 END) AS rank_sum FROM r GROUP BY ALL)
SELECT run_id, model_name, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS roc_auc
FROM a
"""

MODEL_COMPARISON_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}), a AS ({ROC_AUC_SQL})
SELECT m.run_id, m.model_name, tp + fp + tn + fn AS n_rows, accuracy, precision, recall, f1, roc_auc
FROM m JOIN a USING (run_id, model_name)
"""

SELECT_BEST_MODEL_SQL = f"""
WITH m AS ({CLASSIFICATION_METRICS_SQL}),
o AS (SELECT run_id, model_name, f1,
             row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC,
                 CASE model_name WHEN 'RandomForest' THEN 0 WHEN 'GradientBoosting' THEN 1 ELSE 2 END,
                 model_name) AS r
      FROM m)
SELECT run_id, model_name AS best_model, f1 AS best_f1 FROM o WHERE r = 1 AND f1 > 0
"""

SCORE_BAND_REPORT_SQL = f"""
WITH s AS (SELECT *, CAST(least(9, greatest(0, floor(round(probability * 10, 9)))) AS INTEGER) AS band
           FROM ({_USABLE} AND NOT isnan(probability))),
b AS (SELECT run_id, model_name, band, count(*) AS count, count_if(label = 1) AS positives,
             avg(probability) AS mean_probability FROM s GROUP BY ALL),
c AS (SELECT *, sum(count) OVER up AS flagged, sum(positives) OVER up AS caught,
             sum(count) OVER w AS n_all, sum(positives) OVER w AS n_positive
      FROM b WINDOW w AS (PARTITION BY run_id, model_name),
                    up AS (PARTITION BY run_id, model_name ORDER BY band DESC ROWS UNBOUNDED PRECEDING))
SELECT run_id, model_name, band, count, positives, mean_probability, positives / count AS observed_rate,
       caught / flagged AS precision, CASE WHEN n_positive > 0 THEN caught / n_positive ELSE 0 END AS recall,
       CASE WHEN n_all > n_positive THEN (flagged - caught) / (n_all - n_positive) ELSE 0 END AS false_positive_rate
FROM c
"""

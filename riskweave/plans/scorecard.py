"""A credit scorecard that can be read and checked by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave import schema as S
from riskweave.functions.parsing import parse_iso_utc
from riskweave.operators import metrics as M
from riskweave.operators import scorecard as C
from riskweave.operators import woe as W
from riskweave.operators.drift import band
from riskweave.plans.prepare import FIT_PERIOD_END, VALUE_BREAKS
from riskweave.session import job_dir
from riskweave.sources.tables import read_transactions

VARIABLES = [*S.WOE_VARIABLES, "Value"]
L2 = 0.0005


def risk_scorecard(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Points per category and value band, fitted on the fit period.

    ``scores`` below the output folder holds the score of every transaction, and
    ``auc`` how well low scores point to fraud among later transactions.
    """
    out = output_dir or job_dir(spark, "scorecard", unique=True)
    tx = read_transactions(spark, tables_dir).select(
        S.ROW_KEY, *S.WOE_VARIABLES, band("Value", VALUE_BREAKS).alias("Value"), S.FRAUD_TARGET, parse_iso_utc(S.EVENT_TIME).alias("_at"))
    fit = tx.where(F.col("_at") < F.lit(FIT_PERIOD_END))
    woe = W.woe_table(fit, VARIABLES, S.FRAUD_TARGET).select("variable", "category", "woe").checkpoint()
    found = C.fit_logistic(W.woe_encode(fit, VARIABLES, woe), VARIABLES, S.FRAUD_TARGET, L2)
    scored = C.score(tx, woe, VARIABLES, *found)
    scored.select(S.ROW_KEY, S.FRAUD_TARGET, "score", (F.col("_at") >= F.lit(FIT_PERIOD_END)).alias("is_later")).write.parquet(f"{out}/scores")
    later = spark.read.parquet(f"{out}/scores").where("is_later").select("is_later", S.FRAUD_TARGET, (-F.col("score")).alias("risk"))
    M.roc_auc(later, ["is_later"], S.FRAUD_TARGET, "risk").drop("is_later").write.parquet(f"{out}/auc")
    C.scorecard(woe, VARIABLES, *found).write.parquet(f"{out}/scorecard")
    return spark.read.parquet(f"{out}/scorecard")

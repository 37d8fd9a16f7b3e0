"""Training, comparison, registration and scoring jobs.

Models are MLlib pipelines (assembler + tree ensemble) stored together with
the feature state they were trained on, under ``<store>/<name>/<version>``:
``model`` holds the fitted pipeline and ``features`` the feature state.
Scoring loads both and fits nothing.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from riskweave import schema as S
from riskweave.operators import metrics as M
from riskweave.operators import modeling as MD
from riskweave.operators import sampling as SM
from riskweave.plans import features as FE
from riskweave.plans.labels import label_customers
from riskweave.session import job_dir
from riskweave.sources.store import ModelStore
from riskweave.sources.tables import read_transactions, stored

MODELS_CONF = "spark.riskweave.models.dir"
SEED = 42
TEST_SHARE = 0.3
FOLDS = 5
RISK_LABEL = "is_high_risk"
RFM_COLUMNS = ["Recency", "Frequency", "Monetary", "Cluster", RISK_LABEL]
# Model inputs: every feature column; keys, the fraud target and the RFM
# columns that define the risk label are left out.
MODEL_INPUTS = list(FE.FEATURE_COLUMNS)


def dataset_tag(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def default_store(spark: SparkSession, tables_dir: str) -> ModelStore:
    """The store that a comparison over these tables writes and that scoring reads.

    It lies in the folder that the setting ``spark.riskweave.models.dir`` names,
    so that later sessions find it; without the setting, in the shared folder of
    this session.
    """
    root = spark.conf.get(MODELS_CONF, None) or job_dir(spark, "models")
    return ModelStore(spark, f"{root.rstrip('/')}/{dataset_tag(tables_dir)}")


# ---------------------------------------------------------------------------
# Training table.


def training_table(tx: DataFrame, state_root: str, k: int = 3, seed: int = SEED) -> tuple[DataFrame, FE.FeatureState]:
    """WoE features of every row joined (on CustomerId) with its customer's RFM and label.

    Rows with a null CustomerId or no label are dropped; repeated rows stay.
    """
    state = FE.fit_features(tx, state_root, target=S.FRAUD_TARGET)
    feats = FE.apply_features(tx, state, keep=[S.FRAUD_TARGET])
    customers, _ = label_customers(tx, k=k, seed=seed)
    labelled = customers.where(F.col(RISK_LABEL).isNotNull()).select(S.CUSTOMER_KEY, *RFM_COLUMNS)
    table = feats.join(labelled, S.CUSTOMER_KEY, "inner")
    return table.select(*FE.KEYS, *FE.FEATURE_COLUMNS, S.FRAUD_TARGET, *RFM_COLUMNS), state


def build_training_table(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write and return the training table (features plus RFM columns and risk label)."""
    out = output_dir or job_dir(spark, "training", "table", dataset_tag(tables_dir), unique=True)
    table, _ = training_table(read_transactions(spark, tables_dir), f"{out}/feature_state")
    table.write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


# ---------------------------------------------------------------------------
# Single models on the fraud target.


def _fraud_split(spark: SparkSession, tables_dir: str, state_root: str):
    """Train and test units with features whose state is fitted on training units only."""
    tx = read_transactions(spark, tables_dir)
    units = SM.stratified_split(SM.units(tx, S.ROW_KEY), S.ROW_KEY, S.FRAUD_TARGET, TEST_SHARE, SEED)
    units = units.checkpoint(eager=True)
    raw_cols = S.TRANSACTION_COLUMNS
    train_raw = units.where(F.col("split") == "train").select(*raw_cols)
    test_raw = units.where(F.col("split") == "test").select(*raw_cols)
    state = FE.fit_features(train_raw, state_root, target=S.FRAUD_TARGET)
    train = FE.apply_features(train_raw, state, keep=[S.FRAUD_TARGET])
    test = FE.apply_features(test_raw, state, keep=[S.FRAUD_TARGET])
    return train, test, state


def save_model(spark: SparkSession, model: PipelineModel, state: FE.FeatureState, root: str,
               info: dict | None = None) -> str:
    """Write the fitted pipeline and a copy of its feature state below ``root``."""
    model.write().save(f"{root}/model")
    state.copy_to(f"{root}/features")
    spark.createDataFrame([(json.dumps(info or {}),)], "json string").coalesce(1) \
        .write.parquet(f"{root}/info")
    return root


def _train_single(spark: SparkSession, tables_dir: str, kind: MD.ModelKind, params: dict,
                  output_dir: str | None) -> DataFrame:
    out = output_dir or job_dir(spark, "training", kind.name, unique=True)
    train, test, state = _fraud_split(spark, tables_dir, f"{out}/feature_state")
    # Materialise the features once; a tree fit reads its input many times.
    data = MD.right_size(train.checkpoint(eager=True)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = MD.fit_model(data, MODEL_INPUTS, S.FRAUD_TARGET, kind, params, SEED)
    finally:
        data.unpersist()
    save_model(spark, model, state, f"{out}/saved", {"model_name": kind.name, "params": params})
    scored = MD.score(model, test)
    scored.select(S.ROW_KEY, S.FRAUD_TARGET, "probability", "prediction") \
        .write.parquet(f"{out}/holdout")
    return spark.read.parquet(f"{out}/holdout")


def train_random_forest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Random forest (100 trees, seed 42) on training units; scores of the test units."""
    return _train_single(spark, tables_dir, MD.TREE_ENSEMBLES[0], {"n_estimators": 100}, output_dir)


def train_gradient_boosting(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Boosted trees (100 rounds, rate 0.1, depth 3, seed 42); scores of the test units."""
    return _train_single(spark, tables_dir, MD.TREE_ENSEMBLES[1],
                         {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 3}, output_dir)


# ---------------------------------------------------------------------------
# Grid search and comparison.


def _oversampler(key: str, label: str, features: list[str], seed: int):
    def run(part: DataFrame) -> DataFrame:
        return SM.smote(part, key, label, features, k=3, seed=seed)
    return run


def _results_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    rows = [(r["model_name"], r["params"], float(r["mean_f1"]), bool(r["is_best"])) for r in results]
    return spark.createDataFrame(rows, "model_name string, params map<string,string>, mean_f1 double, "
                                       "is_best boolean")


def grid_search_cv(spark: SparkSession, tables_dir: str, grids: dict | None = None,
                   output_dir: str | None = None) -> DataFrame:
    """5-fold F1 grid search of both ensembles on the fraud target; best candidates refitted and saved."""
    kinds = MD.tree_ensembles(grids)
    out = output_dir or job_dir(spark, "training", "grid_search", unique=True)
    train, _, state = _fraud_split(spark, tables_dir, f"{out}/feature_state")
    train = stored(train)
    folded = stored(SM.assign_folds(train, S.ROW_KEY, S.FRAUD_TARGET, FOLDS, SEED))
    oversample = _oversampler(S.ROW_KEY, S.FRAUD_TARGET, MODEL_INPUTS, SEED)
    results = MD.grid_search(folded, MODEL_INPUTS, S.FRAUD_TARGET, kinds, SEED, oversample=oversample, folds=FOLDS)
    full = MD.right_size(stored(oversample(train))).checkpoint(eager=True)
    for kind, r in zip(kinds, [r for r in results if r["is_best"]]):
        model = MD.fit_model(full, MODEL_INPUTS, S.FRAUD_TARGET, kind, r["_params"], SEED)
        save_model(spark, model, state, f"{out}/best/{kind.name}", {"params": r["params"]})
    _results_frame(spark, results).write.parquet(f"{out}/results")
    return spark.read.parquet(f"{out}/results")


def compare_models(spark: SparkSession, table: DataFrame, state: FE.FeatureState, out: str,
                   kinds: list[MD.ModelKind], run_id: str, history_dir: str, experiment: str) -> DataFrame:
    """Tune, refit and compare models on the risk label.

    Writes the hold-out probabilities and every refitted model with its feature
    state below ``out``, and appends the results to the run history. Returns one
    row per model: experiment, best parameters and hold-out metrics.
    """
    units = stored(SM.stratified_split(stored(SM.units(table, S.ROW_KEY)), S.ROW_KEY, RISK_LABEL, TEST_SHARE, SEED))
    train = units.where(F.col("split") == "train").drop("split")
    test = units.where(F.col("split") == "test").drop("split")
    folded = stored(SM.assign_folds(train, S.ROW_KEY, RISK_LABEL, FOLDS, SEED))
    oversample = _oversampler(S.ROW_KEY, RISK_LABEL, MODEL_INPUTS, SEED)
    results = MD.grid_search(folded, MODEL_INPUTS, RISK_LABEL, kinds, SEED, oversample=oversample, folds=FOLDS)
    full = MD.right_size(stored(oversample(train))).checkpoint(eager=True)
    rows = []
    for kind, r in zip(kinds, [r for r in results if r["is_best"]]):
        model = MD.fit_model(full, MODEL_INPUTS, RISK_LABEL, kind, r["_params"], SEED)
        path = save_model(spark, model, state, f"{out}/models/{kind.name}",
                          {"model_name": kind.name, "params": r["params"], "run_id": run_id, "seed": SEED})
        rows.append((kind.name, r["params"], path))
        MD.score(model, test).select(F.lit(run_id).alias("run_id"), F.lit(kind.name).alias("model_name"), S.ROW_KEY,
                                     F.col(RISK_LABEL).alias("label"), "probability") \
            .write.mode("append").parquet(f"{out}/holdout_probabilities")
    metrics = M.model_comparison(spark.read.parquet(f"{out}/holdout_probabilities"), ["run_id", "model_name"])
    params = spark.createDataFrame(rows, "model_name string, best_params map<string,string>, model_path string")
    metrics.join(params, "model_name").select(
        F.lit(experiment).alias("experiment"), "model_name", "best_params", "accuracy", "precision", "recall", "f1", "roc_auc",
        "model_path").write.parquet(f"{out}/comparison")
    comparison = spark.read.parquet(f"{out}/comparison")
    comparison.select(F.lit(run_id).alias("run_id"), F.lit(SEED).alias("seed"), "*").write.mode("append").parquet(history_dir)
    return comparison.drop("model_path")


def register_model(spark: SparkSession, store: ModelStore, history_dir: str, run_id: str, name: str) -> int:
    """Store the model of a finished run as the next version of its name; returns the version."""
    found = spark.read.parquet(history_dir).where((F.col("run_id") == run_id) & (F.col("model_name") == name)).first()
    if found is None:
        raise LookupError(f"no model {name!r} of run {run_id!r} in {history_dir}")
    version, source = store.next_version(name), found["model_path"]
    save_model(spark, PipelineModel.load(f"{source}/model"), FE.FeatureState(spark, f"{source}/features"), store.path(name, version),
               {"model_name": name, "params": found["best_params"], "run_id": run_id, "seed": found["seed"]})
    store.ready(name, version)
    return version


def train_compare_models(spark: SparkSession, tables_dir: str, grids: dict | None = None,
                         output_dir: str | None = None, store: ModelStore | None = None) -> DataFrame:
    """Tune both ensembles by 5-fold F1 search on the risk label and compare them on a 30% hold-out.

    Both models become versions in the store; the registry table names the one
    with the highest hold-out F1.
    """
    kinds = MD.tree_ensembles(grids)
    run_id = f"run-{uuid.uuid4().hex[:12]}"
    out = output_dir or job_dir(spark, "training", "compare", run_id)
    store = store or default_store(spark, tables_dir)
    history = f"{store.root}/_history"
    table, state = training_table(read_transactions(spark, tables_dir), f"{out}/feature_state")
    comparison = compare_models(spark, table, state, out, kinds, run_id, history, "tree ensembles")
    versions = {k.name: register_model(spark, store, history, run_id, k.name) for k in kinds}
    for best in M.select_best(comparison.withColumn("run_id", F.lit(run_id))).where("best_model IS NOT NULL").collect():
        spark.createDataFrame([(run_id, best["best_model"], versions[best["best_model"]], float(best["best_f1"]))],
                              "run_id string, model_name string, version int, f1 double") \
            .write.mode("append").parquet(f"{store.root}/_registry")
    return comparison.drop("experiment")


#: Two models whose decisions can be read off their coefficients or branches.
INTERPRETABLE = (
    MD.ModelKind("LogisticRegression", lambda reg_param, **columns: LogisticRegression(regParam=reg_param, **columns),
                 {"reg_param": [0.001, 0.01, 0.1, 1.0]}),
    MD.ModelKind("DecisionTree", lambda max_depth, **columns: DecisionTreeClassifier(maxDepth=max_depth, **columns),
                 {"max_depth": [3, 5, 7, 10]}),
)


def compare_own_models(spark: SparkSession, tables_dir: str, kinds: Sequence[MD.ModelKind] = INTERPRETABLE,
                       experiment: str = "interpretable", output_dir: str | None = None) -> DataFrame:
    """Tune and compare models of the caller's on the risk label, under a named experiment.

    The run history lies in ``<output>/history``; :func:`register_model` puts a
    chosen model of it into a store.
    """
    bare = [k.name for k in kinds if not k.grid]
    if bare:
        raise ValueError(f"models without a grid: {bare}")
    run_id = f"run-{uuid.uuid4().hex[:12]}"
    out = output_dir or job_dir(spark, "training", "own", run_id)
    table, state = training_table(read_transactions(spark, tables_dir), f"{out}/feature_state")
    return compare_models(spark, table, state, out, list(kinds), run_id, f"{out}/history", experiment)


# ---------------------------------------------------------------------------
# Scoring.


def load_model(store: ModelStore, name: str = MD.BOOSTING, version: int = 1) -> tuple[PipelineModel, FE.FeatureState]:
    """A stored pipeline and its feature state; an absent name or version is an error."""
    root = store.require(name, version)
    return PipelineModel.load(f"{root}/model"), FE.FeatureState(store.spark, f"{root}/features")


def load_latest(store: ModelStore, name: str = MD.BOOSTING) -> tuple[PipelineModel, FE.FeatureState]:
    """The newest stored version of a model; without any, this is an error."""
    return load_model(store, name, max(store.versions(name), default=1))


def score_rows(tx: DataFrame, model: PipelineModel, state: FE.FeatureState, threshold: float = 0.5) -> DataFrame:
    """TransactionId, CustomerId, probability and the 0.5-threshold flag for every input row."""
    feats = FE.apply_features(tx, state)
    scored = MD.score(model, feats, threshold)
    return scored.select(S.ROW_KEY, S.CUSTOMER_KEY, "probability",
                         F.col("prediction").cast("int").alias(RISK_LABEL))


def score_transactions_batch(spark: SparkSession, tables_dir: str, store: ModelStore | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """Score every transaction with the latest stored GradientBoosting model and write the scores.

    The model comes from an earlier :func:`train_compare_models`; without one, this is an error.
    """
    model, state = load_latest(store or default_store(spark, tables_dir))
    out = output_dir or job_dir(spark, "scores", "batch", unique=True)
    score_rows(read_transactions(spark, tables_dir), model, state).write.parquet(out)
    return spark.read.parquet(out)


def score_with_saved_model(spark: SparkSession, tables_dir: str, name: str = MD.BOOSTING, version: int = 1,
                           store: ModelStore | None = None) -> DataFrame:
    """Score every transaction with the stored model chosen by name and version; an absent one is an error."""
    model, state = load_model(store or default_store(spark, tables_dir), name, version)
    return score_rows(read_transactions(spark, tables_dir), model, state)


def risk_model_end_to_end(spark: SparkSession, tables_dir: str, grids: dict | None = None,
                          output_dir: str | None = None) -> DataFrame:
    """Label, fit features, split, oversample, tune, compare, register, then score every transaction
    with the registered best model. Returns the scored transactions."""
    run_id = f"run-{uuid.uuid4().hex[:12]}"
    out = output_dir or job_dir(spark, "end_to_end", run_id)
    store = ModelStore(spark, f"{out}/models")
    comparison = train_compare_models(spark, tables_dir, grids=grids, output_dir=f"{out}/train", store=store)
    comparison.collect()
    from riskweave.sources import fs
    registry = f"{store.root}/_registry"
    if fs.exists(spark, registry):
        best = spark.read.parquet(registry).orderBy(F.col("version").desc()).first()
        name, version = best["model_name"], best["version"]
    else:
        name, version = MD.BOOSTING, store.versions(MD.BOOSTING)[-1]
    model, state = load_model(store, name, version)
    scored = score_rows(read_transactions(spark, tables_dir), model, state)
    scored.withColumn("model_name", F.lit(name)).withColumn("model_version", F.lit(version)) \
        .write.parquet(f"{out}/scores")
    return spark.read.parquet(f"{out}/scores")

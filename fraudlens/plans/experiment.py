"""The imbalance experiment: thin fraud, weight classes, split, fit, evaluate.

Steps, each a Spark job over the whole table:

1. Usable rows (label 0 or 1, complete features) are thinned: every normal
   row is kept and a fraction of the fraud rows, chosen by a hash of the id.
2. Each row gets the weight ``N / (2 n_c)`` of its class, counted on the whole
   thinned set before the split.
3. Rows are split 80/20 by a second, independent hash of the id, and the two
   parts are written to their own Parquet folders. Later steps read these
   files, which cuts the lineage and lets a restarted job resume from them.
4. A weighted logistic regression is fitted on the training part.
5. The test part is scored with the fitted terms and the predictions are
   written; exact AUC and the weighted F1, precision and recall come from
   one evaluation pass over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import operators as op
from fraudlens.functions import is_finite, unit_hash
from fraudlens.operators.sampling import SAMPLE_SALT
from fraudlens.schema import FEATURES, ID, INTERCEPT, LABEL
from fraudlens.session import run_dir
from fraudlens.sources import read_parquet, write_parquet
from fraudlens.sources.snapshots import ensure_replaceable
from fraudlens.tables import CARD_TXN, load

FRACTION = 0.05
SEED = 42
SWEEP_FRACTIONS = (0.01, 0.02, 0.05, 0.1, 0.2, 0.5, 1.0)
METRICS = ["auc", "f1", "precision", "recall"]


def prepare_model_data(df: DataFrame, fraction: float = FRACTION, seed: int = SEED, key: str = ID) -> DataFrame:
    """Thinned, weighted and split model rows: id, features, label, weight, split."""
    usable = op.usable_rows(df.select(key, *FEATURES, LABEL))
    thinned = op.downsample(usable, LABEL, {0: 1.0, 1: fraction}, seed, key)
    weighted = op.with_class_weights(thinned, LABEL)
    return op.split(weighted, (0.8, 0.2), seed, key)


def training_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The experiment's thinned and weighted training rows with finite features, as a written table."""
    path = run_dir(spark, name)
    data = prepare_model_data(load(spark, data_dir, CARD_TXN)).filter(F.col("split") == "train")
    for c in FEATURES:
        data = data.filter(is_finite(c))
    write_parquet(data.drop("split"), path)
    return read_parquet(spark, path)


def write_model_data(model_data: DataFrame, path: str) -> None:
    """Write the train and test parts to ``path/split=train`` and ``path/split=test``."""
    ensure_replaceable(model_data.sparkSession, path)
    model_data.write.mode("overwrite").partitionBy("split").parquet(path)


def read_part(spark: SparkSession, path: str, part: str) -> DataFrame:
    """One part of written model data; the split folder is pruned at planning."""
    return read_parquet(spark, path).filter(F.col("split") == part).drop("split")


@dataclass
class ExperimentResult:
    """Where an experiment wrote its tables, and its results as DataFrames."""

    model_data_path: str
    predictions_path: str
    terms: DataFrame
    predictions: DataFrame
    evaluation: DataFrame

    @property
    def metrics(self) -> DataFrame:
        return self.evaluation.select(*METRICS)


def fitted_terms(model, features=FEATURES) -> dict[str, float]:
    """``{term: coefficient}`` of a fitted MLlib model."""
    terms = {INTERCEPT: float(model.intercept)}
    terms.update(zip(list(features), [float(c) for c in model.coefficients.toArray()]))
    return terms


def fit_model(spark: SparkSession, data_path: str, weighted: bool = True):
    """Fit on the training part of written model data."""
    return op.fit(read_part(spark, data_path, "train"), FEATURES, LABEL, weight="weight" if weighted else None)


def _fit_terms(spark: SparkSession, data_dir: str, weighted: bool) -> DataFrame:
    path = run_dir(spark, "model-data")
    write_model_data(prepare_model_data(load(spark, data_dir, CARD_TXN)), path)
    return op.model_terms(spark, fit_model(spark, path, weighted))


def run_experiment(
    spark: SparkSession,
    staged: DataFrame,
    out_dir: str,
    fraction: float = FRACTION,
    seed: int = SEED,
    weighted: bool = True,
    model_data_path: str | None = None,
) -> ExperimentResult:
    """Run the experiment on ``staged`` and write its tables under ``out_dir``.

    ``model_data_path`` reuses model data written earlier instead of
    preparing it again.
    """
    data_path = model_data_path or f"{out_dir}/model_data"
    if model_data_path is None:
        write_model_data(prepare_model_data(staged, fraction, seed), data_path)
    write_parquet(thinned_counts(read_parquet(spark, data_path)), f"{out_dir}/thinned_counts")
    model = fit_model(spark, data_path, weighted)
    terms = fitted_terms(model)
    test = read_part(spark, data_path, "test")
    preds_path = f"{out_dir}/predictions"
    write_parquet(op.score(test, terms, keep=[ID, LABEL]), preds_path)
    predictions = read_parquet(spark, preds_path)
    evaluation = op.evaluate(predictions, LABEL, "margin", "prediction")
    return ExperimentResult(
        model_data_path=data_path,
        predictions_path=preds_path,
        terms=op.model_terms(spark, model),
        predictions=predictions,
        evaluation=evaluation,
    )


def _experiment(spark: SparkSession, data_dir: str, name: str, weighted: bool = True) -> ExperimentResult:
    return run_experiment(spark, load(spark, data_dir, CARD_TXN), run_dir(spark, name), weighted=weighted)


def weighted_split_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the thinned, weighted train and test tables and read them back."""
    path = out_dir or run_dir(spark, "model-data")
    write_model_data(prepare_model_data(load(spark, data_dir, CARD_TXN)), path)
    return read_parquet(spark, path)


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the class-weighted fit on the training part."""
    return _fit_terms(spark, data_dir, weighted=True)


def logistic_fit_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the same fit with every row weighing 1."""
    return _fit_terms(spark, data_dir, weighted=False)


def experiment_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part predictions of the weighted model, as written."""
    return _experiment(spark, data_dir, "predictions").predictions


def experiment_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and per-class metrics of the weighted model on the test part."""
    preds = _experiment(spark, data_dir, "class-report").predictions
    return op.class_report(preds, LABEL, "prediction")


def experiment_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real ROC curve of the weighted model's test margins."""
    preds = _experiment(spark, data_dir, "roc").predictions
    return op.roc_curve(preds, LABEL, "margin").select("threshold", "fp", "tp", "fpr", "tpr")


def imbalance_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC and weighted F1, precision and recall of the weighted model."""
    return _experiment(spark, data_dir, "experiment").metrics


def thinned_counts(model_data: DataFrame) -> DataFrame:
    """Rows per (split, class) of written model data."""
    return model_data.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n"))


def keep_fraction_sweep(
    spark: SparkSession, data_dir: str, fractions=SWEEP_FRACTIONS, out_dir: str | None = None
) -> DataFrame:
    """The experiment repeated over fraud keep-fractions.

    Usable rows and their sampling uniform are staged once; each fraction
    then thins that table, so the raw table is read a single time. A
    fraction whose thinned or training rows lack a class has no model: its
    row keeps ``n_pos_train`` and has NULL metrics, and the other fractions
    still run.
    """
    base = out_dir or run_dir(spark, "sweep")
    txn = load(spark, data_dir, CARD_TXN)
    usable = op.usable_rows(txn.select(ID, *FEATURES, LABEL)).withColumn("_u", unit_hash(SAMPLE_SALT, ID, SEED))
    write_parquet(usable, f"{base}/usable")
    staged = read_parquet(spark, f"{base}/usable")
    rows = []
    for i, f in enumerate(fractions):
        thinned = staged.filter((F.col(LABEL) == 0) | ((F.col(LABEL) == 1) & (F.col("_u") < F.lit(f)))).drop("_u")
        parts = op.split(thinned, (0.8, 0.2), SEED, ID)
        # At most four (split, class) rows.
        counts = {
            (r["split"], r[LABEL]): r["n"]
            for r in parts.groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("n")).collect()
        }
        n_pos_train = int(counts.get(("train", 1), 0))
        if not counts.get(("train", 0)) or not n_pos_train:
            rows.append((float(f), n_pos_train, None, None, None, None))
            continue
        data_path = f"{base}/f{i}/model_data"
        write_model_data(op.split(op.with_class_weights(thinned, LABEL), (0.8, 0.2), SEED, ID), data_path)
        result = run_experiment(spark, staged, f"{base}/f{i}", f, SEED, model_data_path=data_path)
        m = result.metrics.first()
        rows.append((float(f), n_pos_train, *[None if m[k] is None else float(m[k]) for k in METRICS]))
    return spark.createDataFrame(
        rows,
        "fraction double, n_pos_train bigint, auc double, f1 double, precision double, recall double",
    )


def reference_recipe(spark: SparkSession, staged: DataFrame, fraction: float = FRACTION, seed: int = SEED) -> DataFrame:
    """The experiment with unkeyed draws, MLlib's default fit and a 1000-bin AUC.

    Rows are thinned and split by seeded per-partition generators, so the
    result depends on partitioning, unlike :func:`run_experiment`. The split
    data is written before use, so both parts come from the same draw.
    """
    base = run_dir(spark, "unkeyed")
    usable = op.usable_rows(staged.select(ID, *FEATURES, LABEL))
    thinned = op.union_all(usable.filter(F.col(LABEL) == 0), op.sample(usable.filter(F.col(LABEL) == 1), fraction, seed, key=None))
    write_parquet(thinned, f"{base}/thinned")
    weighted = op.with_class_weights(read_parquet(spark, f"{base}/thinned"), LABEL)
    write_model_data(op.split(weighted, seed=seed, key=None), f"{base}/model_data")
    model = op.fit(read_part(spark, f"{base}/model_data", "train"), weight="weight", max_iter=100, tol=1e-6)
    predicted = op.score(read_part(spark, f"{base}/model_data", "test"), fitted_terms(model), keep=[LABEL])
    weighted_scores = op.weighted_metrics(predicted, LABEL, "prediction").first()
    auc = op.binned_roc_auc(predicted, LABEL, "margin").first()["auc"]
    return spark.createDataFrame(
        [(auc, *[weighted_scores[k] for k in METRICS[1:]], predicted.count())],
        "auc double, f1 double, precision double, recall double, n_test bigint",
    )


def reference_recipe_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The experiment with seeded per-partition sampling and splitting, and a 1000-bin AUC."""
    return reference_recipe(spark, load(spark, data_dir, CARD_TXN))

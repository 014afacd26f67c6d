"""Jobs that fit MLlib's own tree and forest as yardsticks for the ensembles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treevote.jobs import common
from treevote.plans import baselines


def _split(spark: SparkSession, data_dir: str):
    ex = common.examples(spark, data_dir)
    return ex.train(), ex.test()


def builtin_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib decision tree of depth 6 on all train rows, evaluated on the tail."""
    train, test = _split(spark, data_dir)
    return baselines.report(
        spark, [baselines.fit_and_evaluate("DecisionTree", baselines.decision_tree(), train, test)]
    )


def builtin_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """MLlib random forest of 40 depth-6 trees on all train rows, evaluated on the tail."""
    train, test = _split(spark, data_dir)
    return baselines.report(
        spark, [baselines.fit_and_evaluate("RandomForest", baselines.random_forest(), train, test)]
    )


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both baselines through the ensembles' evaluator, one row per model."""
    train, test = _split(spark, data_dir)
    return baselines.baseline_report(train, test)


def baseline_report_from_paths(spark: SparkSession, train_path: str, test_path: str, out_path: str | None = None) -> DataFrame:
    """The baseline entry point over written train and test Parquet (label, f1..f28).

    Prints one result line per model and, with ``out_path``, stores the report.
    """
    from treevote.jobs.experiments import examples_from_files

    ex = examples_from_files(spark, train_path, test_path)
    report = baselines.baseline_report(ex.train(), ex.test()).persist()
    for r in report.collect():
        print(
            f"RESULT model={r['model']} trainSeconds={r['train_seconds']:.2f} "
            f"accuracy={r['accuracy']} auc={r['auc']}"
        )
    if out_path is not None:
        report.write.mode("overwrite").parquet(out_path)
    return report

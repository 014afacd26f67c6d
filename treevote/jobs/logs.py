"""Jobs over the logs of timed sweeps and baseline runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treevote.plans import sweep_reports
from treevote.session import read_table, shared_table
from treevote.sources import results_table, sweep_logs


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sweep_logs")


def parse_sweep_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed results of every sweep run, stored in a results table by run label."""
    results = sweep_logs.parse_results(_logs(spark, data_dir))
    results_table.write_results(results, shared_table(spark, "logged_sweeps"))
    return results


def parse_scaling_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timing summary of each sweep run."""
    return sweep_logs.parse_scaling(_logs(spark, data_dir))


def parse_baseline_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Built-in baseline results per series and model."""
    return sweep_logs.parse_baselines(_logs(spark, data_dir)).dropDuplicates(["series", "model"]).drop("log_file")


def sweep_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speedup of each series' 4- and 8-node sweeps over its 2-node sweep."""
    return sweep_reports.speedup(sweep_logs.parse_scaling(_logs(spark, data_dir)))


def best_sweep_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best configuration of each sweep run by AUC."""
    return sweep_reports.best_per_run(sweep_logs.parse_results(_logs(spark, data_dir)))


def vote_vs_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC gained by averaging over voting, per trained setting."""
    return sweep_reports.vote_vs_mean(sweep_logs.parse_results(_logs(spark, data_dir)))


def sweep_factor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AUC per run by ensemble size, tree setting, sampling and aggregation."""
    return sweep_reports.factor_means(sweep_logs.parse_results(_logs(spark, data_dir)))


def ensemble_vs_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best ensemble AUC of each series against its random forest baseline."""
    logs = _logs(spark, data_dir)
    return sweep_reports.ensemble_vs_forest(sweep_logs.parse_results(logs), sweep_logs.parse_baselines(logs))


def sweep_result_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each configuration's AUC over a series' runs on different cluster sizes."""
    return sweep_reports.stability(sweep_logs.parse_results(_logs(spark, data_dir)))

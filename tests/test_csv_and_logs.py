import gzip
import os

from treevote.sources import sweep_logs

GOOD = ",".join(["1"] + ["0.5"] * 28)


def lines_frame(spark, lines):
    rows = [(i, "landing/a.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


def test_result_lines(spark):
    # Made-up log lines in the layout sweep runs print.
    lines = [
        "RESULT label=s1-2node numModels=10 maxDepth=5 maxNodes=20 sampling=Disjoint aggregation=MajorityVote trainRows=90 testRows=10 accuracy=0.6 auc=0.7",
        "RESULT label=s1-2node numModels=10 maxDepth=5 maxNodes=20 sampling=Disjoint aggregation=MajorityVote trainRows=90 testRows=10 accuracy=0.6 auc=0.7",
        "RESULT label=s1-2node numModels=20 maxDepth=5 maxNodes=20 sampling=SampledFraction(0.05) aggregation=MeanProbability trainRows=90 testRows=10 accuracy=0.6 auc=0.71",
        "RESULT label=s1-2node numModels=40 maxDepth=5 maxNodes=20 sampling=Disjoint aggregation=MeanProbability trainRows=90 testRows=10 accuracy=0.6 auc=0.",
        "RESULT label=s1-2node numModels=80 maxDepth=5 maxNodes=20 sampling=Disjoint aggregation=MeanProbability trainRows=90 testRows=10 accur",
        "INFO something else",
        "SCALING label=s1-2node mode=shared trainRows=90 sweepSize=48 trainingPasses=24 elapsedSeconds=12.5",
    ]
    logs = spark.createDataFrame(
        [(i, "logs/s1-2node/stdout.log", i + 1, line) for i, line in enumerate(lines)],
        "log_line_id bigint, log_file string, line_no bigint, line string",
    )
    res = sweep_logs.parse_results(logs).orderBy("num_models").collect()
    assert [r["num_models"] for r in res] == [10, 20]
    assert res[1]["sampling"] == "bagged" and res[1]["fraction"] == 0.05 and res[1]["aggregation"] == "mean"
    assert res[0]["fraction"] is None and res[0]["aggregation"] == "vote"
    sc = sweep_logs.parse_scaling(logs).first()
    assert sc["elapsed_seconds"] == 12.5 and sc["training_passes"] == 24

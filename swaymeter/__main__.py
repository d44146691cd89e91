"""Command-line interface. Run ``python -m swaymeter --help``, or pass this file to ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from swaymeter.jobs import comparison, detection, preparation, stage_files
from swaymeter.jobs.ablation import FEATURE_SETS, ablate
from swaymeter.jobs.export import TYPICAL_SETTINGS, export_models
from swaymeter.jobs.study_run import STAGES, RawFiles, run_study
from swaymeter.jobs.training import fit_until_converged, train
from swaymeter.learning.data import TrainingData
from swaymeter.learning.families import FAMILIES
from swaymeter.learning.store import ModelSlot
from swaymeter.operators.metrics import METRICS, evaluate
from swaymeter.session import build_session
from swaymeter.sources.scratch import scratch_scope
from swaymeter.sources.text import read_feature_csv
from swaymeter.study import ALCOHOL_LIMIT, WINDOW_SECONDS

Arguments = argparse.Namespace
WINDOW_SUMMARY = ("pid", "window_start", "n_samples", "label")


def study(spark: SparkSession, args: Arguments) -> DataFrame:
    """run everything from raw files to a tuned forest, skipping the stages that are stored"""
    raw = RawFiles(args.samples, args.readings, args.pids)
    scored = run_study(
        spark,
        raw,
        args.output,
        redo_from=args.redo_from,
        seconds=args.seconds,
        space=args.space,
    )
    return evaluate(scored, ["side"]).select("side", *METRICS)


def clean_readings(spark: SparkSession, args: Arguments) -> DataFrame:
    """merge the valid readings of a folder of bracelet files"""
    return preparation.clean_reading_files(
        spark, args.readings, args.output, not args.raw_times
    )


def clean_samples(spark: SparkSession, args: Arguments) -> DataFrame:
    """clean the phones' feed and store it per participant"""
    return preparation.clean_sample_files(
        spark, args.samples, args.pids, args.output, args.format, not args.raw_times
    )


def align(spark: SparkSession, args: Arguments) -> DataFrame:
    """label the clean samples of an output folder from its clean readings"""
    samples = preparation.stored_samples(spark, args.output, args.format)
    readings = preparation.stored_readings(spark, args.output)
    return preparation.align(samples, readings, args.output, args.limit, args.format)


def merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """merge per-participant CSV files of labelled samples into one sorted data set"""
    return preparation.merge_labelled_files(spark, args.labelled, args.output)


def explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """profile the labelled samples of an output folder"""
    return preparation.explore(
        preparation.stored_labelled(spark, args.output, args.format), args.output
    )


def extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """turn the labelled samples of an output folder into the feature table"""
    labelled = preparation.stored_labelled(spark, args.output, args.format)
    features = preparation.build_features(
        labelled, args.output, args.seconds, file_format=args.format
    )
    return features.select(*WINDOW_SUMMARY)


def take_over(spark: SparkSession, args: Arguments) -> DataFrame:
    """align, merge and extract from existing per-person sample files and a file of readings"""
    paths = args.sample_files, args.reading_file, args.output
    return preparation.features_from_stage_files(spark, *paths, args.seconds).select(
        *WINDOW_SUMMARY
    )


def extract_merged(spark: SparkSession, args: Arguments) -> DataFrame:
    """turn a merged CSV file of labelled samples into the feature table"""
    return preparation.features_from_merged_file(
        spark, args.merged, args.output, args.seconds
    ).select(*WINDOW_SUMMARY)


def hand_over(spark: SparkSession, args: Arguments) -> DataFrame:
    """write PID_sorted.csv, PID_aligned.csv and readings.csv from the raw files, for single-machine tools"""
    raw = RawFiles(args.samples, args.readings, args.pids)
    written = stage_files.write_stage_files(spark, raw, args.output, args.limit)
    return stage_files.list_stage_files(spark, written).select(
        "file_name", "n_rows", "first_time", "last_time"
    )


def extract_sound(spark: SparkSession, args: Arguments) -> DataFrame:
    """extract features from per-person sample files, refusing each file that has a bad time"""
    return stage_files.extract_from_sound_files(
        spark, args.sample_files, args.output, args.seconds, args.suffix
    )


def merge_untyped(spark: SparkSession, args: Arguments) -> DataFrame:
    """merge headed CSV files of unknown columns and types into one typed table"""
    return stage_files.merge_untyped_files(spark, args.folder, args.suffix, args.output)


def _read_features(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        read_feature_csv(spark, args.features)
        if args.format == "csv"
        else spark.read.parquet(args.features)
    )


def tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """tune, save and evaluate a model of one family"""
    family = FAMILIES[args.family]
    data = TrainingData(
        _read_features(spark, args), family.stratified, args.permute_all
    )
    predictions = train(family, data, args.models, args.space).predictions
    best_model_cols = ["best_params", "cv_accuracy"]
    return evaluate(predictions, best_model_cols).select(
        *best_model_cols, *METRICS, "sober_accuracy"
    )


def converge(spark: SparkSession, args: Arguments) -> DataFrame:
    """fit one network until its loss settles, and show its last passes"""
    return fit_until_converged(_read_features(spark, args), args.models).orderBy(
        "pass_no", ascending=False
    )


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """save a Spark pipeline of every family"""
    predictions = export_models(_read_features(spark, args), args.models, args.settings)
    return evaluate(predictions, ["model"]).select("model", *METRICS)


def compare(spark: SparkSession, args: Arguments) -> DataFrame:
    """tune boosted trees and a network and compare them with the forest"""
    return comparison.train_and_compare(
        _read_features(spark, args), args.models
    ).select("model", *METRICS)


def leaderboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """rank all models of a folder on the common test side"""
    ranking = comparison.rank_models(
        TrainingData(_read_features(spark, args)), args.models
    )
    return ranking.select("rank_no", "model", *METRICS).orderBy("rank_no")


def explain(spark: SparkSession, args: Arguments) -> DataFrame:
    """rank the features of the tuned nearest-neighbour model and network over all windows"""
    ranking = comparison.explain_by_permutation(
        _read_features(spark, args), args.models
    )
    top_ten = ranking.where("rank_no <= 10").orderBy("model", "rank_no")
    return top_ten.select("model", "rank_no", "feature", "importance")


def ablation(spark: SparkSession, args: Arguments) -> DataFrame:
    """fit and test the same forest on several sets of features"""
    predictions = ablate(_read_features(spark, args), args.output, args.sets)
    return evaluate(predictions, ["feature_set"]).select("feature_set", *METRICS)


def predict(spark: SparkSession, args: Arguments) -> DataFrame:
    """score a feature table with a saved model"""
    return detection.predict(
        _read_features(spark, args),
        ModelSlot(spark, args.models, args.family),
        args.output,
    )


ARGUMENTS = {
    "samples": {"help": "the phones' CSV feed, a file or a folder"},
    "readings": {"help": "the folder of bracelet files"},
    "pids": {"help": "the list of admitted people"},
    "labelled": {"help": "the folder of labelled CSV files"},
    "sample_files": {"help": "the folder of PID_sorted.csv files"},
    "reading_file": {"help": "the CSV file of clean readings"},
    "merged": {"help": "the CSV file or folder of labelled samples"},
    "folder": {"help": "a folder of headed CSV files"},
    "features": {"help": "the feature table"},
    "models": {"help": "the model folder"},
    "output": {"help": "the output folder"},
    "family": {"choices": list(FAMILIES)},
    "--format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "--limit": {
        "type": float,
        "default": ALCOHOL_LIMIT,
        "help": "the reading from which a sample is intoxicated",
    },
    "--seconds": {
        "type": float,
        "default": WINDOW_SECONDS,
        "help": "the length of a window",
    },
    "--space": {
        "type": json.loads,
        "help": "a search space in JSON, in place of the family's own",
    },
    "--sets": {
        "type": json.loads,
        "default": FEATURE_SETS,
        "help": "named lists of features in JSON",
    },
    "--settings": {
        "type": json.loads,
        "default": TYPICAL_SETTINGS,
        "help": "the setting of each family in JSON",
    },
    "--suffix": {"default": ".csv", "help": "the ending of the files to read"},
    "--raw-times": {"action": "store_true", "help": "leave times as they were written"},
    "--permute-all": {
        "action": "store_true",
        "help": "measure permutation importance on both sides",
    },
    "--redo-from": {
        "choices": STAGES,
        "help": "compute this stage and the later ones again",
    },
}

COMMANDS = {
    study: [
        "samples",
        "readings",
        "pids",
        "output",
        "--seconds",
        "--space",
        "--redo-from",
    ],
    clean_readings: ["readings", "output", "--raw-times"],
    clean_samples: ["samples", "pids", "output", "--format", "--raw-times"],
    align: ["output", "--limit", "--format"],
    merge: ["labelled", "output"],
    explore: ["output", "--format"],
    extract: ["output", "--seconds", "--format"],
    take_over: ["sample_files", "reading_file", "output", "--seconds"],
    extract_merged: ["merged", "output", "--seconds"],
    hand_over: ["samples", "readings", "pids", "output", "--limit"],
    extract_sound: ["sample_files", "output", "--seconds", "--suffix"],
    merge_untyped: ["folder", "output", "--suffix"],
    tune: ["family", "features", "models", "--space", "--format", "--permute-all"],
    converge: ["features", "models", "--format"],
    export: ["features", "models", "--settings", "--format"],
    compare: ["features", "models", "--format"],
    leaderboard: ["features", "models", "--format"],
    explain: ["features", "models", "--format"],
    ablation: ["features", "output", "--sets", "--format"],
    predict: ["family", "features", "models", "output", "--format"],
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "swaymeter", description="Detect intoxication from phone motion."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.command(spark, args).show(truncate=False)


if __name__ == "__main__":
    main()

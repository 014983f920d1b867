"""End-to-end training pipeline, from raw splits to the best model's test score."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from playfactor.operators.als import TrainingSet, attach_raw_ids
from playfactor.operators.plays import filter_trainable
from playfactor.operators.sampling import SAMPLE_FRACTION, SAMPLE_SEED
from playfactor.plans.evaluate import evaluate_model
from playfactor.plans.prepare import downsample_and_encode
from playfactor.plans.tune import Search, grid, save_winner
from playfactor.runtime.files import join
from playfactor.runtime.scratch import Scratch
from playfactor.sources.editions import SnapshotStore
from playfactor.sources.stages import Stages, describe_inputs
from playfactor.sources.tables import read_splits


def run_study(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    test_path: str,
    output_folder: str,
    ranks: Sequence[int] = (50,),
    reg_params: Sequence[float] = (0.01, 0.1, 0.5, 1.0),
    alphas: Sequence[float] = (3.0,),
    iterations: int = 10,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Downsample, encode, tune on the validation split, then save the best model and evaluate it on test.

    Every stage and trial is checkpointed in ``output_folder``, so a rerun resumes the job. Returns the
    trials, with ``test_map`` set only for the best one: test plays never influence model selection.
    """
    param_grid = grid(ranks, reg_params, alphas, iterations, seed)
    splits = read_splits(spark, train_path, validation_path, test_path)
    run_params = {
        "inputs": describe_inputs(spark, train_path, validation_path, test_path),
        "fraction": fraction,
        "settings": list(map(asdict, param_grid)),
    }
    stages = Stages(spark, output_folder, run_params)
    filtered_splits = splits._replace(train=filter_trainable(splits.train))
    dictionaries, encoded_splits = downsample_and_encode(
        stages, filtered_splits, fraction, seed
    )

    search = Search(spark, join(output_folder, "search"), param_grid)
    if search.missing():
        with Scratch(spark) as scratch:
            ground_truth = scratch.table(
                encoded_splits.validation.drop("count").distinct()
            )
            search.run(
                TrainingSet(encoded_splits.train, dictionaries, scratch, max(ranks)),
                ground_truth,
            )

    model_path = join(output_folder, "model")
    if not SnapshotStore(spark, model_path).number:
        save_winner(
            search, attach_raw_ids(search.best_vectors(), dictionaries), model_path
        )
    test_score = stages.table(
        "test_score", lambda: evaluate_model(spark, model_path, test_path)
    )
    return search.report().withColumn(
        "test_map", when(col("is_best"), test_score.select("mean_ap").scalar())
    )

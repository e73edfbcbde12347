"""Jobs over the runs table and the model registry: leaderboard, candidate
choice, the model card table and the promotion gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velora.operators import runs as run_ops
from velora.sources.tables import read_table


def runs_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished runs of every search group ranked by holdout MAE."""
    return run_ops.leaderboard(read_table(spark, tables_dir, "model_runs"))


def runs_best_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The candidate run of every search group."""
    return run_ops.best_candidate(read_table(spark, tables_dir, "model_runs"))


def model_card_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best finished run per model family, flagged when it backs the champion."""
    return run_ops.model_card(read_table(spark, tables_dir, "model_runs"),
                              read_table(spark, tables_dir, "model_versions"))


def promotion_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the candidate version replaces the champion (a dry run: no alias moves)."""
    return run_ops.promotion_decision(read_table(spark, tables_dir, "model_runs"),
                                      read_table(spark, tables_dir, "model_versions"))


def promote(spark: SparkSession, tables_dir: str, registry_out: str, dry_run: bool = True) -> DataFrame:
    """Run the gate; unless ``dry_run``, write the registry with the champion
    alias moved to ``registry_out``. Returns the decision."""
    versions = read_table(spark, tables_dir, "model_versions")
    decision = run_ops.promotion_decision(read_table(spark, tables_dir, "model_runs"), versions)
    if not dry_run:
        run_ops.move_champion(versions, decision).write.mode("overwrite").parquet(registry_out)
    return decision

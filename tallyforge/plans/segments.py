"""Publish customer and employee segmentation results to the warehouse."""

from pyspark.sql import DataFrame

from tallyforge.operators.learning.segmentation import Segmentation
from tallyforge.operators.quality import require_row_count
from tallyforge.runtime import run_concurrently
from tallyforge.sources.warehouse import Warehouse


def publish_segmentation(
    warehouse: Warehouse,
    name: str,
    segmentation: Segmentation,
    population_df: DataFrame,
) -> DataFrame:
    """Overwrite table `name` with the cluster assignments, check its row count against `population_df`, and return it.

    Also writes the cost and score for each k to `<name>_curve`, component descriptions to `<name>_components` and
    cluster means to `<name>_profile`, and appends the selected k's metrics to the run history in `<name>_runs`.
    """

    def publish_members() -> DataFrame:
        members_df = warehouse.replace(name, segmentation.members)
        require_row_count(members_df, population_df.count(), name)
        return members_df

    def publish_curve() -> DataFrame:
        curve_df = warehouse.replace(f"{name}_curve", segmentation.curve)
        return warehouse.append_run(
            f"{name}_runs", curve_df.where("selected").drop("selected")
        )

    def publish_components_and_profile() -> DataFrame:
        warehouse.replace(f"{name}_components", segmentation.components)
        return warehouse.replace(f"{name}_profile", segmentation.profile)

    return run_concurrently(
        warehouse.spark,
        [publish_members, publish_curve, publish_components_and_profile],
    )[0]

"""Failure reporting for jobs that fit one model per series."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_failures(
    warehouse: Warehouse,
    name: str,
    tried: DataFrame,
    fitted: DataFrame,
    keys: Sequence[str],
) -> None:
    """Overwrite `<name>_failures` with the keys in `tried` but not in `fitted`. Both inputs should be materialized."""
    failed_keys = warehouse.replace(
        f"{name}_failures", tried.select(*keys).subtract(fitted.select(*keys))
    )
    if count := failed_keys.count():
        log.warning("%d series got no model; see %s_failures", count, name)

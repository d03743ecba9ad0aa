"""Input counts for each load, collected during a pass that the load already makes.

The counts are observed metrics of that pass and are saved as one small JSON file per load, so they
need no extra Spark job. They distinguish a drop in feed quality from a drop in feed volume.
"""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from ratebook.schemas import LONG, STRING, build_schema
from ratebook.sources.folders import Folder
from ratebook.sources.local import create_local_dataframe
from ratebook.sources.store import PriceStore

_METRICS = [
    "min(snapshot_id) AS first_snapshot_id",
    "max(snapshot_id) AS last_snapshot_id",
    "count(item_pos) AS delivered_items",
    "count(if(is_valid, NULL, item_pos)) AS invalid_items",
]
_LOAD_COUNTS_SCHEMA = build_schema(
    load_no=LONG,
    job=STRING,
    first_snapshot_id=STRING,
    last_snapshot_id=STRING,
    delivered_items=LONG,
    invalid_items=LONG,
)


@contextmanager
def counted(store: PriceStore, job: str, checked: DataFrame) -> Iterator[DataFrame]:
    """Yield `checked` (items or unpacked pages) with observed metrics, and record them on exit.

    The block must write the DataFrame exactly once. Duplicates count as delivered, and a load with
    no items is not recorded. A failure to save the counts is logged, not raised.
    """
    observation = Observation()
    yield checked.observe(observation, *map(expr, _METRICS))
    try:
        if (metrics := observation.get).get("delivered_items"):
            folder = _get_load_counts_folder(store)
            load_no = 1 + int(
                (folder.last_matching("*.json") or "0").removesuffix(".json")
            )
            record = {"load_no": load_no, "job": job, **metrics}
            folder.create_text(f"{load_no:08d}.json", json.dumps(record))
    except Exception:
        logging.getLogger(__name__).exception("The counts of %s were not recorded", job)


def read_load_counts(store: PriceStore) -> DataFrame:
    """Return the counts of all recorded loads, numbered from 1."""
    folder = _get_load_counts_folder(store)
    if not folder.last_matching("*.json"):
        return create_local_dataframe(store.spark, [], _LOAD_COUNTS_SCHEMA)
    return store.spark.read.json(
        folder.uri(), _LOAD_COUNTS_SCHEMA, pathGlobFilter="*.json"
    )


def _get_load_counts_folder(store: PriceStore) -> Folder:
    return Folder(store.spark, f"{store.path}/load_counts")

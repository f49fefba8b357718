"""Export the nested results as a flat table for tools that cannot read JSON."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scorekeep.functions.logic import null_as_false
from scorekeep.functions.rules import has_known_type
from scorekeep.model import ENTRY_FIELDS
from scorekeep.operators.results import flat_entries
from scorekeep.sources.exports import publish_export

UNKNOWN_TYPE = "UNKNOWN"


def export_entries(evals: DataFrame, table: str, folder: str) -> DataFrame:
    """Publish one typed row per entry as `table`, partitioned by task type under `folder`.

    All unknown types share one partition, so bad data cannot inflate the partition count.
    """
    entries_df = flat_entries(evals).select(
        "track",
        "id",
        "entry_no",
        "suite_id",
        when(has_known_type(), col("type")).otherwise(UNKNOWN_TYPE).alias("type"),
        "test_set_from",
        "test_set_size",
        *ENTRY_FIELDS,
        null_as_false(col("model_name") == col("win_model")).alias("declared_winner"),
    )
    return publish_export(entries_df, table, folder, partition_by="type")

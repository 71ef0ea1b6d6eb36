"""Change data capture (CDC) records with `lsn`, `source_table`, `op`, `row_id` and JSON row images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct, when

from millrace.functions.json_fields import is_json_object
from millrace.operators.changelog import retract_rows
from millrace.operators.timeline import Timeline
from millrace.session import materialize

SNAPSHOT_READ = "r"
CREATE = "c"
UPDATE = "u"
DELETE = "d"
SCHEMA_CHANGE = "s"


def is_delete() -> Column:
    return col("op") == DELETE


def change_rejection_reason() -> Column:
    """Return the reason a data change cannot be applied, or null if it is valid."""
    return (
        when(~col("op").isin(SNAPSHOT_READ, CREATE, UPDATE, DELETE), "unknown_op")
        .when(isnull("row_id"), "no_key")
        .when(~is_delete() & ~is_json_object("after_row"), "unreadable_image")
    )


def filter_valid_changes(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(isnull(change_rejection_reason()))


def decode_changelog(changes_df: DataFrame) -> DataFrame:
    """Build a retract changelog of row images, filling missing before images from each row's previous change."""
    before = when(is_json_object("before_row"), col("before_row"))
    after = when(~is_delete(), col("after_row"))
    keys = ["source_table", "row_id"]
    images_df = filter_valid_changes(changes_df).select(
        *keys, "lsn", "op", before.alias("before"), after.alias("after")
    )
    old_image = when(col("op").isin(UPDATE, DELETE), coalesce("before", "previous"))

    def to_struct(image: Column) -> Column:
        return when(image.isNotNull(), struct(image.alias("image")))

    lagged_df = (
        Timeline.of(materialize(images_df), keys, ["lsn"], distinct=True)
        .previous(previous="after")
        .rows
    )
    return lagged_df.select(
        "lsn", *keys, retract_rows(to_struct(old_image), to_struct(col("after")))
    )

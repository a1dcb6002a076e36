"""Table operators stock Spark lacks as one call: keyed upsert, column merge,
partition replacement, latest version per key and a distributed rank."""

from paddock.operators.latest import latest_per_key
from paddock.operators.ranking import gapped_rank
from paddock.operators.tables import (
    DuplicateKeyError,
    append_rows,
    check_merge_keys,
    drop_partitions,
    merge_columns,
    overwrite_table,
    replace_partitions,
    table_exists,
    upsert,
)

__all__ = [
    "DuplicateKeyError",
    "append_rows",
    "check_merge_keys",
    "drop_partitions",
    "gapped_rank",
    "latest_per_key",
    "merge_columns",
    "overwrite_table",
    "replace_partitions",
    "table_exists",
    "upsert",
]

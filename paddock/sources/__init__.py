"""Where data comes from: raw drop files, the Parquet feed and the catalog."""

from paddock.sources.catalog import (
    Warehouse,
    create_layer,
    ensure_table,
    layer_inventory,
    register_raw_table,
    reset_layer,
)
from paddock.sources.feed import Feed
from paddock.sources.raw import (
    drop_path,
    scan_csv,
    scan_csv_folder,
    scan_csv_inferred,
    scan_csv_untyped,
    scan_dataset,
    scan_drop,
    scan_json_folder,
    scan_json_lines,
    scan_json_multiline,
    scan_table_path,
)

__all__ = [
    "Feed",
    "Warehouse",
    "create_layer",
    "drop_path",
    "ensure_table",
    "layer_inventory",
    "register_raw_table",
    "reset_layer",
    "scan_csv",
    "scan_csv_folder",
    "scan_csv_inferred",
    "scan_csv_untyped",
    "scan_dataset",
    "scan_drop",
    "scan_json_folder",
    "scan_json_lines",
    "scan_json_multiline",
    "scan_table_path",
]

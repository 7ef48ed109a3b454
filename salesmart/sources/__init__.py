"""Sources: raw input tables, delivered files and relational databases."""

from salesmart.sources.csv_lines import parse_transaction_lines, split_fields, without_trailing_cr
from salesmart.sources.tables import (
    read_pos_file_lines,
    read_product_master,
    read_sale_feed,
    table_path,
)

__all__ = [
    "parse_transaction_lines",
    "read_pos_file_lines",
    "read_product_master",
    "read_sale_feed",
    "split_fields",
    "table_path",
    "without_trailing_cr",
]

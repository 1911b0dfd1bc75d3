"""Writers and readers of the pair-count output."""

from basketpairs.sinks.lines import (
    format_pair_lines,
    gather_single_partition,
    read_pair_count_output,
    write_lines,
    write_pair_counts,
    write_pair_counts_parallel,
    write_table,
)

__all__ = [
    "format_pair_lines",
    "gather_single_partition",
    "read_pair_count_output",
    "write_lines",
    "write_pair_counts",
    "write_pair_counts_parallel",
    "write_table",
]

"""Table schemas, readers and sinks."""

from clientele.sources.schemas import SCHEMAS, schema_of
from clientele.sources.sinks import read_back, read_current, replace_table, write_new_table
from clientele.sources.tables import Tables, read_table

__all__ = [
    "SCHEMAS",
    "schema_of",
    "Tables",
    "read_table",
    "read_back",
    "read_current",
    "replace_table",
    "write_new_table",
]

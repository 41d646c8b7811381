"""Table schemas and readers."""

from larder.sources.schemas import SCHEMAS, schema_of
from larder.sources.tables import Tables, read_table

__all__ = ["SCHEMAS", "schema_of", "Tables", "read_table"]

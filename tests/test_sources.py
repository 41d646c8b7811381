"""Tables are read through their declared schemas: columns come back typed
as declared, reads are pruned, and a file whose types drifted fails."""

from __future__ import annotations

import pytest

from larder.sources.schemas import SCHEMAS
from larder.sources.tables import Tables, read_table


def test_every_table_reads_with_its_declared_schema(spark, tiny):
    for name, ddl in SCHEMAS.items():
        df = read_table(spark, tiny, name)
        assert df.schema.simpleString() == spark.createDataFrame([], ddl).schema.simpleString()
        df.limit(1).collect()


def test_drifted_file_fails_loudly(spark, tmp_path):
    # Made-up gazetteer whose id column was written as text.
    spark.createDataFrame([("x1", "A", "B", "AB", None)],
                          "city_id string, city_name string, state_name string, state_abbr string, "
                          "geo_location struct<lat: double, lon: double>").write.parquet(str(tmp_path / "us_cities.parquet"))
    with pytest.raises(Exception):
        Tables(spark, str(tmp_path)).us_cities.collect()

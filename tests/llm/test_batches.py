"""Test that `map_texts` passes small Arrow batches to Python and keeps results row-aligned."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col

from gavelmart.llm.batches import map_texts, records


def test_large_partition_is_processed_in_small_batches(spark):
    def measure_batch(texts: pa.Array) -> pa.Array:
        batch_bytes = pa.repeat(texts.get_total_buffer_size(), len(texts))
        return records(length=pc.utf8_length(texts), held=batch_bytes)

    docs = spark.range(8000, numPartitions=1).selectExpr(
        "id", "repeat('x', int(id)) AS text"
    )
    result = docs.withColumn(
        "found", map_texts(measure_batch, "length int, held long", col("text"))
    )
    correct_count, max_batch_bytes = result.selectExpr(
        "count_if(found.length = id)", "max(found.held)"
    ).first()
    assert correct_count == 8000 and max_batch_bytes < 5 * 2**20

"""Connected components are exact, and a large near-duplicate cluster needs few comparisons."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit

from gavelmart.llm.links import Candidates
from gavelmart.llm.sieve import bloom_filtered_lookup
from tests.support import assert_same_rows


def test_hot_bucket_with_outlier_hub_avoids_all_pairs_comparison(spark):
    nodes = spark.range(3000).selectExpr(
        "id AS node", "id AS group", "id >= 2 AS content"
    )
    comparisons = spark.sparkContext.accumulator(0)

    @arrow_udf("boolean")
    def is_match(left: pa.Array, right: pa.Array) -> pa.Array:
        comparisons.add(len(left))
        return pc.equal(left, right)

    postings = nodes.selectExpr("group", "0 AS bucket", "struct(node) AS traits")
    members = nodes.drop("content")
    components = Candidates(
        members, postings, lambda *_: lit(True), nodes, is_match
    ).components()
    assert_same_rows(
        components.groupBy("component").count().drop("component"), [(2,), (2998,)]
    )
    assert comparisons.value < 5 * 3000


def test_bloom_filtered_lookup_matches_inner_join(spark):
    df = spark.range(200_000).selectExpr("nullif(id % 50000, 7) AS key", "id")
    lookup_keys = spark.range(0, 60_000, 7).toDF("key")
    aggregates = count("*"), F.sum("id")
    result = bloom_filtered_lookup(df, lookup_keys, ["key"]).agg(*aggregates)
    assert_same_rows(result, df.join(lookup_keys, "key").agg(*aggregates))

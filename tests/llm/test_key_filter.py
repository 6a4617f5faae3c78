from pyspark.sql import functions as F

from productgraph.llm.key_filter import possible
from productgraph.session import dropped_shuffles


def test_every_row_with_a_key_stays_and_few_others(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), "id")
    rows = rows.union(spark.createDataFrame([(None, -1), (-1, -2), (0, -3), (2 ** 63 - 1, -4), (-2 ** 63, -5)], "key long, id long"))
    keys = rows.where("id % 50 = 0 OR id < 0").select("key")
    found = {r.id for r in possible(rows, keys.union(keys), "key").collect()}
    wanted = {*range(0, 20_000, 50), -2, -3, -4, -5}
    assert wanted <= found and len(found) < len(wanted) + 20 and -1 not in found
    assert possible(rows, keys.limit(0), "key").count() == 0


def test_setting_is_put_back(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    with dropped_shuffles(spark):
        assert spark.conf.get(name) == "true"
    assert spark.conf.get(name, None) == before

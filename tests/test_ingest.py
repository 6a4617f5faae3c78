"""Delta loads, merges, CSV staging and dump files: round trips and reruns."""

import os

import golden
from productgraph import schemas
from productgraph.plans import ingest
from productgraph.sources import staging_csv
from productgraph.sources.tables import read_table


def delta_lines(*files):
    """Made-up delta files as rows of ``raw_lines``."""
    lines = [(name, n, line) for name, text in files for n, line in enumerate(text.split("\n"), 1)]
    return [(i, *line) for i, line in enumerate(lines)]


def test_deltas_add_up_in_any_order(spark, tmp_path):
    one = [("catalog-delta-1.txt", "Id: 50\nASIN: X"), ("edges0302-delta-1.txt", "1 50\n1 2\n1 60\n60 2")]
    two = [("catalog-delta-2.txt", "Id: 60\nASIN: Y"), ("edges0312-delta-2.txt", "1 60\n1 2\n2 99")]
    three = [("catalog-delta-3.txt", "Id: 99\nASIN: Z")]            # no edges of its own, but the product of an earlier one
    found = []
    for number, loads in enumerate([[one + two + three], [one, two, three], [three, two, one, one]]):
        root = golden.write_tables(spark, str(tmp_path / f"tables{number}"))
        spark.createDataFrame([("0302", 1, 2), ("0302", 1, 60)], schemas.COPURCHASE_EDGES).write.mode("overwrite").parquet(
            f"{root}/copurchase_edges.parquet")
        for files in loads:
            spark.createDataFrame(delta_lines(*files), schemas.RAW_LINES).write.mode("overwrite").parquet(f"{root}/raw_lines.parquet")
            weights = ingest.merge_copurchase_delta(spark, root, str(tmp_path / f"weights{number}"))
        found.append({tuple(r) for r in weights.collect()})
    assert found[0] == found[1] == found[2] == {(1, 2, 3), (1, 50, 1), (1, 60, 3), (60, 2, 1), (2, 99, 1)}


def test_short_review_lines_are_quarantined(spark, small_dir, tmp_path):
    ingest.parse_delta_reviews(spark, small_dir, str(tmp_path))
    kept = spark.read.parquet(str(tmp_path / "review_rejects"))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, ingest.review_rejects(spark, small_dir).collect()))


def test_bare_empty_fields_are_empty_texts(spark, tmp_path):
    (tmp_path / "products.csv").write_text('Id,ASIN,title,salesrank,avg_rating\n1,0001,,5,4.5\n2,0002,"",,\n3,0003,\\N,\\N,0.0\n')
    rows = staging_csv.read_csv(spark, "product_data", str(tmp_path / "products.csv")).collect()
    assert [tuple(r) for r in sorted(rows)] == [(1, "0001", "", 5, 4.5), (2, "0002", "", None, None), (3, "0003", None, None, 0.0)]


def test_stage_csv_round_trip(spark, odd_dir, tmp_path):
    got = {r.table_name: r.row_count for r in ingest.stage_catalog_csv(spark, odd_dir, str(tmp_path)).collect()}
    assert got["product_data"] == read_table(spark, odd_dir, "catalog_products").count()
    assert got["product_reviews"] == read_table(spark, odd_dir, "product_reviews").count()


def test_load_delta_catalog_writes_all_parts(spark, small_dir, tmp_path):
    out = str(tmp_path / "delta")
    products = ingest.load_delta_catalog(spark, small_dir, out)
    assert products.count() == ingest.catalog_records(spark, small_dir).count()
    for part in ingest.DELTA_PARTS:
        assert os.path.exists(os.path.join(out, part, "_SUCCESS"))


def test_rows_count_as_often_as_they_occur(spark):
    rows = lambda *found: spark.createDataFrame(found, "product_id long, group_name string")
    assert staging_csv.same_rows(rows((1, "a"), (1, "a"), (2, None)), rows((2, None), (1, "a"), (1, "a")))
    assert not staging_csv.same_rows(rows((1, "a"), (1, "a")), rows((1, "a")))
    assert not staging_csv.same_rows(rows((1, "")), rows((1, None)))


def test_staged_files_are_read_once(spark, tmp_path, monkeypatch):
    read, read_csv = spark.sparkContext.accumulator(0), staging_csv.read_csv

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def noted(*args):
        df = read_csv(*args)
        return df.mapInArrow(counted, df.schema)

    monkeypatch.setattr(staging_csv, "read_csv", noted)
    root = golden.write_tables(spark, str(tmp_path / "tables"))
    spark.createDataFrame([(1, "Book"), (1, "Book"), (None, None), (2, "")], schemas.GROUP_MEMBERS).write.mode("overwrite").parquet(
        f"{root}/group_members.parquet")
    spark.createDataFrame([], schemas.SIMILAR_LINKS).write.mode("overwrite").parquet(f"{root}/similar_links.parquet")
    got = {r.table_name: r.row_count for r in ingest.stage_catalog_csv(spark, root, str(tmp_path / "staged")).collect()}
    assert got["product_groups"] == 4 and got["product_similar"] == 0
    assert read.value == sum(got.values()) > 4

import os

from productgraph.llm import packing


def test_buckets_give_back_every_sequence(spark, documents, byte_bpe_path, tmp_path):
    sequences = packing.pack(documents, byte_bpe_path, 64).cache()
    packing.write_buckets(sequences, f"{tmp_path}/buckets")
    stored = packing.read_buckets(spark, f"{tmp_path}/buckets")
    assert stored.dtypes == sequences.dtypes
    assert sorted(stored.collect(), key=str) == sorted(sequences.collect(), key=str)
    lengths = {f"length={r.length}" for r in sequences.select("length").distinct().collect()}
    assert {name for name in os.listdir(f"{tmp_path}/buckets") if name.startswith("length")} == lengths

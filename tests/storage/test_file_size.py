"""Tests that stored tables are smaller than Parquet files written with default settings."""


def test_layers_are_smaller_than_default_parquet(spark, warehouse, tmp_path):
    df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "id", "STRING(id * 7) AS number"
    )
    df.write.parquet(str(tmp_path / "plain"))
    baseline_bytes = sum(
        file.stat().st_size for file in (tmp_path / "plain").glob("part*")
    )
    table = warehouse.table("gold", "numbers")
    split_layers = table.stage_apart(df, df.id < 25_000)
    assert table.stage(df).size < 0.6 * baseline_bytes
    assert sum(layer.size for layer in split_layers.values()) < 0.6 * baseline_bytes

from pyspark.sql import functions as F
from pyspark.sql import types as T

from coverwise.operators.reshape import apply_to_matching, apply_to_type, columns_matching, exclude_rename
from coverwise.sources.jdbc import read_jdbc
from coverwise.sources.parquet import parquet_schema_report, read_parquet_relaxed


def test_parquet_relaxed_and_report(spark, scratch):
    a = f"{scratch}/a.parquet"
    b = f"{scratch}/b.parquet"
    spark.createDataFrame([(1.5, 1)], "x double, n int").write.parquet(a)
    spark.createDataFrame([("n.a.", 7)], "x string, n long").write.parquet(b)
    out = read_parquet_relaxed(spark, [a, b])
    assert dict(out.dtypes) == {"x": "string", "n": "bigint"}
    assert sorted(out.collect()) == sorted([("1.5", 1), ("n.a.", 7)])
    report = parquet_schema_report(spark, [a, b])
    assert {(r.column_name, r.type) for r in report.collect()} == {("x", "double"), ("n", "int"), ("x", "string"), ("n", "bigint")}


def test_jdbc_partitioned_filtered_read(spark):
    # an in-memory embedded database, private to this process
    url = "jdbc:derby:memory:coverwise_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    src = spark.createDataFrame([(i, f"ST{i:04d}" if i % 2 else f"SO{i:04d}") for i in range(100)], "id int, plan_no string")
    src.write.jdbc(url, "GRID", mode="overwrite", properties=props)
    df = read_jdbc(spark, url, "GRID", columns=["ID", "PLAN_NO"], where=F.col("PLAN_NO").startswith("ST"),
                   partition_column="ID", lower_bound=0, upper_bound=100, num_partitions=4, properties=props)
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == 50


def test_reshape_helpers(spark):
    df = spark.createDataFrame([(1, -60.0, "5", "x")], "rnum int, rssi_top1_ee double, sinr_top1_o2 string, `Gigabit Grey/Black` string")
    assert columns_matching(df, "rss|sin") == ["rssi_top1_ee", "sinr_top1_o2"]
    out = exclude_rename(df, ["rnum"], {"Gigabit Grey/Black": "gigabit_gb"})
    assert out.columns == ["rssi_top1_ee", "sinr_top1_o2", "gigabit_gb"]
    doubled = apply_to_matching(df, "rss", lambda c: c * 2).first()
    assert doubled.rssi_top1_ee == -120.0
    upper = apply_to_type(df, T.StringType, F.upper).first()
    assert upper["Gigabit Grey/Black"] == "X"

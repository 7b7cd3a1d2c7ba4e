from pyspark.sql.functions import col

from lakescout.functions import reuse
from lakescout.operators.profiling import file_profile


def test_expression_is_cached_per_argument_and_spark_context(spark, monkeypatch):
    calls = []

    @reuse.built_once
    def add_offset(offset: int):
        calls.append(offset)
        return col("id") + offset

    assert tuple(
        spark.range(1).select(add_offset(1), add_offset(2), add_offset(1)).first()
    ) == (1, 2, 1)
    assert calls == [1, 2]
    monkeypatch.setattr(reuse, "get_active_spark_context", object)
    add_offset(1)
    assert calls == [1, 2, 1]


def test_cached_expression_resolves_on_each_side_of_join_or_union(spark):
    def profile_json(content: bytes):
        files_df = spark.createDataFrame(
            [("json", content)], "format string, sample binary"
        )
        return files_df.select(
            "format", file_profile()["columns"]["name"].alias("names")
        )

    left_df = profile_json(b'{"a": 1}')
    right_df = profile_json(b'{"b": 2}')
    assert file_profile() is file_profile()
    assert tuple(left_df.join(right_df, "format").first()) == ("json", ["a"], ["b"])
    assert sorted(row.names for row in left_df.union(right_df).collect()) == [
        ["a"],
        ["b"],
    ]

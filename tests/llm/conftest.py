import pytest
from pyspark.sql import types as T


@pytest.fixture()
def odd_documents(spark):
    """Rows with null and empty texts, repeated rows, a missing id, and columns whose names operators use themselves."""
    words = " ".join(f"word{i} of a made up text." for i in range(40))
    rows = [
        (1, words, "a", 0.5),
        (2, words, "b", 0.5),
        (2, words, "b", 0.5),
        (3, None, None, None),
        (4, "", "c", None),
        (5, " \n\t", "c", 1.0),
        (None, "no id here", "d", 1.0),
        (6, "x" * 200_000, "e", 1.0),
        (7, "ß 漢字 ▁ \U0001f600 \x00 end", "f", 1.0),
    ]
    schema = T.StructType(
        [T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("blob", T.StringType()), T.StructField("score", T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)

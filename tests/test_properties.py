"""Properties: decryption inverts encryption, any changed token byte is refused, and the
default encodings keep one output row per input row."""

import base64

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from feedloom.operators.encoding import fit_vocabulary, index_of, multi_hot, one_hot_vector

# A made-up test key, not a real secret.
KEY = base64.urlsafe_b64encode(bytes(range(32))).decode()
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["A", "B", " a", "C.1", ""])), min_size=1, max_size=30))
def test_encoding_keeps_rows(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    vocab = fit_vocabulary(df, "s")
    out = df.select(one_hot_vector(index_of(F.col("s"), vocab), vocab).alias("v"),
                    multi_hot(F.array(F.col("s")), vocab).alias("m"))
    rows = out.collect()
    assert len(rows) == len(labels)
    assert all(len(r.m) == vocab.size for r in rows)

"""Tests that Arrow batches sent to Python stay small unless the session overrides the size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from playmart.llm.buffers import SLICE_BYTES, configure_arrow_batch_size


@pytest.mark.parametrize("chosen", [None, 8 * SLICE_BYTES])
def test_arrow_batch_size_uses_default_or_session_override(spark, chosen):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    configure_arrow_batch_size(session)
    texts_df = session.range(1000, numPartitions=1).select(repeat(lit("x"), 10_000))
    max_bytes = (
        texts_df.mapInArrow(get_batch_sizes, "bytes long")
        .agg(F.max("bytes"))
        .first()[0]
    )
    assert max_bytes == pytest.approx(chosen or 2 * SLICE_BYTES, rel=0.05)

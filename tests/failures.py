"""Fault injection helpers for testing job recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from kerbstone.streaming.job import StreamJob


def crash_after_next_batch(stream: StreamJob) -> None:
    """Fail after writing a micro-batch but before Spark commits it, so a restart replays it."""
    original_write = stream.write

    def write_then_fail(batch_df, batch_id):
        original_write(batch_df, batch_id)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stream, "write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="power cut"):
            stream.drain()

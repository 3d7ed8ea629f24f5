import pyarrow as pa
import pytest

from fraudsieve.llm.packing import pack
from tests.support import settings

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(
    "own_settings, megabytes", [({}, 1), ({BATCH_BYTES_CONFIG_KEY: str(3 * 2**20)}, 3)]
)
def test_limits_arrow_batch_size_and_preserves_session_config(
    spark, own_settings, megabytes
):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["id"][:1],
                    "piece": [0],
                    "length": [1],
                    "n_bytes": [batch.nbytes],
                }
            )

    texts_df = spark.range(1_000, numPartitions=1).selectExpr(
        "id", "repeat('word ', 2000) AS text"
    )
    with settings(spark, own_settings):
        packed_df = pack(
            pieces=texts_df.mapInArrow(
                measure_batch_sizes,
                "doc_id long, piece long, length long, n_bytes long",
            )
        )
        assert spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) == own_settings.get(
            BATCH_BYTES_CONFIG_KEY
        )
    batch_sizes = [row.n_bytes for row in packed_df.collect()]
    assert sum(batch_sizes) > 10**7 and max(batch_sizes) == pytest.approx(
        megabytes * 2**20, rel=0.05
    )

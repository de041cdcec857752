import pytest

from ringtally.llm.batches import ARROW_BATCH_BYTES, map_texts
from ringtally.session import overridden


def sizes(texts):
    return [[len(str(text)) for text in texts], [texts.nbytes] * len(texts)]


@pytest.fixture
def long_texts(spark):
    return spark.range(0, 60, 1, 1).selectExpr(
        "id", "repeat('x', 100000 + int(id)) AS text"
    )


def test_long_texts_use_small_batches_without_truncation(spark, long_texts):
    spark.conf.unset(ARROW_BATCH_BYTES)

    rows = map_texts(long_texts, ["id"], sizes, "own long, batch long").collect()

    assert [row.own for row in rows] == [100_000 + i for i in range(60)]
    assert max(row.batch for row in rows) < 3 << 20


def test_preserves_user_configured_batch_size(spark, long_texts):
    with overridden(spark, {ARROW_BATCH_BYTES: "32m"}):
        map_texts(long_texts, ["id"], sizes, "own long, batch long")
        assert spark.conf.get(ARROW_BATCH_BYTES) == "32m"

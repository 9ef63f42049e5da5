import pytest

from meterbook.llm.frames import BROADCAST_BYTES
from meterbook.llm.tokenizer import load_vocabulary
from tests.support import settings


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(params=["broadcast", "shuffled"])
def any_lookup_size(request, spark):
    """Run a test with the default plans, and again with broadcasting of lookup tables disabled."""
    no_broadcast_conf = {
        BROADCAST_BYTES: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, no_broadcast_conf if request.param == "shuffled" else {}):
        yield

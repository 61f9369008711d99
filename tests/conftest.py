import tempfile

import pytest

from sparkstats.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", "sparkstats-tests", 8)
    sc = session.sparkContext
    # Use the session's checkpoint folder; take a fresh one only when none is set.
    if not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="sparkstats-test-"))
    yield session

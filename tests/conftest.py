import tempfile

import pytest

from pilotage.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pilotage-tests-")
    session = build_session("pilotage-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "8",
        "spark.pilotage.output.dir": f"{scratch}/out",
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session

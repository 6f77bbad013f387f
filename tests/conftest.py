import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from voxtally.session import build_session
    session = build_session(
        app_name="voxtally-tests", master="local[4]", shuffle_partitions=4,
        extra={"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) \
            and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


TEST_LEXICON = [("good", 2.0), ("great", 3.0), ("love", 2.5), ("bad", -2.0), ("awful", -3.0)]
TEST_MODIFIERS = [("very", "degree", 0.293), ("slightly", "degree", -0.293),
                  ("not", "negator", -0.74), ("never", "negator", -0.74)]
TEST_ALIASES = [("velde", 1, ["velde", "marius"]), ("hartwig", 2, ["hartwig", "ottilie"]),
                ("quist", 3, ["quist", "joakim"]), ("wendler", 4, ["wendler", "ludwig"])]


@pytest.fixture(scope="session")
def lexicon(spark):
    from voxtally.functions.sentiment import Lexicon
    return Lexicon.from_tables(
        spark.createDataFrame(TEST_LEXICON, "token string, valence double"),
        spark.createDataFrame(TEST_MODIFIERS, "token string, kind string, weight double"))


@pytest.fixture(scope="session")
def entities(spark):
    from voxtally.functions.entities import EntitySet
    return EntitySet.from_table(spark.createDataFrame(
        TEST_ALIASES, "politician string, entity_order int, aliases array<string>"))
